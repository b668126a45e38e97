"""Vector codes against plain rounds of assignment and averaging. All vectors are made up."""

import math
import random

import numpy as np
import pytest

from footfall.llm.vector_codes import nearest, reassigned, vector_codes


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by full comparison in Python's whole numbers."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[cut[e][p] for e in range(min(entries, len(cut)))] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut:
                members[best(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
    found = [[best(v[p], books[p]) for p in range(parts)] for v in cut]
    codes = [(i, "".join(f"{k:02x}" for _, k in f), sum(e for e, _ in f)) for (i, _), f in zip(kept, found)]
    return codes, books


@pytest.mark.parametrize("entries, rounds", [(16, 6), (3, 2)])
def test_same_codes_as_full_comparison(spark, entries, rounds):
    rng = random.Random(entries)
    centres = [[rng.uniform(-0.5, 0.5) for _ in range(16)] for _ in range(9)]
    rows = [(i, [c + rng.gauss(0, 0.08) for c in rng.choice(centres)]) for i in range(600)]
    rows += [(i, [round(x * 4) / 4 for x in rng.choice(centres)]) for i in range(600, 900)]  # many ties
    rows += [(900, None), (901, [None] * 16), (902, [math.nan] * 16), (903, [math.inf] + [0.0] * 15), (-5, [0.25] * 16)]
    rng.shuffle(rows)
    data = [(i, i % 3, v) for i, v in rows]
    codes, books = vector_codes(spark.createDataFrame(data, "vec_id long, label int, embedding array<double>"), 4, entries, rounds)
    expected, expected_books = plain(rows, 4, entries, rounds)
    assert books.tolist() == expected_books
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == expected


def test_odd_vectors(spark):
    rows = [(2, "a", [0.5] * 8), (1, None, [0.25] * 8), (None, "a", [0.25] * 8), (3, "b", [1.0] * 16), (4, "b", [1.0] * 7), (5, "b", []), (6, "b", [1e30] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")
    codes, books = vector_codes(vectors)
    assert sorted(((r.vec_id, r.label, r.code, r.error) for r in codes.collect()), key=str) == [
        (1, None, "00" * 8, 0), (2, "a", "01" * 8, 0), (None, "a", "00" * 8, 0),
    ]
    assert books.shape == (8, 3, 1)
    assert vector_codes(vectors.filter("vec_id > 9"))[0].count() == 0


def test_bounds_hold_while_entries_move():
    rng = np.random.default_rng(5)
    parts, places = rng.integers(-3000, 3000, (4000, 4)), rng.integers(0, 2, 4000)
    books = rng.integers(-3000, 3000, (2, 16, 4))
    bounds, _ = nearest(parts, places, books, 4)
    for step in (400, 100, 20, 3, 0):
        after = books + rng.integers(-step, step + 1, books.shape)
        moved = np.ceil(np.sqrt(((after - books) ** 2).sum(2))).astype(np.int64)
        books = after
        bounds, error, depth = reassigned(parts, places, books, moved, bounds)
        full, exact = nearest(parts, places, books, 4)
        assert (bounds.near[:, 0] == full.near[:, 0]).all() and (error == exact).all()
        distances = np.sqrt(((parts[:, None] - books[places]) ** 2).sum(2))
        assert (bounds.lower <= np.take_along_axis(distances, bounds.near, 1)).all()
        others = distances.copy()
        np.put_along_axis(others, bounds.near, np.inf, 1)
        assert (bounds.outer <= others.min(1)).all()
    assert (depth == 0).mean() > 0.5  # most parts need no search once entries rest
