"""Near-duplicate groups against a comparison of all pairs. All texts are made up."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import near_duplicates
from footfall.llm.near_duplicates import keep_one_of_each, near_groups, set_parts, shingle_sets, without_commonest
from footfall.llm.storage import slices


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return sorted(((d, len(s), least.get(top(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def made_up_rows(seed, edits):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  TWO"), (4, "one"), (None, "one two"), (None, "x y z")]
    for base in range(12):
        text = rng.choices(vocabulary, k=rng.choice([3, 9, 15, 40, 90, 400]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(text)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                copy += rng.choices(vocabulary, k=rng.randint(1, 4))
            rows.append((len(rows) * 7 % 101, " ".join(copy)))
    return rows


@pytest.mark.parametrize("seed, words, percent", [(1, 3, 90), (2, 5, 80)])
def test_same_groups_as_all_pairs(spark, seed, words, percent):
    rows = made_up_rows(seed, 4)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in near_groups(docs, words, percent).collect()]
    expected = brute_force(rows, words, percent)
    assert sorted(found, key=str) == expected


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, "a"), (3, text + " more", "b"), (9, "something else altogether here now", "c"), (1, None, "d"), (2, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 9]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_one_stays_of_groups_without_ids(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(60)) for w in "wv")
    rows = [(None, first), (None, first), (None, first + " more"), (None, second), (None, second), (7, second + " more"), (None, None), (None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.text for r in kept if r.doc_id == 7] == [second + " more"] and sum(r.text is None for r in kept) == 2
    assert len(kept) == 4 and sum((r.text or "").startswith(first) for r in kept) == 1


def test_texts_that_quote_one_passage_rarely_meet(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(i, passage + "".join(f" t{i}w{k}" for k in range(80))) for i in range(60)]
    parts = set_parts(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).distinct().localCheckpoint()
    met = without_commonest(parts).localCheckpoint()

    def pairs(members):
        a, b = (members.select("part", F.col("set_id").alias(x)) for x in "ab")
        return a.join(b, "part").filter("a < b")

    assert pairs(met).count() * 5 < pairs(parts).count()


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_linked_sets_meet_without_the_commonest_parts(spark, words, percent):
    rows = [(i, text) for i, (_, text) in enumerate(made_up_rows(0, 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    met = without_commonest(set_parts(docs, words, percent).distinct())
    of_set = {r.set_id: set(r.parts) for r in met.groupBy("set_id").agg(F.collect_set("part").alias("parts")).collect()}
    ids = {r.doc_id: r.set_id for r in shingle_sets(docs, words).collect()}
    linked = 0
    for i, a in rows:
        for j, b in rows[:i]:
            if ids[i] != ids[j] and len({c for *_, c in brute_force([(0, a), (1, b)], words, percent)}) == 1:
                linked += 1
                assert of_set[ids[i]] & of_set[ids[j]]
    assert linked > 20


def test_work_arrays_stay_small():
    texts = [" ".join(f"w{(i * 7919 + k * k) % 9973}" for k in range(400)) for i in range(1200)]
    batch = pa.record_batch({"text": texts})
    near_duplicates.shingles(batch.slice(0, 1), 5)  # tables that are made once
    tracemalloc.start()
    try:
        for part in slices(batch, limit=near_duplicates.SLICE):
            found, n = near_duplicates.shingles(part, 5)
            near_duplicates._parts(found, n, 80)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 15 << 20
