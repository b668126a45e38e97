"""Lines shared by many documents, against a plain version. All texts are made up."""

import random
import re
from collections import defaultdict

from footfall.llm.repeated_lines import drop_repeated_lines


def plain(rows, min_chars, min_docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_same_lines_as_the_plain_version(spark):
    rng = random.Random(3)
    lines = [f"Line {i} É of{' word' * 8}" for i in range(30)] + ["short", "", "x" * 39, "y" * 40, "é" * 39, "é" * 40]
    rows = [(1, None), (2, ""), (3, "\n\n")]
    for doc_id in range(4, 200):
        chosen = [rng.choice(lines) for _ in range(rng.randint(1, 12))] + [f"own line {doc_id} {rng.random()}" + "." * 30]
        rng.shuffle(chosen)
        rows.append((doc_id, "\n".join(rng.choice(["", " ", "\t\r"]) + rng.choice([x, x.upper() if x.isascii() else x]) + " " for x in chosen)))
    # in every document, and many times in one
    rows = [(d, (t or "") + "\nThe same notice stands in each of these documents" * (1 + 50 * (d == 7)) if d > 3 else t) for d, t in rows]
    rows.append((500, "\n".join(["a text of very many lines that are all alike, over and over"] * 30_000)))
    for parts in (1, 7):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        found = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()]
        assert sorted(found) == plain(rows, 40, 5)


def test_repeated_rows_missing_ids_and_other_columns(spark):
    line = "a line of more than forty characters, in all of them"
    rows = [(3, line, 1, "a"), (3, line, 2, "b"), (3, line + "\nelse", 3, "c"), (None, line, 4, "d"), (None, line, 5, "e"), (1, None, 6, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep int, n_lines string")
    found = {r.keep: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    # one of the two texts with the largest id keeps the line, in each of its rows
    if found[1][2]:
        assert found.pop(3) == (line + "\nelse", 2, 0) and found.pop(1) == found.pop(2) == ("", 1, 1)
    else:
        assert found.pop(3) == ("else", 2, 1) and found.pop(1) == found.pop(2) == (line, 1, 0)
    assert found == {4: ("", 1, 1), 5: ("", 1, 1), 6: ("", 1, 0)}
    assert drop_repeated_lines(docs.limit(0)).count() == 0
