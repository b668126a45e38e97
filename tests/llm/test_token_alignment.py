"""Token alignment against a comparison of every pair of tokens. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from footfall.llm.token_alignment import align_tokens

WORDS = "the of data token tokenizer Überraschung naïve über 東京 😀 a  1234567 1,000.5 don't x_y\t\n aaaa aaa aa électricité".split(" ")


def plain(rows, byte_path, piece_path):
    a_tool = Tokenizer.from_file(byte_path)
    a_tool.encode_special_tokens = True
    b_tool = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    found, pairs = [], Counter()
    for doc_id, text in rows:
        a = a_tool.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tool.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in a_tool.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_tool.id_to_piece(i)[1:-1], 16)]) if b_tool.is_byte(i) else b_tool.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append((doc_id, [], [], [], []))
            continue
        spans, ends = [], []
        for parts in (a_bytes, b_bytes):
            at, own = 0, []
            for part in parts:
                own.append((at, at + len(part)))
                at += len(part)
            spans.append(own)
            ends.append({e for _, e in own})
        sides, shared = [], ends[0] & ends[1]
        for ids, own in zip((a, b), spans):
            written = "".join(f"{i}{';' if e in shared else ','}" for i, (_, e) in zip(ids, own))
            sides.append(written.split(";")[:-1])
        groups = ["|".join(x) for x in zip(*sides, strict=True)]
        links, low = [], 0
        for i, (s, e) in zip(a, spans[0]):
            while low < len(b) and spans[1][low][1] <= s:
                low += 1
            k = low
            while k < len(b) and spans[1][k][0] < e:
                links.append((i, b[k]))
                k += 1
        pairs.update(links)
        found.append((doc_id, a, b, groups, links))
    best = Counter()
    for (_, b_id), n in pairs.items():
        best[b_id] = max(best[b_id], n)
    out = []
    for doc_id, a, b, groups, links in found:
        checksum = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        out.append((doc_id, len(a), len(b), len(groups), len(links), checksum, sum(pairs[x] == best[x[1]] for x in links), sum(pairs[x] for x in links)))
    return out, pairs


def test_same_links_as_comparing_all_tokens(spark):
    rng = random.Random(2)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = [(1, None), (2, ""), (3, " "), (4, "a mark ▁ in the text"), (5, "<|endoftext|> and </s> <0x41> are text"), (5, "   x   "), (None, "the same"), (None, "the same")]
    rows += [(i, " ".join(rng.choices(WORDS, k=rng.choice([1, 5, 60])))) for i in range(6, 150)] + [(200, "on and on " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    aligned, pairs = align_tokens(docs, *paths)
    expected, expected_pairs = plain(rows, *paths)
    assert sorted(map(tuple, aligned.collect()), key=str) == sorted(expected, key=str)
    assert {(r.a_id, r.b_id): r.n for r in pairs.collect()} == expected_pairs
    assert align_tokens(docs.limit(0), *paths)[0].count() == 0
