"""Tokenising, packing, token files and SentencePiece coding against the libraries and plain checks."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from footfall.llm.byte_tokens import byte_encoder
from footfall.llm.packing import bin_patterns, fullest, pack
from footfall.llm.piece_tokens import decode_pieces, encode_pieces
from footfall.llm.storage import tokenizer_file
from footfall.llm.token_files import compress, read_token_files, write_token_files

TEXTS = [
    None, "", " ", "  a", "a  b ", "One word.\nTwo words,  three", "\n \t x   y", "日本𐍈 é ﷽", "▁a ▁ b", "</s> <|endoftext|> <0x41>",
    "the the the the", "x" * 3000, "word and another " * 900, "word and another " * 900, "a　 b\x85 \x1c c",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 3 else i // 2, text, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)


@pytest.fixture(scope="module")
def byte_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_every_piece_is_packed_once(docs, byte_ids):
    rows = pack(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    expected = Counter()
    for i, ids in enumerate(byte_ids):
        first = (len(ids) - 1) % 2048 + 1
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        expected.update((None if i == 3 else i // 2, k, a, b - a, crc(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(bins) == -(-sum(map(len, byte_ids)) // 2048)


def test_fullest_filling_against_all_subsets():
    rng = np.random.default_rng(5)
    for _ in range(60):
        items, room = rng.integers(1, 30, 9).tolist(), int(rng.integers(1, 80))
        sums = {sum(x for k, x in enumerate(items) if mask >> k & 1) for mask in range(1 << len(items))}
        uses = fullest(Counter(items), room)
        assert sum(x * u for x, u in uses.items()) == max(s for s in sums if s <= room)
        assert all(u <= items.count(x) for x, u in uses.items())
    packed = Counter()
    for times, uses in bin_patterns({5: 7, 3: 4, 8: 1}, 10):
        packed.update({x: u * times for x, u in uses.items()})
    assert packed == {5: 7, 3: 4, 8: 1} and bin_patterns({}) == []


def test_token_files_round_trip(spark, docs, byte_ids, tmp_path):
    write_token_files(docs, str(tmp_path / "tokens"), tokenizer_file("byte_bpe_50k.json"))
    rows = read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == Counter((None if i == 3 else i // 2, tuple(x)) for i, x in enumerate(byte_ids))
    at = 0
    for r in rows:
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids), crc(r.ids))
        at += r.n_tokens
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)


def test_grammar_reads_any_stretch():
    rng = np.random.default_rng(2)
    for ids in (rng.integers(0, 5, 4000), np.zeros(999, int), np.arange(50), np.empty(0, int), np.tile([7, 7, 8], 500)):
        grammar = compress(ids, frequent=4)
        assert (grammar.read() == ids).all()
        for a, b in rng.integers(0, len(ids) + 1, (20, 2)):
            assert grammar.read(min(a, b), max(a, b)).tolist() == ids[min(a, b) : max(a, b)].tolist()
    assert len(compress(np.tile([7, 7, 8], 500)).symbols) < 100


def most_frequent_pair(symbols):
    """Occurrences of the commonest neighbouring pair, counted from the left without overlaps."""
    counts, ends = Counter(), {}
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        if ends.get(pair, -1) < i:
            counts[pair] += 1
            ends[pair] = i + 1
    return max(counts.values(), default=0)


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(3)
    words = [rng.integers(0, 300, n) for n in rng.integers(2, 9, 200)]
    text = np.concatenate([words[i] for i in (200 * rng.random(9000) ** 3).astype(int)])
    for ids in (text, np.tile([1, 2, 3], 30), np.zeros(5000, int), rng.integers(0, 40, 20000)):
        grammar = compress(ids)
        assert (grammar.read() == ids).all()
        assert most_frequent_pair(grammar.symbols.tolist()) < 24


def test_texts_of_all_kinds_encode_as_the_library_does():
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rng = np.random.default_rng(4)
    texts = ["x" * 50_000, "it's they've 's  ' 'll"]
    for letters in ("ab Zéß \n  't's've'll!?.,_`~^[]\\@09", "ab Zé×÷ \n 's²½ªº\t\r\x1c日—\0"):
        texts += ["".join(rng.choice(list(letters), rng.integers(0, 25))) for _ in range(4000)]
    flat, sizes = byte_encoder(path).encode(texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(flat, np.cumsum(sizes)[:-1])] == expected


def test_pieces_equal_the_library(docs):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = decode_pieces(encode_pieces(docs, model), model).collect()
    expected = [library.encode(t or "", add_eos=True) for t in TEXTS]
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in rows) == Counter(
        (None if i == 3 else i // 2, tuple(ids), library.decode(ids)) for i, ids in enumerate(expected)
    )
    assert encode_pieces(docs.limit(0), model).count() == 0 and os.path.exists(model)
