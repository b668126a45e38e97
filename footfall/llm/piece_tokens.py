"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text becomes symbols with a visible mark for each space. In each round every word
finds its best pair of neighbours (by the model's score, then leftmost) with a
segmented minimum, all words merge theirs at once, and finished words leave the arrays.
Characters outside the vocabulary become their bytes. Pieces never cross the start of a
word, so distinct words are encoded once and kept in a bounded store per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.byte_tokens import WordStore
from footfall.llm.storage import read_table, slices, texts_of, tokenizer_file

MARK = "▁"  # stands for a space
_WORD = re.compile(f"{MARK}+[^{MARK}]*")
_NEVER = np.iinfo(np.int64).max


class PieceEncoder:
    """Encodes and decodes with the pieces and scores of a SentencePiece BPE model."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.end_id = model.eos_id()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = {model.id_to_piece(i): i for i in plain}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.characters = {p: i for p, i in pieces.items() if len(p) == 1}
        # rank of a merge: place of its score, equal scores sharing one
        scores = sorted({-model.get_score(i) for i in plain})
        rank = {s: k for k, s in enumerate(scores)}
        merges = sorted(
            (pieces[p[:k]] << 32 | pieces[p[k:]], rank[-model.get_score(i)], i)
            for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces
        )
        self.pairs, self.ranks, self.merged = np.array(merges, np.int64).T
        # text of every id as bytes, end to end
        texts = [b""] * size
        for p, i in pieces.items():
            texts[i] = p.replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            texts[i] = bytes([value])
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        self.words = WordStore(self._encode_words)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; pairs that can't merge have the rank ``_NEVER``."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], _NEVER >> 32), self.merged[at]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(words)
        # characters outside the vocabulary are negative until the end
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        found, back = np.unique(codes, return_inverse=True)
        symbols = np.array([self.characters.get(chr(c), -int(c) - 1) for c in found], np.int64)[back]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done_words, done_symbols = [], []
        rank, merged = np.full(len(symbols), _NEVER >> 32), np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner], merged[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), first)
            merges = best >> 32 < _NEVER >> 32
            active = np.repeat(merges, np.diff(first, append=len(symbols)))
            done_words.append(word[~active])
            done_symbols.append(symbols[~active])
            at = best[merges] & 0xFFFFFFFF
            symbols[at] = merged[at]
            active[at + 1] = False
            place = np.cumsum(active) - 1
            symbols, word, rank, merged = symbols[active], word[active], rank[active], merged[active]
            beside = np.zeros(len(symbols), bool)
            beside[place[at]] = beside[np.maximum(place[at] - 1, 0)] = True
            changed = np.flatnonzero(beside)
            inside = (changed + 1 < len(word)) & (word[np.minimum(changed + 1, len(word) - 1)] == word[changed]) if len(word) else []
            rank[changed] = _NEVER >> 32
            changed = changed[inside]
            rank[changed], merged[changed] = self._rank(symbols[changed], symbols[changed + 1])
        word, symbols = np.concatenate(done_words or [word]), np.concatenate(done_symbols or [symbols])
        order = np.argsort(word, kind="stable")  # a word leaves the rounds whole
        return self._with_bytes(symbols[order], word[order], len(words))

    def _with_bytes(self, symbols: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by their UTF-8 bytes."""
        if (symbols < 0).any():
            parts = {s: [self.bytes[b] for b in chr(-s - 1).encode("utf-8", "replace")] for s in np.unique(symbols[symbols < 0]).tolist()}
            repeat = np.ones(len(symbols), np.int64)
            repeat[symbols < 0] = [len(parts[s]) for s in symbols[symbols < 0].tolist()]
            word = np.repeat(word, repeat)
            symbols = np.fromiter(chain.from_iterable(parts[s] if s < 0 else (s,) for s in symbols.tolist()), np.int64)
        return symbols, np.bincount(word, minlength=n_words)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of whole texts and the number of ids of each, without an end id; an empty text has none."""
        words = []
        for text in texts:
            if not text:
                words.append([])
            elif "  " in text or text[0] == " " or text[-1] == " " or MARK in text:
                words.append(_WORD.findall(MARK + text.replace(" ", MARK)))
            else:
                words.append([MARK + w for w in text.split(" ")])
        return self.words.ids(words)

    def decode(self, flat: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Texts of the ids; control ids add nothing, and the mark that encoding puts in front is taken off."""
        n = self.sizes[flat]
        ends = np.cumsum(n)
        letters = self.letters[np.repeat(self.starts[flat] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)].tobytes()
        bounds = np.append(0, ends)[np.append(0, np.cumsum(sizes))].tolist()
        texts = (letters[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:]))
        return [t[1:] if t[:1] == " " else t for t in texts]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and model."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and ``ids`` of every whole text, closed by the model's end id; a null text is empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_encoder(model)
        for batch in (s for b in batches for s in slices(b)):
            flat, sizes = coder.encode(texts_of(batch))
            ends = np.cumsum(sizes)
            ids = np.insert(flat, ends, coder.end_id).astype(np.int32)
            offsets = np.append(0, ends + np.arange(1, len(ends) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, ids)], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``text`` of each row's ``ids``, with doc_id and ids kept; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 1000) for b in batches for k in range(0, b.num_rows, 1000)):
            ids = batch.column("ids")
            sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            texts = piece_encoder(model).decode(ids.flatten().to_numpy(zero_copy_only=False), sizes)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts)], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded again, as counts and checksums."""
    model = tokenizer_file("piece_bpe_32k.model")
    both = decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), model), model)
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
