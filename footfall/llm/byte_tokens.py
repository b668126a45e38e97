"""Byte-level BPE ids of whole texts, with repeated pieces encoded once per worker.

The tokenizer cuts a text into pieces (a run of letters, digits or signs, each with the
space before it, or white space) and never merges across them. Texts of Latin letters and
ASCII signs are cut here, and each new piece goes through the merges of the ``tokenizers``
library alone. Any other text is cut where a single space begins a word, and new words go
through the whole library. Pieces and words seen before come from a bounded store.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

# A space inside or at the end of a longer run of white space belongs to that run.
_RUN_SPACE = re.compile(r"\s \s|\s \Z")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_SIGNS = "!-/:-@\\[-`{-~"
_LATIN_TEXT = re.compile(f"[\n 0-9{_LETTERS}{_SIGNS}]*\\Z")
# How the vocabulary's tokenizer cuts a text of these characters
_PIECES = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[{_SIGNS}]+|\\s+(?!\\S)|\\s+")
_STORED = 600_000  # pieces and words that a worker keeps
_JOINED = 1024  # pieces merged in one call to the library
_BETWEEN = 0  # byte between joined pieces; none of them holds it
_ONE_PIECE = re.compile(f" ?(?:[{_LETTERS}]+|[0-9]+|[{_SIGNS}]+)")


def byte_letters() -> np.ndarray:
    """Code point that stands for each byte in a byte-level vocabulary: visible Latin-1 characters for themselves."""
    visible = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
    return np.where(visible, np.arange(256), 0xFF + np.cumsum(~visible)).astype("<u4")


class _Codes(dict):
    """Numbers strings in the order they first appear."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        self.new.append(word)
        return code


class WordStore:
    """Ids of distinct words in one flat array; emptied once it holds over ``limit`` words."""

    def __init__(self, encode_words, limit: int = 400_000) -> None:
        self.encode_words, self.limit = encode_words, limit
        self._clear()

    def _clear(self) -> None:
        self.codes = _Codes()
        self.flat, self.used = np.empty(1 << 16, np.int32), 0
        self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def ids(self, words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all word lists, and the number of ids of each list."""
        if len(self.codes) > self.limit:
            self._clear()
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(words)), np.int64, sum(map(len, words)))
        if self.codes.new:
            ids, sizes = self.encode_words(self.codes.new)
            self.codes.new = []
            if self.used + len(ids) > len(self.flat):
                self.flat = np.concatenate([self.flat[: self.used], np.empty(max(self.used, len(ids)) + len(ids), np.int32)])
            self.flat[self.used : self.used + len(ids)] = ids
            self.starts = np.concatenate([self.starts, self.used + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.used += len(ids)
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        flat = self.flat[np.repeat(self.starts[codes] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[np.cumsum([0, *map(len, words)])]
        return flat, np.diff(bounds)


class ByteEncoder:
    """Ids of texts by a byte-level BPE vocabulary of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # merges pieces that are already written in the vocabulary's letters, with spaces between them
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        self.letters = byte_letters()
        self.letters[_BETWEEN] = ord(" ")
        self.n_bytes = np.array([len(self.tokenizer.id_to_token(i)) for i in range(self.tokenizer.get_vocab_size())], np.int64)
        self.words = WordStore(self._encode_words, _STORED)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.zeros(len(words), np.int64)
        single = np.fromiter(map(bool, map(_ONE_PIECE.fullmatch, words)), bool, len(words))
        pieces, others = np.flatnonzero(single), np.flatnonzero(~single)
        merged, sizes[pieces] = self._merge([words[i] for i in pieces])
        whole = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)]
        sizes[others] = [len(x) for x in whole]
        is_piece = np.repeat(single, sizes)
        flat = np.empty(len(is_piece), np.int64)
        flat[is_piece], flat[~is_piece] = merged, np.fromiter(chain.from_iterable(whole), np.int64)
        return flat, sizes

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of single pieces and the number of ids of each."""
        joined = [chr(_BETWEEN).join(pieces[k : k + _JOINED]).encode() for k in range(0, len(pieces), _JOINED)]
        spelled = [self.letters[np.frombuffer(j, np.uint8)].tobytes().decode("utf-32-le") for j in joined]
        found = self.merges.encode_batch_fast(spelled, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.int64)
        # a piece ends where its tokens have covered all its bytes
        ends = [np.flatnonzero(np.frombuffer(j + bytes([_BETWEEN]), np.uint8) == _BETWEEN) for j in joined]
        n_bytes = np.concatenate([np.diff(e, prepend=-1) - 1 for e in ends] or [np.empty(0, np.int64)])
        last = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(n_bytes))
        return ids, np.diff(last, prepend=-1)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts and the number of ids of each; whole texts, an empty one has none."""
        parts = []
        for text in texts:
            if _LATIN_TEXT.match(text):
                parts.append(_PIECES.findall(text))
            elif _RUN_SPACE.search(text):
                parts.append([text])
            else:
                first, *rest = text.split(" ")
                parts.append(([first] if first else []) + [" " + w for w in rest])
        return self.words.ids(parts)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder per worker process and vocabulary."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core
    return ByteEncoder(path)
