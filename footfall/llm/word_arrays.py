"""Words of many texts as numpy arrays, straight from Arrow buffers.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. Words are
identified by 64-bit hashes, computed for all words of a batch at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for factor in (_BASE, inverse):
        powers = np.full(size, factor, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(batch: pa.RecordBatch, column: str = "text", breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, ...]:
    """The texts' bytes end to end, where each word starts and ends, and the number of words of each text.

    ``breaks`` says for each byte value whether it separates words; null texts have none.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    _, offsets, letters = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if letters is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(letters, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~breaks[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]  # a text's first word doesn't continue the text before
    starts = np.flatnonzero(begins)
    # a word ends where a separator or the next word begins
    closing = np.flatnonzero(np.append(~inside | begins, True))
    ends = closing[np.searchsorted(closing, starts, side="right")]
    return data, starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the lower-cased bytes of each span."""
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text; null texts have none."""
    data, starts, ends, n_words = word_spans(batch, column)
    return hash_spans(data, starts, ends) if len(starts) else np.empty(0, np.uint64), n_words
