"""Pack token sequences into as few fixed-length training sequences as possible.

Minimum bin slack: each bin takes the longest piece left, then a bitset subset-sum
dynamic programme over the lengths still available finds the fullest combination for
the rest, and the chosen pieces are removed. Pieces of one length are interchangeable,
so the search runs over counts by length: at most ``capacity`` numbers, however many
documents there are. Which piece goes where follows from its rank among the pieces of
its length, found from per-partition counts without a global sort.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.byte_tokens import byte_encoder
from footfall.llm.storage import read_table, slices, store, texts_of, tokenizer_file

CAPACITY = 2048
END_ID = 0
_RANK_BITS = 44  # ranks of one length stay below 2**44

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` as far as the available ``counts`` allow."""
    reach, mask, before = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        most = min(counts[length], room // length)
        before.append((length, most, reach))
        taken = 1
        while most:  # doubling steps reach every number of copies up to the most
            step = min(taken, most)
            reach |= (reach << (length * step)) & mask
            most -= step
            taken *= 2
        if reach >> room:
            break
    total, uses = reach.bit_length() - 1, {}
    for length, most, earlier in reversed(before):
        used = next(u for u in range(most + 1) if total >= u * length and earlier >> (total - u * length) & 1)
        if used:
            uses[length] = used
            total -= used * length
    return uses


def bin_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Bins as (how many alike, pieces of each length), by minimum bin slack.

    A filling is repeated while its pieces last. Each time one of its lengths l drops
    below the number a bin can hold, capacity / l, so there are at most about
    capacity * (1 + ln capacity) fillings whatever the counts.
    """
    left, bins = {x: n for x, n in counts.items() if n}, []
    while left:
        longest = max(left)
        rest = dict(left)
        rest[longest] -= 1
        uses = fullest({x: n for x, n in rest.items() if n}, capacity - longest)
        uses[longest] = uses.get(longest, 0) + 1
        times = min(left[x] // u for x, u in uses.items())
        bins.append((times, uses))
        for x, u in uses.items():
            left[x] -= u * times
            if not left[x]:
                del left[x]
    return bins


def _places(bins: list[tuple[int, dict[int, int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of ranks of one length: the run's first (length, rank), first bin, and offset in the bin."""
    ranks: dict[int, int] = {}
    runs, first_bin = [], 0
    for times, uses in bins:
        offset = 0
        for length in sorted(uses, reverse=True):
            for _ in range(uses[length]):
                rank = ranks.get(length, 0)
                runs.append(((length << _RANK_BITS) + rank, first_bin, offset))
                ranks[length] = rank + times
                offset += length
        first_bin += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's ids with an end id, cut into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece may be the shorter one. ``place``
    counts the pieces of the same length before this one in partition ``part``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in (s for b in batches for s in slices(b)):
            flat, sizes = byte_encoder(tokenizer).encode(texts_of(batch))
            rows, at = [], 0
            for doc_id, size in zip(batch.column("doc_id").to_pylist(), sizes.tolist()):
                ids = np.append(flat[at : at + size], end_id).astype("<u4")
                at += size
                start, length = 0, (size % capacity) + 1
                for piece in range(-(-(size + 1) // capacity)):
                    crc = zlib.crc32(ids[start : start + length].tobytes())
                    rows.append((doc_id, piece, start, length, crc, part, int(seen[length])))
                    seen[length] += 1
                    start, length = start + length, capacity
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in PIECES.split(", ")]
    kinds = [pa.int32() if x.endswith(" int") else pa.int64() for x in PIECES.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place every document's pieces in training sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start (ids of the document before it), length,
    ids_crc32, sequence_id and offset (place in the sequence, without gaps). A null or
    empty text is its end id alone; repeated rows and null ids are packed like others;
    other columns are ignored; an empty table gives no rows.
    """
    pieces = store(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    earlier = counts.select("part", "length", before.alias("earlier"))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    keys, first_bins, offsets = _places(bin_patterns(by_length, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("place").to_numpy() + batch.column("earlier").to_numpy()
            key = (batch.column("length").to_numpy() << _RANK_BITS) + rank
            run = np.searchsorted(keys, key, side="right") - 1
            placed = [pa.array(first_bins[run] + key - keys[run]), pa.array(offsets[run])]
            yield pa.RecordBatch.from_arrays(batch.columns[:5] + placed, names=[*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    placed = pieces.join(earlier, ["part", "length"]).select(*names, "place", "earlier")
    return placed.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
