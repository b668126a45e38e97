"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are fitted in rounds of assignment and averaging, all in whole numbers, so the
result is the same whatever the order of rows. Most parts stay with their entry from one
round to the next, and adaptive bounds tell which. Each part keeps its few closest entries
with lower bounds of their distances, in order, and one outer bound for all other entries.
When entries move, the bounds shrink by as much. A part whose own distance is below all of
them is settled; any other is decided by exact squared distances, first to the entries that
it keeps, then to all. How many entries are kept is adapted after each round to how deep
the winners lay.

Vectors and bounds are written to shared storage after each round; the driver sees only
sums per entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.llm.storage import read_table, remove, store_at

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
LIMIT = 1 << 26  # scaled components below this keep squared distances within 64 bits
SLICE_ROWS = 4096  # vectors handled at once inside a task


@dataclass
class Bounds:
    """Per part: its closest entries in order, lower bounds of their distances, and one for all other entries."""

    near: np.ndarray
    lower: np.ndarray
    outer: np.ndarray

    def packed(self, rows: int) -> pa.Array:
        """One binary value a vector, with the bounds of all its parts."""
        joined = np.concatenate([self.near, self.lower, self.outer[:, None]], axis=1).astype("<i4")
        return _binary(joined.reshape(rows, -1))

    @classmethod
    def unpacked(cls, column: pa.Array, kept: int) -> Bounds:
        both = _numbers(column).reshape(-1, 2 * kept + 1).astype(np.int64)
        return cls(both[:, :kept], both[:, kept:-1], both[:, -1])


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.itemsize * (rows.shape[1] if len(rows) else 0))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _numbers(column: pa.Array) -> np.ndarray:
    """The 32-bit numbers of a binary column without nulls, end to end."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4")


def _root(squares: np.ndarray) -> np.ndarray:
    """A whole number at or just below each square root."""
    return np.maximum(np.sqrt(squares.astype(np.float64)).astype(np.int64) - 1, 0)


def _ranked(squares: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances and their entries in ascending order, ties by entry."""
    order = np.lexsort((np.broadcast_to(entries, squares.shape), squares))
    return np.take_along_axis(squares, order, 1), np.take_along_axis(np.broadcast_to(entries, squares.shape), order, 1)


def nearest(parts: np.ndarray, places: np.ndarray, books: np.ndarray, kept: int) -> tuple[Bounds, np.ndarray]:
    """Bounds and squared distance of each part from its distances to all entries of its book."""
    squares = ((parts[:, None] - books[places]) ** 2).sum(2)
    squares, order = _ranked(squares, np.arange(books.shape[1]))
    outer = _root(squares[:, kept]) if kept < books.shape[1] else np.full(len(parts), np.iinfo(np.int32).max)
    return Bounds(order[:, :kept], _root(squares[:, :kept]), outer), squares[:, 0]


def reassigned(
    parts: np.ndarray, places: np.ndarray, books: np.ndarray, moved: np.ndarray, bounds: Bounds
) -> tuple[Bounds, np.ndarray, np.ndarray]:
    """New bounds and squared distances after the entries ``moved`` (rounded up), and how deep each search went.

    The depth is 0 for parts that their bounds settle, the winner's old place among the
    kept entries (from 1) where these decide, and one more than their number otherwise.
    """
    near, kept = bounds.near, bounds.near.shape[1]
    lower = np.maximum(bounds.lower - moved[places[:, None], near], 0)
    outer = np.maximum(bounds.outer - moved.max(1)[places], 0)
    error = ((parts - books[places, near[:, 0]]) ** 2).sum(1)
    most = _root(error) + 2
    depth = np.zeros(len(parts), np.int64)
    open_ = np.flatnonzero((most >= outer) | (most[:, None] >= lower[:, 1:]).any(1))
    near = near.copy()
    if len(open_):
        squares = ((parts[open_, None] - books[places[open_, None], near[open_]]) ** 2).sum(2)
        squares, order = _ranked(squares, near[open_])
        depth[open_] = (near[open_] == order[:, :1]).argmax(1) + 1
        near[open_], lower[open_], error[open_] = order, _root(squares), squares[:, 0]
        rest = open_[_root(squares[:, 0]) + 2 >= outer[open_]]
        if len(rest):
            found, error[rest] = nearest(parts[rest], places[rest], books, kept)
            near[rest], lower[rest], outer[rest], depth[rest] = found.near, found.lower, found.outer, kept + 1
    return Bounds(near, lower, outer), error, depth


def whole_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """vec_id, label and ``numbers`` (scaled components as bytes) of the vectors that can be coded."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, SLICE_ROWS) for b in batches for k in range(0, b.num_rows, SLICE_ROWS)):
            column = batch.column("embedding")
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
            values = np.floor(values * SCALE)
            bad = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[~(np.abs(values) < LIMIT)], minlength=len(sizes))
            good = (sizes > 0) & (sizes % parts == 0) & (bad == 0)
            numbers = values[np.repeat(good, sizes)].astype("<i4").tobytes()
            ends = np.append(0, np.cumsum(4 * sizes[good])).tolist()
            found = pa.array([numbers[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "label"]).filter(pa.array(good)).columns, found], names=names)

    names = ["vec_id", "label", "numbers"]
    fields = [vectors.schema["vec_id"], vectors.schema["label"], T.StructField("numbers", T.BinaryType())]
    return vectors.select("vec_id", "label", "embedding").mapInArrow(scaled, T.StructType(fields))


class _Fit:
    """One fit: the vectors with their bounds as the latest table, and the codebooks."""

    def __init__(self, vectors: DataFrame, parts: int, entries: int) -> None:
        self.parts = parts
        self.table, self.path = store_at(whole_vectors(vectors, parts), "scaled-vectors")
        first = self.table.orderBy(F.asc_nulls_last("vec_id"), "numbers").limit(entries).collect()
        self.empty = not first
        if self.empty:
            return
        # the first vector sets the length; other lengths can't share its codebooks
        size = len(first[0]["numbers"])
        self.table = self.table.filter(F.length("numbers") == size)
        if any(len(r["numbers"]) != size for r in first):
            first = self.table.orderBy(F.asc_nulls_last("vec_id"), "numbers").limit(entries).collect()
        start = np.array([np.frombuffer(r["numbers"], "<i4") for r in first], np.int64)
        self.books = start.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
        self.moved = np.zeros(self.books.shape[:2], np.int64)
        self.kept, self.stored = min(len(first), max(2, len(first) // 4)), 0

    def assign(self, last: bool) -> DataFrame:
        """Every part's nearest entry; all but the ``last`` time as a new table with bounds and sums."""
        books, moved, stored, kept, n_parts = self.books, self.moved, self.stored, self.kept, self.parts
        n_entries, width = books.shape[1:]
        schema = self.table.select("vec_id", "label", "numbers").schema
        names = [*schema.names, "bounds", "sums"]

        def pass_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # for each entry the sum of its parts and their number, then how many parts had each depth
            sums = np.zeros((n_parts * n_entries, width + 1), np.int64)
            depths = np.zeros(n_entries + 2, np.int64)
            for batch in (b.slice(k, SLICE_ROWS) for b in batches for k in range(0, b.num_rows, SLICE_ROWS)):
                parts = _numbers(batch.column("numbers")).astype(np.int64).reshape(-1, width)
                places = np.tile(np.arange(n_parts), batch.num_rows)
                if stored:
                    old = Bounds.unpacked(batch.column("bounds"), stored)
                    if kept < stored:  # the first entry left out bounds all that follow
                        old = Bounds(old.near[:, :kept], old.lower[:, :kept], np.minimum(old.outer, old.lower[:, kept]))
                    bounds, error, depth = reassigned(parts, places, books, moved, old)
                    depths += np.bincount(depth, minlength=len(depths))
                else:
                    bounds, error = nearest(parts, places, books, kept)
                codes = bounds.near[:, 0]
                if last:
                    text = codes.astype(np.uint8).tobytes().hex()
                    step = 2 * n_parts
                    found = [text[k : k + step] for k in range(0, len(text), step)]
                    errors = pa.array(error.reshape(-1, n_parts).sum(1))
                    yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.string()), errors], names=coded)
                    continue
                own = places * n_entries + codes
                for k in range(width):  # a slice's sums stay whole as doubles
                    sums[:, k] += np.bincount(own, parts[:, k], len(sums)).astype(np.int64)
                sums[:, width] += np.bincount(own, minlength=len(sums))
                nothing = pa.nulls(batch.num_rows, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], bounds.packed(batch.num_rows), nothing], names=names)
                types = [c.type for c in batch.columns[:3]] + [pa.binary()]
            if not last and sums.any():
                total = pa.array([np.concatenate([sums.ravel(), depths])], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.nulls(1, t) for t in types] + [total], names=names)

        coded = ["vec_id", "label", "code", "error"]
        rows = self.table.select(*schema.names, *(["bounds"] if stored else []))
        if last:
            fields = [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]
            return rows.mapInArrow(pass_over, T.StructType([*schema.fields[:2], *fields]))
        fields = [T.StructField("bounds", T.BinaryType()), T.StructField("sums", T.ArrayType(T.LongType()))]
        return rows.mapInArrow(pass_over, T.StructType([*schema.fields, *fields]))

    def round(self) -> None:
        """Assign all parts, then move every entry to the mean of its parts; unused entries stay."""
        n_entries, width = self.books.shape[1:]
        table, path = store_at(self.assign(last=False), "vector-bounds")
        remove(table.sparkSession, self.path)  # written by this fit and no longer read
        totals = table.filter("sums is not null").select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
        sums = np.zeros(self.parts * n_entries * (width + 1) + n_entries + 2, np.int64)
        for row in totals.collect():
            sums[row["at"]] = row["n"]
        depths, sums = sums[-n_entries - 2 :], sums[: -n_entries - 2].reshape(self.parts, n_entries, width + 1)
        count = sums[:, :, -1:]
        books = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), self.books)
        self.moved = _root(((books - self.books) ** 2).sum(2)) + 2
        self.books, self.table, self.path = books, table.filter("sums is null"), path
        self.stored = self.kept
        searched = depths[1:].cumsum()
        if searched[-1]:  # enough entries for 99 of 100 searches, never more than before
            self.kept = min(self.kept, max(2, int(np.searchsorted(searched, 0.99 * searched[-1])) + 1))


def vector_codes(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every vector that can be coded, and the codebooks (part, entry, component).

    Components are multiplied by 4096 and rounded down. ``code`` has two hex digits for each
    part's entry, ``error`` is the summed squared distance to them. The codebooks start as the
    vectors with the smallest vec_id, missing ids last, ties by the vector; there are fewer
    entries if there are fewer vectors.

    Left out are vectors that are null or empty, hold null or non-finite components or any of
    16384 or more, can't be cut into equal parts, or differ in length from the first one.
    Repeated rows and ids are coded each for itself. An empty table gives no codes.
    """
    fit = _Fit(vectors, parts, entries)
    if fit.empty:
        schema = T.StructType([*fit.table.schema.fields[:2], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds):
        fit.round()
    codes, _ = store_at(fit.assign(last=True), "vector-codes")
    remove(codes.sparkSession, fit.path)
    return codes, fit.books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the summed error of each label's vectors and a checksum of the codebooks."""
    codes, books = vector_codes(read_table(spark, data_dir, "embeddings"))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label, _ = store_at(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    joined = codes.alias("c").join(by_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
