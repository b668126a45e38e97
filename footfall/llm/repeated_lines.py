"""Lines that many documents share, kept in one of them and dropped from the others.

Lines are compared by 128-bit hashes of their keys: a line without white space at its ends
and with A-Z in lower case. The hashes are range-partitioned and sorted by key, then by
document (the largest id first) and position. One pass over each range streams the first
occurrences, so a key's first document keeps its lines and every later one loses them as
soon as enough documents have come by. What comes back is a compressed bitmap per
document that says which lines stay; texts don't take part in the search.

A line that very many documents hold is thinned out before the shuffle: a slice of the
input that holds it often enough passes on only its largest document, with the number of
documents that it stands for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.llm.storage import read_table, slices, store, texts_of, unused_name

MIN_CHARS, MIN_DOCS = 40, 5
SPACES = " \t\n\x0b\x0c\r"
NO_ID = -(1 << 63)  # stands for a missing id, which is smaller than any other

# a key's hash (null where the line is known to go), its document, its place, and the documents that the row stands for
LINES = ["high", "low", "doc_id", "text_key", "line", "docs"]


def _document_key() -> tuple[Column, Column]:
    """What tells documents apart: the id and a hash of the text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def hashed_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """One row per line whose key has ``min_chars`` code points or more, as far as it can still matter."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            digests, owner, places = [], [], []
            for row, text in enumerate(texts_of(batch)):
                for place, line in enumerate(text.split("\n")):
                    key = line.strip(SPACES)
                    if len(key) >= min_chars:
                        digests.append(xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower()))  # lowers A-Z alone
                        owner.append(row)
                        places.append(place)
            high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
            owner, places = np.array(owner, np.int64), np.array(places, np.int64)
            ids, keys = (batch.column(c).to_numpy() for c in ("doc_id", "text_key"))
            order = np.lexsort((places, owner, -1 - keys[owner], -1 - ids[owner], low, high))  # -1 - x turns the order round
            yield _thinned(*(x[order] for x in (high, low, ids[owner], keys[owner], places, owner)), min_docs)

    doc_id, text_key = _document_key()
    schema = "high long, low long, doc_id long, text_key long, line long, docs long"
    return docs.select(doc_id.alias("doc_id"), text_key.alias("text_key"), "text").mapInArrow(hashes, schema)


def _thinned(
    high: np.ndarray, low: np.ndarray, ids: np.ndarray, keys: np.ndarray, places: np.ndarray, rows: np.ndarray, min_docs: int
) -> pa.RecordBatch:
    """Sorted lines of one slice; where enough of its documents share a key, all but the first of them are decided."""
    docs = _changes(high, low, rows).astype(np.int64)
    starts = np.flatnonzero(_changes(high, low))
    if len(starts):
        group = np.cumsum(_changes(high, low)) - 1
        total = np.add.reduceat(docs, starts)
        first = (ids == ids[starts][group]) & (keys == keys[starts][group])
        shared = (total >= min_docs)[group]
        docs = np.where(shared, 0, docs)
        docs[starts[total >= min_docs]] = total[total >= min_docs]
        gone = shared & ~first
    else:
        gone = np.zeros(0, bool)
    columns = [pa.array(high, mask=gone), pa.array(low, mask=gone), *map(pa.array, (ids, keys, places, docs))]
    return pa.RecordBatch.from_arrays(columns, names=LINES)


def repeated_lines(lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, text_key, line) of every line that goes."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((6, 0), np.int64)  # of the last key, which may go on in the next batch
        for batch in batches:
            rows = np.concatenate([held, np.array([c.to_numpy() for c in batch.columns]).reshape(6, -1)], axis=1)
            if not rows.shape[1]:
                continue
            high, low, ids, keys, places, docs = rows
            new = _changes(high, low)
            starts, group = np.flatnonzero(new), np.cumsum(new) - 1
            enough = np.add.reduceat(docs, starts) >= min_docs
            gone = enough[group] & ((ids != ids[starts][group]) | (keys != keys[starts][group]))
            yield pa.RecordBatch.from_arrays([pa.array(x[gone]) for x in (ids, keys, places)], names=LINES[2:5])
            held = rows[:, starts[-1] :]
            if enough[-1]:  # decided: the first document is all that later ones are compared with
                held = held[:, :1].copy()
                held[5] = min_docs

    order = ["high", "low", F.desc("doc_id"), F.desc("text_key"), "line"]
    ranges = lines.filter("high is not null").repartitionByRange("high", "low").sortWithinPartitions(*order)
    streamed = ranges.mapInArrow(stream, "doc_id long, text_key long, line long")
    return streamed.unionByName(lines.filter("high is null").select("doc_id", "text_key", "line"))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, text_key, keep) for every document that loses lines.

    A line goes if its key has at least ``min_chars`` code points, at least ``min_docs``
    documents hold it, and this isn't the largest of them by doc_id. ``keep`` is a
    zlib-compressed bitmap, one bit a line from the first one; lines after its end stay.

    Rows are documents of their own when documents are counted. Rows with the same id and
    text keep the same lines. Texts that share an id are ordered by a hash. A missing id is
    the smallest, given as ``NO_ID``. Null texts are empty; other columns are ignored.
    """

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lines in batch.column("lines"):
                places = lines.values.to_numpy()
                keep = np.ones(int(places.max()) // 8 * 8 + 8, bool)  # whole bytes: packing would fill up with zeros
                keep[places] = False
                found.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], names=["doc_id", "text_key", "keep"])

    lines = store(hashed_lines(docs, min_chars, min_docs), "line-hashes")
    by_document = repeated_lines(lines, min_docs).groupBy("doc_id", "text_key").agg(F.collect_list("line").alias("lines"))
    return by_document.mapInArrow(bitmaps, "doc_id long, text_key long, keep binary")


def keep_lines(text: str, keep: bytes | None) -> tuple[str, int, int]:
    """The text's lines that a bitmap keeps, the number of its lines, and of those that go."""
    lines = text.split("\n")
    if keep is None:
        return text, len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
    gone = set(np.flatnonzero(bits == 0).tolist())
    return "\n".join(line for place, line in enumerate(lines) if place not in gone), len(lines), len(gone)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with the lines gone that :func:`keep_bitmaps` drops, plus ``n_lines`` (before) and ``n_dropped``.

    A null text comes back as an empty one, which is one line. All other columns stay;
    columns of the two added names are replaced. An empty table stays empty.
    """
    doc_id, text_key = _document_key()
    docs = docs.drop("n_lines", "n_dropped")
    own_id, own_key, keep = (unused_name(docs, x) for x in ("own_id", "own_key", "keep"))
    bitmaps = keep_bitmaps(docs, min_chars, min_docs).toDF(own_id, own_key, keep)
    # a merge join at every size: each text moves once
    marked = docs.withColumn(own_id, doc_id).withColumn(own_key, text_key).join(bitmaps.hint("merge"), [own_id, own_key], "left")
    marked = marked.select(*docs.columns, keep)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            found = [keep_lines(t, k) for t, k in zip(texts_of(batch), batch.column(keep).to_pylist())]
            texts, n_lines, n_dropped = zip(*found) if found else ((), (), ())
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            columns += [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "n_lines", "n_dropped"])

    names = docs.columns
    counts = [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    return marked.mapInArrow(apply, T.StructType([*docs.schema.fields, *counts]))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that five or more of them share, as counts and checksums."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
