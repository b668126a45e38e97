"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into dictionary phrases: each phrase is the shortest stretch not seen
before in that text. The phrase set is hashed, and minimum hashes of the set make a
fixed-size signature; the share of equal positions estimates how many phrases two texts
have in common, a likeness close to that of compressing them together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.storage import read_table

HASHES = 64  # positions of a signature
_RNG = np.random.default_rng(20240229)
_EMPTY = np.full(HASHES, 0xFFFFFFFF, np.uint32)


def parse(text: bytes, phrases: set[bytes], start: int = 0) -> tuple[int, list[bytes]]:
    """Add the phrases of ``text[start:]`` to ``phrases``; returns where the open phrase starts, and the new ones.

    A last stretch that is already a phrase stays open. Every beginning of a phrase is
    itself a phrase, so each search starts near the length of the one before.
    """
    added, stop, guess = [], len(text), 1
    while start < stop:
        end = start + guess
        if end > stop:
            end = stop
        phrase = text[start:end]
        if phrase in phrases:
            while phrase in phrases:
                if end == stop:
                    return start, added
                end += 1
                phrase = text[start:end]
        else:
            while end > start + 1 and (shorter := text[start : end - 1]) not in phrases:
                phrase = shorter
                end -= 1
        phrases.add(phrase)
        added.append(phrase)
        guess = end - start
        start = end
    return start, added


def phrase_hashes(phrases: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, phrases), np.uint64, len(phrases))


def signature(hashes: np.ndarray) -> np.ndarray:
    """Minimum hashes by one permutation: the smallest hash in each of ``HASHES`` bins, empty bins filled from the next."""
    if not len(hashes):
        return _EMPTY
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint64)
    np.minimum.at(least, (mixed >> np.uint64(58)).astype(np.int64), (mixed >> np.uint64(20)) & np.uint64(0xFFFFFFFF))
    full = np.flatnonzero(least != 0xFFFFFFFF)
    source = full[np.searchsorted(full, np.arange(HASHES)) % len(full)]
    step = (source - np.arange(HASHES)) % HASHES
    return ((least[source] + step.astype(np.uint64) * np.uint64(0x85EBCA6B)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1; two empty texts are alike, an empty and a full one are not."""
    return float(np.mean(a == b))


def fingerprint_pair(text: str, fork: int, tail: str) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of ``text`` and of ``text[:fork] + tail``; the common beginning is parsed once."""
    phrases: set[bytes] = set()
    common, rest = text[:fork].encode(), text[fork:].encode()
    start, head = parse(common, phrases)
    _, own = parse(common[start:] + rest, phrases)
    phrases.difference_update(own)
    _, other = parse(common[start:] + tail.encode(), phrases)
    hashes = phrase_hashes(head)
    return tuple(signature(np.concatenate([hashes, phrase_hashes(x)])) for x in (own, other))


def fingerprint(text: str | None) -> np.ndarray:
    return signature(phrase_hashes(parse((text or "").encode(), set())[1]))


def text_fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with ``fingerprint``: the signature of each text's phrases as hex; null texts count as empty."""
    find = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t).tobytes().hex()), "string")
    return docs.withColumn("fingerprint", find(F.col("text")))


def beside_next(docs: DataFrame) -> DataFrame:
    """Rows partitioned by ranges of ids and sorted, each partition followed by the row after its last.

    That row is a copy (``guest``); for the last range it is the very first row. Only
    the range limits and each range's first id are gathered: one number a partition.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**53)))  # rows without an id come first
    rows = docs.select(key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    cuts = rows.select("key").approxQuantile("key", [i / partitions for i in range(1, partitions)], 0.2 / partitions)
    edges = sorted({int(c) for c in cuts})
    edge_list = F.array(*[F.lit(e).cast("long") for e in edges]) if edges else F.array().cast("array<long>")
    rows = rows.withColumn("slot", F.size(F.filter(edge_list, lambda e: e <= F.col("key"))))
    firsts = sorted((r["key"], r["slot"]) for r in rows.groupBy("slot").agg(F.min("key").alias("key")).collect())
    if not firsts:
        return rows.withColumn("guest", F.lit(False))
    hosts = F.array(*[F.lit(firsts[i - 1][1]) for i in range(len(firsts))])
    place = F.array_position(F.array(*[F.lit(k).cast("long") for k, _ in firsts]), F.col("key")).cast("int")
    own = F.struct(F.col("slot"), F.lit(False).alias("guest"))
    copies = F.when(place > 0, F.array(own, F.struct(F.get(hosts, place - 1).alias("slot"), F.lit(True).alias("guest"))))
    spread = rows.select(F.explode(F.coalesce(copies, F.array(own))).alias("to"), "key", "doc_id", "text")
    spread = spread.select("to.slot", "to.guest", "key", "doc_id", "text")
    return spread.repartitionById(len(edges) + 1, F.col("slot")).sortWithinPartitions("guest", "key")


EDITED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one: its last quarter replaced by the next document's beginning.

    The next document follows in ascending doc_id, the first after the last; rows that
    share an id follow each other in any order. Null texts are empty. ``near_edited``
    and ``near_next`` are the likeness to the edited text and to the next document.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in EDITED.split(", ")]
        held, done, rows = None, None, []
        for batch in batches:
            for guest, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("guest", "doc_id", "text"))):
                text = text or ""
                if held is not None:
                    quarter = len(held[1]) // 4
                    fork, tail = len(held[1]) - quarter, text[:quarter]
                    own, edited = fingerprint_pair(held[1], fork, tail)
                    if done:
                        rows.append((*done[0], likeness(done[1], own)))
                    sha = hashlib.sha256((held[1][:fork] + tail).encode()).hexdigest()
                    hexes = own.tobytes().hex(), edited.tobytes().hex()
                    done = (held[0], len(held[1]), sha, *hexes, likeness(own, edited)), own
                held = (doc_id, text)
                if guest:
                    if done:
                        rows.append((*done[0], likeness(done[1], fingerprint(text))))
                    held = done = None
                    break
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)
            rows = []
            if guest:
                return

    schema = pa.schema(
        [(c.split()[0], {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[c.split()[1]]) for c in EDITED.split(", ")]
    )
    return beside_next(docs).select("guest", "doc_id", "text").mapInArrow(compare, EDITED)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edited(read_table(spark, data_dir, "documents"))
