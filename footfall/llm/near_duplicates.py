"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their shingle sets share enough of their union. Documents with
equal sets are one *set* from the start, so copies cost one row each.

- **Tiles.** Sets are banded by size so that linked ones lie in the same or neighbouring
  bands. For a band, the threshold bounds how many shingles two linked sets can differ in.
  Shingles are dealt by hash to a few parts more than that bound, so linked sets agree in
  whole parts, and sets meet only where a part is equal.
- **Bitmaps.** Each set has a parity bitmap of 256 bits or more, as its size asks for. Bits
  in which two bitmaps differ bound the overlap from above; most pairs end there.
- **Exact check.** What is left is decided on the sorted shingle arrays.

Sets that meet are first compared with one of them, which joins a group of copies by a
number of links that grows with its members, not their square. Only sets of a part that
are still in different groups are then compared with each other, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.storage import may_contain, read_table, slices, store
from footfall.llm.word_arrays import mix, word_hashes

WORDS, PERCENT = 5, 80
SLICE = 1 << 19  # bytes of text handled at once; each byte takes some hundred in work arrays
SPARE = 5  # parts more than needed for linked sets to agree in one, at least
BLOCK = 256  # sets of one part that a task compares with all others of the part at once
SETS = "doc_id long, text_key long, n_shingles long, set_id long, small array<long>, bits array<long>"


def size_bands(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each band, and the most shingles that two linked sets can differ in there."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 100 // percent + 1)
    edges = np.array([*edges, edges[-1] * 100 // percent + 1], np.int64)
    return edges[:-1], 2 * (edges[1:] - 1) * (100 - percent) // (100 + percent)


def shingles(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and their number.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes, n_words = word_hashes(batch)
    ends = np.cumsum(n_words)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64))
    n = np.where(n_words >= words, n_words - words + 1, np.minimum(n_words, 1))
    doc = np.repeat(np.arange(len(n)), n)
    first = np.repeat(ends - n_words - (np.cumsum(n) - n), n) + np.arange(n.sum())
    found = np.zeros(len(first), np.uint64)
    for k in range(words):  # words beyond the end of a short text count as nothing
        at = first + k
        inside = at < ends[doc]
        found += np.where(inside, hashes[np.minimum(at, max(len(hashes) - 1, 0))], np.uint64(k)) * (factors[k] | np.uint64(1)) if len(hashes) else 0
    found = mix(found)
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], np.bincount(doc[new], minlength=len(n))


def _set_ids(found: np.ndarray, n: np.ndarray) -> np.ndarray:
    sums = np.append(np.uint64(0), np.cumsum(mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64))
    ends = np.cumsum(n)
    return mix(sums[ends] - sums[ends - n] + n.astype(np.uint64)).view(np.int64)


def _parts(found: np.ndarray, n: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Each set's parts, in its own band and as the smaller set of the next: their hashes, bands, how many
    more of that band the set may leave out, and the number of parts of each set.
    """
    edges, differ = size_bands(int(n.max(initial=0)), percent)
    own = np.searchsorted(edges, n, side="right") - 1
    hashes, bands, spares, owners = [], [], [], []
    doc = np.repeat(np.arange(len(n)), n)
    for band in (own, own + 1):
        most = differ[np.minimum(band, len(differ) - 1)]
        spare = SPARE + most * 3 // 100
        # where no difference is allowed, only equal sets link
        k = np.where((n > 0) & (most > 0), most + 1 + spare, 0)
        used = k[doc] > 0
        base = np.cumsum(k) - k
        slot = base[doc[used]] + ((found[used] >> np.uint64(16)) % np.maximum(k[doc[used]], 1).astype(np.uint64)).astype(np.int64)
        total = int(k.sum())
        high, low = (np.bincount(slot, weights=w.astype(np.float64), minlength=total) for w in (found[used] >> np.uint64(32), found[used] & np.uint64(0xFFFFFFFF)))
        owner = np.repeat(np.arange(len(n)), k)
        number = np.arange(total) - base[owner]
        place = mix((band[owner] << 32 | number).astype(np.uint64))
        part = mix(high.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + low.astype(np.uint64) + place)
        # linked sets agree in more than the spare parts, so each may leave out as many: the first of an order
        # that all sets share, which begins with the empty parts by their number
        empty = np.bincount(slot, minlength=total) == 0
        n_empty = np.bincount(owner[empty], minlength=len(n))
        earlier = np.cumsum(empty) - empty - (np.cumsum(n_empty) - n_empty)[owner]
        keep = ~empty | (earlier >= spare[owner])
        hashes.append(part[keep])
        bands.append(band[owner[keep]])
        spares.append(np.maximum(spare - n_empty, 0)[owner[keep]])
        owners.append(owner[keep])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    parts, bands, spares = (np.concatenate(x)[order] for x in (hashes, bands, spares))
    return parts.view(np.int64), bands, spares, np.bincount(owner, minlength=len(n))


def _bitmaps(found: np.ndarray, n: np.ndarray, wide: bool) -> tuple[np.ndarray, np.ndarray]:
    """Parity bitmaps as 64-bit words, and the number of words of each: four, or if ``wide`` a power of two that grows with the set."""
    words = 4 << (np.ceil(np.log2(np.maximum(n * 0.8 / 256, 1))).astype(np.int64) * wide)
    doc = np.repeat(np.arange(len(n)), n)
    at = (found >> np.uint64(24)).astype(np.int64) & (64 * words[doc] - 1)
    odd = np.bincount(64 * (np.cumsum(words) - words)[doc] + at, minlength=64 * int(words.sum())) % 2
    return np.packbits(odd.astype(bool)).view(np.int64), words


def _lists(values: np.ndarray, n: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), pa.array(values))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """One row per document: its set's size, id and bitmaps."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, limit=SLICE)):
            found, n = shingles(batch, words)
            columns = [pa.array(n), pa.array(_set_ids(found, n), mask=n == 0), _lists(*_bitmaps(found, n, False)), _lists(*_bitmaps(found, n, True))]
            columns = [batch.column("doc_id"), batch.column("text_key"), *columns]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in SETS.split(", ")])

    return _keyed(docs).mapInArrow(describe, SETS)


def set_parts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The parts of every set, once in each input partition however many copies it has there.

    Linked sets still share a part if each leaves out ``spare`` parts of a ``band``, chosen in an order that all sets share.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in (s for b in batches for s in slices(b, limit=SLICE)):
            found, n = shingles(batch, words)
            ids = _set_ids(found, n)
            new = np.zeros(len(n), bool)
            for row in np.flatnonzero(n):
                new[row] = ids[row] not in seen
                seen.add(ids[row])
            parts, bands, spares, n_parts = _parts(found[np.repeat(new, n)], n[new], percent)
            columns = [np.repeat(ids[new], n_parts), parts, bands.astype(np.int16), spares.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["set_id", "part", "band", "spare"])

    return docs.select("text").mapInArrow(deal, "set_id long, part long, band short, spare int")


def without_commonest(met: DataFrame) -> DataFrame:
    """(set_id, part) without the parts that most sets have, as many as each set may leave out.

    A passage that many texts quote fills a part or two of each; texts that share no more than it don't meet.
    """
    crowds = met.groupBy("part").agg(F.count(F.lit(1)).alias("members"))
    commonest = Window.partitionBy("set_id", "band").orderBy(F.desc("members"), "part")
    ranked = met.join(crowds, "part").withColumn("rank", F.row_number().over(commonest))
    return ranked.filter("rank > spare").select("set_id", "part")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"), "text")


def _text_key() -> Column:
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps of sets a and b allow a link."""
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    near = F.least(a, b) * 100 >= F.greatest(a, b) * percent
    left, right = _folded("a.bits", "b.bits"), _folded("b.bits", "a.bits")
    counts = F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(counts, F.lit(0), lambda total, n: total + n)
    # four words decide most pairs at little cost
    first = sum((F.bit_count(F.get("a.small", F.lit(k)).bitwiseXOR(F.get("b.small", F.lit(k)))) for k in range(4)), F.lit(0))
    near = near & (first * (100 + percent) <= (a + b) * (100 - percent))
    # bitmaps whose widths are further apart say nothing
    return F.when(near, F.coalesce(differ * (100 + percent) <= (a + b) * (100 - percent), F.lit(True))).otherwise(False)


def _folded(bits: str, other: str) -> Column:
    """A bitmap twice as wide as the other one, folded to its width; parities of both halves add up."""
    width = F.size(other)
    halves = F.zip_with(F.slice(bits, F.lit(1), width), F.slice(bits, width + 1, width), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(bits) > width, halves).otherwise(F.col(bits))


def _exact_links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sorted shingle arrays share enough; only texts of these sets are read."""
    pairs = store(pairs, "candidate-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    readers = sets.join(ends, "set_id").groupBy("set_id").agg(F.min("text_key").alias("text_key"))
    chosen = may_contain(_keyed(docs), readers, "text_key", "wanted").filter("wanted").drop("wanted")

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, limit=SLICE)):
            found, n = shingles(batch, words)
            ids = pa.array(_set_ids(found, n), mask=n == 0)
            yield pa.RecordBatch.from_arrays([ids, _lists(found.view(np.int64), n)], names=["set_id", "shingles"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([x.values.to_numpy() for x in batch.column(c)] for c in ("left", "right"))
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)], np.int64)
            union = np.array([len(x) + len(y) for x, y in zip(left, right)], np.int64) - common
            yield batch.select(["a", "b"]).filter(pa.array(common * 100 >= union * percent))

    texts = chosen.mapInArrow(arrays, "set_id long, shingles array<long>").dropDuplicates(["set_id"])
    texts = store(texts.join(ends, "set_id", "left_semi"), "shingle-arrays")
    sided = pairs.join(texts.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
    sided = sided.join(texts.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b")
    return sided.select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def near_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """For every row: doc_id, n_shingles (size of its set), component_id, and ``text_key`` (a hash of its text).

    ``component_id`` is the smallest doc_id reachable by links, its own included. A null
    text or one without words links with nothing. Rows without an id take part and get
    the smallest id of their group, or null. Other columns are ignored.
    """
    return _rooted_groups(docs, words, percent).drop("root")


def _rooted_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``near_groups`` with ``root``, which tells groups apart that have no id or share one."""
    sets = store(shingle_sets(docs, words), "shingle-sets")
    marks = sets.filter("set_id is not null").dropDuplicates(["set_id"]).select("set_id", "n_shingles", "small", "bits")
    marks = store(marks, "distinct-sets")
    # there are many parts and few are shared: dealing them twice takes less than keeping them
    parts = set_parts(docs, words, percent)
    shared = parts.groupBy("part").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
    shared = store(shared.filter("first < last").select("part"), "shared-parts")
    met = may_contain(parts, shared, "part", "shared").filter("shared").drop("shared").join(shared, "part", "left_semi")
    met = store(without_commonest(store(met.distinct(), "shared-part-members")), "part-members")

    # every set of a part against one of them: the one that meets most others, which is in the middle of a group of copies
    crowds = met.groupBy("part").agg(F.count(F.lit(1)).alias("members"))
    meetings = met.join(crowds, "part").groupBy("set_id").agg(F.sum("members").alias("meetings"))
    pivots = met.join(meetings, "set_id").groupBy("part").agg(F.max(F.struct("meetings", "set_id"))["set_id"].alias("pivot"))
    met = met.join(store(pivots, "part-pivots"), "part")
    pairs = met.filter("set_id <> pivot").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct()
    a, b = (marks.select(F.col("set_id").alias(x), F.struct("n_shingles", "small", "bits").alias(f"{x}_")) for x in "ab")
    described = pairs.join(b, "b").join(a, "a").select(F.struct("a", "a_.*").alias("a"), F.struct("b", "b_.*").alias("b"))
    first = _exact_links(docs, sets, described.filter(_may_link(percent)).select("a.a", "b.b"), words, percent)
    first = store(first, "links")
    roots = connected_components(first)

    # sets of a part that are in different groups still, against each other
    grouped = met.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    grouped = store(grouped, "grouped-members")
    mixed = grouped.groupBy("part").agg(F.min("root").alias("r0"), F.max("root").alias("r1"), F.count(F.lit(1)).alias("members"))
    mixed = mixed.filter("r0 < r1").select("part", "members")
    open_members = grouped.join(mixed, "part").join(marks, "set_id").withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
    left = open_members.withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")).alias("a")
    right = open_members.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("b")
    same = (F.col("a.part") == F.col("b.part")) & (F.col("a.block") == F.col("b.block"))
    apart = (F.col("a.set_id") < F.col("b.set_id")) & (F.col("a.root") != F.col("b.root"))
    rest = left.join(right, same & apart & _may_link(percent)).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()
    second = _exact_links(docs, sets, rest, words, percent)

    # groups of sets, then the smallest id of each group's documents
    roots = connected_components(first.unionByName(second))
    rows = sets.select("doc_id", "text_key", "n_shingles", "set_id")
    rows = rows.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    # rows without words stand alone
    alone = F.xxhash64("doc_id", "text_key", F.lit("alone"))
    rows = store(rows.withColumn("root", F.coalesce("root", "set_id", alone)), "document-sets")
    smallest = rows.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return rows.join(smallest, "root").select("doc_id", "n_shingles", component.alias("component_id"), "text_key", "root")


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the near-duplicates of a document that stays: the one with the smallest id of each group.

    Rows with the same id and the same text are one document here and stay or go together.
    Rows without an id are documents of their own; one stays if no row of its group has an id.
    """
    groups = store(_rooted_groups(docs, words, percent).filter("n_shingles > 0"), "near-groups")
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    keeper = groups.groupBy("root").agg(F.min(document).alias("kept"))
    row_key = F.xxhash64("doc_id", "text_key").alias("_row_key")
    gone = groups.join(keeper, "root").filter(~document.eqNullSafe(F.col("kept"))).select(row_key, F.lit(False).alias("_once")).distinct()
    # equal texts without an id share a key, so one of their rows is picked
    several = groups.filter("doc_id is null").groupBy(row_key).count().filter("count > 1").select("_row_key", F.lit(True).alias("_once"))
    copies = store(gone.unionByName(several).groupBy("_row_key").agg(F.min("_once").alias("_once")), "near-copies")
    marked = may_contain(docs.withColumn("_row_key", F.xxhash64(F.col("doc_id").cast("long"), _text_key())), copies, "_row_key", "_maybe")
    rest = marked.filter("_maybe").join(copies, "_row_key", "left_anti")
    one = marked.filter("doc_id is null and _maybe").join(copies.filter("_once"), "_row_key", "left_semi").dropDuplicates(["_row_key"])
    untouched, rest, one = (k.select(*docs.columns) for k in (marked.filter("not _maybe"), rest, one))
    return untouched.unionByName(rest).unionByName(one)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their near-copy group: three-word shingles, 90 of 100 shared."""
    return near_groups(read_table(spark, data_dir, "documents"), words=3, percent=90).drop("text_key")
