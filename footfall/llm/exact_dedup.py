"""Exact deduplication of texts by progressive refinement.

Rows are grouped by text length, then by a hash of the beginning, and only rows of
groups that still have several members are hashed in full. Texts count as equal when
they are identical after deleting ASCII white space. The surviving groups are passed
on as a bitmap of fixed size, so texts are never shuffled to find out which to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.storage import may_contain, read_table, store

SPACES = " \t\n\x0b\x0c\r"  # deleted before comparing
PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def _with_full_hash(docs: DataFrame) -> DataFrame:
    """``docs`` with ``full_hash``: the hash of the whole text where its length and beginning are not unique."""
    text = normalised(F.col("text"))
    keyed = docs.withColumn("_key", F.xxhash64(F.length(text), F.substring(text, 1, PREFIX_CHARS)))
    several = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    flagged = may_contain(keyed, several, "_key", "_several")
    return flagged.withColumn("full_hash", F.when(F.col("_several"), F.sha2(text, 256))).drop("_key", "_several")


def duplicate_groups(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """For every row: doc_id, keep_id (the row that stays), group_size, kept, and the columns of ``carry``.

    Of equal texts, the one with the most code points in the original text stays, then
    the smallest doc_id. Null texts are empty. Exactly one row of a group has ``kept``,
    also when rows or ids repeat; a null id loses to any other.
    """
    rows = _with_full_hash(docs.select("doc_id", "text", *carry)).select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("_chars"), "full_hash",
        F.monotonically_increasing_id().alias("_row"), *carry,
    )
    rows = store(rows, "text-hashes")  # fixes the row numbers
    order = F.struct((-F.col("_chars")).alias("c"), F.col("doc_id").isNull().alias("n"), F.col("doc_id"), F.col("_row"))
    best = rows.filter(F.col("full_hash").isNotNull()).groupBy("full_hash").agg(
        F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size")
    ).filter("group_size > 1")
    # a row hashed only in part has no partner; its own number keeps such rows from meeting in one task
    key = F.coalesce(F.col("full_hash"), F.col("_row").cast("string"))
    found = rows.withColumn("full_hash", key).join(best, "full_hash", "left")
    return found.select(
        "doc_id", F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("best").isNull() | (F.col("best._row") == F.col("_row"))).alias("kept"), *carry,
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; the choice is that of :func:`duplicate_groups`."""
    rows = _with_full_hash(docs)
    chars = F.coalesce(F.length("text"), F.lit(0))
    order = F.struct((-chars).alias("c"), F.col("doc_id").isNull().alias("n"), F.col("doc_id"))
    shared = rows.filter(F.col("full_hash").isNotNull())
    best = shared.groupBy("full_hash").agg(F.min(order).alias("_best"))
    first = shared.join(best, "full_hash").filter(order.eqNullSafe(F.col("_best")))
    # identical rows tie: one of them stays
    first = first.select("full_hash", F.struct(*docs.columns).alias("_row")).groupBy("full_hash").agg(F.first("_row").alias("_row"))
    return rows.filter(F.col("full_hash").isNull()).select(*docs.columns).unionByName(first.select("_row.*"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups of all documents, with the SHA-256 of each normalised text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return duplicate_groups(docs.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256)), ("text_sha256",))
