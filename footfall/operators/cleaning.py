"""Cleaning of the raw detection feed.

Rules, applied in this order:

1. The ``timestamp`` text is parsed to a UTC instant. A trailing ``Z`` or numeric
   offset is honoured; text without one is UTC. Text that does not parse counts
   as a missing timestamp.
2. Rows with a null ``event_id``, timestamp, ``zone_id`` or ``event_type`` are
   incomplete and dropped. A dropped row never claims its id.
3. Per ``event_id`` the complete row with the smallest ``seq`` (first in the feed)
   is kept, even when a later copy has an earlier time or other values.

String values are kept exactly as given: no trimming, case folding or mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.schemas import CLEAN_COLUMNS

REQUIRED = ("event_id", "timestamp", "zone_id", "event_type")


def parse_timestamp(text: F.Column) -> F.Column:
    """ISO-8601 text to a timestamp; a zone suffix is honoured, naive text is read in the session zone (UTC).

    Text without a date is null: a cast alone would place a time of day on the current date.
    """
    return F.when(text.try_cast("date").isNotNull(), text.try_cast("timestamp"))


def parse_detections(raw: DataFrame) -> DataFrame:
    """Raw rows with ``ts`` (parsed instant) and ``complete`` (all required fields present)."""
    ts = parse_timestamp(F.col("timestamp"))
    complete = (
        F.col("event_id").isNotNull() & ts.isNotNull() & F.col("zone_id").isNotNull() & F.col("event_type").isNotNull()
    )
    return raw.withColumn("ts", ts).withColumn("complete", complete)


def clean_detections(raw: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Clean, typed detections: one row per kept event_id (see the module rules).

    Feeds that number their events independently pass the columns that tell them apart
    as ``within``; an id is then kept once in each. Rows are shuffled on event_id as they come and sorted once, after it.
    They are grouped by the id's hash first: ids that begin alike are slow to sort as texts.
    """
    parsed = parse_detections(raw).filter("complete").repartition("event_id").withColumn("id_hash", F.xxhash64("event_id"))
    row = F.struct(
        F.col("store_id"),
        F.col("ts").alias("timestamp"),
        F.col("zone_id"),
        F.col("event_type"),
        F.col("duration_s"),
        F.col("gender"),
        F.col("age_range"),
        F.col("seq"),
    )
    kept = parsed.groupBy("id_hash", *within, "event_id").agg(F.min_by(row, F.col("seq")).alias("r"))
    return kept.select("event_id", "r.*").select(*CLEAN_COLUMNS)


def flag_raw_rows(raw: DataFrame) -> DataFrame:
    """Every raw row with ``reason`` (null if kept, 'incomplete' or 'duplicate') and ``kept_seq``.

    Only ids that were delivered more than once are looked up. They are hashed, which spares a sort of the whole feed.
    """
    parsed = parse_detections(raw)
    ids = parsed.filter("complete").groupBy("event_id").agg(F.min("seq").alias("kept_seq"), F.max("seq").alias("last_seq"))
    repeated = ids.filter("kept_seq < last_seq").drop("last_seq")
    flagged = parsed.join(repeated.hint("shuffle_hash"), "event_id", "left").withColumn(
        "kept_seq", F.when(F.col("complete"), F.col("kept_seq"))
    )
    reason = (
        F.when(~F.col("complete"), F.lit("incomplete"))
        .when(F.col("seq") != F.col("kept_seq"), F.lit("duplicate"))
        .otherwise(F.lit(None).cast("string"))
    )
    return flagged.withColumn("reason", reason).withColumn(
        "kept_seq", F.when(F.col("reason") == "duplicate", F.col("kept_seq"))
    )


def quarantined_detections(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning removed, with why, so feed problems can be traced.

    ``kept_seq`` is the seq of the row kept for a duplicate id. Raw rows equal clean
    rows plus quarantined rows.
    """
    return flag_raw_rows(raw).filter(F.col("reason").isNotNull()).select(
        "seq", "event_id", "store_id", "timestamp", "zone_id", "event_type", "reason", "kept_seq"
    )


def ingest_summary(raw: DataFrame, by: tuple[str, ...] = ("store_id",), removed: DataFrame | None = None) -> DataFrame:
    """Rows read, kept, incomplete and duplicate per scope; read = kept + incomplete + duplicate.

    If the feed's :func:`quarantined_detections` are already stored, pass them as ``removed``: rows are then only counted.
    """
    if removed is None:
        rows = flag_raw_rows(raw).select(*by, "reason", F.lit(True).alias("read"))
    else:
        rows = raw.select(*by, F.lit(None).cast("string").alias("reason"), F.lit(True).alias("read"))
        rows = rows.unionByName(removed.select(*by, "reason", F.lit(False).alias("read")))
    counts = rows.groupBy(*by).agg(
        F.count_if("read").alias("rows_read"),
        F.count_if(F.col("reason") == "incomplete").alias("rows_incomplete"),
        F.count_if(F.col("reason") == "duplicate").alias("rows_duplicate"),
    )
    kept = F.col("rows_read") - F.col("rows_incomplete") - F.col("rows_duplicate")
    return counts.select(*by, "rows_read", kept.alias("rows_kept"), "rows_incomplete", "rows_duplicate")


CLEAN_DETECTIONS_SQL = """
WITH parsed AS (
  SELECT *, TRY_CAST(timestamp AS TIMESTAMPTZ) AS ts FROM detections
), complete AS (
  SELECT * FROM parsed
  WHERE event_id IS NOT NULL AND ts IS NOT NULL AND zone_id IS NOT NULL AND event_type IS NOT NULL
)
SELECT event_id, store_id, ts AS timestamp, zone_id, event_type, duration_s, gender, age_range, seq
FROM complete
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
"""

QUARANTINED_DETECTIONS_SQL = """
WITH parsed AS (
  SELECT *, TRY_CAST(timestamp AS TIMESTAMPTZ) AS ts,
         (event_id IS NOT NULL AND TRY_CAST(timestamp AS TIMESTAMPTZ) IS NOT NULL
          AND zone_id IS NOT NULL AND event_type IS NOT NULL) AS complete
  FROM detections
), kept AS (
  SELECT event_id, min(seq) AS kept_seq FROM parsed WHERE complete GROUP BY event_id
)
SELECT p.seq, p.event_id, p.store_id, p.timestamp, p.zone_id, p.event_type,
       CASE WHEN NOT p.complete THEN 'incomplete' ELSE 'duplicate' END AS reason,
       CASE WHEN p.complete THEN k.kept_seq END AS kept_seq
FROM parsed p LEFT JOIN kept k ON p.event_id = k.event_id
WHERE NOT p.complete OR p.seq <> k.kept_seq
"""

INGEST_SUMMARY_SQL = """
WITH parsed AS (
  SELECT *, (event_id IS NOT NULL AND TRY_CAST(timestamp AS TIMESTAMPTZ) IS NOT NULL
             AND zone_id IS NOT NULL AND event_type IS NOT NULL) AS complete
  FROM detections
), kept AS (
  SELECT event_id, min(seq) AS kept_seq FROM parsed WHERE complete GROUP BY event_id
)
SELECT p.store_id,
       count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE p.complete AND p.seq = k.kept_seq)::BIGINT AS rows_kept,
       count(*) FILTER (WHERE NOT p.complete)::BIGINT AS rows_incomplete,
       count(*) FILTER (WHERE p.complete AND p.seq <> k.kept_seq)::BIGINT AS rows_duplicate
FROM parsed p LEFT JOIN kept k ON p.event_id = k.event_id
GROUP BY p.store_id
"""
