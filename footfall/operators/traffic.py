"""How visitors move through a store: how many are in at once, where they go next, and who reaches a checkout.

Also a check of the zones that cameras name against the zones a store has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import seconds_between, week_start
from footfall.operators.stitching import STITCH_JOURNEYS_SQL, ZONE_VISITS_SQL
from footfall.operators.cleaning import CLEAN_DETECTIONS_SQL

HOUR_US = 3_600_000_000
CHECKOUT_KINDS = ("checkout", "express_checkout")


def store_occupancy(journeys: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Peak and average number of visitors in the store, per clock hour that a journey touches.

    A journey is in from its entry to its exit, both instants included. ``avg_visitors`` is
    the time that all journeys spend in the hour, in hours. Each journey is cut at the full
    hours first, so counting never goes beyond one store's hour.
    """
    start, end = F.unix_micros("entry_ts"), F.unix_micros("exit_ts")
    hour = F.explode(F.sequence(F.floor(start / HOUR_US), F.floor(end / HOUR_US)))
    cut = journeys.select(*by, start.alias("start"), end.alias("end"), hour.alias("hour"))
    first, last = F.greatest("start", F.col("hour") * HOUR_US), F.least("end", (F.col("hour") + 1) * HOUR_US)
    # one more from the first instant on, one fewer from the instant after the last
    steps = F.inline(F.array(
        F.struct(first.alias("at"), F.lit(1).alias("step"), (last - first).alias("spent")),
        F.struct((last + 1).alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("spent")),
    ))
    within = Window.partitionBy(*by, "hour").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = cut.select(*by, "hour", steps).withColumn("inside", F.sum("step").over(within))
    return counted.groupBy(*by, "hour").agg(
        F.max("inside").alias("peak_visitors"), (F.sum("spent") / F.lit(float(HOUR_US))).alias("avg_visitors")
    ).select(*by, F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour_start"), "peak_visitors", "avg_visitors")


def _in_entry_week(visits: DataFrame, keys: list[str]) -> DataFrame:
    """Visits with ``week_start``, the week in which their journey began."""
    return visits.withColumn("week_start", week_start(F.min("enter_ts").over(Window.partitionBy(*keys))))


def zone_flows(visits: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Moves from one zone visit to the next per scope, the journeys that make them, and their share of all moves out of the zone."""
    keys = [*by, "journey_key"]
    scope = [*by, "week_start"]
    following = F.lead("zone_id").over(Window.partitionBy(*keys).orderBy("visit_no"))
    moves = _in_entry_week(visits, keys).withColumn("to_zone", following).filter("to_zone is not null")
    pair = [*scope, F.col("zone_id").alias("from_zone"), "to_zone"]
    each = moves.groupBy(*pair, "journey_key").agg(F.count(F.lit(1)).alias("moves"))
    flows = each.groupBy(*scope, "from_zone", "to_zone").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("journeys"))
    out_of_zone = F.sum("moves").over(Window.partitionBy(*scope, "from_zone"))
    return flows.withColumn("share_pct", F.col("moves") / out_of_zone * F.lit(100.0))


def checkout_conversion(visits: DataFrame, zones: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Per scope and zone that is no checkout: journeys that visit it, go on to a checkout, or end there without one."""
    keys = [*by, "journey_key"]
    checkouts = zones.filter(F.col("zone_kind").isin(*CHECKOUT_KINDS)).select(*by, "zone_id", F.lit(True).alias("checkout")).distinct()
    marked = _in_entry_week(visits, keys).join(checkouts, [*by, "zone_id"], "left")
    journey = Window.partitionBy(*keys)
    marked = marked.withColumn("last_checkout", F.max(F.when(F.col("checkout"), F.col("visit_no"))).over(journey)).withColumn(
        "last_visit", F.max("visit_no").over(journey)
    )
    each = marked.filter("checkout is null").groupBy(*by, "week_start", "zone_id", "journey_key").agg(
        (F.min("visit_no") < F.max("last_checkout")).alias("converted"),
        (F.max("last_checkout").isNull() & (F.max("visit_no") == F.max("last_visit"))).alias("lost"),
    )
    return each.groupBy(*by, "week_start", "zone_id").agg(
        F.count(F.lit(1)).alias("journeys"), F.count_if("converted").alias("converted"),
        (F.count_if("converted") / F.count(F.lit(1)) * F.lit(100.0)).alias("conversion_pct"), F.count_if("lost").alias("lost"),
    )


def zone_register_check(clean: DataFrame, zones: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Every zone that a store has registered or a detection names, when it was seen, and what a misspelt one may stand for.

    ``quiet_s`` runs from the zone's last detection to the store's. ``likely_zone`` is the one
    registered zone that equals an unregistered one but for outer spaces and the case of A-Z.
    """
    seen = clean.groupBy(*by, "zone_id").agg(
        F.count(F.lit(1)).alias("detections"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain_id = F.translate(F.trim("zone_id"), letters, letters.lower())
    registered = zones.select(*by, "zone_id").distinct().withColumn("registered", F.lit(True))
    likely = registered.groupBy(*by, plain_id.alias("plain_id")).agg(F.min("zone_id").alias("likely_zone"), F.count(F.lit(1)).alias("n"))
    both = seen.join(registered, [*by, "zone_id"], "full").withColumn("plain_id", plain_id)
    both = both.withColumn("store_last", F.max("last_seen").over(Window.partitionBy(*by))).join(
        likely.filter("n = 1").drop("n"), [*by, "plain_id"], "left"
    )
    return both.select(
        *by, "zone_id", F.coalesce("registered", F.lit(False)).alias("registered"), F.coalesce("detections", F.lit(0)).alias("detections"),
        "first_seen", "last_seen", seconds_between("last_seen", "store_last").alias("quiet_s"),
        F.when(F.col("registered").isNull(), F.col("likely_zone")).alias("likely_zone"),
    )


STORE_OCCUPANCY_SQL = f"""
WITH journeys AS ({STITCH_JOURNEYS_SQL}),
hours AS (
  SELECT store_id, entry_ts, exit_ts,
         unnest(generate_series(date_trunc('hour', entry_ts), date_trunc('hour', exit_ts), INTERVAL 1 HOUR)) AS hour_start
  FROM journeys
),
-- the number of visitors is greatest when one has just come in, or as the hour begins
instants AS (SELECT DISTINCT store_id, hour_start, greatest(entry_ts, hour_start) AS at FROM hours),
inside AS (
  SELECT i.store_id, i.hour_start, i.at, count(*) AS visitors
  FROM instants i JOIN hours h
    ON h.store_id = i.store_id AND h.hour_start = i.hour_start AND i.at BETWEEN h.entry_ts AND h.exit_ts
  GROUP BY ALL
)
SELECT store_id, hour_start, peak_visitors, avg_visitors
FROM (SELECT store_id, hour_start, max(visitors)::BIGINT AS peak_visitors FROM inside GROUP BY ALL)
JOIN (SELECT store_id, hour_start,
             sum(epoch_us(least(exit_ts, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(entry_ts, hour_start)))::DOUBLE / 3600000000.0
               AS avg_visitors
      FROM hours GROUP BY ALL) USING (store_id, hour_start)
"""

VISITS_BY_WEEK_SQL = f"""
WITH visits AS (
  SELECT *, date_trunc('week', min(enter_ts) OVER j)::DATE AS week_start, max(visit_no) OVER j AS last_visit
  FROM ({ZONE_VISITS_SQL}) WINDOW j AS (PARTITION BY store_id, journey_key)
)"""

ZONE_FLOWS_SQL = VISITS_BY_WEEK_SQL + """
SELECT *, moves / sum(moves) OVER (PARTITION BY store_id, week_start, from_zone) * 100.0 AS share_pct
FROM (SELECT a.store_id, a.week_start, a.zone_id AS from_zone, b.zone_id AS to_zone, count(*) AS moves,
             count(DISTINCT a.journey_key) AS journeys
      FROM visits a JOIN visits b ON a.store_id = b.store_id AND a.journey_key = b.journey_key AND b.visit_no = a.visit_no + 1
      GROUP BY ALL)
"""

CHECKOUT_CONVERSION_SQL = VISITS_BY_WEEK_SQL + """,
paid AS (
  SELECT v.store_id, v.journey_key, max(visit_no) AS last_checkout
  FROM visits v JOIN zones z ON z.store_id = v.store_id AND z.zone_id = v.zone_id AND z.zone_kind IN ('checkout', 'express_checkout')
  GROUP BY ALL
)
SELECT store_id, week_start, zone_id, count(DISTINCT journey_key) AS journeys,
       count(DISTINCT journey_key) FILTER (WHERE visit_no < last_checkout) AS converted,
       100.0 * count(DISTINCT journey_key) FILTER (WHERE visit_no < last_checkout) / count(DISTINCT journey_key) AS conversion_pct,
       count(*) FILTER (WHERE last_checkout IS NULL AND visit_no = last_visit) AS lost
FROM visits LEFT JOIN paid USING (store_id, journey_key)
WHERE (store_id, zone_id) NOT IN (SELECT (store_id, zone_id) FROM zones WHERE zone_kind IN ('checkout', 'express_checkout'))
GROUP BY ALL
"""

ZONE_REGISTER_CHECK_SQL = f"""
WITH clean AS ({CLEAN_DETECTIONS_SQL}),
seen AS (
  SELECT store_id, zone_id, count(*) AS n, min(timestamp) AS first_seen, max(timestamp) AS last_seen FROM clean GROUP BY ALL
),
registered AS (SELECT DISTINCT store_id, zone_id FROM zones)
SELECT store_id, zone_id, r.zone_id IS NOT NULL AS registered, coalesce(n, 0)::BIGINT AS detections, first_seen, last_seen,
       (epoch_us((SELECT max(timestamp) FROM clean c WHERE c.store_id = s.store_id)) - epoch_us(last_seen)) / 1000000.0 AS quiet_s,
       CASE WHEN r.zone_id IS NULL THEN (
         SELECT CASE WHEN count(*) = 1 THEN min(o.zone_id) END FROM registered o
         WHERE o.store_id = s.store_id AND lower(trim(o.zone_id, ' ')) = lower(trim(s.zone_id, ' '))
       ) END AS likely_zone
FROM seen s FULL JOIN registered r USING (store_id, zone_id)
"""
