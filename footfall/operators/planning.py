"""Weekly comparisons and forecasts for store managers."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.metrics import BY_DEMOGRAPHIC_SQL, BY_HOUR_SQL, BY_ZONE_SQL, VOLUME_SQL

# Figures compared from week to week: table, columns of the item and the age range, figure, and whether it is a count.
FIGURES = [
    ("volume", None, None, "total_journeys", True), ("volume", None, None, "completion_rate", False),
    ("by_hour", "hour", None, "journey_count", True),
    ("by_zone", "zone_id", None, "entries", True), ("by_zone", "zone_id", None, "avg_dwell_s", False),
    ("by_demographic", "gender", "age_range", "journeys", True), ("by_demographic", "gender", "age_range", "avg_duration_s", False),
]
WEEKS_BACK = 3


def week_over_week(tables: dict[str, DataFrame]) -> DataFrame:
    """Each weekly figure next to the week before, for store-weeks where both weeks have journeys.

    ``tables`` holds ``volume``, ``by_hour``, ``by_zone`` and ``by_demographic``. Where a week
    lacks an item, its counts are 0 and its averages null. Every row goes once to its own week
    and once to the next, so both meet in one aggregation.
    """
    parts = []
    for block, item, age_range, figure, is_count in FIGURES:
        text = [F.col(c).cast("string") if c else F.lit("") for c in (item, age_range)]
        parts.append(tables[block].select(
            "store_id", "week_start", F.lit(block).alias("block"), text[0].alias("item"), text[1].alias("age_range"),
            F.lit(figure).alias("figure"), F.lit(is_count).alias("is_count"), F.col(figure).cast("double").alias("n"),
        ))
    rows = reduce(DataFrame.unionByName, parts)
    nothing = F.lit(None).cast("double")
    both = F.inline(F.array(
        F.struct(F.col("week_start").alias("week"), F.col("n").alias("value"), nothing.alias("previous")),
        F.struct(F.date_add("week_start", 7).alias("week"), nothing.alias("value"), F.col("n").alias("previous")),
    ))
    keys = ["store_id", "week", "block", "item", "age_range", "figure", "is_count"]
    pairs = rows.select("store_id", "block", "item", "age_range", "figure", "is_count", both).groupBy(*keys).agg(
        F.max("value").alias("value"), F.max("previous").alias("previous")
    )
    busy = tables["volume"].filter("total_journeys > 0").select("store_id", F.col("week_start").alias("week"))
    wanted = busy.join(busy.select("store_id", F.date_add("week", 7).alias("week")), ["store_id", "week"])
    change = F.col("value") - F.col("previous")
    return pairs.join(wanted, ["store_id", "week"]).withColumns(
        {c: F.when(F.col("is_count"), F.coalesce(c, F.lit(0.0))).otherwise(F.col(c)) for c in ("value", "previous")}
    ).select(
        "store_id", F.col("week").alias("week_start"), "block", "item", "age_range", "figure", "value", "previous",
        change.alias("change"), F.when(F.col("previous") != 0, change / F.abs("previous") * F.lit(100.0)).alias("change_pct"),
    )


def visitor_forecast(journeys: DataFrame) -> DataFrame:
    """Expected visitors of each store for every hour of the last whole week and of the week after it.

    The forecast is the mean of the same weekday and hour in the three weeks before, an hour
    without visitors counting as 0; nothing from the forecast week itself is used.
    ``actual_journeys`` shows how the last whole week went and is null for the coming one.
    """
    last = journeys.agg(F.to_date(F.max("entry_ts")).alias("day")).first()["day"]
    after: date = (last or date(1970, 1, 1)) + timedelta(days=1)
    week = F.lit(after - timedelta(days=after.weekday() + 7)).cast("timestamp")  # the latest week that ends by the last day
    counts = journeys.groupBy("store_id", F.date_trunc("hour", "entry_ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
    later = F.explode(F.array(*[F.col("hour_start") + F.expr(f"INTERVAL {7 * k} DAYS") for k in range(1, WEEKS_BACK + 1)]))
    expected = counts.select("store_id", later.alias("hour_start"), "n").groupBy("store_id", "hour_start").agg(F.sum("n").alias("before"))
    stores = counts.filter(F.col("hour_start") < week).select("store_id").distinct()
    hours = stores.withColumn("hour_start", F.explode(F.sequence(week, week + F.expr("INTERVAL 335 HOURS"), F.expr("INTERVAL 1 HOUR"))))
    both = hours.join(expected, ["store_id", "hour_start"], "left").join(counts, ["store_id", "hour_start"], "left")
    return both.select(
        "store_id", "hour_start", (F.coalesce("before", F.lit(0)) / F.lit(float(WEEKS_BACK))).alias("expected_journeys"),
        F.when(F.col("hour_start") < week + F.expr("INTERVAL 7 DAYS"), F.coalesce("n", F.lit(0))).alias("actual_journeys"),
    )


_WEEKLY_ROWS_SQL = "\n  UNION ALL ".join(
    f"SELECT store_id, week_start, '{block}' AS block, {f'{item}::VARCHAR' if item else repr('')} AS item, {age or repr('')} AS age_range,"
    f" '{figure}' AS figure, {figure}::DOUBLE AS n, {'0.0' if is_count else 'NULL'}::DOUBLE AS missing FROM {block}"
    for block, item, age, figure, is_count in FIGURES
)

WEEK_OVER_WEEK_SQL = f"""
WITH volume AS ({VOLUME_SQL}), by_hour AS ({BY_HOUR_SQL}), by_zone AS ({BY_ZONE_SQL}), by_demographic AS ({BY_DEMOGRAPHIC_SQL}),
figures AS ({_WEEKLY_ROWS_SQL})
SELECT store_id, week_start, block, item, age_range, figure, value, previous, value - previous AS change,
       CASE WHEN previous <> 0 THEN (value - previous) / abs(previous) * 100.0 END AS change_pct
FROM (
  SELECT k.*, coalesce(a.n, k.missing) AS value, coalesce(b.n, k.missing) AS previous
  FROM (SELECT DISTINCT * FROM (
          SELECT store_id, week_start, block, item, age_range, figure, missing FROM figures
          UNION ALL SELECT store_id, (week_start + 7)::DATE, block, item, age_range, figure, missing FROM figures)) k
  LEFT JOIN figures a USING (store_id, week_start, block, item, age_range, figure)
  LEFT JOIN figures b ON (b.store_id, (b.week_start + 7)::DATE, b.block, b.item, b.age_range, b.figure)
                       = (k.store_id, k.week_start, k.block, k.item, k.age_range, k.figure)
  WHERE (k.store_id, k.week_start) IN (SELECT (store_id, week_start) FROM volume WHERE total_journeys > 0)
    AND (k.store_id, k.week_start) IN (SELECT (store_id, (week_start + 7)::DATE) FROM volume WHERE total_journeys > 0)
)
"""
