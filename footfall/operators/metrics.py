"""Weekly traffic metrics per store.

The scope of a metric is (``by``..., ``week_start``), ``week_start`` being the
Monday of the UTC date of a journey's ``entry_ts`` or of an event's
``timestamp``. Empty groups are absent, never zero rows. Means and shares are
rounded half-even on their exact binary value (see
:func:`footfall.functions.round_half_even`). Every table is an aggregate of its
input with map-side partial aggregation; only per-scope lists (at most one entry
per day, hour, zone, bucket or top path) are collected into a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import exact_mean, round_half_even, week_start
from footfall.operators.stitching import JOURNEYS_SQL

US = 1_000_000.0


def scope_of(by: Sequence[str]) -> list[str]:
    return [*by, "week_start"]


def events_by_week(clean: DataFrame) -> DataFrame:
    """Clean detections with the week of their own timestamp."""
    return clean.withColumn("week_start", week_start(F.col("timestamp")))


def _mean_duration(j_count: str = "n", j_sum_us: str = "sum_us") -> F.Column:
    return F.col(j_sum_us) / F.col(j_count) / F.lit(US)


def period(journeys: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """First entry date, last exit date and the inclusive day span of each scope."""
    p = journeys.groupBy(*scope_of(by)).agg(
        F.to_date(F.min("entry_ts")).alias("start"), F.to_date(F.max("exit_ts")).alias("end")
    )
    return p.withColumn("days", (F.datediff("end", "start") + 1).cast("long"))


def volume(clean: DataFrame, journeys: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Clean detections, journeys and completed journeys per scope, and the completion rate.

    Events count in the week of their timestamp, journeys in the week of their
    entry; a scope with either appears. Built as a union of two partial aggregates,
    not a full outer join.
    """
    scope = scope_of(by)
    ev = events_by_week(clean).groupBy(*scope).agg(
        F.count(F.lit(1)).alias("total_events"), F.lit(0).cast("long").alias("total_journeys"),
        F.lit(0).cast("long").alias("completed_journeys"),
    )
    jr = journeys.groupBy(*scope).agg(
        F.lit(0).cast("long").alias("total_events"),
        F.count(F.lit(1)).alias("total_journeys"),
        F.count_if("completed").alias("completed_journeys"),
    )
    v = ev.unionByName(jr).groupBy(*scope).agg(
        F.sum("total_events").alias("total_events"),
        F.sum("total_journeys").alias("total_journeys"),
        F.sum("completed_journeys").alias("completed_journeys"),
    )
    rate = F.when(
        F.col("total_journeys") > 0,
        round_half_even(F.col("completed_journeys") / F.col("total_journeys"), 4),
    ).otherwise(F.lit(0.0))
    return v.withColumn("completion_rate", rate)


def _hourly(journeys: DataFrame, by: Sequence[str]) -> DataFrame:
    """Journeys and summed duration per (scope, date, hour) of entry."""
    return (
        journeys.withColumn("date", F.to_date("entry_ts"))
        .withColumn("hour", F.hour("entry_ts"))
        .withColumn("dur_us", F.unix_micros("exit_ts") - F.unix_micros("entry_ts"))
        .groupBy(*scope_of(by), "date", "hour")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("dur_us").alias("sum_us"))
    )


def daily_peak_hour(journeys: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Busiest entry hour of each store day; the earliest hour wins ties."""
    h = _hourly(journeys, by)
    peak = F.max_by(F.struct("hour", "n"), F.struct(F.col("n"), -F.col("hour")))
    d = h.groupBy(*by, "date").agg(peak.alias("p"))
    return d.select(*by, "date", F.col("p.hour").alias("peak_hour"), F.col("p.n").alias("journeys"))


def by_day(journeys: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Journeys started, their mean duration (1 dp) and the busiest hour, per scope and day."""
    h = _hourly(journeys, by)
    peak = F.max_by(F.col("hour"), F.struct(F.col("n"), -F.col("hour")))
    d = h.groupBy(*scope_of(by), "date").agg(
        F.sum("n").alias("journeys"), F.sum("sum_us").alias("sum_us"), peak.alias("peak_hour")
    )
    return d.select(
        *scope_of(by),
        "date",
        "journeys",
        round_half_even(F.col("sum_us") / F.col("journeys") / F.lit(US), 1).alias("avg_duration_s"),
        "peak_hour",
    )


def by_hour(journeys: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Journeys started per UTC hour of day in each scope, over all its days."""
    return journeys.groupBy(*scope_of(by), F.hour("entry_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("journey_count")
    )


def by_zone(clean: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Entry detections, mean linger duration (1 dp, 0.0 if none) and share of entries per zone.

    Reads clean detections, orphans included; zones with no entry are absent.
    """
    scope = scope_of(by)
    z = events_by_week(clean).groupBy(*scope, "zone_id").agg(
        F.count_if(F.col("event_type") == "entry").alias("entries"),
        exact_mean(F.when(F.col("event_type") == "linger", F.col("duration_s"))).alias("dwell"),
    )
    z = z.filter(F.col("entries") > 0)
    share = F.col("entries") / F.sum("entries").over(Window.partitionBy(*scope)) * F.lit(100.0)
    return z.select(
        *scope,
        "zone_id",
        "entries",
        F.coalesce(round_half_even(F.col("dwell"), 1), F.lit(0.0)).alias("avg_dwell_s"),
        round_half_even(share, 2).alias("share_pct"),
    )


def by_demographic(journeys: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Journeys and mean duration (1 dp) per scope and bucket; null buckets are left out."""
    j = journeys.filter(F.col("gender").isNotNull() & F.col("age_range").isNotNull())
    d = j.groupBy(*scope_of(by), "gender", "age_range").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.sum(F.unix_micros("exit_ts") - F.unix_micros("entry_ts")).alias("sum_us"),
    )
    return d.select(
        *scope_of(by),
        "gender",
        "age_range",
        "journeys",
        round_half_even(F.col("sum_us") / F.col("journeys") / F.lit(US), 1).alias("avg_duration_s"),
    )


def _ranked_paths(j: DataFrame, keys: list[str], n: int) -> DataFrame:
    counts = j.groupBy(*keys, F.col("zone_sequence").alias("sequence")).agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy(*keys).orderBy(F.col("count").desc(), F.col("sequence").asc())
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def top_sequences(journeys: DataFrame, by: Sequence[str] = ("store_id",), n: int = 10) -> DataFrame:
    """The n most frequent whole zone paths per scope (count desc, then path ascending)."""
    r = _ranked_paths(journeys, scope_of(by), n)
    return r.select(*scope_of(by), "rank", "sequence", "count")


def top_paths_by_length(journeys: DataFrame, by: Sequence[str] = ("store_id",), n: int = 10) -> DataFrame:
    """top_sequences ranked separately for paths of two, three and four zone visits."""
    j = journeys.filter(F.col("num_zone_visits").between(2, 4)).withColumn("path_length", F.col("num_zone_visits"))
    r = _ranked_paths(j, [*scope_of(by), "path_length"], n)
    return r.select(*scope_of(by), "path_length", "rank", "sequence", "count")


def weekday_hour_peak(journeys: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Each scope's busiest (weekday, hour) over the whole history (1 = Monday)."""
    j = journeys.withColumn("weekday", (F.weekday("entry_ts") + 1).cast("int")).withColumn("hour", F.hour("entry_ts"))
    cells = j.groupBy(*by, "weekday", "hour").agg(
        F.count(F.lit(1)).alias("journeys"), F.count_distinct("week_start").alias("weeks")
    )
    best = F.max_by(
        F.struct("weekday", "hour", "journeys", "weeks"),
        F.struct(F.col("journeys"), -F.col("weekday"), -F.col("hour")),
    )
    p = cells.groupBy(*by).agg(best.alias("p")).select(*by, "p.*")
    return p.withColumn("avg_per_week", F.col("journeys") / F.col("weeks"))


def _label_mix(journeys: DataFrame, by: Sequence[str], label: str, extra: list[F.Column]) -> DataFrame:
    scope = scope_of(by)
    m = journeys.groupBy(*scope, label).agg(F.count(F.lit(1)).alias("journeys"), *extra)
    share = F.col("journeys") / F.sum("journeys").over(Window.partitionBy(*scope)) * F.lit(100.0)
    return m.withColumn("share_pct", share)


def close_reason_mix(journeys: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Journeys and unrounded share by close reason per scope."""
    return _label_mix(journeys, by, "close_reason", []).select(
        *scope_of(by), "close_reason", "journeys", "share_pct"
    )


def exact_median(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Exact median of ``value`` per ``keys`` (the mean of the two middle values for an even count).

    A group's values are never gathered in one place: equal values are counted
    together, the counts are summed per whole-unit bin to find the bins holding the
    middle ranks, and only the distinct values of those bins are ranked.
    """
    values = df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("v")).agg(
        F.count(F.lit(1)).alias("c")
    )
    values = values.withColumn("bin", F.floor("v"))
    running = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = (
        values.groupBy(*keys, "bin")
        .agg(F.sum("c").alias("c"))
        .withColumn("upto", F.sum("c").over(running))
        .withColumn("n", F.sum("c").over(Window.partitionBy(*keys)))
        .withColumn("lo", F.floor((F.col("n") + 1) / 2))
        .withColumn("hi", F.floor(F.col("n") / 2) + 1)
    )

    def holds(rank: str, before: F.Column, upto: F.Column) -> F.Column:
        return (before < F.col(rank)) & (F.col(rank) <= upto)

    bin_before = F.col("upto") - F.col("c")
    needed = bins.filter(holds("lo", bin_before, F.col("upto")) | holds("hi", bin_before, F.col("upto"))).select(
        *keys, "bin", bin_before.alias("bin_before"), "lo", "hi"
    )
    in_bin = Window.partitionBy(*keys, "bin").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        values.join(needed, [*keys, "bin"])
        .withColumn("upto_v", F.col("bin_before") + F.sum("c").over(in_bin))
        .withColumn("before_v", F.col("upto_v") - F.col("c"))
    )
    return ranked.groupBy(*keys).agg(
        ((F.min(F.when(holds("lo", F.col("before_v"), F.col("upto_v")), F.col("v")))
          + F.min(F.when(holds("hi", F.col("before_v"), F.col("upto_v")), F.col("v")))) / 2).alias(name)
    )


def confidence_mix(journeys: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Journeys, unrounded share and median worst gap by confidence label per scope."""
    keys = [*scope_of(by), "stitch_confidence"]
    m = _label_mix(journeys, by, "stitch_confidence", [])
    medians = exact_median(journeys, keys, "max_gap_s", "median_max_gap_s")
    return m.join(medians, keys, "left").select(*keys, "journeys", "share_pct", "median_max_gap_s")


def zone_demographic_skew(clean: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Each bucket's share of a zone's entries against its share of all the scope's entries (unrounded)."""
    scope = scope_of(by)
    e = events_by_week(clean).filter(
        (F.col("event_type") == "entry") & F.col("gender").isNotNull() & F.col("age_range").isNotNull()
    )
    cells = e.groupBy(*scope, "zone_id", "gender", "age_range").agg(F.count(F.lit(1)).alias("entries"))
    zone_total = F.sum("entries").over(Window.partitionBy(*scope, "zone_id"))
    bucket_total = F.sum("entries").over(Window.partitionBy(*scope, "gender", "age_range"))
    scope_total = F.sum("entries").over(Window.partitionBy(*scope))
    out = cells.withColumn("zone_share_pct", F.col("entries") / zone_total * F.lit(100.0)).withColumn(
        "store_share_pct", bucket_total / scope_total * F.lit(100.0)
    )
    return out.withColumn("delta_pp", F.col("zone_share_pct") - F.col("store_share_pct")).select(
        *scope, "zone_id", "gender", "age_range", "entries", "zone_share_pct", "store_share_pct", "delta_pp"
    )


def _sorted_list(df: DataFrame, scope: list[str], fields: list[str], sort_key: list[str], name: str) -> DataFrame:
    """Collect one small sorted list per scope (a list has at most one entry per key value)."""
    key = F.struct(*[F.col(c) for c in sort_key])
    entries = F.collect_list(F.struct(key.alias("k"), F.struct(*fields).alias("v")))
    return df.groupBy(*scope).agg(F.transform(F.array_sort(entries), lambda e: e["v"]).alias(name))


def metrics_document(
    clean: DataFrame,
    journeys: DataFrame,
    by: Sequence[str] = ("store_id",),
    top_n: int = 10,
    ready: Mapping[str, DataFrame] = MappingProxyType({}),
) -> DataFrame:
    """The nested weekly metrics document: one row per scope with any journey.

    Blocks hold exactly the rows of the flat tables for the scope; lists are sorted
    by key (date, hour, zone_id, then gender and age_range), top_sequences by rank.
    Of by_hour, by_zone, by_demographic and top_sequences, those in ``ready`` are taken from there.
    """
    scope = scope_of(by)
    hours = ready["by_hour"] if "by_hour" in ready else by_hour(journeys, by)
    zones = ready["by_zone"] if "by_zone" in ready else by_zone(clean, by)
    demographics = ready["by_demographic"] if "by_demographic" in ready else by_demographic(journeys, by)
    paths = ready["top_sequences"] if "top_sequences" in ready else top_sequences(journeys, by, top_n)
    p = period(journeys, by).select(*scope, F.struct("start", "end", "days").alias("period"))
    v = volume(clean, journeys, by).select(
        *scope, F.struct("total_events", "total_journeys", "completed_journeys", "completion_rate").alias("volume")
    )
    lists = [
        _sorted_list(by_day(journeys, by), scope, ["date", "journeys", "avg_duration_s", "peak_hour"], ["date"], "by_day"),
        _sorted_list(hours, scope, ["hour", "journey_count"], ["hour"], "by_hour"),
        _sorted_list(zones, scope, ["zone_id", "entries", "avg_dwell_s", "share_pct"], ["zone_id"], "by_zone"),
        _sorted_list(
            demographics, scope, ["gender", "age_range", "journeys", "avg_duration_s"], ["gender", "age_range"], "by_demographic",
        ),
        _sorted_list(paths, scope, ["sequence", "count"], ["rank"], "top_sequences"),
    ]
    doc = p.join(v, scope, "left")
    for part in lists:
        doc = doc.join(part, scope, "left")
    for name in ("by_day", "by_hour", "by_zone", "by_demographic", "top_sequences"):
        doc = doc.withColumn(name, F.coalesce(F.col(name), F.array().cast(doc.schema[name].dataType)))
    return doc.select(*scope, "period", "volume", "by_day", "by_hour", "by_zone", "by_demographic", "top_sequences")


# The same tables stated in DuckDB SQL over the raw detections table; tests compare the
# Spark jobs with them. METRICS_SQL extends the WITH prefix of journeys.sql with one CTE
# per flat metrics table.
METRICS_SQL = JOURNEYS_SQL + """,
hourly AS (
  SELECT store_id, week_start, CAST(entry_ts AS DATE) AS date, hour(entry_ts)::INTEGER AS hour, count(*) AS n,
         sum(epoch_us(exit_ts) - epoch_us(entry_ts)) AS sum_us
  FROM journeys GROUP BY ALL
),
period AS (
  SELECT store_id, week_start, CAST(min(entry_ts) AS DATE) AS start, CAST(max(exit_ts) AS DATE) AS "end",
         (CAST(max(exit_ts) AS DATE) - CAST(min(entry_ts) AS DATE) + 1)::BIGINT AS days
  FROM journeys GROUP BY ALL
),
volume AS (
  SELECT coalesce(e.store_id, j.store_id) AS store_id, coalesce(e.week_start, j.week_start) AS week_start,
         coalesce(e.n, 0)::BIGINT AS total_events, coalesce(j.n, 0)::BIGINT AS total_journeys,
         coalesce(j.c, 0)::BIGINT AS completed_journeys,
         CASE WHEN coalesce(j.n, 0) > 0 THEN printf('%.4f', j.c / j.n)::DOUBLE ELSE 0.0 END AS completion_rate
  FROM (SELECT store_id, week_start, count(*) AS n FROM weekly_events GROUP BY ALL) e
  FULL JOIN (SELECT store_id, week_start, count(*) AS n, count(*) FILTER (WHERE completed) AS c
             FROM journeys GROUP BY ALL) j
    ON e.store_id = j.store_id AND e.week_start = j.week_start
),
daily_peak_hour AS (
  SELECT store_id, date, hour AS peak_hour, n::BIGINT AS journeys
  FROM (SELECT store_id, date, hour, sum(n) AS n FROM hourly GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY store_id, date ORDER BY n DESC, hour) = 1
),
by_day AS (
  SELECT h.store_id, h.week_start, h.date, sum(h.n)::BIGINT AS journeys,
         printf('%.1f', sum(h.sum_us) / sum(h.n) / 1e6)::DOUBLE AS avg_duration_s, any_value(p.peak_hour) AS peak_hour
  FROM hourly h JOIN daily_peak_hour p ON p.store_id = h.store_id AND p.date = h.date
  GROUP BY h.store_id, h.week_start, h.date
),
by_hour AS (
  SELECT store_id, week_start, hour(entry_ts)::INTEGER AS hour, count(*)::BIGINT AS journey_count
  FROM journeys GROUP BY ALL
),
by_zone AS (
  SELECT store_id, week_start, zone_id, entries::BIGINT AS entries,
         coalesce(printf('%.1f', dwell)::DOUBLE, 0.0) AS avg_dwell_s,
         printf('%.2f', entries / sum(entries) OVER (PARTITION BY store_id, week_start) * 100.0)::DOUBLE AS share_pct
  FROM (SELECT store_id, week_start, zone_id, count(*) FILTER (WHERE event_type = 'entry') AS entries,
               -- doubles as whole numbers of 2**-60, which add up exactly
               sum((duration_s * 2::DOUBLE ** 60)::HUGEINT) FILTER (WHERE event_type = 'linger' AND NOT isnan(duration_s))::DOUBLE
                 / 2::DOUBLE ** 60 / count(duration_s) FILTER (WHERE event_type = 'linger' AND NOT isnan(duration_s)) AS dwell
        FROM weekly_events GROUP BY ALL)
  WHERE entries > 0
),
by_demographic AS (
  SELECT store_id, week_start, gender, age_range, count(*)::BIGINT AS journeys,
         printf('%.1f', sum(epoch_us(exit_ts) - epoch_us(entry_ts)) / count(*) / 1e6)::DOUBLE AS avg_duration_s
  FROM journeys WHERE gender IS NOT NULL AND age_range IS NOT NULL GROUP BY ALL
),
path_counts AS (
  SELECT store_id, week_start, num_zone_visits, zone_sequence AS sequence, count(*)::BIGINT AS count
  FROM journeys GROUP BY ALL
),
top_sequences AS (
  SELECT store_id, week_start, rank::INTEGER AS rank, sequence, count
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, week_start ORDER BY count DESC, sequence) AS rank
        FROM (SELECT store_id, week_start, sequence, sum(count)::BIGINT AS count
              FROM path_counts GROUP BY store_id, week_start, sequence))
  WHERE rank <= 10
)
"""

PERIOD_SQL = METRICS_SQL + "SELECT store_id, week_start, start, \"end\", days FROM period"

VOLUME_SQL = METRICS_SQL + """
SELECT store_id, week_start, total_events, total_journeys, completed_journeys, completion_rate FROM volume
"""

DAILY_PEAK_HOUR_SQL = METRICS_SQL + "SELECT store_id, date, peak_hour, journeys FROM daily_peak_hour"

BY_DAY_SQL = METRICS_SQL + "SELECT store_id, week_start, date, journeys, avg_duration_s, peak_hour FROM by_day"

BY_HOUR_SQL = METRICS_SQL + "SELECT store_id, week_start, hour, journey_count FROM by_hour"

BY_ZONE_SQL = METRICS_SQL + "SELECT store_id, week_start, zone_id, entries, avg_dwell_s, share_pct FROM by_zone"

BY_DEMOGRAPHIC_SQL = METRICS_SQL + """
SELECT store_id, week_start, gender, age_range, journeys, avg_duration_s FROM by_demographic
"""

TOP_SEQUENCES_SQL = METRICS_SQL + "SELECT store_id, week_start, rank, sequence, count FROM top_sequences"

TOP_PATHS_BY_LENGTH_SQL = METRICS_SQL + """
SELECT store_id, week_start, num_zone_visits AS path_length, rank::INTEGER AS rank, sequence, count
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, week_start, num_zone_visits
                                   ORDER BY count DESC, sequence) AS rank
      FROM path_counts WHERE num_zone_visits BETWEEN 2 AND 4)
WHERE rank <= 10
"""

WEEKDAY_HOUR_PEAK_SQL = METRICS_SQL + """
SELECT store_id, weekday, hour, journeys, weeks, journeys / weeks AS avg_per_week
FROM (SELECT store_id, isodow(entry_ts)::INTEGER AS weekday, hour(entry_ts)::INTEGER AS hour,
             count(*)::BIGINT AS journeys, count(DISTINCT week_start)::BIGINT AS weeks
      FROM journeys GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY journeys DESC, weekday, hour) = 1
"""

CLOSE_REASON_MIX_SQL = METRICS_SQL + """
SELECT store_id, week_start, close_reason, count(*)::BIGINT AS journeys,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id, week_start) * 100.0 AS share_pct
FROM journeys GROUP BY store_id, week_start, close_reason
"""

CONFIDENCE_MIX_SQL = METRICS_SQL + """
SELECT store_id, week_start, stitch_confidence, count(*)::BIGINT AS journeys,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id, week_start) * 100.0 AS share_pct,
       median(max_gap_s) AS median_max_gap_s
FROM journeys GROUP BY store_id, week_start, stitch_confidence
"""

ZONE_DEMOGRAPHIC_SKEW_SQL = METRICS_SQL + """
SELECT store_id, week_start, zone_id, gender, age_range, entries,
       entries / sum(entries) OVER (PARTITION BY store_id, week_start, zone_id) * 100.0 AS zone_share_pct,
       sum(entries) OVER (PARTITION BY store_id, week_start, gender, age_range)
         / sum(entries) OVER (PARTITION BY store_id, week_start) * 100.0 AS store_share_pct,
       entries / sum(entries) OVER (PARTITION BY store_id, week_start, zone_id) * 100.0
         - sum(entries) OVER (PARTITION BY store_id, week_start, gender, age_range)
         / sum(entries) OVER (PARTITION BY store_id, week_start) * 100.0 AS delta_pp
FROM (SELECT store_id, week_start, zone_id, gender, age_range, count(*)::BIGINT AS entries
      FROM weekly_events
      WHERE event_type = 'entry' AND gender IS NOT NULL AND age_range IS NOT NULL GROUP BY ALL)
"""
