"""Journey quality scores, endpoint inference, anomaly flags and the linger sensitivity sweep.

Percentages are rounded to 2 dp half-even on the exact value and are 0.0 for an
empty scope. All scores are per-scope aggregates; the sweep stitches every linger
window in one job with the window as a run column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import round_half_even, seconds_between
from footfall.operators.metrics import METRICS_SQL, events_by_week, scope_of
from footfall.operators.stitching import journeys_sql
from footfall.params import QualityParams, StitchParams, SweepParams


def _pct(part: F.Column, total: F.Column) -> F.Column:
    return F.when(total > 0, round_half_even(part / total * F.lit(100.0), 2)).otherwise(F.lit(0.0))


def is_consistent(entry_ts: F.Column, exit_ts: F.Column, duration: F.Column) -> F.Column:
    """Times in order, duration non-negative and within 1 s of exit minus entry (null counts as not)."""
    ok = (entry_ts <= exit_ts) & (duration >= 0) & (F.abs(duration - seconds_between(entry_ts, exit_ts)) < 1)
    return F.coalesce(ok, F.lit(False))


def consistency(journeys: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Share of journeys whose times and stored duration agree, per scope."""
    s = journeys.groupBy(*scope_of(by)).agg(
        F.count_if(is_consistent(F.col("entry_ts"), F.col("exit_ts"), F.col("duration_s_total"))).alias("consistent_journeys"),
        F.count(F.lit(1)).alias("total_journeys"),
    )
    return s.withColumn("pct", _pct(F.col("consistent_journeys"), F.col("total_journeys")))


def coverage(clean: DataFrame, journeys: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Share of clean detections (week of their timestamp) that journeys (week of entry) account for."""
    scope = scope_of(by)
    ev = events_by_week(clean).groupBy(*scope).agg(
        F.count(F.lit(1)).alias("total_events"), F.lit(0).cast("long").alias("events_assigned")
    )
    jr = journeys.groupBy(*scope).agg(
        F.lit(0).cast("long").alias("total_events"), F.sum("num_events").cast("long").alias("events_assigned")
    )
    c = ev.unionByName(jr).groupBy(*scope).agg(
        F.sum("total_events").alias("total_events"), F.sum("events_assigned").alias("events_assigned")
    )
    return c.withColumn("pct", _pct(F.col("events_assigned"), F.col("total_events")))


def _mode(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Most frequent non-empty value per key; the smallest value wins ties."""
    counts = df.filter(F.col(value).isNotNull() & (F.col(value) != "")).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.groupBy(*keys).agg(F.min_by(value, F.struct(-F.col("n"), F.col(value))).alias(name))


def infer_endpoints(
    journeys: DataFrame, stores: DataFrame, by: Sequence[str] = ("store_id",), params: QualityParams = QualityParams()
) -> DataFrame:
    """Entry and checkout zone per scope: fixed by parameter, else the store's configured zone,
    else the most common first zone of all journeys and last zone of completed ones."""
    scope = scope_of(by)
    j = journeys.withColumn("first_zone", F.split_part("zone_sequence", F.lit(">"), F.lit(1))).withColumn(
        "last_zone", F.split_part("zone_sequence", F.lit(">"), F.lit(-1))
    )
    scopes = j.select(*scope).distinct()
    firsts = _mode(j, scope, "first_zone", "mode_entry")
    lasts = _mode(j.filter("completed"), scope, "last_zone", "mode_checkout")
    configured = stores.select(*by, F.col("entry_zone").alias("cfg_entry"), F.col("checkout_zone").alias("cfg_checkout"))
    e = scopes.join(firsts, scope, "left").join(lasts, scope, "left").join(configured, list(by), "left")
    entry = F.coalesce(F.lit(params.zone_entry).cast("string"), F.col("cfg_entry"), F.col("mode_entry"))
    checkout = F.coalesce(F.lit(params.zone_checkout).cast("string"), F.col("cfg_checkout"), F.col("mode_checkout"))
    return e.select(*scope, entry.alias("zone_entry"), checkout.alias("zone_checkout"))


def completeness(journeys: DataFrame, endpoints: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Share of journeys completed and running from the entry zone to the checkout zone."""
    scope = scope_of(by)
    j = journeys.join(endpoints, scope, "left")
    complete = (
        F.col("completed")
        & (F.split_part("zone_sequence", F.lit(">"), F.lit(1)) == F.col("zone_entry"))
        & (F.split_part("zone_sequence", F.lit(">"), F.lit(-1)) == F.col("zone_checkout"))
    )
    s = j.groupBy(*scope).agg(
        F.count_if(F.coalesce(complete, F.lit(False))).alias("complete_journeys"),
        F.count(F.lit(1)).alias("total_journeys"),
        F.any_value("zone_entry").alias("zone_entry"),
        F.any_value("zone_checkout").alias("zone_checkout"),
    )
    unknown = F.col("zone_entry").isNull() | F.col("zone_checkout").isNull()
    return s.select(
        *scope,
        F.when(unknown, F.lit(0).cast("long")).otherwise(F.col("complete_journeys")).alias("complete_journeys"),
        "total_journeys",
        F.when(unknown, F.lit(0.0)).otherwise(_pct(F.col("complete_journeys"), F.col("total_journeys"))).alias("pct"),
        "zone_entry",
        "zone_checkout",
        F.when(unknown, F.lit("entry or checkout zone unknown")).alias("note"),
    )


def anomaly_flags(
    journeys: DataFrame, stitch_params: StitchParams = StitchParams(), params: QualityParams = QualityParams()
) -> DataFrame:
    """Journeys with four flags and their OR: low confidence, non-positive duration, huge gap, few events.

    A null value raises no flag.
    """
    gap_limit = stitch_params.stale_s * params.anomaly_gap_ratio
    flags = {
        "low_confidence": F.col("stitch_confidence") == "low",
        "non_positive": F.col("duration_s_total") <= 0,
        "big_gap": F.col("max_gap_s") >= F.lit(gap_limit),
        "few_events": F.col("num_events") < F.lit(params.anomaly_min_events),
    }
    out = journeys
    for name, cond in flags.items():
        out = out.withColumn(name, F.coalesce(cond, F.lit(False)))
    return out.withColumn(
        "anomalous", F.col("low_confidence") | F.col("non_positive") | F.col("big_gap") | F.col("few_events")
    )


def flag_anomalies(
    journeys: DataFrame,
    by: Sequence[str] = ("store_id",),
    stitch_params: StitchParams = StitchParams(),
    params: QualityParams = QualityParams(),
) -> DataFrame:
    """One row per journey with its anomaly flags."""
    return anomaly_flags(journeys, stitch_params, params).select(
        "journey_id", *by, "low_confidence", "non_positive", "big_gap", "few_events", "anomalous"
    )


def anomaly_rules_text(stitch_params: StitchParams = StitchParams(), params: QualityParams = QualityParams()) -> list[str]:
    """The anomaly rules as text, in the order they are applied."""
    limit = stitch_params.stale_s * params.anomaly_gap_ratio
    return [
        "stitch_confidence == 'low'",
        "duration_s_total <= 0",
        f"max_gap_s >= {limit:.0f}s ({params.anomaly_gap_ratio * 100:.0f}% of stale_timeout)",
        f"num_events < {params.anomaly_min_events}",
    ]


def anomaly_rate(
    journeys: DataFrame,
    by: Sequence[str] = ("store_id",),
    stitch_params: StitchParams = StitchParams(),
    params: QualityParams = QualityParams(),
) -> DataFrame:
    """Share of anomalous journeys per scope, with the rules applied as text."""
    f = anomaly_flags(journeys, stitch_params, params)
    s = f.groupBy(*scope_of(by)).agg(
        F.count_if("anomalous").alias("anomalous_journeys"), F.count(F.lit(1)).alias("total_journeys")
    )
    rules = F.array(*[F.lit(r) for r in anomaly_rules_text(stitch_params, params)])
    return s.withColumn("pct", _pct(F.col("anomalous_journeys"), F.col("total_journeys"))).withColumn(
        "rules_applied", rules
    )


def import_past_journeys(raw: DataFrame) -> DataFrame:
    """Type exported journey rows: parse times with their offsets, map 'True'/'False', drop exact repeats.

    Rows are typed, not repaired; ``valid`` is false when exit_ts, duration or
    completed is missing or the journey ends before it starts.
    """
    rows = raw.dropDuplicates(["run_id", "journey_id"])
    typed = (
        rows.withColumn("entry_ts", F.col("entry_ts").try_cast("timestamp"))
        .withColumn("exit_ts", F.col("exit_ts").try_cast("timestamp"))
        .withColumn(
            "completed",
            F.when(F.col("completed") == "True", F.lit(True)).when(F.col("completed") == "False", F.lit(False)),
        )
    )
    valid = ~(
        F.col("exit_ts").isNull()
        | F.col("duration_s_total").isNull()
        | F.col("completed").isNull()
        | F.coalesce(F.col("exit_ts") < F.col("entry_ts"), F.lit(False))
    )
    return typed.withColumn("valid", valid).select(
        "run_id", "journey_id", "store_id", "gender", "age_range", "entry_ts", "exit_ts", "duration_s_total",
        "zone_sequence", "num_events", "num_zone_visits", "completed", "close_reason", "stitch_confidence",
        "max_gap_s", "valid",
    )


def past_journey_quality(
    typed: DataFrame, stitch_params: StitchParams = StitchParams(), params: QualityParams = QualityParams()
) -> DataFrame:
    """Consistency and anomaly rates per export run and store."""
    f = anomaly_flags(typed, stitch_params, params)
    s = f.groupBy("run_id", "store_id").agg(
        F.count(F.lit(1)).alias("total_journeys"),
        F.count_if(is_consistent(F.col("entry_ts"), F.col("exit_ts"), F.col("duration_s_total"))).alias(
            "consistent_journeys"
        ),
        F.count_if("anomalous").alias("anomalous_journeys"),
    )
    return s.select(
        "run_id", "store_id", "total_journeys", "consistent_journeys",
        _pct(F.col("consistent_journeys"), F.col("total_journeys")).alias("consistency_pct"),
        "anomalous_journeys", _pct(F.col("anomalous_journeys"), F.col("total_journeys")).alias("anomaly_pct"),
    )


def sensitivity_summary(journeys: DataFrame, by: Sequence[str] = ("store_id",), sweep: SweepParams = SweepParams()) -> DataFrame:
    """Per scope and linger window: totals, completion rate, low-confidence share and change against the base window.

    ``journeys`` holds the journeys of every swept window, tagged by ``linger_window``.
    """
    scope = scope_of(by)
    s = journeys.groupBy(*scope, "linger_window").agg(
        F.count(F.lit(1)).alias("total_journeys"),
        F.count_if("completed").alias("completed_journeys"),
        F.count_if(F.col("stitch_confidence") == "low").alias("low"),
    )
    base = F.max(F.when(F.col("linger_window") == F.lit(float(sweep.base_linger)), F.col("total_journeys"))).over(
        Window.partitionBy(*scope)
    )
    return s.select(
        *scope,
        F.col("linger_window").cast("int").alias("linger_window"),
        "total_journeys",
        "completed_journeys",
        F.when(F.col("total_journeys") > 0, round_half_even(F.col("completed_journeys") / F.col("total_journeys"), 4))
        .otherwise(F.lit(0.0))
        .alias("completion_rate"),
        _pct(F.col("low"), F.col("total_journeys")).alias("low_confidence_pct"),
        (F.col("total_journeys") - base).alias("delta_journeys_vs_base"),
    )


# The same scores stated in DuckDB SQL over the raw tables; tests compare the Spark jobs with them.
CONSISTENCY_SQL = METRICS_SQL + """
SELECT store_id, week_start, consistent_journeys, total_journeys,
       CASE WHEN total_journeys > 0 THEN printf('%.2f', consistent_journeys / total_journeys * 100.0)::DOUBLE
            ELSE 0.0 END AS pct
FROM (SELECT store_id, week_start,
             count(*) FILTER (WHERE entry_ts <= exit_ts AND duration_s_total >= 0
                              AND abs(duration_s_total - (epoch_us(exit_ts) - epoch_us(entry_ts)) / 1e6) < 1)::BIGINT
               AS consistent_journeys,
             count(*)::BIGINT AS total_journeys
      FROM journeys GROUP BY store_id, week_start)
"""

COVERAGE_SQL = METRICS_SQL + """
SELECT coalesce(e.store_id, j.store_id) AS store_id, coalesce(e.week_start, j.week_start) AS week_start,
       coalesce(e.n, 0)::BIGINT AS total_events, coalesce(j.assigned, 0)::BIGINT AS events_assigned,
       CASE WHEN coalesce(e.n, 0) > 0 THEN printf('%.2f', coalesce(j.assigned, 0) / e.n * 100.0)::DOUBLE
            ELSE 0.0 END AS pct
FROM (SELECT store_id, week_start, count(*) AS n FROM weekly_events GROUP BY ALL) e
FULL JOIN (SELECT store_id, week_start, sum(num_events) AS assigned FROM journeys GROUP BY ALL) j
  ON e.store_id = j.store_id AND e.week_start = j.week_start
"""

ENDPOINTS_SQL = METRICS_SQL + """,
ends AS (
  SELECT store_id, week_start, completed, split_part(zone_sequence, '>', 1) AS first_zone,
         string_split(zone_sequence, '>')[-1] AS last_zone
  FROM journeys
),
first_modes AS (
  SELECT store_id, week_start, first_zone AS zone
  FROM (SELECT store_id, week_start, first_zone, count(*) AS n FROM ends
        WHERE first_zone IS NOT NULL AND first_zone <> '' GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY store_id, week_start ORDER BY n DESC, first_zone) = 1
),
last_modes AS (
  SELECT store_id, week_start, last_zone AS zone
  FROM (SELECT store_id, week_start, last_zone, count(*) AS n FROM ends
        WHERE completed AND last_zone IS NOT NULL AND last_zone <> '' GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY store_id, week_start ORDER BY n DESC, last_zone) = 1
),
endpoints AS (
  SELECT s.store_id, s.week_start, coalesce(st.entry_zone, f.zone) AS zone_entry,
         coalesce(st.checkout_zone, l.zone) AS zone_checkout
  FROM (SELECT DISTINCT store_id, week_start FROM journeys) s
  LEFT JOIN first_modes f ON f.store_id = s.store_id AND f.week_start = s.week_start
  LEFT JOIN last_modes l ON l.store_id = s.store_id AND l.week_start = s.week_start
  LEFT JOIN stores st ON st.store_id = s.store_id
)
"""

INFER_ENDPOINTS_SQL = ENDPOINTS_SQL + "SELECT store_id, week_start, zone_entry, zone_checkout FROM endpoints"

COMPLETENESS_SQL = ENDPOINTS_SQL + """
SELECT store_id, week_start,
       CASE WHEN unknown THEN 0 ELSE complete_journeys END::BIGINT AS complete_journeys,
       total_journeys,
       CASE WHEN unknown THEN 0.0 WHEN total_journeys > 0
            THEN printf('%.2f', complete_journeys / total_journeys * 100.0)::DOUBLE ELSE 0.0 END AS pct,
       zone_entry, zone_checkout,
       CASE WHEN unknown THEN 'entry or checkout zone unknown' END AS note
FROM (SELECT j.store_id, j.week_start,
             count(*) FILTER (WHERE j.completed AND split_part(j.zone_sequence, '>', 1) = e.zone_entry
                              AND string_split(j.zone_sequence, '>')[-1] = e.zone_checkout) AS complete_journeys,
             count(*)::BIGINT AS total_journeys,
             any_value(e.zone_entry) AS zone_entry, any_value(e.zone_checkout) AS zone_checkout,
             any_value(e.zone_entry) IS NULL OR any_value(e.zone_checkout) IS NULL AS unknown
      FROM journeys j JOIN endpoints e ON e.store_id = j.store_id AND e.week_start = j.week_start
      GROUP BY j.store_id, j.week_start)
"""

_FLAGS = """
SELECT *, low_confidence OR non_positive OR big_gap OR few_events AS anomalous
FROM (SELECT *, coalesce(stitch_confidence = 'low', false) AS low_confidence,
             coalesce(duration_s_total <= 0, false) AS non_positive,
             coalesce(max_gap_s >= 1620, false) AS big_gap,
             coalesce(num_events < 2, false) AS few_events
      FROM {source})
"""

FLAG_ANOMALIES_SQL = METRICS_SQL + """
SELECT journey_id, store_id, low_confidence, non_positive, big_gap, few_events, anomalous
FROM (""" + _FLAGS.format(source="journeys") + ")"

ANOMALY_RATE_SQL = METRICS_SQL + """
SELECT store_id, week_start, anomalous_journeys, total_journeys,
       CASE WHEN total_journeys > 0 THEN printf('%.2f', anomalous_journeys / total_journeys * 100.0)::DOUBLE
            ELSE 0.0 END AS pct,
       ['stitch_confidence == ''low''', 'duration_s_total <= 0', 'max_gap_s >= 1620s (90% of stale_timeout)',
        'num_events < 2'] AS rules_applied
FROM (SELECT store_id, week_start, count(*) FILTER (WHERE anomalous)::BIGINT AS anomalous_journeys,
             count(*)::BIGINT AS total_journeys
      FROM (""" + _FLAGS.format(source="journeys") + """) GROUP BY store_id, week_start)
"""

IMPORT_PAST_JOURNEYS_SQL = """
WITH typed AS (
  SELECT DISTINCT run_id, journey_id, store_id, gender, age_range,
         TRY_CAST(entry_ts AS TIMESTAMPTZ) AS entry_ts, TRY_CAST(exit_ts AS TIMESTAMPTZ) AS exit_ts,
         duration_s_total, zone_sequence, num_events, num_zone_visits,
         CASE completed WHEN 'True' THEN true WHEN 'False' THEN false END AS completed,
         close_reason, stitch_confidence, max_gap_s
  FROM past_journeys
)
SELECT *, NOT (exit_ts IS NULL OR duration_s_total IS NULL OR completed IS NULL
               OR coalesce(exit_ts < entry_ts, false)) AS valid
FROM typed
"""

PAST_JOURNEY_QUALITY_SQL = """
WITH typed AS (
  SELECT DISTINCT run_id, journey_id, store_id, TRY_CAST(entry_ts AS TIMESTAMPTZ) AS entry_ts,
         TRY_CAST(exit_ts AS TIMESTAMPTZ) AS exit_ts, duration_s_total, num_events, stitch_confidence, max_gap_s
  FROM past_journeys
), flagged AS (""" + _FLAGS.format(source="typed") + """)
SELECT run_id, store_id, total_journeys, consistent_journeys,
       printf('%.2f', consistent_journeys / total_journeys * 100.0)::DOUBLE AS consistency_pct,
       anomalous_journeys, printf('%.2f', anomalous_journeys / total_journeys * 100.0)::DOUBLE AS anomaly_pct
FROM (SELECT run_id, store_id, count(*)::BIGINT AS total_journeys,
             count(*) FILTER (WHERE entry_ts <= exit_ts AND duration_s_total >= 0
                              AND abs(duration_s_total - (epoch_us(exit_ts) - epoch_us(entry_ts)) / 1e6) < 1)::BIGINT
               AS consistent_journeys,
             count(*) FILTER (WHERE anomalous)::BIGINT AS anomalous_journeys
      FROM flagged GROUP BY run_id, store_id)
"""


def _sweep_counts_sql(linger_s: int) -> str:
    return "SELECT * FROM (" + journeys_sql(linger_s) + f"""
SELECT store_id, week_start, {linger_s} AS linger_window, count(*) AS total,
       count(*) FILTER (WHERE completed) AS completed, count(*) FILTER (WHERE stitch_confidence = 'low') AS low
FROM journeys GROUP BY store_id, week_start)"""


SENSITIVITY_SWEEP_SQL = (
    "WITH sweep AS ("
    + "\nUNION ALL\n".join(_sweep_counts_sql(w) for w in (300, 600, 900))
    + """)
SELECT store_id, week_start, linger_window::INTEGER AS linger_window, total::BIGINT AS total_journeys,
       completed::BIGINT AS completed_journeys,
       CASE WHEN total > 0 THEN printf('%.4f', completed / total)::DOUBLE ELSE 0.0 END AS completion_rate,
       CASE WHEN total > 0 THEN printf('%.2f', low / total * 100.0)::DOUBLE ELSE 0.0 END AS low_confidence_pct,
       (total - max(total) FILTER (WHERE linger_window = 600) OVER (PARTITION BY store_id, week_start))::BIGINT
         AS delta_journeys_vs_base
FROM sweep
"""
)
