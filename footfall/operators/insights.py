"""Rule-based insights over the rounded weekly metrics.

Each rule reads one flat metrics table, gives at most one row per scope, and picks
its extreme with ``min_by``/``max_by`` over a struct so the smallest key wins ties
(hours numerically, zones and buckets as binary strings). Headlines show numbers
with Python-style rounding of the exact binary value (``format_number``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import exact_mean, fixed_text, round_half_even, shortest_decimal_text
from footfall.operators.metrics import METRICS_SQL, scope_of
from footfall.params import InsightParams
from footfall.schemas import EVIDENCE

# Rule ids, types and confidence labels, in rule order.
RULES = [
    ("I001", "peak_hour", "high"),
    ("I002", "quiet_hour", "high"),
    ("I003", "hot_zone", "high"),
    ("I004", "sticky_zone", "medium"),
    ("I005", "bounce_zone", "medium"),
    ("I006", "demographic_skew", "high"),
    ("I007", "common_path", "high"),
]
_RULE = {rid: (rtype, conf) for rid, rtype, conf in RULES}


def _labels(rule_id: str) -> list[F.Column]:
    rtype, conf = _RULE[rule_id]
    return [F.lit(rule_id).alias("id"), F.lit(rtype).alias("type")]


def _confidence(rule_id: str) -> F.Column:
    return F.lit(_RULE[rule_id][1]).alias("confidence")


def _hh(hour: F.Column) -> F.Column:
    return F.format_string("%02d", hour)


def insight_peak_hour(by_hour: DataFrame, by: Sequence[str] = ("store_id",), params: InsightParams = InsightParams()) -> DataFrame:
    """Busiest hour when its journeys reach multiplier x the mean over the hours present."""
    scope = scope_of(by)
    peak = F.max_by(F.struct("hour", "journey_count"), F.struct(F.col("journey_count"), -F.col("hour")))
    s = by_hour.groupBy(*scope).agg(peak.alias("p"), F.avg("journey_count").alias("mean"))
    s = s.filter(F.col("p.journey_count") >= F.lit(params.peak_hour_multiplier) * F.col("mean"))
    hour, count = F.col("p.hour"), F.col("p.journey_count")
    headline = F.format_string(
        "Hour %s:00 is the busiest hour (%d journeys vs weekly avg %s)", _hh(hour), count, fixed_text(F.col("mean"), 0)
    )
    refs = F.array(
        F.format_string("by_hour[%d].journey_count", hour), F.lit("volume.total_journeys")
    )
    return s.select(
        *scope, *_labels("I001"), headline.alias("headline"), hour.alias("hour"), count.alias("journeys"),
        round_half_even(F.col("mean"), 1).alias("weekly_avg"), refs.alias("metric_refs"), _confidence("I001"),
    )


def insight_quiet_hour(by_hour: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Least busy hour among the hours with journeys."""
    scope = scope_of(by)
    s = by_hour.groupBy(*scope).agg(F.min(F.struct("journey_count", "hour")).alias("q"))
    hour, count = F.col("q.hour"), F.col("q.journey_count")
    headline = F.format_string("Hour %s:00 is the quietest hour (%d journeys)", _hh(hour), count)
    refs = F.array(F.format_string("by_hour[%d].journey_count", hour))
    return s.select(
        *scope, *_labels("I002"), headline.alias("headline"), hour.alias("hour"), count.alias("journeys"),
        refs.alias("metric_refs"), _confidence("I002"),
    )


def insight_hot_zone(by_zone: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Zone with the most entry detections."""
    scope = scope_of(by)
    best = F.min_by(F.struct("zone_id", "entries", "share_pct"), F.struct(-F.col("entries"), F.col("zone_id")))
    s = by_zone.groupBy(*scope).agg(best.alias("z"))
    zone, entries, share = F.col("z.zone_id"), F.col("z.entries"), F.col("z.share_pct")
    headline = F.format_string(
        "Zone %s has the most entries (%d, %s%% of total)", zone, entries, shortest_decimal_text(share, 2)
    )
    refs = F.array(F.format_string("by_zone[%s].entries", zone), F.format_string("by_zone[%s].share_pct", zone))
    return s.select(
        *scope, *_labels("I003"), headline.alias("headline"), zone.alias("zone_id"), entries.alias("journeys"),
        share.alias("share_pct"), refs.alias("metric_refs"), _confidence("I003"),
    )


def insight_sticky_zone(by_zone: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Zone with the highest mean dwell, when above the unweighted mean of all zones' dwells."""
    scope = scope_of(by)
    best = F.min_by(F.struct("zone_id", "avg_dwell_s"), F.struct(-F.col("avg_dwell_s"), F.col("zone_id")))
    s = by_zone.groupBy(*scope).agg(best.alias("z"), exact_mean("avg_dwell_s").alias("mean"))
    s = s.filter(F.col("z.avg_dwell_s") > F.col("mean"))
    zone, dwell = F.col("z.zone_id"), F.col("z.avg_dwell_s")
    headline = F.format_string(
        "Zone %s has the highest avg dwell (%ss vs network avg %ss)", zone, fixed_text(dwell, 0), fixed_text(F.col("mean"), 0)
    )
    refs = F.array(F.format_string("by_zone[%s].avg_dwell_s", zone))
    return s.select(
        *scope, *_labels("I004"), headline.alias("headline"), zone.alias("zone_id"), dwell.alias("avg_dwell_s"),
        round_half_even(F.col("mean"), 1).alias("weekly_avg"), refs.alias("metric_refs"), _confidence("I004"),
    )


def insight_bounce_zone(by_zone: DataFrame, by: Sequence[str] = ("store_id",), params: InsightParams = InsightParams()) -> DataFrame:
    """Busiest zone among those with more entries than the mean and almost no dwell."""
    scope = scope_of(by)
    z = by_zone.withColumn("mean_entries", F.avg("entries").over(Window.partitionBy(*scope)))
    z = z.filter((F.col("avg_dwell_s") < F.lit(params.bounce_dwell_max_s)) & (F.col("entries") > F.col("mean_entries")))
    best = F.min_by(F.struct("zone_id", "entries", "avg_dwell_s"), F.struct(-F.col("entries"), F.col("zone_id")))
    s = z.groupBy(*scope).agg(best.alias("z"))
    zone, entries, dwell = F.col("z.zone_id"), F.col("z.entries"), F.col("z.avg_dwell_s")
    headline = F.format_string(
        "Zone %s has high traffic (%d entries) but very low dwell (%ss) — possible layout or signage issue",
        zone, entries, fixed_text(dwell, 0),
    )
    refs = F.array(F.format_string("by_zone[%s].entries", zone), F.format_string("by_zone[%s].avg_dwell_s", zone))
    return s.select(
        *scope, *_labels("I005"), headline.alias("headline"), zone.alias("zone_id"), entries.alias("journeys"),
        dwell.alias("avg_dwell_s"), refs.alias("metric_refs"), _confidence("I005"),
    )


def insight_demographic_skew(by_demographic: DataFrame, by: Sequence[str] = ("store_id",), params: InsightParams = InsightParams()) -> DataFrame:
    """First bucket in (gender, age_range) order whose share departs from an even split by skew_pp or more."""
    scope = scope_of(by)
    whole = Window.partitionBy(*scope)
    d = (
        by_demographic.withColumn("total", F.sum("journeys").over(whole))
        .withColumn("expected", F.lit(100.0) / F.count(F.lit(1)).over(whole))
        .withColumn("share", F.col("journeys") / F.col("total") * F.lit(100.0))
        .withColumn("delta", F.abs(F.col("share") - F.col("expected")))
        .filter(F.col("delta") >= F.lit(params.demographic_skew_pp))
    )
    first = F.min_by(
        F.struct("gender", "age_range", "journeys", "share", "delta", "expected"), F.struct("gender", "age_range")
    )
    s = d.groupBy(*scope).agg(first.alias("b"))
    headline = F.format_string(
        "%s / %s accounts for %s%% of journeys (expected ~%s%%)",
        F.col("b.gender"), F.col("b.age_range"), fixed_text(F.col("b.share"), 1), fixed_text(F.col("b.expected"), 1),
    )
    refs = F.array(F.lit("by_demographic"), F.lit("volume.total_journeys"))
    return s.select(
        *scope, *_labels("I006"), headline.alias("headline"), F.col("b.gender").alias("gender"),
        F.col("b.age_range").alias("age_range"), F.col("b.journeys").alias("journeys"),
        round_half_even(F.col("b.share"), 1).alias("share_pct"), round_half_even(F.col("b.delta"), 1).alias("delta_pp"),
        refs.alias("metric_refs"), _confidence("I006"),
    )


def insight_common_path(top_sequences: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """The scope's most common whole journey path (rank 1 of top_sequences)."""
    scope = scope_of(by)
    s = top_sequences.filter(F.col("rank") == 1)
    headline = F.format_string("Most common journey path is '%s' (%d occurrences)", F.col("sequence"), F.col("count"))
    refs = F.array(F.lit("top_sequences[0].sequence"), F.lit("top_sequences[0].count"))
    return s.select(
        *scope, *_labels("I007"), headline.alias("headline"), "sequence", "count", refs.alias("metric_refs"),
        _confidence("I007"),
    )


def _as_finding(rule: DataFrame, scope: list[str]) -> DataFrame:
    """Put a rule's evidence columns into the shared sparse evidence struct."""
    fields = [
        (F.col(f.name) if f.name in rule.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in EVIDENCE.fields
    ]
    return rule.select(*scope, "id", "type", "headline", F.struct(*fields).alias("evidence"), "metric_refs", "confidence")


def detect_insights(
    by_hour: DataFrame,
    by_zone: DataFrame,
    by_demographic: DataFrame,
    top_sequences: DataFrame,
    by: Sequence[str] = ("store_id",),
    params: InsightParams = InsightParams(),
) -> DataFrame:
    """All rules that fire, one row per scope and rule id, with evidence and cited metric paths."""
    scope = scope_of(by)
    rules = [
        insight_peak_hour(by_hour, by, params),
        insight_quiet_hour(by_hour, by),
        insight_hot_zone(by_zone, by),
        insight_sticky_zone(by_zone, by),
        insight_bounce_zone(by_zone, by, params),
        insight_demographic_skew(by_demographic, by, params),
        insight_common_path(top_sequences, by),
    ]
    out = _as_finding(rules[0], scope)
    for r in rules[1:]:
        out = out.unionByName(_as_finding(r, scope))
    return out


def audit_metric_refs(insights: DataFrame, metrics: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Resolve every cited metric path of every insight against its scope's metrics document.

    Paths: 'block' names a block; 'block.field' a field of period or volume;
    'list[K].field' the by_hour, by_zone or by_day entry whose key equals K;
    'top_sequences[i].field' the i-th entry. ``value`` is the cited value as text
    (null for whole blocks or unresolved paths).
    """
    scope = scope_of(by)
    refs = insights.select(*scope, "id", F.posexplode("metric_refs").alias("position", "path"))
    parsed = refs.withColumn("block", F.regexp_extract("path", r"^([A-Za-z_]+)", 1)).withColumn(
        "index", F.regexp_extract("path", r"^[A-Za-z_]+\[([^\]]*)\]", 1)
    ).withColumn("field", F.regexp_extract("path", r"\.([A-Za-z_]+)$", 1)).withColumn(
        "has_index", F.col("path").contains("[")
    )
    m = parsed.join(metrics, scope, "left")

    def pick(list_col: str, key: str, key_text: F.Column) -> F.Column:
        return F.filter(F.col(list_col), lambda e: e[key].cast("string") == key_text)

    def field_text(entry: F.Column, names: list[str]) -> F.Column:
        out = F.lit(None).cast("string")
        for name in names:
            out = F.when(F.col("field") == name, entry[name].cast("string")).otherwise(out)
        return out

    # a key or position that the document lacks resolves to nothing
    hour_e = F.try_element_at(pick("by_hour", "hour", F.col("index")), F.lit(1))
    zone_e = F.try_element_at(pick("by_zone", "zone_id", F.col("index")), F.lit(1))
    day_e = F.try_element_at(pick("by_day", "date", F.col("index")), F.lit(1))
    pos = F.when(F.col("index").rlike(r"^[0-9]{1,9}$"), F.col("index").cast("int") + 1)
    seq_e = F.try_element_at(F.col("top_sequences"), pos)
    value = (
        F.when(F.col("metrics_present").isNull(), F.lit(None).cast("string"))
        .when(~F.col("has_index") & (F.col("field") == "") & F.col("block").isin(
            "period", "volume", "by_day", "by_hour", "by_zone", "by_demographic", "top_sequences"), F.lit(None))
        .when(~F.col("has_index") & (F.col("block") == "period"), field_text(F.col("period"), ["start", "end", "days"]))
        .when(~F.col("has_index") & (F.col("block") == "volume"),
              field_text(F.col("volume"), ["total_events", "total_journeys", "completed_journeys", "completion_rate"]))
        .when(F.col("block") == "by_hour", field_text(hour_e, ["hour", "journey_count"]))
        .when(F.col("block") == "by_zone", field_text(zone_e, ["zone_id", "entries", "avg_dwell_s", "share_pct"]))
        .when(F.col("block") == "by_day", field_text(day_e, ["date", "journeys", "avg_duration_s", "peak_hour"]))
        .when(F.col("block") == "top_sequences", field_text(seq_e, ["sequence", "count"]))
    )
    whole_block = (
        ~F.col("has_index")
        & (F.col("field") == "")
        & (F.col("path") == F.col("block"))
        & F.col("block").isin("period", "volume", "by_day", "by_hour", "by_zone", "by_demographic", "top_sequences")
        & F.col("metrics_present").isNotNull()
    )
    return (
        m.withColumn("metrics_present", F.col("volume").isNotNull() | F.col("period").isNotNull())
        .withColumn("metrics_present", F.when(F.col("metrics_present"), F.lit(True)))
        .withColumn("value", value)
        .select(*scope, "id", F.col("position").cast("int").alias("position"), "path",
                (whole_block | F.col("value").isNotNull()).alias("resolved"), "value")
    )


# The same rules stated in DuckDB SQL over the raw tables (rules read the rounded metrics);
# tests compare the Spark jobs with them.
INSIGHT_PEAK_HOUR_SQL = METRICS_SQL + """
SELECT store_id, week_start, 'I001' AS id, 'peak_hour' AS type,
       printf('Hour %02d:00 is the busiest hour (%d journeys vs weekly avg %s)', hour, journey_count,
              printf('%.0f', mean)) AS headline,
       hour, journey_count AS journeys, printf('%.1f', mean)::DOUBLE AS weekly_avg,
       ['by_hour[' || hour || '].journey_count', 'volume.total_journeys'] AS metric_refs, 'high' AS confidence
FROM (SELECT *, avg(journey_count) OVER (PARTITION BY store_id, week_start) AS mean FROM by_hour
      QUALIFY row_number() OVER (PARTITION BY store_id, week_start ORDER BY journey_count DESC, hour) = 1)
WHERE journey_count >= 2.0 * mean
"""

INSIGHT_QUIET_HOUR_SQL = METRICS_SQL + """
SELECT store_id, week_start, 'I002' AS id, 'quiet_hour' AS type,
       printf('Hour %02d:00 is the quietest hour (%d journeys)', hour, journey_count) AS headline,
       hour, journey_count AS journeys, ['by_hour[' || hour || '].journey_count'] AS metric_refs, 'high' AS confidence
FROM by_hour
QUALIFY row_number() OVER (PARTITION BY store_id, week_start ORDER BY journey_count, hour) = 1
"""

INSIGHT_HOT_ZONE_SQL = METRICS_SQL + """
SELECT store_id, week_start, 'I003' AS id, 'hot_zone' AS type,
       printf('Zone %s has the most entries (%d, %s%% of total)', zone_id, entries, share_pct::VARCHAR) AS headline,
       zone_id, entries AS journeys, share_pct,
       ['by_zone[' || zone_id || '].entries', 'by_zone[' || zone_id || '].share_pct'] AS metric_refs,
       'high' AS confidence
FROM by_zone
QUALIFY row_number() OVER (PARTITION BY store_id, week_start ORDER BY entries DESC, zone_id) = 1
"""

INSIGHT_STICKY_ZONE_SQL = METRICS_SQL + """
SELECT store_id, week_start, 'I004' AS id, 'sticky_zone' AS type,
       printf('Zone %s has the highest avg dwell (%ss vs network avg %ss)', zone_id, printf('%.0f', avg_dwell_s),
              printf('%.0f', mean)) AS headline,
       zone_id, avg_dwell_s, printf('%.1f', mean)::DOUBLE AS weekly_avg,
       ['by_zone[' || zone_id || '].avg_dwell_s'] AS metric_refs, 'medium' AS confidence
FROM (SELECT *, (sum((avg_dwell_s * 2::DOUBLE ** 60)::HUGEINT) OVER s)::DOUBLE / 2::DOUBLE ** 60 / count(*) OVER s AS mean
      FROM by_zone WINDOW s AS (PARTITION BY store_id, week_start)
      QUALIFY row_number() OVER (PARTITION BY store_id, week_start ORDER BY avg_dwell_s DESC, zone_id) = 1)
WHERE avg_dwell_s > mean
"""

INSIGHT_BOUNCE_ZONE_SQL = METRICS_SQL + """
SELECT store_id, week_start, 'I005' AS id, 'bounce_zone' AS type,
       printf('Zone %s has high traffic (%d entries) but very low dwell (%ss) — possible layout or signage issue',
              zone_id, entries, printf('%.0f', avg_dwell_s)) AS headline,
       zone_id, entries AS journeys, avg_dwell_s,
       ['by_zone[' || zone_id || '].entries', 'by_zone[' || zone_id || '].avg_dwell_s'] AS metric_refs,
       'medium' AS confidence
FROM (SELECT *, avg(entries) OVER (PARTITION BY store_id, week_start) AS mean_entries FROM by_zone)
WHERE avg_dwell_s < 30 AND entries > mean_entries
QUALIFY row_number() OVER (PARTITION BY store_id, week_start ORDER BY entries DESC, zone_id) = 1
"""

INSIGHT_DEMOGRAPHIC_SKEW_SQL = METRICS_SQL + """
SELECT store_id, week_start, 'I006' AS id, 'demographic_skew' AS type,
       printf('%s / %s accounts for %s%% of journeys (expected ~%s%%)', gender, age_range, printf('%.1f', share),
              printf('%.1f', expected)) AS headline,
       gender, age_range, journeys, printf('%.1f', share)::DOUBLE AS share_pct,
       printf('%.1f', delta)::DOUBLE AS delta_pp, ['by_demographic', 'volume.total_journeys'] AS metric_refs,
       'high' AS confidence
FROM (SELECT *, abs(share - expected) AS delta
      FROM (SELECT *, journeys / sum(journeys) OVER s * 100.0 AS share, 100.0 / count(*) OVER s AS expected
            FROM by_demographic WINDOW s AS (PARTITION BY store_id, week_start)))
WHERE delta >= 15.0
QUALIFY row_number() OVER (PARTITION BY store_id, week_start ORDER BY gender, age_range) = 1
"""

INSIGHT_COMMON_PATH_SQL = METRICS_SQL + """
SELECT store_id, week_start, 'I007' AS id, 'common_path' AS type,
       printf('Most common journey path is ''%s'' (%d occurrences)', sequence, count) AS headline,
       sequence, count, ['top_sequences[0].sequence', 'top_sequences[0].count'] AS metric_refs, 'high' AS confidence
FROM top_sequences WHERE rank = 1
"""
