"""Named analyses over a data folder: each is a function of (spark, data_dir) returning a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Every function reads the
whole tables it needs; nothing is sampled or capped except where ranking the top
entries is the point of the analysis.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators import cleaning, insights, metrics, planning, quality, reports, stitching, traffic
from footfall.plans.run import FootfallRun
from footfall.session import configure, scratch_path, work_dir
from footfall.sources import tables


def _run(spark: SparkSession, data_dir: str, materialize: bool = True) -> FootfallRun:
    return FootfallRun(spark, data_dir, materialize=materialize)


# cleaning
def clean_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed, deduplicated detections that all later jobs read."""
    return _run(spark, data_dir, materialize=False).clean_lazy


def quarantined_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw detection rows that cleaning removed, with the reason."""
    configure(spark)
    return cleaning.quarantined_detections(tables.read_detections(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: raw rows read, kept, incomplete and duplicate."""
    configure(spark)
    return cleaning.ingest_summary(tables.read_detections(spark, data_dir))


# stitching
def assign_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean detection's journey (or none), its gap and its number of candidate journeys."""
    run = _run(spark, data_dir, materialize=False)
    return run.assignments.select("store_id", "event_id", "journey_key", "gap_s", "candidates")


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean detections that no journey accepted."""
    return _run(spark, data_dir, materialize=False).stitched.orphans()


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone visits of every journey, with enter and exit times, dwell and linger count."""
    v = _run(spark, data_dir, materialize=False).stitched.visits()
    return v.select("store_id", "journey_key", "visit_no", "zone_id", "enter_ts", "exit_ts", "dwell_s", "linger_events")


def zone_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each journey's ordered zone path and number of zone visits, from its zone visits."""
    v = _run(spark, data_dir, materialize=False).stitched.visits()
    return stitching.zone_sequences(v).select("store_id", "journey_key", "zone_sequence", "num_zone_visits")


def silent_visits(spark: SparkSession, data_dir: str, min_dwell_s: float = 300.0) -> DataFrame:
    """Long zone visits with no linger detection, a sign that cameras missed people."""
    v = _run(spark, data_dir, materialize=False).stitched.visits()
    return v.filter((F.col("dwell_s") >= min_dwell_s) & (F.col("linger_events") == 0)).select(
        "store_id", "journey_key", "visit_no", "zone_id", "enter_ts", "exit_ts", "dwell_s"
    )


def close_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each journey's close reason: exit, stale at the last idle sweep, or end of data."""
    j = _run(spark, data_dir, materialize=False).stitched.journeys
    return j.select("store_id", "journey_key", F.timestamp_micros("last_us").alias("last_ts"), "close_reason")


def stitch_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each journey's worst gap, whether any match was ambiguous, and its confidence label."""
    j = _run(spark, data_dir, materialize=False).stitched.journeys
    return j.select("store_id", "journey_key", "max_gap_s", "congested", "stitch_confidence")


def journey_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journey numbers J000001 onward in entry order across all stores."""
    run = _run(spark, data_dir, materialize=False)
    return stitching.journey_ranks(run.clean_lazy, run.stitch_params, run.by)


def stitch_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The journeys table: one row per clean entry."""
    return _run(spark, data_dir, materialize=False).journeys


# traffic
def store_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and average number of visitors in each store, hour by hour."""
    return traffic.store_occupancy(_run(spark, data_dir, materialize=False).journeys)


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from zone to zone per store-week, and where those who leave a zone go next."""
    return traffic.zone_flows(_run(spark, data_dir, materialize=False).stitched.visits())


def checkout_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store-week and zone: how many visitors go on to a checkout, and how many are last seen there."""
    visits = _run(spark, data_dir, materialize=False).stitched.visits()
    return traffic.checkout_conversion(visits, tables.read_zones(spark, data_dir))


def zone_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones that cameras report against the zones each store has registered."""
    return traffic.zone_register_check(_run(spark, data_dir).clean, tables.read_zones(spark, data_dir))


# planning
def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's weekly figures next to those of the week before."""
    run = _run(spark, data_dir)
    volumes = metrics.volume(run.clean, run.journeys_full)
    return planning.week_over_week(
        {"volume": volumes, "by_hour": run.by_hour, "by_zone": run.by_zone, "by_demographic": run.by_demographic}
    )


def visitor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors expected in each store for every hour of the coming week, and how the last whole week was met."""
    return planning.visitor_forecast(_run(spark, data_dir).journeys_full)


# metrics
def period(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.period(_run(spark, data_dir).journeys_full)


def volume(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return metrics.volume(run.clean, run.journeys_full)


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_peak_hour(_run(spark, data_dir, materialize=False).journeys_full)


def by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.by_day(_run(spark, data_dir, materialize=False).journeys_full)


def by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, materialize=False).by_hour


def by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, materialize=False).by_zone


def by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, materialize=False).by_demographic


def top_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, materialize=False).top_sequences


def top_paths_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_paths_by_length(_run(spark, data_dir, materialize=False).journeys_full)


def weekday_hour_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weekday_hour_peak(_run(spark, data_dir, materialize=False).journeys_full)


def close_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.close_reason_mix(_run(spark, data_dir, materialize=False).journeys_full)


def confidence_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confidence_mix(_run(spark, data_dir, materialize=False).journeys_full)


def zone_demographic_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.zone_demographic_skew(_run(spark, data_dir, materialize=False).clean_lazy)


def weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested weekly metrics document per store and week."""
    return _run(spark, data_dir).metrics_document


# insights
def insight_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir, materialize=False)
    return insights.insight_peak_hour(run.by_hour, run.by, run.insight_params)


def insight_quiet_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.insight_quiet_hour(_run(spark, data_dir, materialize=False).by_hour)


def insight_hot_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.insight_hot_zone(_run(spark, data_dir, materialize=False).by_zone)


def insight_sticky_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.insight_sticky_zone(_run(spark, data_dir, materialize=False).by_zone)


def insight_bounce_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir, materialize=False)
    return insights.insight_bounce_zone(run.by_zone, run.by, run.insight_params)


def insight_demographic_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir, materialize=False)
    return insights.insight_demographic_skew(run.by_demographic, run.by, run.insight_params)


def insight_common_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.insight_common_path(_run(spark, data_dir, materialize=False).top_sequences)


def detect_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """All insight rules that fire per store and week."""
    return _run(spark, data_dir).insights


def audit_metric_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric path that an insight cites, with its value in the metrics document."""
    run = FootfallRun(spark, data_dir, share_metrics=True)
    return insights.audit_metric_refs(run.insights, run.metrics_document)


# quality
def consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.consistency(_run(spark, data_dir, materialize=False).journeys_full)


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return quality.coverage(run.clean, run.journeys_full)


def infer_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry and checkout zone of every store-week. Journeys are read three times, so they are written once."""
    return _run(spark, data_dir).endpoints


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return quality.completeness(run.journeys_full, run.endpoints)


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir, materialize=False)
    return quality.flag_anomalies(run.journeys_full, run.by, run.stitch_params, run.quality_params)


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir, materialize=False)
    return quality.anomaly_rate(run.journeys_full, run.by, run.stitch_params, run.quality_params)


def sensitivity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journey totals, completion and low confidence for linger windows 300, 600 and 900 s."""
    return _run(spark, data_dir).sensitivity


def import_past_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return quality.import_past_journeys(tables.read_past_journeys(spark, data_dir))


def past_journey_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    typed = quality.import_past_journeys(tables.read_past_journeys(spark, data_dir))
    return quality.past_journey_quality(typed)


def evaluate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores, latest grounded report audit and sensitivity rows per store and week.

    The journeys and the sweep come from one stitching job over all linger windows.
    """
    return FootfallRun(spark, data_dir, share_sweep=True).evaluation


# reports
def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return reports.latest_reports(tables.read_reports(spark, data_dir))


def extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return reports.extract_numbers(tables.read_reports(spark, data_dir))


def metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metric_values(_run(spark, data_dir).metrics_document)


def numeric_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return reports.numeric_precision(run.reports, run.metrics_document)


def unsupported_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers in reports that their store-week's metrics don't support, each with the nearest metric."""
    run = _run(spark, data_dir)
    return reports.unsupported_numbers(run.reports, run.metrics_document)


def zone_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return reports.zone_mentions(run.reports, run.metrics_document)


def evidence_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return reports.evidence_mentions(run.reports, run.insights)


def grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return reports.grounding(run.reports, run.metrics_document, run.insights)


def audit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).audit()


def variant_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return reports.variant_audit_summary(run.reports, run.metrics_document, run.insights)


def prepare_report_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).prompts
