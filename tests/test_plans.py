"""Physical plans: Python only in the journey matcher, no single-partition step over events or journeys,
and scans read only the columns a job needs."""

from __future__ import annotations

from footfall.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stitching_runs_python_only_in_the_matcher(spark, small_dir):
    plan = _plan(queries.stitch_journeys(spark, small_dir))
    assert plan.count("MapInArrow") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    # the only single-partition exchange carries one row per minute of entries (journey numbering offsets)
    assert plan.count("SinglePartition") <= 1


def test_metrics_and_audits_have_no_python(spark, small_dir):
    for name in ("by_zone", "zone_demographic_skew", "numeric_precision", "latest_reports", "past_journey_quality"):
        plan = _plan(getattr(queries, name)(spark, small_dir))
        assert "Python" not in plan and "MapInArrow" not in plan, name
        assert "SinglePartition" not in plan, name


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(queries.extract_numbers(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "created_at" not in scan and "variant" not in scan
    plan = _plan(queries.past_journey_quality(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "zone_sequence" not in scan and "gender" not in scan


def test_cleaning_sorts_the_feed_once(spark, small_dir):
    plan = _plan(queries.clean_detections(spark, small_dir))
    assert plan.count("+- Sort [") + plan.count("- *(1) Sort [") + plan.count("- *(2) Sort [") == 1
    assert plan.count("Exchange") == 1


def test_events_are_not_sorted_to_find_their_segment(spark, small_dir):
    plan = _plan(queries.assign_events(spark, small_dir))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_task_reads_little_of_the_shuffled_visits(spark, small_dir):
    queries.zone_flows(spark, small_dir)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
