"""Insight rules on hand-made metric rows: each rule's firing and silent cases, ties and headlines.

All store ids and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from footfall.operators import insights
from footfall.params import InsightParams

WEEK = dt.date(2026, 2, 9)


def _by_hour(spark, counts, store="S1"):
    return spark.createDataFrame(
        [(store, WEEK, h, c) for h, c in counts], "store_id string, week_start date, hour int, journey_count long"
    )


def _by_zone(spark, zones, store="S1"):
    return spark.createDataFrame(
        [(store, WEEK, z, e, d, s) for z, e, d, s in zones],
        "store_id string, week_start date, zone_id string, entries long, avg_dwell_s double, share_pct double",
    )


def _by_demographic(spark, rows, store="S1"):
    return spark.createDataFrame(
        [(store, WEEK, g, a, n, 100.0) for g, a, n in rows],
        "store_id string, week_start date, gender string, age_range string, journeys long, avg_duration_s double",
    )


def test_peak_hour_fires_at_exactly_the_multiplier(spark):
    # mean of (30, 10, 5) is 15, and 30 >= 2 x 15
    row = insights.insight_peak_hour(_by_hour(spark, [(9, 30), (10, 10), (11, 5)])).first()
    assert row["hour"] == 9 and row["journeys"] == 30 and row["weekly_avg"] == 15.0
    assert row["headline"] == "Hour 09:00 is the busiest hour (30 journeys vs weekly avg 15)"
    assert list(row["metric_refs"]) == ["by_hour[9].journey_count", "volume.total_journeys"]
    assert (row["id"], row["type"], row["confidence"]) == ("I001", "peak_hour", "high")


def test_peak_hour_silent_below_the_multiplier(spark):
    assert insights.insight_peak_hour(_by_hour(spark, [(9, 29), (10, 10), (11, 6)])).count() == 0


def test_peak_hour_tie_goes_to_the_earliest_hour(spark):
    p = InsightParams(peak_hour_multiplier=1.0)
    row = insights.insight_peak_hour(_by_hour(spark, [(14, 8), (11, 8), (20, 1)]), params=p).first()
    assert row["hour"] == 11


def test_quiet_hour_and_its_tie(spark):
    row = insights.insight_quiet_hour(_by_hour(spark, [(21, 846), (9, 846), (12, 5000)])).first()
    assert row["hour"] == 9
    row = insights.insight_quiet_hour(_by_hour(spark, [(21, 846), (9, 1000)])).first()
    assert row["headline"] == "Hour 21:00 is the quietest hour (846 journeys)"


ZONES = [
    ("Z_C2", 16420, 23.8, 19.37),
    ("Z_N10", 3000, 0.0, 3.51),
    ("Z_N2", 3000, 150.0, 3.51),
    ("Z_S2", 2000, 187.3, 2.34),
    ("Z_E1", 5000, 120.0, 20.0),
]


def test_hot_zone_headline_keeps_the_shortest_share_text(spark):
    row = insights.insight_hot_zone(_by_zone(spark, ZONES)).first()
    assert row["headline"] == "Zone Z_C2 has the most entries (16420, 19.37% of total)"
    row = insights.insight_hot_zone(_by_zone(spark, [("Z_E1", 5, 1.0, 20.0)])).first()
    assert row["headline"] == "Zone Z_E1 has the most entries (5, 20.0% of total)"


def test_hot_zone_tie_goes_to_the_smaller_zone_as_text(spark):
    row = insights.insight_hot_zone(_by_zone(spark, [("Z_N2", 9, 1.0, 50.0), ("Z_N10", 9, 1.0, 50.0)])).first()
    assert row["zone_id"] == "Z_N10"


def test_sticky_zone_rounds_headline_numbers_half_even(spark):
    row = insights.insight_sticky_zone(_by_zone(spark, ZONES)).first()
    # mean of the five dwells is 96.22
    assert row["zone_id"] == "Z_S2" and row["weekly_avg"] == 96.2
    assert row["headline"] == "Zone Z_S2 has the highest avg dwell (187s vs network avg 96s)"


def test_sticky_zone_silent_when_all_dwells_equal(spark):
    z = [("Z_A", 5, 10.0, 50.0), ("Z_B", 5, 10.0, 50.0)]
    assert insights.insight_sticky_zone(_by_zone(spark, z)).count() == 0


def test_bounce_zone_needs_low_dwell_and_above_mean_entries(spark):
    row = insights.insight_bounce_zone(_by_zone(spark, ZONES)).first()
    assert row["zone_id"] == "Z_C2" and row["journeys"] == 16420
    assert row["headline"] == (
        "Zone Z_C2 has high traffic (16420 entries) but very low dwell (24s) — possible layout or signage issue"
    )
    # Z_N10 has a filled-in dwell of 0 but fewer entries than the mean: not a candidate
    only_low = [("Z_N10", 3000, 0.0, 30.0), ("Z_E1", 7000, 120.0, 70.0)]
    assert insights.insight_bounce_zone(_by_zone(spark, only_low)).count() == 0


def test_demographic_skew_takes_the_first_bucket_not_the_largest(spark):
    rows = [("F", "adult", 10), ("F", "senior", 60), ("M", "adult", 130)]
    # expected 33.3%; F/adult is 5.0% (delta 28.3) and comes first in key order
    row = insights.insight_demographic_skew(_by_demographic(spark, rows)).first()
    assert (row["gender"], row["age_range"]) == ("F", "adult")
    assert row["share_pct"] == 5.0 and row["delta_pp"] == 28.3
    assert row["headline"] == "F / adult accounts for 5.0% of journeys (expected ~33.3%)"


def test_demographic_skew_silent_when_even(spark):
    rows = [("F", "adult", 50), ("M", "adult", 55)]
    assert insights.insight_demographic_skew(_by_demographic(spark, rows)).count() == 0


def test_common_path(spark):
    top = spark.createDataFrame(
        [("S1", WEEK, 1, "Z_C2", 7310), ("S1", WEEK, 2, "Z_E1>Z_C2", 10)],
        "store_id string, week_start date, rank int, sequence string, count long",
    )
    row = insights.insight_common_path(top).first()
    assert row["headline"] == "Most common journey path is 'Z_C2' (7310 occurrences)"
    assert list(row["metric_refs"]) == ["top_sequences[0].sequence", "top_sequences[0].count"]


def test_detect_insights_puts_evidence_in_one_sparse_struct(spark):
    found = insights.detect_insights(
        _by_hour(spark, [(9, 30), (10, 10), (11, 5)]),
        _by_zone(spark, ZONES),
        _by_demographic(spark, [("F", "adult", 50), ("M", "adult", 55)]),
        spark.createDataFrame([("S1", WEEK, 1, "Z_C2", 7310)], "store_id string, week_start date, rank int, sequence string, count long"),
    )
    rows = {r["id"]: r for r in found.collect()}
    assert sorted(rows) == ["I001", "I002", "I003", "I004", "I005", "I007"]
    assert rows["I003"]["evidence"]["zone_id"] == "Z_C2" and rows["I003"]["evidence"]["hour"] is None
    assert rows["I007"]["evidence"]["count"] == 7310
