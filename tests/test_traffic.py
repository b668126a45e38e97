"""Occupancy, zone flows, checkout conversion and unsupported numbers on hand-worked cases."""

from __future__ import annotations

from datetime import datetime, timedelta

from footfall.operators import traffic
from footfall.plans import queries

NOON = datetime(2026, 2, 9, 12)


def _journeys(spark, spans):
    rows = [("S1", NOON + timedelta(seconds=a), NOON + timedelta(seconds=b)) for a, b in spans]
    return spark.createDataFrame(rows, "store_id string, entry_ts timestamp, exit_ts timestamp")


def test_occupancy_counts_both_ends_and_cuts_at_full_hours(spark):
    # one leaves in the instant another comes; a lone entry; a stay over two hours that ends with the hour
    spans = [(0, 600), (600, 900), (600.000001, 700), (1000, 1000), (1800, 7200)]
    got = {r.hour_start: (r.peak_visitors, r.avg_visitors) for r in traffic.store_occupancy(_journeys(spark, spans)).collect()}
    spent = 600 + 300 + 99.999999 + 1800
    assert got == {NOON: (2, spent / 3600), NOON + timedelta(hours=1): (1, 1.0), NOON + timedelta(hours=2): (1, 0.0)}


def _visits(spark, paths):
    rows = [("S1", j, k, zone, NOON + timedelta(days=6 * (j == "late"), hours=13 * k - 13)) for j, path in paths.items() for k, zone in enumerate(path, 1)]
    return spark.createDataFrame(rows, "store_id string, journey_key string, visit_no int, zone_id string, enter_ts timestamp")


def test_flows_and_conversion(spark):
    visits = _visits(spark, {"a": "ABAB", "b": "AC", "c": "B", "d": "CA", "late": "AB"})
    flows = {(r.from_zone, r.to_zone): (r.moves, r.journeys, r.share_pct) for r in traffic.zone_flows(visits).collect() if str(r.week_start) == "2026-02-09"}
    # the late journey moves after midnight on Sunday, in the week that it began
    assert flows == {("A", "B"): (3, 2, 75.0), ("B", "A"): (1, 1, 100.0), ("A", "C"): (1, 1, 25.0), ("C", "A"): (1, 1, 100.0)}
    zones = spark.createDataFrame([("S1", "C", "checkout"), ("S1", "A", "aisle"), ("S2", "A", "checkout")], "store_id string, zone_id string, zone_kind string")
    found = {r.zone_id: (r.journeys, r.converted, r.conversion_pct, r.lost) for r in traffic.checkout_conversion(visits, zones).collect()}
    assert found == {"A": (4, 1, 25.0, 0), "B": (3, 0, 0.0, 3)}


def test_unsupported_numbers_are_those_not_verified(spark, odd_dir):
    counts = {r["report_id"]: (r["total_numbers"] or 0) - (r["verified_numbers"] or 0) for r in queries.numeric_precision(spark, odd_dir).collect()}
    values = {}
    for r in queries.metric_values(spark, odd_dir).collect():
        values.setdefault((r["store_id"], r["week_start"]), []).append(r["value"])
    reports = {r["report_id"]: r for r in spark.read.parquet(f"{odd_dir}/reports.parquet").collect()}
    tokens = {(r["report_id"], r["position"]): r["token"] for r in queries.extract_numbers(spark, odd_dir).collect()}
    for r in queries.unsupported_numbers(spark, odd_dir).collect():
        report = reports[r["report_id"]]
        counts[r["report_id"]] -= 1
        assert tokens[r["report_id"], r["position"]] == r["token"] in r["line_text"]
        assert report["text"].split("\n")[r["line"] - 1] == r["line_text"]
        known = values.get((report["store_id"], report["week_start"]), [])
        assert r["nearest_value"] == min(known, key=lambda v: (round(abs(v - r["value"]), 9), v), default=None)
    assert set(counts.values()) == {0}
