"""Report audits and prompts on hand-made reports and metrics.

All report texts, ids and numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from footfall.operators import reports
from footfall.schemas import EVIDENCE, METRICS_DOCUMENT, REPORTS, TEMPLATES

WEEK = dt.date(2026, 2, 9)


def metrics_doc(spark, zones=(), hours=(), store="S1"):
    row = (
        store,
        WEEK,
        (dt.date(2026, 2, 9), dt.date(2026, 2, 15), 7),
        (1000, 250, 240, 0.96),
        [],
        [(h, c) for h, c in hours],
        [(z, e, d, s) for z, e, d, s in zones],
        [],
        [],
    )
    return spark.createDataFrame([row], METRICS_DOCUMENT)


def report_frame(spark, texts, store="S1"):
    rows = [
        (f"r{i}", store, WEEK, "grounded", dt.datetime(2026, 2, 16, 9, 0, i, tzinfo=dt.timezone.utc), t)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, REPORTS)


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("187.3s", ["187"]),
        ("199s and Z_C2", []),
        ("85,347", ["85", "347"]),
        ("-5", ["5"]),
        ("2026-02-09", ["2026", "02", "09"]),
        ("é35371 Café6", []),
        ("share 12.5% now", ["12.5"]),
        ("١٢٣ visits", ["١٢٣"]),
        ("a 7.", ["7"]),
    ],
)
def test_extract_numbers(spark, text, tokens):
    got = reports.extract_numbers(report_frame(spark, [text])).orderBy("position").toPandas()
    assert list(got.token) == tokens
    assert list(got.position) == list(range(len(tokens)))


def test_unicode_digits_have_their_value(spark):
    got = reports.extract_numbers(report_frame(spark, ["١٢٣ and １２"])).orderBy("position").toPandas()
    assert list(got.value) == [123.0, 12.0]


def test_null_and_empty_texts_give_no_numbers(spark):
    assert reports.extract_numbers(report_frame(spark, [None, ""])).count() == 0


def test_numeric_precision_tolerance(spark):
    doc = metrics_doc(spark, zones=[("Z_A", 100, 0.0, 40.0)])
    texts = ["101 and 102", "1009", "", None, "no numbers"]
    got = reports.numeric_precision(report_frame(spark, texts), doc).orderBy("report_id").toPandas()
    assert list(got.verified_numbers[:3]) == [1, 1, 0]
    assert list(got.total_numbers[:3]) == [2, 1, 0]
    assert got.pct[0] == 50.0 and got.pct[2] == 100.0 and got.pct[4] == 100.0
    assert got.skipped[3] and got.pct.isna()[3] and got.total_numbers.isna()[3]
    assert not got.skipped[0]


def test_scope_without_metrics_fails_every_number(spark):
    doc = metrics_doc(spark, zones=[("Z_A", 100, 0.0, 40.0)], store="OTHER")
    got = reports.numeric_precision(report_frame(spark, ["100"]), doc).first()
    assert (got.verified_numbers, got.total_numbers, got.pct) == (0, 1, 0.0)


def test_zone_mentions(spark):
    doc = metrics_doc(spark, zones=[("Z_N1", 5, 0.0, 50.0), ("Z_N10", 5, 0.0, 50.0)])
    texts = ["Z_N10 only", "Z_N99 Z_N99 and Z_Nx", "nothing"]
    got = reports.zone_mentions(report_frame(spark, texts), doc).toPandas()
    r0 = got[got.report_id == "r0"]
    assert sorted(zip(r0.token, r0.passed)) == [("Z_N1", True), ("Z_N10", True)]
    r1 = got[got.report_id == "r1"]
    assert sorted(zip(r1.token, r1.passed)) == [("Z_N99", False), ("Z_Nx", False)]
    assert (got.report_id == "r2").sum() == 0


def test_zone_tokens_need_word_boundaries(spark):
    doc = metrics_doc(spark, zones=[("Z_C1", 5, 0.0, 100.0)])
    got = reports.zone_mentions(report_frame(spark, ["xZ_C9 Z_C9é Z_C9."]), doc).toPandas()
    assert list(zip(got.token, got.passed)) == [("Z_C9", False)]


def _insights(spark, rows):
    schema = "store_id string, week_start date, id string, type string, headline string, evidence " + EVIDENCE.simpleString() + ", metric_refs array<string>, confidence string"
    return spark.createDataFrame(rows, schema)


def test_evidence_mentions_and_grounding(spark):
    ev_hot = (None, "Z_C2", None, None, 16420, None, None, 19.37, None, None, None)
    ev_quiet = (9, None, None, None, 846, None, None, None, None, None, None)
    ins = _insights(
        spark,
        [
            ("S1", WEEK, "I003", "hot_zone", "h", ev_hot, ["by_zone[Z_C2].entries"], "high"),
            ("S1", WEEK, "I002", "quiet_hour", "h", ev_quiet, ["by_hour[9].journey_count"], "high"),
        ],
    )
    doc = metrics_doc(spark, zones=[("Z_C2", 16420, 23.8, 19.37)])
    texts = ["Z_C2 had 16420 entries, 19.4% of all; 846 at 09:00. Z_C9 is new.", "", None]
    rep = report_frame(spark, texts)
    mentions = reports.evidence_mentions(rep, ins).toPandas()
    assert sorted(mentions.value_text) == ["16420", "19.4", "846"]
    g = reports.grounding(rep, doc, ins).orderBy("report_id").toPandas()
    assert (g.verified_claims[0], g.total_claims[0]) == (4, 5)
    assert g.pct[0] == 80.0
    assert (g.verified_claims[1], g.total_claims[1], g.pct[1]) == (0, 0, 100.0)
    assert g.skipped[2] and g.pct.isna()[2]


def test_latest_reports_keeps_newest_rewrite(spark):
    rows = [
        ("a", "S1", WEEK, "naive", dt.datetime(2026, 2, 16, 9, tzinfo=dt.timezone.utc), "old"),
        ("b", "S1", WEEK, "naive", dt.datetime(2026, 2, 16, 10, tzinfo=dt.timezone.utc), None),
        ("c", "S1", WEEK, "naive", dt.datetime(2026, 2, 16, 10, tzinfo=dt.timezone.utc), "tie, greater id"),
        ("d", "S1", WEEK, "grounded", dt.datetime(2026, 2, 16, 8, tzinfo=dt.timezone.utc), ""),
    ]
    got = reports.latest_reports(spark.createDataFrame(rows, REPORTS)).orderBy("variant").toPandas()
    assert list(got.report_id) == ["d", "c"]


def test_prompts_fill_every_exact_slot(spark):
    doc = metrics_doc(spark, zones=[("Z_A", 3, 0.0, 100.0)], hours=[(10, 3)])
    ev = (10, None, None, None, 3, None, None, None, None, None, None)
    ins = _insights(spark, [("S1", WEEK, "I002", "quiet_hour", "h", ev, ["by_hour[10].journey_count"], "high")])
    templates = spark.createDataFrame(
        [("two", "A {{DATA}} B {{DATA}}"), ("spaced", "keep {{ DATA }}"), ("none", "plain")], TEMPLATES
    )
    got = {r.variant: r for r in reports.prepare_report_prompts(doc, ins, templates).collect()}
    data = json.loads(got["two"].data_json)
    assert got["two"].prompt == f"A {got['two'].data_json} B {got['two'].data_json}"
    assert got["spaced"].prompt == "keep {{ DATA }}"
    assert got["none"].prompt == "plain"
    assert data["metrics"]["period"] == {"start": "2026-02-09", "end": "2026-02-15", "days": 7}
    assert data["insights"][0]["evidence"] == {"hour": 10, "journeys": 3}
    assert "detections" not in got["two"].data_json


def test_prompts_pair_every_scope_with_every_template_once(spark, monkeypatch):
    doc = metrics_doc(spark, zones=[("Z_A", 3, 0.0, 100.0)], hours=[(10, 3)]).unionByName(
        metrics_doc(spark, zones=[("Z_B", 4, 0.0, 100.0)], hours=[(11, 4)], store="S2")
    )
    ins = _insights(spark, [])
    # made-up templates; "dup" appears twice so both of its rows must be filled for each scope
    rows = [(f"v{i}", f"t{i} {{{{DATA}}}}") for i in range(7)] + [("dup", "first {{DATA}}"), ("dup", "second {{DATA}}")]
    templates = spark.createDataFrame(rows, TEMPLATES)
    broadcast_way = reports.prepare_report_prompts(doc, ins, templates)
    monkeypatch.setattr(reports, "BROADCAST_TEMPLATES_MAX", 2)
    bucketed_way = reports.prepare_report_prompts(doc, ins, templates)
    for got in (broadcast_way, bucketed_way):
        pairs = sorted((r.store_id, r.variant, r.prompt.split(" ")[0]) for r in got.collect())
        want = sorted((s, v, t.split(" ")[0]) for s in ("S1", "S2") for v, t in rows)
        assert pairs == want
    assert broadcast_way.exceptAll(bucketed_way).count() == 0


def test_metric_values_are_distinct_and_rounded(spark):
    doc = metrics_doc(spark, zones=[("Z_A", 3, 2.123456, 100.0), ("Z_B", 3, 0.0, 100.0)], hours=[(10, 3)])
    vals = sorted(r.value for r in reports.metric_values(doc).collect())
    assert vals == sorted({7.0, 1000.0, 250.0, 240.0, 0.96, 10.0, 3.0, 2.1235, 100.0, 0.0})
