"""The nested documents hold exactly the rows of the flat analyses they are built from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall.operators import insights, metrics, quality
from footfall.plans.run import FootfallRun

SCOPE = ["store_id", "week_start"]


@pytest.fixture(scope="module")
def run(spark, odd_dir):
    return FootfallRun(spark, odd_dir)


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "block,flat",
    [
        ("by_day", lambda r: metrics.by_day(r.journeys_full)),
        ("by_hour", lambda r: r.by_hour),
        ("by_zone", lambda r: r.by_zone),
        ("by_demographic", lambda r: r.by_demographic),
        ("top_sequences", lambda r: r.top_sequences.drop("rank")),
    ],
)
def test_metric_lists_hold_the_flat_rows(run, block, flat):
    rows = run.metrics_document.select(*SCOPE, F.inline(block))
    _same(rows, flat(run))


def test_metric_lists_are_sorted_by_key(run):
    doc = run.metrics_document
    for block, key in [("by_hour", "hour"), ("by_zone", "zone_id"), ("by_day", "date")]:
        keys = F.transform(block, lambda e: e[key])
        assert doc.filter(keys != F.array_sort(keys)).count() == 0
    ranks = run.top_sequences.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("n"))
    sizes = doc.select(*SCOPE, F.size("top_sequences").alias("n"))
    _same(sizes.select(*SCOPE, "n"), ranks.select(*SCOPE, "n"))


def test_scalar_blocks_hold_the_flat_rows(run):
    doc = run.metrics_document
    _same(doc.select(*SCOPE, "period.*"), metrics.period(run.journeys_full))
    vol = metrics.volume(run.clean, run.journeys_full).join(doc.select(*SCOPE), SCOPE)
    _same(doc.select(*SCOPE, "volume.*"), vol)


def test_insights_are_the_union_of_the_rules(run):
    found = run.insights
    assert found.groupBy(*SCOPE, "id").count().filter("count > 1").count() == 0
    hot = insights.insight_hot_zone(run.by_zone)
    _same(
        found.filter("id = 'I003'").select(*SCOPE, "headline", "evidence.zone_id", "evidence.journeys"),
        hot.select(*SCOPE, "headline", "zone_id", "journeys"),
    )
    assert found.count() == sum(
        r.count()
        for r in [
            insights.insight_peak_hour(run.by_hour),
            insights.insight_quiet_hour(run.by_hour),
            hot,
            insights.insight_sticky_zone(run.by_zone),
            insights.insight_bounce_zone(run.by_zone),
            insights.insight_demographic_skew(run.by_demographic),
            insights.insight_common_path(run.top_sequences),
        ]
    )


def test_evaluation_holds_the_scores(run):
    ev = run.evaluation
    assert ev.count() == run.journeys_full.select(*SCOPE).distinct().count()
    _same(ev.select(*SCOPE, "consistency.*"), quality.consistency(run.journeys_full))
    _same(ev.select(*SCOPE, "anomalies.*"), quality.anomaly_rate(run.journeys_full).drop("rules_applied"))
    sweep = ev.select(*SCOPE, F.inline("sensitivity"))
    _same(sweep, run.sensitivity)
    assert run.sensitivity.filter("delta_journeys_vs_base != 0").count() == 0


def test_prompt_data_is_the_scope_document_and_insights(run):
    import datetime as dt
    import json

    def plain(v):
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items() if x is not None}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return v.isoformat() if isinstance(v, dt.date) else v

    docs = {(r["store_id"], r["week_start"]): r.asDict(recursive=True) for r in run.metrics_document.collect()}
    found: dict = {}
    for r in run.insights.orderBy("id").collect():
        found.setdefault((r["store_id"], r["week_start"]), []).append(plain(r.asDict(recursive=True)))
    prompts = run.prompts.collect()
    assert len(prompts) == len(docs) * run.templates.count()
    for p in prompts:
        key = (p["store_id"], p["week_start"])
        data = json.loads(p["data_json"])
        doc = {k: v for k, v in docs[key].items() if k not in SCOPE}
        assert data["metrics"] == plain(doc)
        assert data["insights"] == [{k: v for k, v in i.items() if k not in SCOPE} for i in found.get(key, [])]
