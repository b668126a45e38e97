"""Report audits against a plain Python statement of the same rules, on every report of the dirty tables.

Metrics documents and insights come from the Spark jobs; the audit rules (number pattern,
tolerance, zone and evidence checks, rounding) are restated here with Python's ``re``,
whose word boundaries and Unicode digits are the ones the audits use.
"""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

from footfall.operators import reports
from footfall.plans.run import FootfallRun

NUMBER = re.compile(r"\b\d+(?:\.\d+)?\b")
EVIDENCE_NUMBERS = ["hour", "journeys", "avg_dwell_s", "weekly_avg", "share_pct", "delta_pp", "count"]


def _numbers(text):
    return [] if text is None else [m.group() for m in NUMBER.finditer(text)]


def _metric_values(doc):
    if doc is None:
        return set()
    leaves = [doc["period"]["days"], *[doc["volume"][k] for k in ("total_events", "total_journeys", "completed_journeys", "completion_rate")]]
    for name, fields in (
        ("by_day", ["journeys", "avg_duration_s", "peak_hour"]),
        ("by_hour", ["hour", "journey_count"]),
        ("by_zone", ["entries", "avg_dwell_s", "share_pct"]),
        ("by_demographic", ["journeys", "avg_duration_s"]),
        ("top_sequences", ["count"]),
    ):
        for entry in doc[name]:
            leaves += [entry[f] for f in fields]
    return {round(float(v), 4) for v in leaves if v is not None}


def _evidence_texts(found):
    out = []
    for ins in found:
        for f in EVIDENCE_NUMBERS:
            v = ins["evidence"][f]
            if v is not None and v > 10:
                out.append(str(int(v)) if float(v).is_integer() else f"{v:.1f}")
    return out


def _audit(text, doc, found):
    if text is None:
        return (None, None, None, None, None, None, True)
    nums = [float(t) for t in _numbers(text)]
    values = _metric_values(doc)
    verified = sum(1 for n in nums if any(abs(n - v) <= max(1.0, 0.01 * abs(n)) for v in values))
    known = [z["zone_id"] for z in doc["by_zone"]] if doc is not None else []
    passes = sum(1 for z in known if z in text)
    fails = 0
    prefixes = sorted({re.match(r"[A-Za-z_]*", z).group() for z in known} - {""})
    if prefixes:
        zone_like = re.compile(r"\b(?:" + "|".join(prefixes) + r")[A-Za-z0-9_]+\b")
        fails = len({m.group() for m in zone_like.finditer(text)} - set(known))
    passes += sum(1 for t in _evidence_texts(found) if t in text)
    total_claims = passes + fails
    precision = round(verified / len(nums) * 100, 2) if nums else 100.0
    grounding = round(passes / total_claims * 100, 2) if total_claims else 100.0
    return (verified, len(nums), precision, passes, total_claims, grounding, False)


@pytest.fixture(scope="module")
def audited(spark, odd_dir):
    run = FootfallRun(spark, odd_dir)
    docs = {(r["store_id"], r["week_start"]): r.asDict(recursive=True) for r in run.metrics_document.collect()}
    found: dict = {}
    for r in run.insights.collect():
        found.setdefault((r["store_id"], r["week_start"]), []).append(r.asDict(recursive=True))
    raw = run.reports.toPandas()
    got = run.audit().toPandas().set_index("report_id")
    numbers = reports.extract_numbers(run.reports).toPandas()
    return docs, found, raw, got, numbers


def test_every_report_scores_as_the_plain_rules_say(audited):
    docs, found, raw, got, _ = audited
    assert len(got) == len(raw)
    cols = ["verified_numbers", "total_numbers", "precision_pct", "verified_claims", "total_claims", "grounding_pct", "skipped"]
    for r in raw.itertuples():
        text = None if r.text is None or (isinstance(r.text, float) and math.isnan(r.text)) else r.text
        key = (r.store_id, r.week_start)
        want = _audit(text, docs.get(key), found.get(key, []))
        have = tuple(None if pd.isna(v) else v for v in got.loc[r.report_id, cols])
        assert have == want, (r.report_id, have, want)


def test_numbers_are_found_in_order(audited):
    _, _, raw, _, numbers = audited
    for r in raw.itertuples():
        text = None if r.text is None or (isinstance(r.text, float) and math.isnan(r.text)) else r.text
        mine = numbers[numbers.report_id == r.report_id].sort_values("position")
        assert list(mine.token) == _numbers(text)
        assert list(mine.value) == [float(t) for t in _numbers(text)]


def test_metric_values_are_the_plain_leaf_sets(spark, audited, odd_dir):
    docs = audited[0]
    run = FootfallRun(spark, odd_dir)
    got: dict = {}
    for r in reports.metric_values(run.metrics_document).collect():
        got.setdefault((r["store_id"], r["week_start"]), []).append(r["value"])
    assert set(got) == set(docs)
    for key, doc in docs.items():
        assert len(got[key]) == len(set(got[key]))
        assert set(got[key]) == _metric_values(doc), key


def test_variant_summary_averages_the_newest_reports(spark, audited, odd_dir):
    docs, found, raw, _, _ = audited
    run = FootfallRun(spark, odd_dir)
    newest = raw.sort_values(["created_at", "report_id"]).groupby(["store_id", "week_start", "variant"]).tail(1)
    want = {}
    for r in newest.itertuples():
        text = None if r.text is None or (isinstance(r.text, float) and math.isnan(r.text)) else r.text
        key = (r.store_id, r.week_start)
        a = _audit(text, docs.get(key), found.get(key, []))
        want.setdefault(r.variant, []).append(a)
    got = {r["variant"]: r for r in reports.variant_audit_summary(run.reports, run.metrics_document, run.insights).collect()}
    assert set(got) == set(want)
    for variant, audits in want.items():
        scored = [a for a in audits if not a[6]]
        row = got[variant]
        assert row["reports"] == len(audits) and row["skipped"] == len(audits) - len(scored)
        if scored:
            assert abs(row["mean_precision_pct"] - sum(a[2] for a in scored) / len(scored)) < 1e-9
            assert abs(row["mean_grounding_pct"] - sum(a[5] for a in scored) / len(scored)) < 1e-9
        else:
            assert row["mean_precision_pct"] is None
