"""Cited metric paths resolved in plain Python against the metrics documents, compared with the Spark job."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from footfall.operators import insights
from footfall.plans.run import FootfallRun

KEYED = {"by_hour": "hour", "by_zone": "zone_id", "by_day": "date"}
BLOCKS = {"period", "volume", "by_day", "by_hour", "by_zone", "by_demographic", "top_sequences"}


def _text(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def resolve(doc, path):
    """(resolved, value text) of one cited path in one metrics document (None if the scope has none)."""
    if doc is None:
        return False, None
    if path in BLOCKS:
        return True, None
    m = re.fullmatch(r"(period|volume)\.(\w+)", path)
    if m:
        block = doc[m.group(1)]
        return (True, _text(block[m.group(2)])) if block is not None and m.group(2) in block else (False, None)
    m = re.fullmatch(r"(\w+)\[([^\]]*)\]\.(\w+)", path)
    if not m:
        return False, None
    block, index, field = m.groups()
    entries = doc.get(block) or []
    if block == "top_sequences":
        entry = entries[int(index)] if index.isdigit() and int(index) < len(entries) else None
    elif block in KEYED:
        entry = next((e for e in entries if _text(e[KEYED[block]]) == index), None)
    else:
        entry = None
    if entry is None or field not in entry:
        return False, None
    return True, _text(entry[field])


def test_cited_paths_resolve_as_plain_lookups_say(spark, odd_dir):
    run = FootfallRun(spark, odd_dir)
    docs = {(r["store_id"], r["week_start"]): r.asDict(recursive=True) for r in run.metrics_document.collect()}
    got = insights.audit_metric_refs(run.insights, run.metrics_document).collect()
    assert len(got) == run.insights.select(F.explode("metric_refs")).count()
    for r in got:
        want = resolve(docs.get((r["store_id"], r["week_start"])), r["path"])
        assert (r["resolved"], r["value"]) == want, (r["path"], r["resolved"], r["value"], want)


def test_unresolvable_paths(spark, odd_dir):
    run = FootfallRun(spark, odd_dir)
    doc_row = run.metrics_document.first()
    scope = (doc_row["store_id"], doc_row["week_start"])
    paths = [
        "by_hour[99].journey_count", "volume.nope", "top_sequences[999].count", "by_zone[Z_NOWHERE].entries",
        "volume.total_events", "period.days", "top_sequences[0].sequence", "by_demographic",
    ]
    cited = spark.createDataFrame([(scope[0], scope[1], "X001", paths)],
                                  "store_id string, week_start date, id string, metric_refs array<string>")
    got = {r["path"]: (r["resolved"], r["value"]) for r in insights.audit_metric_refs(cited, run.metrics_document).collect()}
    doc = doc_row.asDict(recursive=True)
    for p in paths:
        assert got[p] == resolve(doc, p), p
    assert got["by_hour[99].journey_count"] == (False, None)
    assert got["volume.total_events"][0] is True


def test_shared_metrics_are_added_up_once_and_stay_the_same(spark, odd_dir):
    plain = FootfallRun(spark, odd_dir)
    shared = FootfallRun(spark, odd_dir, share_metrics=True)
    shared.__dict__.update(clean=plain.clean, journeys_full=plain.journeys_full)
    for name in ("insights", "metrics_document"):
        found, expected = (sorted(map(str, getattr(run, name).collect())) for run in (shared, plain))
        assert found and found == expected
    events, journeys = set(plain.clean.inputFiles()), set(plain.journeys_full.inputFiles())
    assert not (events | journeys) & set(shared.insights.inputFiles())
    assert (events | journeys) <= set(plain.insights.inputFiles())
