"""Folding a batch into stored journeys gives what stitching everything anew gives."""

from __future__ import annotations

from pyspark.sql import functions as F

from footfall.operators.cleaning import clean_detections
from footfall.operators.stitching import with_segments
from footfall.params import StitchParams
from footfall.plans.nightly import fold_in, nightly_update, stored_journeys
from footfall.session import work_dir
from footfall.sources.tables import read_detections
from helpers import raw_frame, raw_rows


def by_key(journeys):
    return {r["journey_key"]: r for r in journeys.collect()}


def expected_changes(old, new):
    found = {k: ("new", *r) for k, r in new.items() if k not in old}
    found |= {k: ("removed", *r) for k, r in old.items() if k not in new}
    return found | {k: ("changed", *r) for k, r in new.items() if k in old and old[k] != r}


def test_late_rows_change_remove_and_close_journeys(spark):
    before = raw_rows([("E", "A", 0), ("L", "B", 100), ("X", "C", 200), ("E", "A", 5000), ("E", "A", 20000)], seq_start=10)
    late = raw_rows([("L", "D", 150), ("E", "A", 30000)], seq_start=20)
    # an earlier delivery of e13, the entry at 5000 s, turns out to be a linger
    first = [("e13", *raw_rows([("L", "A", 5000)])[0][1:-1], 5)]
    old_clean, batch = clean_detections(raw_frame(spark, before)), raw_frame(spark, late + first)
    old = stored_journeys(old_clean)
    folded = fold_in(old_clean, old, batch)
    new = by_key(stored_journeys(clean_detections(raw_frame(spark, before + late + first))))
    assert by_key(folded.journeys) == new
    changes = {r["journey_key"]: tuple(r) for r in folded.changes.collect()}
    assert changes == expected_changes(by_key(old), new)
    assert {k: c[0] for k, c in changes.items()} == {"e10": "changed", "e13": "removed", "e21": "new"}
    assert fold_in(folded.clean, folded.journeys, batch).changes.count() == 0


def test_last_day_of_a_feed(spark, odd_dir):
    raw = read_detections(spark, odd_dir)
    changes = nightly_update(spark, odd_dir)
    start = raw.agg(F.max("received_at") - F.expr("interval 24 hours")).first()[0]
    old = by_key(stored_journeys(clean_detections(raw.filter(F.col("received_at") <= F.lit(start)))))
    new = by_key(stored_journeys(clean_detections(raw)))
    assert {r["journey_key"]: tuple(r) for r in changes.collect()} == expected_changes(old, new)
    assert by_key(spark.read.parquet(f"{work_dir(spark)}/outputs/nightly_update/journeys")) == new


def test_only_segments_with_a_wanted_detection(spark):
    """Detections of a bucket without an age belong together; a second run of activity starts after a long silence."""
    feed = raw_rows([("E", "A", 0), ("L", "A", 900), ("L", "A", 1900), ("E", "A", 9000)], age=None)
    feed += raw_rows([("E", "A", 10), ("L", "B", 20)], gender="M", seq_start=10)
    clean = clean_detections(raw_frame(spark, feed))

    def ids(having):
        return sorted(r["event_id"] for r in with_segments(clean, StitchParams(), having=having).collect())

    assert ids(F.col("seq") == 2) == ["e0", "e1", "e2"]
    assert ids(F.col("zone_id") == "B") == ["e10", "e11"]
    assert ids(F.col("seq") > 99) == ids(F.lit(None).cast("boolean")) == []


def test_updated_detections_are_written_once(spark, tmp_path):
    old_clean = clean_detections(raw_frame(spark, raw_rows([("E", "A", 0), ("X", "B", 100)])))
    kept = []

    def keep(df, name):
        df.write.parquet(f"{tmp_path}/{name}")
        kept.append(name)
        return spark.read.parquet(f"{tmp_path}/{name}")

    batch = raw_frame(spark, raw_rows([("E", "A", 90000)], seq_start=5))
    folded = fold_in(old_clean, stored_journeys(old_clean), batch, keep=keep)
    assert kept == ["detections", "changes"]
    assert all("/detections/" in file for file in folded.clean.inputFiles())
    assert sorted(r["event_id"] for r in folded.clean.collect()) == ["e0", "e1", "e5"]
