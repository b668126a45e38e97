"""Cleaning of the raw feed: rules on hand-made rows and agreement with the SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall.operators import cleaning
from footfall.sources.tables import read_detections
from helpers import raw_frame, raw_rows
from oracle import assert_same


def test_first_copy_in_feed_order_wins(spark):
    rows = raw_rows([("E", "A", 100), ("L", "A", 50)], id_prefix="x")
    rows[1] = (rows[0][0],) + rows[1][1:]  # same id, later in the feed, earlier in time
    clean = cleaning.clean_detections(raw_frame(spark, rows)).toPandas()
    assert len(clean) == 1
    assert clean.seq.iloc[0] == 0


def test_incomplete_first_copy_does_not_claim_the_id(spark):
    rows = raw_rows([("E", "A", 0), ("E", "B", 5)], id_prefix="x")
    rows[0] = rows[0][:3] + (None,) + rows[0][4:]
    rows[1] = (rows[0][0],) + rows[1][1:]
    raw = raw_frame(spark, rows)
    clean = cleaning.clean_detections(raw).toPandas()
    assert list(clean.seq) == [1]
    q = cleaning.quarantined_detections(raw).toPandas()
    assert list(q.reason) == ["incomplete"] and q.kept_seq.isna().all()


def test_strings_are_kept_as_given(spark):
    rows = raw_rows([("EXIT", "Z_E1 ", 0), ("Entry", "z_c2", 1)])
    clean = cleaning.clean_detections(raw_frame(spark, rows)).orderBy("seq").toPandas()
    assert list(clean.event_type) == ["EXIT", "Entry"]
    assert list(clean.zone_id) == ["Z_E1 ", "z_c2"]


def test_timestamp_shapes(spark):
    rows = raw_rows([("E", "A", 0)] * 3)
    texts = ["2026-02-09T10:15:02.123456Z", "2026-02-09T11:15:02.123+01:00", "2026-02-09 10:15:02"]
    rows = [r[:2] + (t,) + r[3:] for r, t in zip(rows, texts)]
    rows = [(f"id{i}",) + r[1:] for i, r in enumerate(rows)]
    clean = cleaning.clean_detections(raw_frame(spark, rows)).orderBy("seq")
    micros = [r[0] for r in clean.select(F.unix_micros("timestamp")).collect()]
    assert micros == [1770632102123456, 1770632102123000, 1770632102000000]


def test_unparsable_time_counts_as_missing(spark):
    rows = raw_rows([("E", "A", 0)])
    rows = [rows[0][:2] + ("not a time",) + rows[0][3:]]
    raw = raw_frame(spark, rows)
    assert cleaning.clean_detections(raw).count() == 0
    assert cleaning.quarantined_detections(raw).first()["reason"] == "incomplete"


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_clean_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(cleaning.clean_detections(read_detections(spark, d)), d, cleaning.CLEAN_DETECTIONS_SQL)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_quarantine_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(cleaning.quarantined_detections(read_detections(spark, d)), d, cleaning.QUARANTINED_DETECTIONS_SQL)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_ingest_summary_matches_sql_and_adds_up(spark, request, folder):
    d = request.getfixturevalue(folder)
    s = cleaning.ingest_summary(read_detections(spark, d))
    assert_same(s, d, cleaning.INGEST_SUMMARY_SQL)
    bad = s.filter(F.col("rows_read") != F.col("rows_kept") + F.col("rows_incomplete") + F.col("rows_duplicate"))
    assert bad.count() == 0


def test_stored_quarantine_gives_the_same_summary(spark, odd_dir):
    raw = read_detections(spark, odd_dir)
    removed = cleaning.quarantined_detections(raw)
    found = cleaning.ingest_summary(raw, removed=removed)
    assert found.count() > 1 and sorted(map(str, found.collect())) == sorted(map(str, cleaning.ingest_summary(raw).collect()))
    empty = cleaning.ingest_summary(raw.limit(0), (), removed.limit(0)).first()
    assert tuple(empty) == (0, 0, 0, 0)


def test_repeated_missing_and_unnumbered_ids(spark):
    rows = raw_rows([("E", "A", s) for s in range(7)])
    ids = ["twice", "twice", None, None, "once", "unnumbered", "unnumbered"]
    seqs = [3, 1, 5, 6, 7, None, 9]
    raw = raw_frame(spark, [(i, *r[1:-1], seq) for i, r, seq in zip(ids, rows, seqs)])
    found = {(r["event_id"], r["seq"], r["reason"], r["kept_seq"]) for r in cleaning.quarantined_detections(raw).collect()}
    assert found == {("twice", 3, "duplicate", 1), (None, 5, "incomplete", None), (None, 6, "incomplete", None)}


def test_flagging_does_not_sort_the_feed(spark, small_dir):
    plan = cleaning.quarantined_detections(read_detections(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_a_time_without_a_date_is_no_timestamp(spark):
    texts = ["10:15:02", "T10:15:02", "2024-03-01T10:15:02", "2024-03-01 10:15:02.5+02:00", "2024-03-01", "soon", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    found = rows.select("n", cleaning.parse_timestamp(F.col("text")).cast("string").alias("ts")).orderBy("n").collect()
    assert [r.ts for r in found] == [
        None, None, "2024-03-01 10:15:02", "2024-03-01 08:15:02.5", "2024-03-01 00:00:00", None, None,
    ]
