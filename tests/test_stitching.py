"""Journey stitching: hand-worked rule cases and randomized comparison with a sequential model."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

import sequential_model as sm
from footfall.operators.cleaning import clean_detections
from footfall.operators.stitching import assign_events, journey_summaries, matched_journeys, stitch
from footfall.params import StitchParams
from helpers import raw_frame, raw_rows

# (name, events, expected journeys as (path, events, duration, max gap, close reason, confidence), orphans)
CASES = [
    ("simple", [("E", "A", 0), ("L", "A", 30), ("X", "A", 60)], [("A", 3, 60, 30, "exit", "high")], 0),
    (
        "revisit",
        [("E", "A", 0), ("L", "A", 10), ("L", "B", 20), ("L", "B", 30), ("L", "A", 40), ("X", "C", 50)],
        [("A>B>A>C", 6, 50, 10, "exit", "high")],
        0,
    ),
    (
        "nested",
        [("E", "A", 0), ("E", "B", 10), ("X", "B", 20), ("X", "A", 30)],
        [("A", 2, 30, 30, "exit", "high"), ("B", 2, 10, 10, "exit", "medium")],
        0,
    ),
    (
        "tied_entries",
        [("E", "A", 0), ("E", "B", 0), ("X", "B", 10)],
        [("A>B", 2, 10, 10, "exit", "medium"), ("B", 1, 0, 0, "end_of_data", "high")],
        0,
    ),
    (
        "entry_tied_with_linger",
        [("E", "A", 0), ("L", "A", 10), ("E", "B", 10), ("X", "A", 20)],
        [("A", 3, 20, 10, "exit", "medium"), ("B", 1, 0, 0, "end_of_data", "high")],
        0,
    ),
    (
        "inclusive_windows",
        [("E", "A", 0), ("L", "A", 600), ("L", "A", 1201), ("X", "A", 1800)],
        [("A", 3, 1800, 1200, "exit", "low")],
        1,
    ),
    ("late_exit", [("E", "A", 0), ("X", "A", 1201)], [("A", 1, 0, 0, "end_of_data", "high")], 1),
    (
        "congested_only_on_exit",
        [("E", "A", 0), ("E", "B", 700), ("L", "B", 710), ("X", "B", 720)],
        [("A", 1, 0, 0, "end_of_data", "high"), ("B", 3, 20, 10, "exit", "medium")],
        0,
    ),
    ("edge_299", [("E", "A", 0), ("X", "A", 299)], [("A", 2, 299, 299, "exit", "high")], 0),
    ("edge_300", [("E", "A", 0), ("X", "A", 300)], [("A", 2, 300, 300, "exit", "medium")], 0),
    ("edge_480", [("E", "A", 0), ("X", "A", 480)], [("A", 2, 480, 480, "exit", "medium")], 0),
    ("edge_481", [("E", "A", 0), ("X", "A", 481)], [("A", 2, 481, 481, "exit", "low")], 0),
    ("no_entry", [("L", "A", 0), ("X", "A", 5)], [], 2),
    (
        "unknown_type",
        [("E", "A", 0), ("?", "A", 10), ("?", "B", 20)],
        [("A>B", 3, 20, 10, "end_of_data", "high")],
        0,
    ),
    ("zero_duration", [("E", "A", 0), ("X", "A", 0)], [("A", 2, 0, 0, "exit", "high")], 0),
]


def _journey_tuples(journeys: pd.DataFrame) -> list[tuple]:
    rows = journeys.sort_values(["entry_ts", "journey_id"])
    return [
        (r.zone_sequence, r.num_events, r.duration_s_total, r.max_gap_s, r.close_reason, r.stitch_confidence)
        for r in rows.itertuples()
    ]


@pytest.fixture(scope="module")
def case_run(spark):
    rows = []
    for i, (name, events, _, _) in enumerate(CASES):
        rows += raw_rows(events, store=name, id_prefix=f"{name}-", seq_start=i * 100)
    st = stitch(clean_detections(raw_frame(spark, rows)), StitchParams())
    return st.journeys.toPandas(), st.orphans().toPandas(), st.visits().toPandas()


@pytest.mark.parametrize("name,events,expected,orphans", CASES, ids=[c[0] for c in CASES])
def test_rule_case(case_run, name, events, expected, orphans):
    journeys, orphan_rows, _ = case_run
    got = _journey_tuples(journeys[journeys.store_id == name])
    assert got == [tuple(float(v) if isinstance(v, int) and k in (2, 3) else v for k, v in enumerate(e)) for e in expected]
    assert (orphan_rows.store_id == name).sum() == orphans


def test_visits_of_revisit(case_run):
    _, _, visits = case_run
    v = visits[visits.store_id == "revisit"].sort_values("visit_no")
    assert list(v.zone_id) == ["A", "B", "A", "C"]
    assert list(v.dwell_s) == [20.0, 20.0, 10.0, 0.0]
    assert list(v.linger_events) == [1, 1, 0, 0]


def test_unknown_types_are_not_lingers(case_run):
    _, _, visits = case_run
    v = visits[visits.store_id == "unknown_type"].sort_values("visit_no")
    assert list(v.linger_events) == [0, 0]


@pytest.mark.parametrize("sweep_every,expected", [(1, ["stale", "end_of_data"]), (500, ["end_of_data", "end_of_data"])])
def test_stale_sweep(spark, sweep_every, expected):
    rows = raw_rows([("E", "A", 0), ("E", "A", 1801)])
    st = stitch(clean_detections(raw_frame(spark, rows)), StitchParams(sweep_every=sweep_every))
    got = st.journeys.orderBy("entry_ts").select("close_reason").toPandas()
    assert list(got.close_reason) == expected


def test_stale_edge_is_not_stale(spark):
    rows = raw_rows([("E", "A", 0), ("E", "A", 1800)])
    st = stitch(clean_detections(raw_frame(spark, rows)), StitchParams(sweep_every=1))
    assert set(st.journeys.toPandas().close_reason) == {"end_of_data"}


def test_stale_timeout_below_windows_is_rejected():
    with pytest.raises(ValueError):
        StitchParams(stale_s=1000.0)


def _random_feed(seed: int, stores: int, events_per_store: int) -> list[tuple]:
    """Made-up detections: whole-second times so entries often tie, several buckets,
    null demographics, unknown types, repeated ids and incomplete rows."""
    rng = random.Random(seed)
    rows = []
    seq = 0
    for s in range(stores):
        t = 0
        for _ in range(events_per_store):
            t += rng.choice([0, 0, 1, 5, 30, 120, 400, 700, 1300])
            kind = rng.choices(["E", "L", "X", "?"], weights=[3, 5, 3, 1])[0]
            gender = rng.choice(["F", "M", None])
            age = rng.choice(["adult", None]) if gender is None else "adult"
            zone = rng.choice(["Z_A", "Z_B", "Z_C"])
            rows += raw_rows([(kind, zone, t)], store=f"S{s}", gender=gender, age=age, id_prefix="r", seq_start=seq)
            seq += 1
    # repeated ids: a later copy with another time must lose to the first
    dup = list(rows[3])
    dup[9] = seq
    dup[2] = rows[0][2]
    rows.append(tuple(dup))
    # an incomplete row never claims its id
    bad = list(rows[5])
    bad[9] = seq + 1
    bad[3] = None
    rows.append(tuple(bad))
    return rows


@pytest.mark.parametrize(
    "params", [StitchParams(), StitchParams(sweep_every=7), StitchParams(linger_s=900.0, exit_s=600.0)],
    ids=["defaults", "frequent_sweeps", "linger_wider_than_exit"],
)
def test_matches_sequential_model(spark, params):
    rows = _random_feed(seed=7, stores=60, events_per_store=40)
    raw = raw_frame(spark, rows)
    st = stitch(clean_detections(raw), params)
    cols = ["event_id", "store_id", "timestamp", "zone_id", "event_type", "duration_s", "gender", "age_range", "seq"]
    raw_pd = pd.DataFrame(rows, columns=[f.name for f in raw.schema.fields])
    clean = sm.clean(raw_pd[cols])
    expected = sm.assign(clean, params.linger_s, params.exit_s).set_index("event_id").sort_index()
    got = st.assignments.select("event_id", "journey_key", "gap_s", "candidates").toPandas().set_index("event_id").sort_index()
    assert list(got.index) == list(expected.index)
    assert list(got.journey_key.fillna("-")) == list(expected.journey_key.fillna("-"))
    assert list(got.candidates) == list(expected.candidates)
    assert (got.gap_s.fillna(-1) - expected.gap_s.fillna(-1)).abs().max() < 1e-9
    exp_j = sm.journeys(clean, expected.reset_index(), params.linger_s, params.stale_s, params.sweep_every)
    got_j = st.journeys.toPandas().set_index("journey_key").sort_index()
    exp_j = exp_j.set_index("journey_key").sort_index()
    for col in ["zone_sequence", "num_events", "num_zone_visits", "close_reason", "stitch_confidence", "congested"]:
        assert list(got_j[col]) == list(exp_j[col]), col


def test_sweep_of_linger_windows_equals_separate_runs(spark):
    rows = _random_feed(seed=11, stores=20, events_per_store=30)
    clean = clean_detections(raw_frame(spark, rows))
    both = stitch(clean, StitchParams(), lingers=[300, 900], number=False).journeys
    for linger in (300.0, 900.0):
        alone = stitch(clean, StitchParams(linger_s=linger), number=False).journeys
        cols = ["journey_key", "zone_sequence", "num_events", "close_reason", "stitch_confidence"]
        a = alone.select(*cols).toPandas().sort_values("journey_key").reset_index(drop=True)
        b = both.filter(F.col("linger_window") == linger).select(*cols).toPandas().sort_values("journey_key").reset_index(drop=True)
        pd.testing.assert_frame_equal(a, b)


def test_laws_on_feed(spark, odd_dir):
    from footfall.sources.tables import read_detections

    clean = clean_detections(read_detections(spark, odd_dir))
    st = stitch(clean, StitchParams())
    j = st.journeys
    n_clean = clean.count()
    n_entries = clean.filter(F.col("event_type") == "entry").count()
    assigned = st.assignments.filter(F.col("journey_key").isNotNull()).count()
    assert j.count() == n_entries
    assert assigned + st.orphans().count() == n_clean
    assert j.agg(F.sum("num_events")).first()[0] == assigned
    assert j.filter(F.col("entry_ts") > F.col("exit_ts")).count() == 0
    ids = j.select("journey_id").distinct().count()
    assert ids == n_entries
    dwell = st.visits().groupBy("journey_key").agg(F.sum("dwell_s").alias("d"))
    mismatch = dwell.join(j.select("journey_key", "duration_s_total"), "journey_key").filter(
        F.abs(F.col("d") - F.col("duration_s_total")) > 1e-6
    )
    assert mismatch.count() == 0


def test_odd_feed_matches_sequential_model(spark, odd_dir):
    from footfall.sources.tables import read_detections

    raw = read_detections(spark, odd_dir)
    st = stitch(clean_detections(raw), StitchParams())
    clean = sm.clean(pd.read_parquet(f"{odd_dir}/detections.parquet"))
    expected = sm.assign(clean).set_index("event_id").sort_index()
    got = st.assignments.select("event_id", "journey_key", "candidates").toPandas().set_index("event_id").sort_index()
    assert list(got.journey_key.fillna("-")) == list(expected.journey_key.fillna("-"))
    assert list(got.candidates) == list(expected.candidates)
    ids = sm.journey_ids(clean).set_index("event_id").sort_index()
    got_ids = st.journeys.select(F.col("journey_key").alias("event_id"), "journey_id").toPandas().set_index("event_id").sort_index()
    assert list(got_ids.journey_id) == list(ids.journey_id)


def test_partition_count_does_not_change_results(spark, odd_dir):
    from footfall.operators import metrics
    from footfall.sources.tables import read_detections

    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            raw = read_detections(spark, odd_dir).repartition(partitions)
            clean = clean_detections(raw)
            st = stitch(clean, StitchParams())
            cols = [c for c in st.journeys.columns if c not in ("last_us",)]
            return st.journeys.select(*cols).toPandas(), metrics.by_zone(clean).toPandas()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")

    (j3, z3), (j13, z13) = run(3), run(13)
    key = ["journey_id"]
    pd.testing.assert_frame_equal(j3.sort_values(key).reset_index(drop=True), j13.sort_values(key).reset_index(drop=True))
    zk = ["store_id", "week_start", "zone_id"]
    pd.testing.assert_frame_equal(z3.sort_values(zk).reset_index(drop=True), z13.sort_values(zk).reset_index(drop=True))


def test_zone_sequences_from_visits_match_the_journeys_table(spark, odd_dir):
    from footfall.plans import queries as q

    paths = q.zone_sequences(spark, odd_dir)
    journeys = q.stitch_journeys(spark, odd_dir).select("store_id", "zone_sequence", "num_zone_visits")
    assert paths.count() == journeys.count()
    assert paths.drop("journey_key").exceptAll(journeys).count() == 0
    assert journeys.exceptAll(paths.drop("journey_key")).count() == 0


def test_several_linger_windows_shuffle_each_event_once(spark):
    from footfall.operators.stitching import assign_events

    clean = clean_detections(raw_frame(spark, raw_rows([("E", "A", 0), ("L", "B", 400), ("X", "B", 500)])))
    assigned = assign_events(clean, lingers=[300, 600])
    assert "Generate" not in assigned._jdf.queryExecution().optimizedPlan().toString()
    found = sorted((r.linger_window, r.event_id, r.journey_key) for r in assigned.collect())
    assert found == [(300.0, "e0", "e0"), (300.0, "e1", None), (300.0, "e2", "e0"), (600.0, "e0", "e0"), (600.0, "e1", "e0"), (600.0, "e2", "e0")]


@pytest.mark.parametrize("by", [("store_id",), ()])
def test_journeys_are_added_up_while_matching(spark, by):
    clean = clean_detections(raw_frame(spark, _random_feed(3, 3, 400))).localCheckpoint()
    params, lingers = StitchParams(), [120, 600]
    found = matched_journeys(clean, params, by, lingers)
    expected = journey_summaries(assign_events(clean, params, by, lingers), params, by).select(found.columns)
    assert found.count() > 0 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_journeys_shuffle_their_events_no_further_than_the_matcher(spark):
    clean = clean_detections(raw_frame(spark, raw_rows([("E", "A", 0), ("L", "B", 400), ("X", "B", 500)]))).localCheckpoint()
    plan = stitch(clean, number=False).journeys._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("MapInArrow")] and "collect_list" not in plan
