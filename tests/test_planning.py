"""Forecasts on a hand-worked history."""

from __future__ import annotations

from datetime import datetime, timedelta

from footfall.operators.planning import visitor_forecast

MONDAY = datetime(2026, 2, 2)


def test_forecast_is_the_mean_of_the_same_hour_in_three_weeks(spark):
    # visitors on Mondays at ten: 3, 6, 0 and 4; the last entry is on a Sunday, so the fourth week is whole
    rows = [("S1", MONDAY + timedelta(weeks=w, hours=10, minutes=k)) for w, n in enumerate([3, 6, 0, 4]) for k in range(n)]
    rows += [("S1", MONDAY + timedelta(days=27, hours=23)), ("S2", MONDAY + timedelta(days=22))]
    found = visitor_forecast(spark.createDataFrame(rows, "store_id string, entry_ts timestamp")).collect()
    # the second store has no history before the fourth week
    assert {r["store_id"] for r in found} == {"S1"} and len({r["hour_start"] for r in found}) == len(found) == 336
    busy = {r["hour_start"]: (r["expected_journeys"], r["actual_journeys"]) for r in found if r["expected_journeys"] or r["actual_journeys"]}
    fourth = MONDAY + timedelta(weeks=3)
    assert busy == {
        fourth + timedelta(hours=10): (3.0, 4), fourth + timedelta(days=6, hours=23): (0.0, 1),
        fourth + timedelta(days=7, hours=10): (10 / 3, None), fourth + timedelta(days=13, hours=23): (1 / 3, None),
    }
    assert {r["actual_journeys"] is None for r in found if r["hour_start"] >= fourth + timedelta(weeks=1)} == {True}
