"""Metric helpers on hand-made rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np

from footfall.functions import exact_mean, exact_sum
from footfall.operators.metrics import exact_median
from footfall.plans import queries


def test_exact_median_matches_numpy(spark):
    rng = random.Random(7)
    groups = {
        "odd": [rng.uniform(0, 1200) for _ in range(101)],
        "even": [rng.uniform(0, 1200) for _ in range(100)],
        "zeros": [0.0] * 500 + [rng.uniform(0, 5) for _ in range(499)],
        "ties": [3.5, 3.5, 3.5, 7.25],
        "one": [42.0],
        "two_bins": [0.9, 1.1],
        "negative": [-2.5, -0.5, 10.0],
    }
    rows = [(g, v) for g, vals in groups.items() for v in vals] + [("odd", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m").collect()}
    for g, vals in groups.items():
        s = sorted(vals)
        n = len(s)
        want = (s[(n - 1) // 2] + s[n // 2]) / 2
        assert got[g] == want, g
        assert abs(got[g] - float(np.median(vals))) < 1e-9


def test_exact_sums_equal_fsum(spark):
    rng = random.Random(1)
    groups = [[2.1, 2.2], [math.nan, 10.0], [1e21, 1.5, -1e21], [-2.1, -0.3, 1.0], [1e-9, 3e-12], [0.0], [None], [math.nan],
              [2.0**53, 1.0, 2.0**-60], [-1.0, 2.0**-55], [1e300, 1.0]]
    groups += [[rng.choice([-1, 1, 1]) * rng.uniform(0, 10 ** rng.randint(-3, 22)) for _ in range(rng.randint(1, 50))] for _ in range(40)]
    groups += [[round(rng.uniform(0, 900), 1) for _ in range(300)] for _ in range(20)]
    df = spark.createDataFrame([(k, v) for k, g in enumerate(groups) for v in g], "g int, v double").repartition(5)
    for row in df.groupBy("g").agg(exact_sum("v").alias("s"), exact_mean("v").alias("m")).collect():
        values = [v for v in groups[row["g"]] if v is not None and not math.isnan(v)]
        assert (row["s"], row["m"]) == ((math.fsum(values), math.fsum(values) / len(values)) if values else (None, None))


def test_zone_dwells_equal_plain_python(spark, mid_dir):
    dwells, entered = defaultdict(list), set()
    for r in queries.clean_detections(spark, mid_dir).collect():
        at = r["timestamp"].date()
        key = (r["store_id"], date.fromordinal(at.toordinal() - at.weekday()), r["zone_id"])
        if r["event_type"] == "entry":
            entered.add(key)
        if r["event_type"] == "linger" and r["duration_s"] is not None:
            dwells[key].append(r["duration_s"])
    expected = {k: round(math.fsum(dwells[k]) / len(dwells[k]), 1) if dwells[k] else 0.0 for k in entered}
    assert {(r["store_id"], r["week_start"], r["zone_id"]): r["avg_dwell_s"] for r in queries.by_zone(spark, mid_dir).collect()} == expected
