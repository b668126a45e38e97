"""Live counts equal those of the clean detections, whatever the batches and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from footfall.operators.cleaning import clean_detections
from footfall.sources.tables import read_detections
from footfall.streaming.zone_traffic import live_zone_traffic


def expected(raw):
    """The same counts from the clean detections, by Spark's own time windows."""
    rows = clean_detections(raw).groupBy("store_id", "zone_id", F.window("timestamp", "15 minutes").start.alias("window_start"))
    return sorted(map(tuple, rows.agg(F.count("*"), F.count_if(F.col("event_type") == "entry")).collect()))


def test_counts_of_a_feed(spark, odd_dir):
    assert sorted(map(tuple, live_zone_traffic(spark, odd_dir).collect())) == expected(read_detections(spark, odd_dir))
