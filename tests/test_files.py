"""Round trips through the text formats: journeys CSV, JSON documents, detection CSV and whole texts.

The CSV and text contents here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from footfall.operators.cleaning import clean_detections
from footfall.operators.stitching import stitch
from footfall.plans.run import FootfallRun


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_feed_without_stores_gives_the_journeys_of_one_store(spark, odd_dir):
    raw = FootfallRun(spark, odd_dir).raw_detections
    store = raw.groupBy("store_id").count().orderBy("count").first()["store_id"]
    clean = clean_detections(raw.filter(F.col("store_id") == store))
    named = stitch(clean).journeys.drop("store_id")
    assert named.count() > 0 and _same(stitch(clean.drop("store_id"), by=()).journeys, named)
