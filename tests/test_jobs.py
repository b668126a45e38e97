"""Jobs write their outputs, return what they wrote, and replace it on a rerun."""

from __future__ import annotations

import os
import re

import pytest

from footfall.plans import queries
from footfall.session import small_tasks


def test_small_tasks_cut_shuffles_by_the_size_of_the_source(spark):
    def partitions():
        plan = spark.range(5).repartition("id")._jdf.queryExecution().executedPlan().toString()
        return int(re.search(r"hashpartitioning\(id#\d+L, (\d+)\)", plan).group(1))

    settings = dict(spark.conf.getAll)
    usual = partitions()
    with small_tasks(spark, spark.range(10)):
        assert partitions() == usual
    with pytest.raises(OSError), small_tasks(spark, spark.range(10**8)):
        few = partitions()
        assert few > usual
        raise OSError("made up for the test")
    with small_tasks(spark, spark.range(4 * 10**8)):
        assert 3 * few < partitions() <= 4 * few
    assert dict(spark.conf.getAll) == settings
