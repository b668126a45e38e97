"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC instants, adaptive execution, Arrow transfer in batches that stay small however long the texts.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark

# What a task reads under small_tasks: files and shuffled data are packed far tighter than the rows that a task sorts or groups.
TASK_BYTES = 8 << 20


@contextmanager
def small_tasks(spark: SparkSession, source: DataFrame) -> Iterator[None]:
    """Jobs run inside cut their work finely enough for tasks to sort and group it in memory, however large ``source`` is.

    Adaptive execution only joins shuffle partitions, so there must be enough of them to begin with: their number
    grows with the size of ``source``, whose rows take more room in a shuffle than in columnar files.
    """
    size = source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    number = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    set_before = int(spark.conf.get(number, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {number: max(set_before, -(-2 * size // TASK_BYTES))}
    in_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        settings[key] = min(in_bytes(spark.conf.get(key)), TASK_BYTES)
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "footfall", conf: dict[str, str] | None = None
) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "20000")
    )
    for key, value in {**REQUIRED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    On a cluster this setting points at shared storage and is used as is; a
    cluster session without it is an error, since a machine-local folder would not
    survive the loss of an executor. Only a local session without the setting
    (single-machine runs and tests) gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write intermediate tables there")
        current = tempfile.mkdtemp(prefix="footfall-work-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the work folder for one run's intermediate output."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
