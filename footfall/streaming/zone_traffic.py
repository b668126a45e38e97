"""Running counts of detections per zone and quarter hour, for live dashboards.

Spark's state store holds the first complete delivery of each event id for good, so a copy
never counts twice however late it comes, and a detection counts however late it arrives. Each
micro-batch adds its new ids to the table of counts. That table is small next to the feed: one
row per zone and quarter hour with activity. Each batch writes it anew beside the last one, so
a reader always finds a whole table, and a batch that is repeated after a restart starts from
the counts before it.

The ids are kept in RocksDB, on the executors' disks: their number grows with the feed's whole
history, which memory can't hold.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.cleaning import parse_detections
from footfall.session import configure, scratch_path
from footfall.streaming.clean_stream import read_detection_stream

QUARTER_HOUR_US = 15 * 60 * 1_000_000
KEYS = ["store_id", "zone_id", "window_start"]
_STATE = "spark.sql.streaming.stateStore"
STATE_CONF = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",  # a batch uploads its changes, not the whole state
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",  # one limit for all partitions of an executor
}
COUNTS_SCHEMA = "store_id string, zone_id string, window_start timestamp, detections long, entries long"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's own settings return afterwards."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def first_deliveries(raw_stream: DataFrame) -> DataFrame:
    """Per event id of a micro-batch its first complete delivery, and whether that one is in this batch (``is_new``)."""
    quarter = F.floor(F.unix_micros("ts") / F.lit(QUARTER_HOUR_US)).cast("long") * QUARTER_HOUR_US
    rows = parse_detections(raw_stream).filter("complete").select(
        "event_id", "seq", F.current_timestamp().alias("batch_time"),  # one instant for a whole micro-batch, kept on restarts
        F.struct("store_id", "zone_id", F.timestamp_micros(quarter).alias("window_start"), (F.col("event_type") == "entry").alias("is_entry")).alias("row"),
    )
    first = rows.groupBy("event_id").agg(
        F.min_by("row", F.struct("batch_time", "seq")).alias("row"), (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return first.select("row.*", "is_new")


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """Batch number and path of each whole version of the counts, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(table_dir, "batch-*", "_SUCCESS"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    paths = sorted(f.getPath().getParent().toString() for f in found or [])
    return [(int(p.rsplit("/", 1)[1].split("-")[1]), p) for p in paths]


def current_counts(spark: SparkSession, table_dir: str, before_batch: int | None = None) -> DataFrame:
    """The newest counts below ``table_dir``, or those that stood before a batch; empty if there are none."""
    paths = [p for batch, p in _versions(spark, table_dir) if before_batch is None or batch < before_batch]
    return spark.read.schema(COUNTS_SCHEMA).parquet(paths[-1]) if paths else spark.createDataFrame([], COUNTS_SCHEMA)


def run_zone_traffic(spark: SparkSession, data_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Count everything that has arrived since the last run, and keep the counts below ``table_dir`` up to date."""
    configure(spark)
    written: list[str] = []

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.filter("is_new").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("detections"), F.count_if("is_entry").alias("entries"))
        counts = current_counts(session, table_dir, batch_id).unionByName(new).groupBy(*KEYS)
        path = os.path.join(table_dir, f"batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}")
        counts.agg(F.sum("detections").alias("detections"), F.sum("entries").alias("entries")).write.parquet(path)
        written.append(path)
        if len(written) > 2:  # readers may still be at the last version, but not at one that this run wrote before it
            old = session._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(session._jsc.hadoopConfiguration()).delete(old, True)

    stream = first_deliveries(read_detection_stream(spark, data_dir, files_per_batch))
    query = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir).outputMode("update")
    with state_on_disk(spark):
        running = query.trigger(availableNow=True).start()
    running.awaitTermination()


def live_zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all detections and return the counts that stand at the end."""
    base = scratch_path(spark, "zone-traffic")
    table_dir = os.path.join(base, "counts")
    run_zone_traffic(spark, data_dir, table_dir, os.path.join(base, "checkpoint"))
    return current_counts(spark, table_dir)
