"""Small helpers the corpus operators share: tables, intermediate writes, Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import configure, scratch_path

# Text handled at once inside a task, in bytes; bounds the memory of numpy work arrays.
SLICE_BYTES = 2 << 20
# Bits of the fixed-size membership filter: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26
_BUCKET_BITS = 32768  # bits per row of Spark's bitmap aggregates


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and read it back, which cuts its lineage."""
    return store_at(df, name)[0]


def store_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """:func:`store`, and the path of the new table for :func:`remove`."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table that the same run wrote with :func:`store_at` and doesn't read any more."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each; a longer text stands alone."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch as Python strings, null as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def filter_position(key: Column) -> Column:
    """A key's bit in the fixed-size membership filter, from 0."""
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def membership_filter(keys: DataFrame, key: str) -> DataFrame:
    """A fixed-size bitmap of the hashes of ``key``: at most 2048 rows of 4 KB, so it can be broadcast.

    A key that is in the table always has its bit set; another one may share it.
    """
    position = filter_position(F.col(key)) + 1  # Spark numbers bits from 1
    return (
        keys.select(position.alias("p"))
        .groupBy(F.bitmap_bucket_number("p").alias("filter_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("filter_bits"))
    )


def may_contain(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: false where ``key`` is surely absent from ``keys``."""
    position = filter_position(F.col(key))
    marked = df.withColumn("filter_bucket", F.floor(position / _BUCKET_BITS) + 1).join(
        F.broadcast(membership_filter(keys, key)), "filter_bucket", "left"
    )
    bit = F.pmod(position, F.lit(_BUCKET_BITS))
    byte = F.conv(F.hex(F.substring("filter_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), F.pmod(bit, F.lit(8)))) % 2 == 1
    return marked.withColumn(flag, F.coalesce(is_set, F.lit(False))).drop("filter_bucket", "filter_bits")
