"""Readers for the Parquet tables under one data folder.

Each table lives at ``<root>/<name>.parquet``. Columns are selected by name, so a
table with extra columns still reads, and a missing required column fails at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from footfall import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach (local, HDFS, object stores)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(jpath).isDirectory())


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with a schema, keep exactly its columns and cast to its types."""
    df = spark.read.parquet(table_path(root, name))
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns: {', '.join(missing)}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_detections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detections", schemas.RAW_DETECTIONS)


def read_past_journeys(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "past_journeys", schemas.RAW_PAST_JOURNEYS)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reports", schemas.REPORTS)


def read_templates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "templates", schemas.TEMPLATES)


def read_stores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stores")


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zones")
