"""Broker records: the declared envelope schema, batch and stream readers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a broker record as a consumer receives it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Broker records from Parquet, with the declared schema (no inference)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def _stream_path(path: str) -> str:
    # The file stream source watches folders; a single file is watched via a
    # glob that matches only that file.
    local = path.replace("file:", "")
    if os.path.isfile(local):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_message_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records from a folder of Parquet files as a stream."""
    r = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(_stream_path(path))
