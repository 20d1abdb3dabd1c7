"""Hourly record counts per family as a stream, tolerating late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import run_available
from .storage import path_exists, read_table

LATE_DELAY = "4 days"

WINDOW_SCHEMA = "family string, window_start timestamp, window_end timestamp, records bigint"


def volume_windows(raw_stream: DataFrame, delay: str = LATE_DELAY) -> DataFrame:
    """Records per family and UTC hour of record time, with a ``delay`` watermark."""
    return (raw_stream.withWatermark("kafka_timestamp", delay)
            .groupBy("family", F.window("kafka_timestamp", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("records")))


def run_volume_windows(spark: SparkSession, raw_stream: DataFrame, out_path: str, checkpoint: str,
                       delay: str = LATE_DELAY):
    """Append each window to ``out_path`` once it closes (the watermark passed its end).

    Records up to ``delay`` older than the newest one seen still count; the
    window state and the source progress live in ``checkpoint``, so a
    restart neither loses nor repeats a window.
    """
    rows = volume_windows(raw_stream, delay).select(
        "family", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return run_available(writer, out_path)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still open after the last run, read from the stream's checkpointed state."""
    if not path_exists(spark, f"{checkpoint}/commits/[0-9]*"):  # no committed batch yet
        return spark.createDataFrame([], WINDOW_SCHEMA)
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.family").alias("family"),
                        F.col("key.window.start").alias("window_start"),
                        F.col("key.window.end").alias("window_end"),
                        F.col("value.count").alias("records"))


def read_volume_windows(spark: SparkSession, out_path: str, checkpoint: str) -> DataFrame:
    """Every window so far: the closed ones appended to ``out_path`` and the open ones in state."""
    return read_table(spark, out_path, WINDOW_SCHEMA).unionByName(open_windows(spark, checkpoint))
