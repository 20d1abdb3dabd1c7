"""Payload de-duplication of the live stream: each distinct message per topic once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..topics import DEFAULT_LAYOUT, TopicLayout, subscribed
from .common import run_available

DEDUP_COLUMNS = ["topic", "value", "partition", "offset", "kafka_timestamp"]


def dedup_stream(messages: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """First copy of every (topic, payload), however far apart the copies arrive.

    State holds one SHA-256 digest per distinct payload, not the payload
    itself; NULL payloads share one key.
    """
    digest = F.coalesce(F.sha2(F.col("value"), 256), F.lit("NULL"))
    return (messages.filter(subscribed(F.col("topic"), True, layout))
            .select("topic", "value", "partition", "offset",
                    F.col("timestamp").alias("kafka_timestamp"), digest.alias("_digest"))
            .dropDuplicates(["topic", "_digest"]))


def run_dedup_stream(spark: SparkSession, messages: DataFrame, out_path: str, checkpoint: str,
                     layout: TopicLayout = DEFAULT_LAYOUT):
    writer = (dedup_stream(messages, layout).drop("_digest").writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    return run_available(writer, out_path)
