"""Raw ingest: broker records -> the raw table, each broker position once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.routing import RAW_COLUMNS, RECORD_KEY, raw_envelope
from ..topics import DEFAULT_LAYOUT, TopicLayout, family_of, subscribed
from .common import run_available
from .storage import path_exists

# Offsets per raw-table block: the raw table is partitioned by family and by
# offset block, so checking a batch for records already landed reads only the
# blocks the batch touches.
OFFSET_BLOCK = 1 << 20

RAW_SCHEMA = T.StructType([
    T.StructField("message_key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("family", T.StringType()),
    T.StructField("offset_block", T.LongType()),
])
PARTITION_COLUMNS = ["family", "offset_block"]


def bronze_stream(messages: DataFrame, include_heartbeat: bool = True,
                  layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Streaming raw rows of subscribed topics, with their family and offset block."""
    kept = messages.filter(subscribed(F.col("topic"), include_heartbeat, layout))
    return (raw_envelope(kept)
            .withColumn("family", family_of(F.col("topic"), layout))
            .withColumn("offset_block", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)).cast("long")))


def _existing(spark: SparkSession, raw_path: str) -> DataFrame | None:
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path) if path_exists(spark, raw_path) else None


def landed_keys(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Positions already landed in the partitions (family, offset block) that the batch touches.

    A batch touches a few partitions, each up to a million offsets wide.  Their
    values become filters of the scan, so older history is never read.
    """
    touched = batch.select(*PARTITION_COLUMNS).distinct().collect()
    for column in PARTITION_COLUMNS:
        existing = existing.filter(F.col(column).isin(sorted({row[column] for row in touched})))
    return existing.select(*PARTITION_COLUMNS, *RECORD_KEY)


def merge_new_records(spark: SparkSession, batch: DataFrame, raw_path: str) -> int:
    """Append the batch's records not yet in the raw table; returns rows appended.

    Copies inside the batch collapse to one; records already landed (a
    re-delivery, or the same batch run again after a failure) are removed by
    an anti join against the key columns of the raw-table partitions that the
    batch touches (see ``landed_keys``).  Appending is therefore idempotent and never drops a late
    record, however late it arrives.
    """
    b = batch.dropDuplicates(RECORD_KEY).persist()
    try:
        new = b
        existing = _existing(spark, raw_path)
        if existing is not None:
            new = b.join(landed_keys(existing, b), [*PARTITION_COLUMNS, *RECORD_KEY], "left_anti")
        n = new.count()
        if n:
            new.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(raw_path)
        return n
    finally:
        b.unpersist()


def run_bronze_ingest(spark: SparkSession, messages: DataFrame, raw_path: str, checkpoint: str,
                      include_heartbeat: bool = True, layout: TopicLayout = DEFAULT_LAYOUT) -> int:
    """Land every available record once in the raw table and stop; returns rows appended."""
    appended = []

    def write(batch: DataFrame, batch_id: int):
        appended.append(merge_new_records(spark, batch, raw_path))

    writer = (bronze_stream(messages, include_heartbeat, layout).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    run_available(writer)
    return sum(appended)


def read_raw_stream(spark: SparkSession, raw_path: str, family: str | None = None) -> DataFrame:
    df = spark.readStream.schema(RAW_SCHEMA).parquet(raw_path)
    return df.filter(F.col("family") == family) if family else df


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table as written, without its partition columns."""
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path).select(*RAW_COLUMNS)
