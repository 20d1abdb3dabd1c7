"""Family refresh: new raw rows -> the seven typed family tables, one checkpoint each."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import utc_date
from ..operators.silver import FAMILY_PARSERS
from ..topics import DEFAULT_LAYOUT, FAMILY_TABLES, TopicLayout
from .bronze import read_raw_stream
from .storage import read_table

TABLE_FAMILY = {t: f for f, t in FAMILY_TABLES.items()}


LINEAGE_COLUMNS = ["topic", "partition", "offset", "kafka_timestamp", "ingestion_timestamp",
                   "silver_processed_timestamp", "silver_processed_date"]


def stored_rows(raw: DataFrame, table: str, run_id: str, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """A family table as it is stored: parsed rows, when each was ingested and processed, and the run.

    Parsers hand the message key on as it is, so the ingestion time travels with it.
    """
    parsed = FAMILY_PARSERS[table](raw.withColumn("message_key", F.struct("message_key", "ingestion_timestamp")), layout)
    return parsed.withColumns({
        "message_key": F.col("message_key.message_key"),
        "ingestion_timestamp": F.col("message_key.ingestion_timestamp"),
        "silver_processed_timestamp": F.current_timestamp(),
        "silver_processed_date": utc_date(F.current_timestamp()),
        "run_id": F.lit(run_id)})


def run_silver_refresh(spark: SparkSession, raw_path: str, silver_root: str, checkpoint_root: str, run_id: str,
                       layout: TopicLayout = DEFAULT_LAYOUT, tables: Collection[str] = FAMILY_PARSERS) -> dict[str, int]:
    """Parse the raw rows not yet seen into each of ``tables``; returns rows written per table.

    Each family reads only its partition of the raw table.  Stored rows carry
    ``run_id`` so that later steps can tell which events a run touched, and the
    times at which the record was ingested and processed.  The
    streams run side by side and each stops when its input is consumed.  Rows are
    counted while they are written.
    """
    queries = {}
    for table in tables:
        out = stored_rows(read_raw_stream(spark, raw_path, TABLE_FAMILY[table]), table, run_id, layout)
        out = out.observe("written", F.count(F.lit(1)).alias("rows"))
        queries[table] = (out.writeStream.format("parquet").outputMode("append")
                          .option("checkpointLocation", f"{checkpoint_root}/{table}")
                          .trigger(availableNow=True).start(f"{silver_root}/{table}"))
    try:
        for q in queries.values():
            q.awaitTermination()
    finally:
        for q in queries.values():
            q.stop()  # the others, when one has failed
    return {t: sum(p.observedMetrics["written"]["rows"] for p in q.recentProgress if "written" in p.observedMetrics)
            for t, q in queries.items()}


def family_schema(spark: SparkSession, table: str, layout: TopicLayout = DEFAULT_LAYOUT):
    """Schema of a stored family table."""
    from .bronze import RAW_SCHEMA
    empty = spark.createDataFrame([], RAW_SCHEMA)
    return stored_rows(empty, table, "", layout).schema


def read_family(spark: SparkSession, silver_root: str, table: str) -> DataFrame:
    """A stored family table; empty (with its schema) before the first rows arrive."""
    return read_table(spark, f"{silver_root}/{table}", family_schema(spark, table))


def family_table_sizes(spark: SparkSession, silver_root: str) -> DataFrame:
    """Rows of each family table in one plan (0 for a table not written yet)."""
    parts = [read_family(spark, silver_root, t).agg(F.count(F.lit(1)).cast("long").alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in FAMILY_PARSERS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_lineage(spark: SparkSession, silver_root: str) -> DataFrame:
    """Every stored family row traced to its broker position, with its ingestion and processing times."""
    parts = [read_family(spark, silver_root, t).select(F.lit(t).alias("table_name"), *LINEAGE_COLUMNS)
             for t in FAMILY_PARSERS]
    return reduce(DataFrame.unionByName, parts)
