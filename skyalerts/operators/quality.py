"""Data-quality and stream-health checks over broker records and family tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import decode_utf8, seconds_between, utf8_error
from ..topics import DEFAULT_LAYOUT, FAMILY_TABLES, TopicLayout, family_of, subscribed
from .routing import RECORD_KEY, distinct_records
from .silver.common import is_json_object
from .silver.packets import PACKET_BYTES
from .silver.voevents import is_voevent_xml

# Offsets per block when scanning a partition in order (see ``late_records``).
OFFSET_BLOCK = 1 << 20


#: Table of each family whose payloads are checked.
CHECKED_TABLES = {f: t for f, t in FAMILY_TABLES.items() if f != "heartbeat"}


def payload_fault(topic: Column, value: Column, layout: TopicLayout = DEFAULT_LAYOUT) -> Column:
    """Why a record's payload cannot be used, or NULL.

    ``size`` for packets that are NULL or not 160 bytes; for other families
    ``utf8`` for NULL or invalid UTF-8, else ``parse`` for malformed XML or JSON.
    """
    family = family_of(topic, layout)
    text = decode_utf8(value)
    readable = (F.when(family == "voevent", is_voevent_xml(text))
                .when(family.isin("notice", "circular", "gw_alert"), is_json_object(text))
                .otherwise(F.lit(True)))
    sized = F.coalesce(F.octet_length(value) == PACKET_BYTES, F.lit(False))
    return (F.when(family == "binary", F.when(~sized, F.lit("size")))
            .when(utf8_error(value).isNotNull(), F.lit("utf8"))
            .when(~F.coalesce(readable, F.lit(False)), F.lit("parse")))


def payload_errors(messages: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per family table and kind of fault: records with a faulty payload, first and last seen.

    One scan judges every record where it is read.  Only the positions of
    faulty ones are shuffled, to count re-delivered records once.
    """
    table = F.create_map(*[F.lit(x) for pair in CHECKED_TABLES.items() for x in pair])[family_of(F.col("topic"), layout)]
    faulty = (messages.filter(subscribed(F.col("topic"), include_heartbeat=False, layout=layout))
              .select(*RECORD_KEY, "timestamp", table.alias("table_name"),
                      payload_fault(F.col("topic"), F.col("value"), layout).alias("error_kind"))
              .filter(F.col("error_kind").isNotNull()))
    return (distinct_records(faulty).groupBy("table_name", "error_kind")
            .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def duplicate_messages(messages: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Payloads delivered at two or more broker positions of one subscribed topic.

    Payloads are hashed where they are read, so only digests are shuffled,
    first to count re-delivered records once and then to group equal payloads.
    """
    hashed = (messages.filter(subscribed(F.col("topic"), layout=layout) & F.col("value").isNotNull())
              .select(*RECORD_KEY, "timestamp", F.sha2("value", 256).alias("digest"),
                      F.octet_length("value").alias("value_bytes")))
    return (distinct_records(hashed).groupBy("topic", "digest", "value_bytes")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_offset_time"),
                 F.max("timestamp").alias("last_offset_time"))
            .filter("copies >= 2")
            .select("topic", "copies", "first_offset_time", "last_offset_time", "value_bytes"))


def offset_audit(messages: DataFrame, block: int = OFFSET_BLOCK, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per topic partition: its range of offsets, and how many are missing or were delivered again.

    Offsets are put in order block by block, so a busy partition is spread
    over many tasks; gaps between blocks come from the ends of each block.
    """
    place = ["topic", "partition"]
    offsets = (messages.filter(subscribed(F.col("topic"), layout=layout) & F.col("offset").isNotNull())
               .groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("block", F.floor(F.col("offset") / F.lit(block))))
    inside = Window.partitionBy(*place, "block").orderBy("offset")
    blocks = (offsets.withColumn("gap", F.col("offset") - F.lag("offset").over(inside) - 1)
              .groupBy(*place, "block")
              .agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.count(F.lit(1)).alias("records"),
                   F.sum("rows").alias("rows"), F.count_if(F.col("gap") > 0).alias("gaps"),
                   F.coalesce(F.max("gap"), F.lit(0)).alias("longest")))
    border = F.col("first") - F.lag("last").over(Window.partitionBy(*place).orderBy("block")) - 1
    total = F.max("last") - F.min("first") + 1 - F.sum("records")
    return (blocks.withColumn("border", F.coalesce(border, F.lit(0))).groupBy(*place)
            .agg(F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
                 F.sum("records").alias("records"), (F.sum("rows") - F.sum("records")).alias("redelivered"),
                 total.alias("missing"), (F.sum("gaps") + F.count_if(F.col("border") > 0)).alias("gaps"),
                 F.max(F.greatest("longest", "border")).alias("longest_gap")))


def late_records(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose time is earlier than the latest time at lower offsets of their partition.

    The running maximum is a segmented scan, so a busy partition is never
    ordered in one task: offsets are cut into blocks, each block's maximum is
    combined across earlier blocks (a small table), and the in-block running
    maximum is taken per block.
    """
    r = records.select("topic", "partition", "offset", "timestamp", "timestampType",
                       F.floor(F.col("offset") / F.lit(block)).alias("_block"))
    per_block = r.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    w_blocks = (Window.partitionBy("topic", "partition").orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1))
    before = per_block.select("topic", "partition", "_block",
                              F.max("_bmax").over(w_blocks).alias("_prev_blocks"))
    w_in = (Window.partitionBy("topic", "partition", "_block").orderBy("offset")
            .rowsBetween(Window.unboundedPreceding, -1))
    scanned = (r.withColumn("_prev_in", F.max("timestamp").over(w_in))
               .join(before, ["topic", "partition", "_block"], "left"))
    prev = F.greatest(F.col("_prev_in"), F.col("_prev_blocks"))
    return (scanned.filter(F.col("timestamp") < prev)
            .select("topic", "partition", "offset", "timestamp", "timestampType",
                    seconds_between(prev, F.col("timestamp")).alias("lateness_seconds")))


def heartbeat_gaps(heartbeats: DataFrame, gap_s: float = 3600, block_s: float = 3600) -> DataFrame:
    """Gaps longer than ``gap_s`` seconds between consecutive distinct heartbeat times.

    Consecutive pairs are found per time block of ``block_s`` seconds; the
    first heartbeat of a block is paired with the last one of the nearest
    earlier block that has any, via a small per-block table, so no single task
    orders more than one block of the history.
    """
    from ..functions.sky import time_bucket
    ts = (heartbeats.select(F.col("kafka_timestamp").alias("ts"))
          .filter(F.col("ts").isNotNull()).distinct()
          .withColumn("_block", time_bucket(F.col("ts"), block_s)))
    blocks = ts.groupBy("_block").agg(F.max("ts").alias("_last"))
    w_blocks = Window.orderBy("_block")
    prev_block = blocks.select("_block", F.lag("_last").over(w_blocks).alias("_prev_block_last"))
    w = Window.partitionBy("_block").orderBy("ts")
    pairs = (ts.withColumn("_prev", F.lag("ts").over(w))
             .join(prev_block, "_block", "left")
             .select(F.coalesce("_prev", "_prev_block_last").alias("gap_start"),
                     F.col("ts").alias("gap_end"))
             .filter(F.col("gap_start").isNotNull()))
    gap = seconds_between(F.col("gap_end"), F.col("gap_start"))
    return pairs.select("gap_start", "gap_end", gap.alias("gap_seconds")).filter(
        F.col("gap_seconds") > gap_s)

# Reference SQL (DuckDB, over the input tables as views) used to test these checks.

def reference_sql() -> dict[str, str]:
    from .routing import RAW_MESSAGES_CTE_SQL as RAW, SUBSCRIBED_TOPICS_SQL as SUBSCRIBED
    return {
        "offset_audit": f"""
WITH o AS (SELECT topic, partition, "offset", count(*) AS n FROM alert_messages
           WHERE {SUBSCRIBED} GROUP BY topic, partition, "offset"),
g AS (SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") - 1 AS gap FROM o)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       CAST(sum(n) - count(*) AS BIGINT) AS redelivered, coalesce(CAST(sum(gap) AS BIGINT), 0) AS missing,
       count(*) FILTER (WHERE gap > 0) AS gaps, coalesce(max(gap), 0) AS longest_gap
FROM g GROUP BY topic, partition""",
        "duplicate_messages": f"WITH {RAW}" + """
SELECT topic, count(*) AS copies, min(kafka_timestamp) AS first_offset_time,
       max(kafka_timestamp) AS last_offset_time, CAST(octet_length(value) AS INTEGER) AS value_bytes
FROM raw WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2""",
        "late_records": """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM alert_messages),
w AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM d)
SELECT topic, partition, "offset", "timestamp", "timestampType",
       (epoch_us(prev) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM w WHERE "timestamp" < prev""",
        "heartbeat_gaps": f"WITH {RAW}" + """,
t AS (SELECT DISTINCT kafka_timestamp AS ts FROM raw WHERE topic = 'relay.heartbeat'),
p AS (SELECT lag(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 3600""",
    }
