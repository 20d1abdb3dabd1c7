"""Routing of broker records: subscription, de-duplication and the raw envelope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import decode_utf8
from ..topics import DEFAULT_LAYOUT, TopicLayout, family_of, subscribed

RECORD_KEY = ["topic", "partition", "offset"]

RAW_COLUMNS = ["message_key", "value", "topic", "partition", "offset",
               "kafka_timestamp", "ingestion_timestamp"]


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per broker position (topic, partition, offset).

    Re-deliveries of a record are whole-row copies, so any copy is kept.  The
    grouping keys are the record position, so a filter on ``topic`` applied
    after this step is still pushed below the shuffle into the scan, and the
    columns a caller never reads are pruned from the shuffle.
    """
    return messages.dropDuplicates(RECORD_KEY)


def topic_routing(messages: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every distinct record with its family (NULL for topics outside the subscription)."""
    return (distinct_records(messages.select(*RECORD_KEY))
            .select(*RECORD_KEY, family_of(F.col("topic"), layout).alias("family")))


def raw_envelope(messages: DataFrame) -> DataFrame:
    """Broker record -> raw-table row: key as text, payload and position kept, stamps added."""
    return messages.select(
        decode_utf8(F.col("key")).alias("message_key"),
        "value", "topic", "partition", "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        F.current_timestamp().alias("ingestion_timestamp"),
    )


def raw_messages(messages: DataFrame, include_heartbeat: bool = True,
                 layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The raw (bronze) table in batch: subscribed topics, each broker record once."""
    kept = messages.filter(subscribed(F.col("topic"), include_heartbeat, layout))
    return raw_envelope(distinct_records(kept))


# Reference SQL (DuckDB, over the input tables as views) used to test these jobs.

SUBSCRIBED_TOPICS_SQL = """(
    topic IN ('relay.circulars', 'igwn.gwalert', 'relay.heartbeat')
    OR starts_with(topic, 'relay.classic.text.') OR starts_with(topic, 'relay.classic.voevent.')
    OR starts_with(topic, 'relay.classic.binary.') OR starts_with(topic, 'relay.notices.'))"""

# The raw table as a common table expression named ``raw``.
RAW_MESSAGES_CTE_SQL = f"""raw AS (
    SELECT DISTINCT ON (topic, partition, "offset")
           key, value, topic, partition, "offset", "timestamp" AS kafka_timestamp
    FROM alert_messages
    WHERE {SUBSCRIBED_TOPICS_SQL}
)"""

TOPIC_ROUTING_SQL = """
SELECT topic, partition, "offset",
       CASE WHEN starts_with(topic, 'relay.classic.text.') THEN 'text'
            WHEN starts_with(topic, 'relay.classic.voevent.') THEN 'voevent'
            WHEN starts_with(topic, 'relay.classic.binary.') THEN 'binary'
            WHEN starts_with(topic, 'relay.notices.') THEN 'notice'
            WHEN topic = 'relay.circulars' THEN 'circular'
            WHEN topic = 'igwn.gwalert' THEN 'gw_alert'
            WHEN topic = 'relay.heartbeat' THEN 'heartbeat' END AS family
FROM (SELECT DISTINCT topic, partition, "offset" FROM alert_messages)
"""
