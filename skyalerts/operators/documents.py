"""One corpus of the documents of all message families, for retrieval."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip
from .analytics.events import LATEST
from .routing import RECORD_KEY

#: The tables whose documents are gathered, and their column that names the event.
EVENT_COLUMNS = {"text_alerts": None, "voevents": None, "packets": None, "notices": "notice_id",
                 "circulars": "event_id", "gw_alerts": "event_id"}


def current_records(circulars: DataFrame) -> DataFrame:
    """The circular rows that are the latest version of their id."""
    latest = (circulars.filter(F.col("circular_id").isNotNull()).groupBy("circular_id")
              .agg(F.max_by(F.struct(*RECORD_KEY), F.struct(*LATEST)).alias("l")).select("l.*"))
    return circulars.join(latest, RECORD_KEY, "left_semi")


def retrieval_corpus(families: dict[str, DataFrame]) -> DataFrame:
    """Every distinct document of each table, with the record that brought it first.

    ``families`` maps the names in ``EVENT_COLUMNS`` to their tables.  Records
    that could not be parsed and blank documents are left out, as are
    circulars that a later version replaced.  Equal documents are merged by
    digest where they are read, before anything is shuffled.
    """
    parts = []
    for name, event in EVENT_COLUMNS.items():
        rows = current_records(families[name]) if name == "circulars" else families[name]
        parts.append(rows.filter(F.col("parse_error").isNull() & (strip(F.col("document_text")) != ""))
                     .select(F.lit(name).alias("table_name"), *RECORD_KEY, "kafka_timestamp",
                             (F.col(event) if event else F.lit(None)).cast("string").alias("event_id"),
                             "document_text"))
    order = F.struct("kafka_timestamp", *RECORD_KEY)
    first = F.struct(*RECORD_KEY, "kafka_timestamp", "event_id", "document_text")
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("table_name", F.sha2("document_text", 256).alias("digest"))
            .agg(F.min_by(first, order).alias("d"), F.count(F.lit(1)).alias("copies"))
            .select("table_name", "d.topic", "d.partition", "d.offset", "d.kafka_timestamp", "d.event_id", "copies",
                    "d.document_text"))
