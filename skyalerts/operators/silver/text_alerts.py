"""Plain-text classic alerts: ``KEY: value`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.text import decode_utf8, header_value, topic_part, utf8_error
from ...topics import DEFAULT_LAYOUT, TopicLayout
from .common import LINEAGE, of_family, silver_ts


def parse_text_alerts(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT,
                      strict: bool = False) -> DataFrame:
    """Decode the text and pull the TITLE, NOTICE_TYPE and NOTICE_DATE headers.

    A header's value is what follows it up to the next line feed; a header on
    a last line without a line feed gives ``''``, as does a missing one.  The
    document is the message text itself.  ``strict`` anchors each header to
    the start of a line and gives NULL for a missing one.
    """
    rows = of_family(raw, "text", layout).withColumn("_text", decode_utf8(F.col("value")))
    text = F.col("_text")
    return rows.select(
        "message_key",
        text.alias("message_text"),
        topic_part(F.col("topic"), 4).alias("event_type"),
        header_value(text, "TITLE", strict).alias("title"),
        header_value(text, "NOTICE_TYPE", strict).alias("notice_type"),
        header_value(text, "NOTICE_DATE", strict).alias("notice_date"),
        text.alias("document_text"),
        utf8_error(F.col("value")).alias("parse_error"),
        *LINEAGE,
        silver_ts(),
    )
