"""Heartbeat messages, landed as text without parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.text import decode_utf8
from ...topics import DEFAULT_LAYOUT, TopicLayout
from .common import LINEAGE, of_family


def parse_heartbeats(raw: DataFrame, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Heartbeat payload as UTF-8 text; malformed content is kept as it is."""
    return of_family(raw, "heartbeat", layout).select(
        "message_key", decode_utf8(F.col("value")).alias("heartbeat_json"), *LINEAGE)
