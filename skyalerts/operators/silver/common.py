"""Pieces shared by the family parsers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ...topics import DEFAULT_LAYOUT, TopicLayout, family_filter

LINEAGE = ["topic", "partition", "offset", "kafka_timestamp"]


def of_family(raw: DataFrame, family: str, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    return raw.filter(family_filter(F.col("topic"), family, layout))


def silver_ts() -> Column:
    return F.current_timestamp().alias("silver_ts")


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object.

    ``json_object_keys`` stops reading at the closing brace.  Text after it
    shows once the object stands in a list: it breaks the list or adds members.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.json_array_length(F.concat(F.lit("[["), text, F.lit("],0]"))) == 2
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone & closed, F.lit(False))


def to_double(s: Column) -> Column:
    return s.try_cast("double")


def to_int(s: Column) -> Column:
    """A whole number, also when written with a zero fraction such as ``7.0``."""
    number = s.try_cast("double")
    return F.when(number == F.floor(number), number.try_cast("int"))


def millis_to_timestamp(s: Column) -> Column:
    """Epoch milliseconds as text to a timestamp; NULL outside the years 1 to 9999."""
    millis = s.try_cast("long")
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis))
