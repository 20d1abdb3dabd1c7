"""The input tables of a folder, and the family tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.routing import distinct_records, raw_envelope, raw_messages
from ..operators.silver import FAMILY_PARSERS
from ..sources.messages import read_messages, read_table, table_path


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker records as delivered (copies included)."""
    return read_messages(spark, table_path(base_dir, "alert_messages"))


def raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table: subscribed topics, each broker record once."""
    return raw_messages(messages(spark, base_dir))


def whole_family(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One family table (``circulars``, ``notices``, ...) with all its columns, from the raw table."""
    return FAMILY_PARSERS[table](raw(spark, base_dir))


def family(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The same table for jobs that use some of its columns.

    Records are parsed where they are read and repeated deliveries removed
    after that, so only the columns in use are shuffled and no payload is.
    """
    return distinct_records(FAMILY_PARSERS[table](raw_envelope(messages(spark, base_dir))))


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)
