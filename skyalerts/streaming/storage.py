"""Reads of tables that may not have been written yet, and counted writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _store(spark: SparkSession, name: str):
    """The path and the file system that holds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches the path, in whatever store it names."""
    path, store = _store(spark, pattern)
    return bool(store.globStatus(path))


def delete_folder(spark: SparkSession, made_here: str) -> None:
    """Deletes a folder that the caller has made itself in the same run."""
    path, store = _store(spark, made_here)
    store.delete(path, True)


def write_counted(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Writes the rows and returns their number, counted on the way."""
    counted = Observation()
    write(rows.observe(counted, F.count(F.lit(1)).alias("rows")))
    return counted.get["rows"]


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored table, or an empty one if its folder does not exist yet.

    Every other failure is raised: a damaged table must never pass for an
    empty one.
    """
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
