"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC session time, adaptive execution that
# sizes shuffle partitions at run time and splits skewed join partitions, and
# the RocksDB state store for the stateful streams.  Results do not depend on
# them; the time zone only changes how timestamps are displayed.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Parquet settings for rows with megabytes of text that repeats from row to row.
# A row group keeps each text once, up to 64 MiB of them (by default 1 MiB), and
# a writer looks every ten rows at what it holds, not after a hundred or thousands.
LONG_TEXT_FILES = {
    "parquet.dictionary.page.size": str(64 << 20),
    "parquet.page.size.row.check.min": "10",
    "parquet.page.size.row.check.max": "10",
    "parquet.block.size.row.check.min": "10",
    "parquet.block.size.row.check.max": "10",
}


def allow_long_texts(spark: SparkSession) -> None:
    """Applies ``LONG_TEXT_FILES`` to whatever the session writes, where it has no setting of its own."""
    for key, value in LONG_TEXT_FILES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Applies settings to the session for a while, then gives it back its own."""
    own = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in own.items():
            spark.conf.set(key, value)


def build_session(master: str = "local[*]", app_name: str = "skyalerts",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, the web UI off."""
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a folder under the
    system temporary directory is created and registered; on a cluster the
    setting is required, since a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    registered = jdir.get() if jdir.isDefined() else None
    root = spark.conf.get("spark.checkpoint.dir", None) or registered
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="skyalerts-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not registered:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
