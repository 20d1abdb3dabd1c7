"""The daily refresh: raw ingest, family refresh, event summary, run log, status report.

Layout of a workspace folder::

    raw_messages/          raw table, partitioned by family
    silver/<table>/        the seven family tables
    event_summary/         gold table (rewritten by ``daily_refresh``)
    gold_events/           narrative per event beside each of its alerts (rewritten as well)
    event_summary_merged/  gold table kept by ``upsert_event_summary``, partitioned by bucket
    current_circulars/     latest version per circular id, kept by the same run
    run_log/               events of every run
    status_report/         the report of the latest run (rows by layer, last-run rows)
    _checkpoints/...       stream progress

The stored merges (``upsert_event_summary``, ``upsert_current_circulars``) read
the family tables as streams, so a run looks only at rows that it has not merged
yet to find the keys it must bring up to date.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gold, monitoring
from ..operators.analytics.events import CURRENT_CIRCULAR_COLUMNS, current_circulars
from ..session import checkpoint_root
from ..topics import DEFAULT_LAYOUT, SILVER_TABLES, TopicLayout
from .bronze import read_raw, run_bronze_ingest
from .common import run_available
from .silver import family_schema, read_family, run_silver_refresh
from .storage import delete_folder, path_exists, read_table, write_counted

PIPELINE_ID = "skyalerts-refresh"
GOLD_BUCKETS = 64


class Workspace:
    """Paths of the tables and checkpoints of one deployment."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.raw = f"{self.root}/raw_messages"
        self.silver = f"{self.root}/silver"
        self.gold = f"{self.root}/event_summary"
        self.gold_events = f"{self.root}/gold_events"
        self.merged_gold = f"{self.root}/event_summary_merged"
        self.run_log = f"{self.root}/run_log"
        self.status = f"{self.root}/status_report"
        self.current_circulars = f"{self.root}/current_circulars"
        self.checkpoints = f"{self.root}/_checkpoints"

    def table_paths(self) -> dict[str, str]:
        return {"raw_messages": self.raw, **{t: f"{self.silver}/{t}" for t in SILVER_TABLES},
                "event_summary": self.gold}


class RunLogger:
    """Appends run and flow events to the run log (same layout as the job event log)."""

    def __init__(self, spark: SparkSession, path: str, update_id: str):
        self.spark, self.path, self.update_id = spark, path, update_id
        self.rows = []

    def event(self, event_type: str, flow_name: str | None = None, details: dict | None = None,
              level: str = "INFO"):
        self.rows.append((str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc), event_type, level,
                          (PIPELINE_ID, self.update_id, flow_name), json.dumps(details or {})))

    def flow(self, flow_name: str, rows: int, status: str = "COMPLETED"):
        self.event("flow_progress", flow_name,
                   {"flow_progress": {"status": status, "metrics": {"num_output_rows": rows}}})

    def flush(self):
        if self.rows:
            (self.spark.createDataFrame(self.rows, monitoring.RUN_LOG_SCHEMA)
             .write.mode("append").parquet(self.path))
            self.rows = []


@contextmanager
def logged_run(spark: SparkSession, ws: Workspace) -> Iterator[RunLogger]:
    """A run whose events are written to the run log however it ends."""
    log = RunLogger(spark, ws.run_log, uuid.uuid4().hex)
    log.event("create_update", details={"create_update": {"cause": "SCHEDULED"}})
    try:
        yield log
        log.event("update_progress", details={"update_progress": {"state": "COMPLETED"}})
    except Exception as exc:
        log.event("update_progress", details={"update_progress": {"state": "FAILED", "error": str(exc)}}, level="ERROR")
        raise
    finally:
        log.flush()


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, monitoring.RUN_LOG_SCHEMA)


def summary_from_silver(spark: SparkSession, ws: Workspace) -> DataFrame:
    return gold.event_summary(read_family(spark, ws.silver, "circulars"),
                              read_family(spark, ws.silver, "gw_alerts"),
                              read_family(spark, ws.silver, "notices"))


def refresh_raw_and_silver(spark: SparkSession, messages: DataFrame, ws: Workspace, log: RunLogger,
                           include_heartbeat: bool = True, layout: TopicLayout = DEFAULT_LAYOUT,
                           tables: Collection[str] = SILVER_TABLES) -> dict[str, int]:
    """Lands new records in the raw table and parses them into ``tables``; returns the rows written to each.

    Families left out are caught up on by the next run that asks for them.
    """
    n = run_bronze_ingest(spark, messages, ws.raw, f"{ws.checkpoints}/raw_messages",
                          include_heartbeat, layout)
    written = {"raw_messages": n}
    log.flow("raw_messages", written["raw_messages"])
    silver = run_silver_refresh(spark, ws.raw, ws.silver, f"{ws.checkpoints}/silver", log.update_id,
                                layout, tables)
    for t, n in silver.items():
        log.flow(t, n)
    written.update(silver)
    return written


def daily_refresh(spark: SparkSession, messages: DataFrame, workspace: str,
                  include_heartbeat: bool = True, layout: TopicLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One run of the daily job; returns the event summary after the run.

    In fixed order: append new records to the raw table, append their parsed
    rows to the family tables, rebuild the event summary and the coded
    event table from the whole family tables, log the run, and write the status report of the run to
    ``status_report/`` (see ``refresh_status``).  ``messages`` is a streaming
    DataFrame of broker records (file or Kafka source).
    """
    ws = Workspace(workspace)
    with logged_run(spark, ws) as log:
        refresh_raw_and_silver(spark, messages, ws, log, include_heartbeat, layout)
        log.flow("event_summary", write_counted(summary_from_silver(spark, ws),
                                                lambda df: df.write.mode("overwrite").parquet(ws.gold)))
        gold.store_gold_refresh(read_family(spark, ws.silver, "circulars"),
                                read_family(spark, ws.silver, "gw_alerts"), ws.gold_events)
    refresh_status(spark, workspace).write.mode("overwrite").parquet(ws.status)
    return spark.read.parquet(ws.gold)


def refresh_status(spark: SparkSession, workspace: str, run_log: DataFrame | None = None) -> DataFrame:
    """Status report of a workspace: totals by layer beside the latest run's rows."""
    ws = Workspace(workspace)
    totals = monitoring.layer_row_counts(spark, ws.table_paths())
    return monitoring.status_report(totals, run_log if run_log is not None
                                    else read_run_log(spark, ws.run_log))


def merge_by_key(spark: SparkSession, table_path: str, fresh: DataFrame, touched: DataFrame,
                 key: str, buckets: int = GOLD_BUCKETS) -> int:
    """Replace the rows of ``touched`` keys in a bucketed table with ``fresh`` rows.

    The table is partitioned by a hash bucket of ``key``.  Only buckets holding
    a touched key are rewritten: their untouched rows and the fresh rows are
    staged beside the table, then swapped in with dynamic partition overwrite, and
    the staged copy goes.  Rerunning with the same input gives the same table.
    Returns the rows written.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    rows = fresh = fresh.withColumn("bucket", bucket)
    if path_exists(spark, table_path):
        stored = spark.read.schema(fresh.schema).parquet(table_path)
        hit = touched.select(bucket.alias("bucket")).distinct()
        rows = (stored.join(hit, "bucket", "left_semi").join(touched, key, "left_anti")
                .select(*fresh.columns).unionByName(fresh))
    staging = f"{table_path}-staged-{uuid.uuid4().hex}"
    n = write_counted(rows, lambda df: df.write.partitionBy("bucket").parquet(staging))
    (spark.read.schema(fresh.schema).parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table_path))
    delete_folder(spark, staging)
    return n


def _stream_family(spark: SparkSession, ws: Workspace, table: str) -> DataFrame:
    """A stored family table as a stream of its rows."""
    return spark.readStream.schema(family_schema(spark, table)).parquet(f"{ws.silver}/{table}")


def _merge_touched(spark: SparkSession, keys: DataFrame, checkpoint: str, merge: Callable[[DataFrame], None]) -> None:
    """Calls ``merge`` with the distinct keys of the rows not merged yet.

    The stream's checkpoint moves on after the merge, so a run that stopped
    before it leaves its keys to the next one.
    """
    checkpoint_root(spark)
    run_available(keys.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, _: merge(batch.distinct().checkpoint())))


def upsert_event_summary(spark: SparkSession, messages: DataFrame, workspace: str,
                         include_heartbeat: bool = True, layout: TopicLayout = DEFAULT_LAYOUT,
                         buckets: int = GOLD_BUCKETS) -> DataFrame:
    """One run that merges only the events touched by new records into the stored summary.

    Touched events are the ids in family rows not merged yet.  Their summary
    rows are recomputed from the family tables and merged by ``merge_by_key``;
    untouched events stay as they are and no event is deleted.  The same run
    keeps the current-circulars table (one row per circular id, its latest
    version) up to date the same way.
    """
    ws = Workspace(workspace)
    ids = {"circulars": "event_id", "gw_alerts": "event_id", "notices": "notice_id"}
    with logged_run(spark, ws) as log:
        refresh_raw_and_silver(spark, messages, ws, log, include_heartbeat, layout, list(ids))
        circ, gw, nt = (read_family(spark, ws.silver, t) for t in ids)

        def merge(keys: DataFrame) -> None:
            touched = keys.select("event_id").filter(F.col("event_id").isNotNull()).distinct()
            fresh = gold.event_summary(circ.join(touched, "event_id", "left_semi"), gw.join(touched, "event_id", "left_semi"),
                                       nt.join(touched.withColumnRenamed("event_id", "notice_id"), "notice_id", "left_semi"))
            log.flow("event_summary", merge_by_key(spark, ws.merged_gold, fresh, touched, "event_id", buckets))
            _merge_circulars(spark, ws, log, circ, keys.select("circular_id"), buckets)

        streams = [_stream_family(spark, ws, t).select(
            F.col(c).alias("event_id"), (F.col("circular_id") if t == "circulars" else F.lit(None).cast("int")).alias("circular_id"))
            for t, c in ids.items()]
        _merge_touched(spark, streams[0].unionByName(streams[1]).unionByName(streams[2]), f"{ws.checkpoints}/event_summary", merge)
    schema = gold.event_summary(circ, gw, nt).schema
    return read_table(spark, ws.merged_gold, schema).select(*gold.EVENT_SUMMARY_COLUMNS)


def _merge_circulars(spark: SparkSession, ws: Workspace, log: RunLogger, circulars: DataFrame, ids: DataFrame,
                     buckets: int) -> None:
    """Brings the given circular ids up to date in the current-circulars table."""
    touched = ids.filter(F.col("circular_id").isNotNull()).distinct()
    fresh = current_circulars(circulars.join(touched, "circular_id", "left_semi"))
    log.flow("current_circulars", merge_by_key(spark, ws.current_circulars, fresh, touched, "circular_id", buckets))


def upsert_current_circulars(spark: SparkSession, messages: DataFrame, workspace: str,
                             include_heartbeat: bool = True, layout: TopicLayout = DEFAULT_LAYOUT,
                             buckets: int = GOLD_BUCKETS) -> DataFrame:
    """One run that merges the circular ids touched by new records into the current-circulars table.

    Only the circulars are parsed.  Each touched id's current version (latest
    record) and version count are recomputed and merged by ``merge_by_key``; ids
    from runs that stopped before their merge are picked up too.
    """
    ws = Workspace(workspace)
    with logged_run(spark, ws) as log:
        refresh_raw_and_silver(spark, messages, ws, log, include_heartbeat, layout, ["circulars"])
        circ = read_family(spark, ws.silver, "circulars")
        _merge_touched(spark, _stream_family(spark, ws, "circulars").select("circular_id"), f"{ws.checkpoints}/current_circulars",
                       lambda ids: _merge_circulars(spark, ws, log, circ, ids, buckets))
    return read_current_circulars(spark, workspace)


def read_current_circulars(spark: SparkSession, workspace: str) -> DataFrame:
    """The current-circulars table that the merging runs keep."""
    ws = Workspace(workspace)
    schema = current_circulars(read_family(spark, ws.silver, "circulars")).schema
    return read_table(spark, ws.current_circulars, schema).select(*CURRENT_CIRCULAR_COLUMNS)


def current_raw(spark: SparkSession, workspace: str) -> DataFrame:
    return read_raw(spark, Workspace(workspace).raw)
