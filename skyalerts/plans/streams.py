"""Streaming jobs over a folder of input tables.

Each job reads ``alert_messages`` as a file stream into a fresh workspace
under the session's checkpoint folder (``spark.checkpoint.dir``), runs until
the available input is consumed, and returns the stored result.
"""

from __future__ import annotations

from ..operators.routing import RAW_COLUMNS
from ..session import new_workspace
from ..sources.messages import read_message_stream, table_path
from ..streaming import refresh, windows
from ..streaming.bronze import read_raw, read_raw_stream, run_bronze_ingest
from ..streaming.dedup import DEDUP_COLUMNS, run_dedup_stream
from ..streaming.silver import family_table_sizes, silver_lineage
from . import inputs


def _stream(spark, base_dir):
    return read_message_stream(spark, table_path(base_dir, "alert_messages"))


def bronze_ingest_job(spark, base_dir):
    """Raw table after ingesting every available record."""
    ws = refresh.Workspace(new_workspace(spark, "bronze"))
    run_bronze_ingest(spark, _stream(spark, base_dir), ws.raw, f"{ws.checkpoints}/raw_messages")
    return read_raw(spark, ws.raw).select(*RAW_COLUMNS)


def silver_refresh_job(spark, base_dir):
    """Rows of each family table after one refresh of raw and family tables."""
    ws = refresh.Workspace(new_workspace(spark, "silver"))
    log = refresh.RunLogger(spark, ws.run_log, "initial")
    refresh.refresh_raw_and_silver(spark, _stream(spark, base_dir), ws, log)
    log.flush()
    return family_table_sizes(spark, ws.silver)


def silver_lineage_job(spark, base_dir):
    """Every family row of one refresh with its broker position and its ingestion and processing times."""
    ws = refresh.Workspace(new_workspace(spark, "lineage"))
    log = refresh.RunLogger(spark, ws.run_log, "initial")
    refresh.refresh_raw_and_silver(spark, _stream(spark, base_dir), ws, log)
    log.flush()
    return silver_lineage(spark, ws.silver)


def daily_refresh_job(spark, base_dir):
    """Event summary after one daily run over every available record."""
    return refresh.daily_refresh(spark, _stream(spark, base_dir), new_workspace(spark, "daily"))


def status_report_job(spark, base_dir):
    """Table totals of a daily run beside the rows the supplied run log's latest run wrote."""
    ws = new_workspace(spark, "status")
    refresh.daily_refresh(spark, _stream(spark, base_dir), ws)
    return refresh.refresh_status(spark, ws, inputs.table(spark, base_dir, "run_log"))


def layer_row_counts_job(spark, base_dir):
    """Rows of the nine tables of a daily run, by layer, in one plan."""
    from ..operators.monitoring import layer_row_counts
    ws = new_workspace(spark, "layers")
    refresh.daily_refresh(spark, _stream(spark, base_dir), ws)
    return layer_row_counts(spark, refresh.Workspace(ws).table_paths())


def current_circulars_job(spark, base_dir):
    """Latest version of every circular id, kept by merging touched ids into a keyed table."""
    return refresh.upsert_current_circulars(spark, _stream(spark, base_dir), new_workspace(spark, "current"))


def event_summary_upsert_job(spark, base_dir):
    """Event summary kept by merging touched events, after one run."""
    return refresh.upsert_event_summary(spark, _stream(spark, base_dir), new_workspace(spark, "upsert"))


def topic_volume_windows_job(spark, base_dir):
    """Hourly counts per family from the raw table read as a stream."""
    ws = refresh.Workspace(new_workspace(spark, "windows"))
    run_bronze_ingest(spark, _stream(spark, base_dir), ws.raw, f"{ws.checkpoints}/raw_messages")
    out = f"{ws.root}/topic_volume_windows"
    ck = f"{ws.checkpoints}/windows"
    windows.run_volume_windows(spark, read_raw_stream(spark, ws.raw), out, ck)
    return windows.read_volume_windows(spark, out, ck)


def alert_dedup_stream_job(spark, base_dir):
    """First copy of each distinct (topic, payload) of the subscribed stream."""
    ws = refresh.Workspace(new_workspace(spark, "dedup"))
    out = f"{ws.root}/distinct_messages"
    run_dedup_stream(spark, _stream(spark, base_dir), out, f"{ws.checkpoints}/dedup")
    return spark.read.parquet(out).select(*DEDUP_COLUMNS)


def kafka_daily_refresh(spark, workspace: str, bootstrap_servers: str, token_endpoint: str,
                        client_id: str, client_secret: str):
    """The daily job fed by the live broker instead of files (needs the Kafka connector)."""
    from ..sources.kafka import kafka_options, read_kafka_stream
    stream = read_kafka_stream(spark, kafka_options(bootstrap_servers, token_endpoint, client_id, client_secret))
    return refresh.daily_refresh(spark, stream, workspace)
