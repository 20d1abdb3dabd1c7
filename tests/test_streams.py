"""Streaming jobs over input split across runs: resume, no loss, no repeats.

The input files are slices of the sample broker records; the last slice also
re-delivers an early record and carries one that arrives long after its time.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, data_dir, rows_of
from skyalerts.operators.routing import raw_messages
from skyalerts.operators.silver import FAMILY_PARSERS
from skyalerts.sources.messages import read_message_stream, read_messages
from skyalerts.streaming import refresh, windows
from skyalerts.streaming.bronze import read_raw_stream, run_bronze_ingest
from skyalerts.streaming.dedup import run_dedup_stream

SUMMARY_COLS = ["event_id", "event_time", "circular_count", "last_date", "alert_type", "alert_context",
                "scientific_narrative"]


@pytest.fixture(scope="module")
def slices():
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "alert_messages.parquet"))
    order = pc.sort_indices(table, sort_keys=[("timestamp", "ascending"), ("topic", "ascending"),
                                              ("partition", "ascending"), ("offset", "ascending")])
    table = table.take(order)
    n = table.num_rows
    a, b = n // 3, 2 * n // 3
    late = table.slice(5, 1)           # arrives in the last run, long after its time
    first = pa.concat_tables([table.slice(0, 5), table.slice(6, a - 6)])
    second = table.slice(a, b - a)
    third = pa.concat_tables([table.slice(b), late, table.slice(a, 3)])  # plus re-deliveries
    return [first, second, third]


def test_windows_and_dedup_across_runs(spark, slices):
    from pyspark.sql import functions as F
    work = tempfile.mkdtemp(prefix="skyalerts-test-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    raw_path, out, dedup_out = (os.path.join(work, d) for d in ("raw", "windows", "dedup"))
    for i, part in enumerate(slices):
        pq.write_table(part, os.path.join(inbox, f"part-{i}.parquet"))
        run_bronze_ingest(spark, read_message_stream(spark, inbox), raw_path, os.path.join(work, "ck-raw"))
        windows.run_volume_windows(spark, read_raw_stream(spark, raw_path), out, os.path.join(work, "ck-w"))
        run_dedup_stream(spark, read_message_stream(spark, inbox), dedup_out, os.path.join(work, "ck-d"))

    raw = spark.read.parquet(raw_path)
    expected = (raw.groupBy("family", F.window("kafka_timestamp", "1 hour").alias("w"))
                .agg(F.count(F.lit(1)).alias("records"))
                .select("family", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "records"))
    got = windows.read_volume_windows(spark, out, os.path.join(work, "ck-w"))
    cols = ["family", "window_start", "window_end", "records"]
    assert_same_rows(rows_of(got, cols), rows_of(expected, cols))

    distinct = spark.read.parquet(dedup_out)
    exp_pairs = raw_messages(read_messages(spark, inbox)).select("topic", "value").distinct()
    assert_same_rows(rows_of(distinct, ["topic", "value"]), rows_of(exp_pairs, ["topic", "value"]))


def test_current_circulars_kept_across_runs(spark, slices):
    from skyalerts.operators.analytics.events import CURRENT_CIRCULAR_COLUMNS, current_circulars
    work = tempfile.mkdtemp(prefix="skyalerts-test-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    ws = os.path.join(work, "ws")
    for i, part in enumerate(slices):
        pq.write_table(part, os.path.join(inbox, f"part-{i}.parquet"))
        refresh.upsert_event_summary(spark, read_message_stream(spark, inbox), ws)
        got = refresh.read_current_circulars(spark, ws)
        raw = raw_messages(read_messages(spark, inbox))
        expected = current_circulars(FAMILY_PARSERS["circulars"](raw))
        assert_same_rows(rows_of(got, CURRENT_CIRCULAR_COLUMNS), rows_of(expected, CURRENT_CIRCULAR_COLUMNS))


def test_standalone_current_circulars_upsert(spark, slices):
    from skyalerts.operators.analytics.events import CURRENT_CIRCULAR_COLUMNS, current_circulars
    work = tempfile.mkdtemp(prefix="skyalerts-test-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    ws = os.path.join(work, "ws")
    for i, part in enumerate(slices):
        pq.write_table(part, os.path.join(inbox, f"part-{i}.parquet"))
        got = refresh.upsert_current_circulars(spark, read_message_stream(spark, inbox), ws)
        expected = current_circulars(FAMILY_PARSERS["circulars"](raw_messages(read_messages(spark, inbox))))
        assert_same_rows(rows_of(got, CURRENT_CIRCULAR_COLUMNS), rows_of(expected, CURRENT_CIRCULAR_COLUMNS))
