"""Hostile payloads, damaged tables and the plan of the landing merge.  All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import messages, record
from skyalerts.operators.analytics import bursts, followup, vectors
from skyalerts.operators.reports import silver_row_counts
from skyalerts.operators.routing import raw_messages
from skyalerts.operators.silver import FAMILY_PARSERS
from skyalerts.streaming import bronze, refresh


def inputs_of(spark, table, topic, payloads):
    rows = [record(topic, p, i) for i, p in enumerate(payloads)]
    return FAMILY_PARSERS[table](raw_messages(messages(spark, rows)))


def parsed(spark, table, topic, payloads):
    return inputs_of(spark, table, topic, payloads).orderBy("offset").collect()


def test_creation_times_that_fit_no_timestamp(spark):
    got = parsed(spark, "circulars", "relay.circulars",
                 [{"circularId": 1, "createdOn": t} for t in (1718443923417000000, -10**18, 1718443923417, "x")])
    assert [r.created_on for r in got] == [None, None, dt.datetime(2024, 6, 15, 9, 32, 3, 417000), None]


@pytest.mark.parametrize("table, topic", [("circulars", "relay.circulars"), ("notices", "relay.notices.a.b"),
                                          ("gw_alerts", "igwn.gwalert")])
def test_text_around_a_json_object_is_an_error(spark, table, topic):
    bad = ['{"a":1} xx', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1}],[1', "[1]", "", '{"a":']
    got = parsed(spark, table, topic, ['{"a":1}', ' {"a":"]"}\n', *bad])
    assert [r.parse_error is None for r in got] == [True, True] + [False] * len(bad)


def test_xml_variants(spark):
    good = ['<?xml version="1.0"?>\n<!DOCTYPE VOEvent [<!ENTITY a "b">]>\n<VOEvent ivorn="i" role="test"/>',
            '<v:VOEvent xmlns:v="u" ivorn="i" role="test"></v:VOEvent><!-- end -->\n',
            '<VOEvent ivorn="i" role="test"><Why><Inference/><Inference><Concept>c</Concept></Inference></Why>'
            '<How/><How><Description>d</Description></How><Who><Date>2024-06-15</Date></Who></VOEvent>',
            '<VOEvent ivorn="i" role="test"><!-- <VOEvent > --></VOEvent>',
            '<VOEvent ivorn="i" role="test"><![CDATA[ <VOEvent ></b> ]]></VOEvent>',
            '<!-- <b> --><VOEvent ivorn="i" role="test">&#65;</VOEvent>']
    bad = ['<VOEvent ivorn="i"/> tail', '<VOEvent ivorn="i"></VOEvent><VOEvent/>', '<VOEvent ivorn="i"></VOEvent><b></b>',
           '<a></a><a></a>', 'text <VOEvent ivorn="i"/>', '<VOEvent ivorn="i"/></whole-document><whole-document>']
    got = parsed(spark, "voevents", "relay.classic.voevent.X", good + bad)
    assert [r.parse_error is None for r in got] == [True] * len(good) + [False] * len(bad)
    assert [(r.ivorn, r.role) for r in got[:len(good)]] == [("i", "test")] * len(good)
    assert (got[2].concept, got[2].description) == ("c", "d")
    assert got[2].voevent_date == dt.datetime(2024, 6, 15)


def test_notice_values(spark):
    got = parsed(spark, "notices", "relay.notices.a.b",
                 [{"id": "[GRB 1]", "n_events": 7.0, "trigger_time": "2024-06-15"}, {"id": ["a", "b"], "n_events": 7.5},
                  {"id": '["a","b"]'}, {"event_name": ["c"]}, {"event_name": "[]"}])
    assert [r.notice_ids for r in got[2:]] == [['["a","b"]'], ["c"], ["[]"]]
    got = got[:2]
    assert got[0].notice_ids == ["[GRB 1]"] and got[1].notice_ids == ["a", "b"]
    assert [r.n_events for r in got] == [7, None]
    assert got[0].trigger_time == dt.datetime(2024, 6, 15)


def test_names_that_end_in_a_line_feed_are_other_names(spark):
    names = ["GRB 240101A", "GRB 240101A\n"]
    notices = inputs_of(spark, "notices", "relay.notices.a.b", [{"id": n, "ra": 1.0, "dec": 1.0} for n in names])
    circulars = inputs_of(spark, "circulars", "relay.circulars", [{"circularId": 1, "eventId": e} for e in ("S240101a", "S240101a\n")])
    assert [r.event_type for r in circulars.orderBy("offset").collect()] == ["GW", "S"]
    packets = inputs_of(spark, "packets", "relay.classic.binary.X", [])
    assert [r.burst_id for r in bursts.burst_catalog(notices, packets, circulars).collect()] == names[:1]


def test_a_failed_run_is_logged_and_rows_are_counted(spark):
    root = tempfile.mkdtemp(prefix="skyalerts-test-")
    ws = refresh.Workspace(root)
    with pytest.raises(ZeroDivisionError):
        with refresh.logged_run(spark, ws) as log:
            log.flow("raw_messages", 1)
            1 / 0
    events = refresh.read_run_log(spark, ws.run_log).collect()
    assert {(r.event_type, r.level) for r in events} == {
        ("create_update", "INFO"), ("flow_progress", "INFO"), ("update_progress", "ERROR")}
    keys = lambda n: spark.range(n).withColumn("v", F.lit(n))
    for n, written in ((10, 10), (3, 10)):
        assert refresh.merge_by_key(spark, f"{root}/t", keys(n), keys(n).select("id"), "id", buckets=1) == written
    assert sorted(map(tuple, spark.read.parquet(f"{root}/t").select("id", "v").collect())) == [
        (i, 3 if i < 3 else 10) for i in range(10)]
    assert not glob.glob(f"{root}/t-staged-*")


def test_landing_merge_reads_only_touched_partitions(spark):
    root = tempfile.mkdtemp(prefix="skyalerts-test-") + "/raw"
    topics = ["relay.circulars", "igwn.gwalert", "relay.heartbeat"]

    def batch(offsets, topics):
        rows = messages(spark, [record(t, "{}", o) for t in topics for o in offsets])
        return bronze.bronze_stream(rows)

    wide = [1, 2, bronze.OFFSET_BLOCK + 1, 3 * bronze.OFFSET_BLOCK]
    assert bronze.merge_new_records(spark, batch(wide, topics), root) == 12
    again = batch([2, 3], ["igwn.gwalert"])
    keys = bronze.landed_keys(spark.read.schema(bronze.RAW_SCHEMA).parquet(root), again)
    plan = keys._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "family" in filters and "offset_block" in filters and keys.count() == 2
    assert bronze.merge_new_records(spark, again, root) == 1
    assert bronze.merge_new_records(spark, again, root) == 0


def test_zero_vectors_are_similar_to_nothing(spark):
    df = spark.createDataFrame([(1, "a", [0.0] * 32), (2, "b", [0.0] * 32), (3, "c", [1.0] * 32), (4, "d", [1.0] * 32)],
                               "vec_id long, event_id string, vector array<float>")
    assert [(r.vec_id_a, r.vec_id_b) for r in vectors.similar_events(df).collect()] == [(3, 4)]


@pytest.mark.parametrize("text, status, band", [
    ("Optical report: no detection of GRB 1", "not_detected", "optical"),
    ("non-detection of the gamma-ray burst in radio", "not_detected", "radio"),
    ("The optical afterglow is detected", "detected", "optical"),
    ("Gamma-ray emission, upper limit", "upper_limit", "gamma"), ("Hello", "unknown", None)])
def test_followup_rules(spark, text, status, band):
    row = spark.range(1).select(followup._status(F.lit(text)), followup._band(F.lit(text))).first()
    assert tuple(row) == (status, band)


def test_retracted_triggers_are_not_confirmed(spark):
    t = dt.datetime(2024, 6, 15)
    notices = spark.createDataFrame(
        [(i, "m", "x", t, t + dt.timedelta(seconds=10), 1.0) for i in ("A", "B", "C")],
        "notice_id string, mission_name string, instrument string, trigger_time timestamp, "
        "kafka_timestamp timestamp, ra_dec_error double")
    circulars = spark.createDataFrame([("A", "found"), ("B", "found"), ("B", "B: Retraction")], "event_id string, subject string")
    r = followup.instrument_performance(notices, circulars).first()
    assert (r.period_start, r.triggers, r.confirmed, r.median_response_s) == (dt.date(2024, 6, 1), 3, 1, 10.0)
    assert r.false_positive_rate == pytest.approx(2 / 3)


def test_row_counts_scan_once_and_read_no_payload(spark):
    raw = raw_messages(messages(spark, [record("relay.circulars", "x", i) for i in (1, 1, 2)] + [record("relay.heartbeat", "{}", 1)]))
    got = [(r.table_name, r.records) for r in silver_row_counts(raw).collect()]
    assert got[:2] == [("circulars", 2), ("heartbeats", 1)] and len(got) == 7 and {n for _, n in got[2:]} == {0}
