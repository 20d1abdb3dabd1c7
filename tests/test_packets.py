"""Binary packet decoding: protocol vectors, edge cases and random packets."""

from __future__ import annotations

import datetime as dt
import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import messages, packet, record
from skyalerts.operators.routing import raw_messages
from skyalerts.operators.silver import packets, parse_packets_compact, parse_packets_full

TOPIC = "relay.classic.binary.SWIFT_BAT_GRB_ALERT"


def decode(spark, payloads, compact=False):
    rows = [record(TOPIC, p, i) for i, p in enumerate(payloads)]
    raw = raw_messages(messages(spark, rows))
    fn = parse_packets_compact if compact else parse_packets_full
    return {r["offset"]: r for r in fn(raw).collect()}


def test_default_packet(spark):
    r = decode(spark, [packet()])[0]
    assert r["pkt_type"] == 60 and r["pkt_type_name"] == "SWIFT_BAT_GRB_ALERT"
    assert r["pkt_sernum"] == 12345 and r["trig_num"] == 67890
    assert r["burst_datetime"] == "2023-02-25T12:00:00"
    assert r["burst_ts"] == dt.datetime(2023, 2, 25, 12, 0)
    assert (r["burst_ra_deg"], r["burst_dec_deg"], r["burst_error_deg"]) == (180.0, 45.0, 1.0)
    assert r["parse_error"] is None
    assert r["document_text"].startswith("TYPE: SWIFT_BAT_GRB_ALERT | TRIG_NUM: 67890 | DATE: 2023-02-25")


def test_time_vectors(spark):
    got = decode(spark, [packet(s5=10281, s6=0), packet(s5=10281, s6=4320000), packet(s5=0),
                         packet(s5=-1), packet(s6=-1), packet(s6=4320002), packet(s6=8640000),
                         packet(s5=2147483647)])
    assert got[0]["burst_ts"] == dt.datetime(1996, 7, 17)
    assert got[1]["burst_datetime"] == "1996-07-17T12:00:00"
    for i in (2, 3, 4, 7):
        assert got[i]["burst_ts"] is None and got[i]["burst_datetime"] is None
        assert got[i]["parse_error"] is None
    assert got[5]["burst_datetime"] == "2023-02-25T12:00:00.020000"
    assert got[6]["burst_datetime"] == "2023-02-26T00:00:00"


def test_position_scale_vectors(spark):
    got = decode(spark, [packet(s7=1800000, s8=450000, s11=10000), packet(s7=36000),
                         packet(s7=36001), packet(s7=-1), packet(s8=900001),
                         packet(s11=-2147483648), packet(s7=0, s8=-9000)])
    assert (got[0]["burst_ra_deg"], got[0]["burst_dec_deg"], got[0]["burst_error_deg"]) == (180.0, 45.0, 1.0)
    assert got[1]["burst_ra_deg"] is None and got[1]["burst_dec_deg"] == 45.0
    assert (got[2]["burst_ra_deg"], got[2]["burst_dec_deg"], got[2]["burst_error_deg"]) == (3.6001, 0.45, 0.01)
    assert got[3]["burst_ra_deg"] is None and got[3]["burst_dec_deg"] == 0.45
    assert got[4]["burst_ra_deg"] == 1.8 and got[4]["burst_dec_deg"] is None
    assert got[5]["burst_error_deg"] == 21474836.48
    assert (got[6]["burst_ra_deg"], got[6]["burst_dec_deg"]) == (0.0, -90.0)


def test_types_triggers_and_sizes(spark):
    got = decode(spark, [packet(s0=3), packet(s0=110), packet(s0=150), packet(s0=999), packet(s0=0),
                         packet(s4=0), packet(s4=-5), packet()[:9], None, packet() + b"x"])
    assert [got[i]["pkt_type_name"] for i in range(5)] == [
        "IMALIVE", "FERMI_GBM_ALERT", "LVC_PRELIMINARY", "UNKNOWN_999", "UNKNOWN_0"]
    assert got[5]["trig_num"] is None and got[6]["trig_num"] is None
    assert got[7]["parse_error"] == "Invalid packet size: 9 bytes (expected 160)"
    assert got[8]["parse_error"] == "binary_data is None"
    assert got[9]["parse_error"] == "Invalid packet size: 161 bytes (expected 160)"
    for i in (7, 8, 9):
        assert got[i]["pkt_type"] is None and got[i]["burst_ra_deg"] is None


def test_compact_rule(spark):
    got = decode(spark, [packet(s7=1800000, s4=-5), packet()[:9], None], compact=True)
    assert got[0]["ra"] == 18000.0 and got[0]["trig_num"] is None and got[0]["parse_error"] is None
    assert got[1]["parse_error"] == "size" and got[2]["parse_error"] == "size"
    assert got[1]["pkt_type"] is None


ints = st.integers(min_value=-2**31, max_value=2**31 - 1)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.lists(ints, min_size=40, max_size=40), min_size=60, max_size=60))
def test_random_packets_match_struct_decode(spark, slot_lists):
    payloads = [struct.pack(">40i", *s) for s in slot_lists]
    got = decode(spark, payloads)
    for i, s in enumerate(slot_lists):
        r = got[i]
        assert (r["pkt_type"], r["pkt_sernum"], r["burst_tjd"], r["burst_sod_centi"],
                r["trigger_id"], r["misc"]) == (s[0], s[1], s[5], s[6], s[18], s[19])
        assert r["trig_num"] == (s[4] if s[4] > 0 else None)
        scale = 10000 if (s[7] > 36000 or s[7] < 0 or abs(s[8]) > 9000) else 100
        ra, dec = s[7] / scale, s[8] / scale
        assert r["burst_ra_deg"] == (ra if 0 <= ra < 360 else None)
        assert r["burst_dec_deg"] == (dec if -90 <= dec <= 90 else None)
        assert r["burst_error_deg"] == abs(s[11]) / scale
        expect_ts = None
        if s[5] > 0 and s[6] >= 0:
            try:
                expect_ts = dt.datetime(1968, 5, 24) + dt.timedelta(days=s[5], seconds=s[6] / 100.0)
            except OverflowError:
                expect_ts = None
        assert r["burst_ts"] == expect_ts
        if expect_ts is not None:
            assert r["burst_datetime"] == expect_ts.isoformat()


def test_type_catalog_adds_family_and_status(spark):
    types = [(1,), (31,), (61,), (110,), (173,), (21,), (9999,), (-1,), (None,)]
    got = packets.packet_type_catalog(spark.createDataFrame(types, "pkt_type int"))
    assert {r.pkt_type: (r.mission_family, r.type_status) for r in got.collect()} == {
        1: ("SYSTEM", "retired"), 31: ("IPN", "active"), 61: ("SWIFT", "active"), 110: ("FERMI_GBM", "active"),
        173: ("AMON_ICECUBE", "active"),
        # A type without an entry of its own, unknown types and none at all.
        21: (None, None), 9999: (None, None), -1: (None, None), None: (None, None)}
