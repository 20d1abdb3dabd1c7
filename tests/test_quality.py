"""Payload error counts against a plain-Python pass over the broker records."""

from __future__ import annotations

import collections
import json
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

from conftest import data_dir
from skyalerts.plans import batch

PREFIXES = [("relay.classic.text.", "text_alerts"), ("relay.classic.voevent.", "voevents"),
            ("relay.classic.binary.", "packets"), ("relay.notices.", "notices")]
EXACT = {"relay.circulars": "circulars", "igwn.gwalert": "gw_alerts"}


def _family(topic):
    for p, t in PREFIXES:
        if topic.startswith(p):
            return t
    return EXACT.get(topic)


def _kind(fam, v):
    if fam == "packets":
        return "size" if v is None or len(v) != 160 else None
    try:
        txt = v.decode("utf-8") if v is not None else None
    except UnicodeDecodeError:
        return "utf8"
    if txt is None:
        return "utf8"
    if fam == "voevents":
        try:
            ET.fromstring(v)
        except ET.ParseError:
            return "parse"
    if fam in ("notices", "circulars", "gw_alerts"):
        try:
            return None if isinstance(json.loads(txt), dict) else "parse"
        except ValueError:
            return "parse"
    return None


def test_payload_errors_equal_python_pass(spark):
    rows = pq.read_table(os.path.join(data_dir("odd"), "alert_messages.parquet")).to_pylist()
    once = {}
    for r in rows:
        once.setdefault((r["topic"], r["partition"], r["offset"]), r)
    seen = collections.defaultdict(list)
    for r in once.values():
        fam = _family(r["topic"])
        kind = _kind(fam, r["value"]) if fam else None
        if kind:
            seen[(fam, kind)].append(r["timestamp"].replace(tzinfo=None))
    want = {k: (len(v), min(v), max(v)) for k, v in seen.items()}
    got = {(r.table_name, r.error_kind): (r.records, r.first_seen, r.last_seen)
           for r in batch.payload_errors_job(spark, data_dir("odd")).collect()}
    assert got == want and len(got) >= 3
