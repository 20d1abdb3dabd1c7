"""Small broker records built in tests.  All payloads here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import struct

from skyalerts.sources.messages import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 6, 15, 9, 0, 0)


def packet(**slots) -> bytes:
    """A 160-byte packet; defaults describe a made-up burst alert."""
    base = {0: 60, 1: 12345, 4: 67890, 5: 20000, 6: 4320000, 7: 18000, 8: 4500, 11: 100,
            18: 0, 19: 0, 39: 10}
    base.update({int(k[1:]): v for k, v in slots.items()})
    return struct.pack(">40i", *[base.get(i, 0) for i in range(40)])


def record(topic, value, offset, partition=0, ts=None, key=None):
    if isinstance(value, (dict, list)):
        value = json.dumps(value).encode()
    elif isinstance(value, str):
        value = value.encode()
    return (key.encode() if isinstance(key, str) else key, value, topic, partition, offset,
            ts or T0 + dt.timedelta(seconds=offset), 0)


def messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
