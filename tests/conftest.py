"""Shared fixtures: a local Spark session and DuckDB views over the sample tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from skyalerts.session import build_session

TABLES = ["alert_messages", "run_log", "source_catalog", "skymap_pixels", "event_vectors",
          "query_vectors", "circular_labels"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="skyalerts-test-ckpt-")
    s = build_session("local[4]", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    s.sparkContext.setCheckpointDir(ckpt)
    yield s


def duck_for(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    d = data_dir(scale)
    for t in TABLES:
        path = os.path.join(d, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, cols=None):
    rel = con.sql(sql)
    names = rel.columns
    out = rel.fetchall()
    idx = [names.index(c) for c in cols] if cols else range(len(names))
    return [tuple(norm(r[i]) for i in idx) for r in out]


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same_rows(actual, expected, ordered=False):
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    for a, e in zip(actual, expected):
        assert a == e, f"\n got {a}\nwant {e}"
