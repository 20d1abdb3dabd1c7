"""Tables whose rows share long texts.  All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import messages
from conftest import assert_same_rows, rows_of
from skyalerts.functions import shared_text

OLD = dt.datetime(1850, 1, 1)


@pytest.mark.parametrize("rows", [
    [], [("a", OLD, ["x", None, "x"], "long"), ("b", None, [None], "long"), (None, OLD, ["y"], None), ("c", OLD, ["z"] * 3000, "é\n" * 9)]])
def test_written_table_equals_the_exploded_rows(spark, rows):
    path = tempfile.mkdtemp(prefix="skyalerts-test-") + "/table"
    df = spark.createDataFrame(rows, "id string, t timestamp, kind array<string>, text string")
    want = df.withColumn("kind", F.explode("kind"))
    for _ in range(2):  # the second time it replaces the first
        shared_text.write_exploded(df, "kind", "text", path)
    stored = spark.read.parquet(path)
    assert stored.dtypes == want.dtypes
    assert_same_rows(rows_of(stored), rows_of(want))
    assert pq.read_table(glob.glob(f"{path}/*.parquet")).num_rows == want.count()
    assert not glob.glob(f"{path}/*.txt")


def test_a_file_holds_a_bounded_amount_of_text(monkeypatch):
    monkeypatch.setattr(shared_text, "TEXT_PER_FILE", 1000)
    texts, lists = ["a" * 10, "b" * 10, "c" * 600, "c" * 600, "d"], [["1"], ["2", "3"], ["4"] * 5, ["5"] * 5, ["6"]]
    batch = pa.record_batch({"kind": lists, "text": texts})
    files = [pq.read_table(pa.BufferReader(f["content"][0].as_py() + b"PAR1")) for f in shared_text.parquet_files(iter([batch]), "kind", "text")]
    assert [f.num_rows for f in files] == [3, 5, 6]
    got = [(r["kind"], r["text"]) for f in files for r in f.to_pylist()]
    assert got == [(kind, text) for text, kinds in zip(texts, lists) for kind in kinds]
