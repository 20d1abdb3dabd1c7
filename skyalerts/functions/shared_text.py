"""Parquet tables in which many rows share one long text.

Spark's Parquet writer goes through every row's text in full, even if a file
keeps it once.  For a text of megabytes in thousands of rows that is hundreds of
gigabytes.  Here Arrow gets the text once and the rows as numbers of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import session_settings

#: Bytes of text, counted for every row, after which a new file begins, so that readers can share the work.
TEXT_PER_FILE = 256 << 20

#: A task hands Arrow so many bytes at a time, or one row if that is longer.
BATCH = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

#: The last bytes of every Parquet file.
FILE_END = "PAR1"


def exploded(rows: pa.RecordBatch, entries: str, text: str) -> pa.Table:
    """One row for each entry of the list column ``entries``; ``text`` refers to its distinct values."""
    row = pc.list_parent_indices(rows[entries])
    columns = {name: (rows[name].dictionary_encode() if name == text else rows[name]).take(row)
               for name in rows.schema.names if name != entries}
    return pa.table({name: columns.get(name, pc.list_flatten(rows[entries])) for name in rows.schema.names})


def parquet_files(batches: Iterator[pa.RecordBatch], entries: str, text: str) -> Iterator[pa.RecordBatch]:
    """The exploded rows as Parquet files, each without its last bytes (``FILE_END``)."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy().astype("int64")
        share = np.cumsum(length * pc.list_value_length(batch[entries]).to_numpy()) // TEXT_PER_FILE
        starts = np.flatnonzero(np.diff(share, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            out = pa.BufferOutputStream()
            pq.write_table(exploded(batch.slice(start, end - start), entries, text), out, compression="snappy",
                           dictionary_pagesize_limit=(1 << 31) - 1, store_schema=False,
                           write_statistics=[name for name in batch.schema.names if name != text])
            yield pa.record_batch({"content": pa.array([out.getvalue().to_pybytes()[:-len(FILE_END)]], pa.binary())})


def write_exploded(rows: DataFrame, entries: str, text: str, path: str) -> None:
    """Replaces the Parquet table at ``path`` by one row for each entry of the array column ``entries``.

    The result is what exploding and writing would store, but a file keeps each
    value of ``text`` once.  No array may be NULL or empty.  Spark's text writer
    brings the finished files to their place, whatever store that is in, and
    commits them like any table's: one "line" a file, with the file's last bytes
    as the end of the line.
    """
    flat = rows.withColumn(entries, F.explode(entries))
    flat.limit(0).write.mode("overwrite").parquet(path)  # an empty table still has its columns
    files = rows.mapInArrow(lambda batches: parquet_files(batches, entries, text), "content binary")
    with session_settings(rows.sparkSession, BATCH):
        (files.select(F.col("content").cast("string")).write.mode("append")
         .options(lineSep=FILE_END, maxRecordsPerFile=1, compression="none").text(path))
    new_path = rows.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = new_path(path).getFileSystem(rows.sparkSession.sparkContext._jsc.hadoopConfiguration())
    for file in store.listStatus(new_path(path)):
        name = file.getPath().getName()
        if name.endswith(".txt") and file.getLen():  # Spark leaves an empty one where a task had no rows
            store.rename(file.getPath(), new_path(path, name.removesuffix(".txt") + ".parquet"))
        elif name.endswith(".txt"):
            store.delete(file.getPath(), False)
