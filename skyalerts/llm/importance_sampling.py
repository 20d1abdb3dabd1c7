"""Samples documents that resemble a target text, by importance resampling.

Texts are compared by how often hashed n-grams of their words occur.  Separators
are collapsed to single spaces, and one overlapped regular-expression scan gives
at each word the spans of the one, two and three words that start there; the
boundary lookarounds keep a span from starting or ending inside a word.  A
span's CRC-32 is its bucket.

A bucket's gain is the log ratio of its smoothed shares in the target and in all
documents, a document's weight is the sum of its gains, and Gumbel noise drawn
from its id makes the highest scores a sample in proportion to the weights.

Each text is scanned once.  Its buckets go to the checkpoint folder, from where
they are counted and, once all counts are known, summed up.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .plain_words import plain_words

BUCKETS = 10_000
SHARE_PERCENT = 5
MIN_WORDS = 20
SEED = 42
#: Logs are kept as whole thousandths, so that sums do not depend on their order.
LOG_UNITS = 1000

_RUNS = regex.compile(rb"(?<![^ ])([^ ]++)(?:( [^ ]++)( [^ ]++)?+)?+(?![^ ])")


def ngram_hashes(text: bytes | None) -> Iterator[int]:
    """CRC-32 of every run of one to three words of a UTF-8 text, repeats included."""
    crc = zlib.crc32
    for run in _RUNS.finditer(plain_words(text), overlapped=True):
        one, two, three = run.groups()
        code = crc(one)
        yield code
        if two:
            code = crc(two, code)
            yield code
            if three:
                yield crc(three, code)


def _buckets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([(np.fromiter(ngram_hashes(t), np.uint32) % BUCKETS).astype("<u2").tobytes() for t in texts],
                        dtype="object")


def with_buckets(texts: DataFrame) -> DataFrame:
    """The columns of ``texts`` but its ``text``, and ``buckets``, two bytes for each n-gram."""
    return texts.withColumn("buckets", F.pandas_udf(_buckets, "binary")(F.col("text").cast("binary"))).drop("text")


def bucket_counts(hashed: DataFrame) -> list[int]:
    """How many n-grams fall into each bucket, over all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch["buckets"]:
                total += np.bincount(np.frombuffer(buckets, "<u2"), minlength=BUCKETS)
        hit = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": hit, "uses": total[hit]})

    sums = (hashed.select("buckets").mapInPandas(count, "bucket long, uses long")
            .groupBy("bucket").agg(F.sum("uses").alias("uses")).collect())
    counts = [0] * BUCKETS
    for bucket, uses in sums:
        counts[bucket] = uses
    return counts


def log_gains(target: list[int], documents: list[int]) -> np.ndarray:
    """Each bucket's log ratio of smoothed shares, in whole thousandths rounded down."""
    of_target, of_documents = sum(target) + BUCKETS, sum(documents) + BUCKETS
    return np.array([math.floor(LOG_UNITS * math.log((t + 1) * of_documents / ((s + 1) * of_target)))
                     for t, s in zip(target, documents)], np.int64)


def _ranked(rows: DataFrame, percent: int) -> DataFrame:
    """Adds ``rank`` from 1 by falling score to the best ``percent`` of the rows, and null to the others.

    The rows are range-partitioned and sorted, and each partition continues the
    count of those before it, so no task sees more than its range.
    """
    ordered = (rows.orderBy(F.desc("score"), "doc_id", "weight", "n_features")
               .select("*", F.spark_partition_id().alias("part"),
                       (F.monotonically_increasing_id() % (1 << 33)).alias("at")).checkpoint())
    sizes = sorted((r["part"], r["count"]) for r in ordered.groupBy("part").count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    starts = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part int, before long")
    drawn = sum(n for _, n in sizes) * percent // 100
    place = F.col("before") + F.col("at") + 1
    return (ordered.join(F.broadcast(starts), "part")
            .withColumn("rank", F.when(place <= drawn, place)).drop("part", "at", "before"))


def sample_like_target(docs: DataFrame, target: DataFrame, percent: int = SHARE_PERCENT,
                       min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """The weight, score and rank of every document in a sample that resembles ``target``.

    Takes ``doc_id, text`` and the target's ``text``; other columns are ignored.
    Returns one row for each document: ``doc_id, n_features`` (its n-grams),
    ``weight, score`` and ``rank``, null for documents not drawn.  ``percent`` of
    the documents with ``min_words`` words or more are drawn, rounded down; ties
    go to the smaller id.  Null and empty texts have no n-grams and weight 0.
    Rows without a ``doc_id`` have no score and rank last.  Repeated rows count
    each.  An empty target leaves the gains to the documents' own counts, and an
    empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    hashed = with_buckets(docs.select("doc_id", "text")).checkpoint()
    gains = log_gains(bucket_counts(with_buckets(target.select("text"))), bucket_counts(hashed))

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([int(gains[np.frombuffer(buckets, "<u2")].sum()) for buckets in rows], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-float(LOG_UNITS) * F.log(-F.log(uniform)))
    scored = (hashed.select("doc_id", (F.octet_length("buckets") / 2).cast("long").alias("n_features"),
                            F.pandas_udf(weigh, "long")("buckets").alias("weight"))
              .withColumn("score", F.col("weight") + noise).checkpoint())
    # A text of w words has w + (w - 1) + (w - 2) n-grams.
    least = sum(max(0, min_words - k) for k in range(3))
    long_enough = F.col("n_features") >= least
    rest = scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return _ranked(scored.filter(long_enough), percent).unionByName(rest)
