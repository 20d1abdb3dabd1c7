"""Quality selection by importance resampling over hashed n-grams.

Two generative models count hashed n-grams: one over all documents (the raw
text) and one over documents labelled good (the target text).  A document's
log weight is the sum over its n-grams of the log ratio of the two models.
Documents are then sampled without replacement in proportion to their weights
by Gumbel top-k: add Gumbel noise to each log weight and keep the k largest.

``k`` is the number of documents whose log weight clears a cut that best parts
labelled good from labelled poor documents, so that the size of the sample
follows the share of good text in the input.  A text without any token has no
weight at all and is never sampled while a cut exists.

N-grams are single tokens and pairs of tokens.  A token that repeats the one
before it, or the one before that, counts as a repetition mark instead of a
word, so repetitive text is recognised whatever its words are.  The noise is a
hash of the document, so a recomputed task selects the same rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, new_workspace

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Number of n-gram hash buckets, a power of two.
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
#: Most labelled documents that the target model and the cut are fitted on.
MAX_LABELS = 200_000
#: Tokens whose hash a task remembers.
CACHE_TOKENS = 500_000
SHARE_STEPS = 1_000_000

_REPEATS, _REPEATS_SECOND = 1, 2


class _TokenHashes(dict):
    """CRC-32 of tokens, remembered up to ``CACHE_TOKENS``."""

    def __missing__(self, token: str) -> int:
        if len(self) >= CACHE_TOKENS:
            self.clear()
        value = self[token] = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return value


def ngram_buckets(text: str | None, hashes: dict[str, int]) -> np.ndarray:
    """Hash buckets of all single tokens and token pairs of a text, repeats included."""
    tokens = TOKEN.findall(text or "")
    plain = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    marked = plain.copy()
    marked[1:][plain[1:] == plain[:-1]] = _REPEATS
    marked[2:][plain[2:] == plain[:-2]] = _REPEATS_SECOND
    single = marked * np.uint64(0x9E3779B97F4A7C15)
    pair = (single[:-1] ^ marked[1:]) * np.uint64(0xBF58476D1CE4E5B9)
    return (np.concatenate([single, pair]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each bucket that the partition's documents hit."""
    hashes = _TokenHashes()
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text, good in zip(batch["text"], batch["good"]):
            counts = np.bincount(ngram_buckets(text, hashes), minlength=BUCKETS)
            raw += counts
            if good == 1:
                target += counts
    hit = np.flatnonzero(raw)
    yield pd.DataFrame({"bucket": hit, "raw": raw[hit], "target": target[hit]})


def bounded_labels(labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """At most ``max_labels`` rows ``doc_id, good``, chosen by a hash of the id.

    ``good`` is 1 for quality 1, and 0 for quality 0.  Rows without an id or a
    quality are left out; of contradicting labels the poorer one counts.
    """
    return (labels.filter("doc_id is not null and quality is not null")
            .groupBy("doc_id").agg((F.min("quality") == 1).cast("int").alias("good"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))


def fit_log_ratio(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of the target to the raw model for each bucket.

    Counts the n-grams of every document.  Only the ``BUCKETS`` sums reach the
    driver.
    """
    known = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id", "left").select("text", "good")
    sums = (known.mapInPandas(_counts, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[sums["bucket"]] += sums["raw"]
    target[sums["bucket"]] += sums["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def log_weight(text: Column, log_ratio: np.ndarray) -> Column:
    """Log importance weight of each text; minus infinity for texts without a token."""

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _TokenHashes()
        for texts in batches:
            buckets = (ngram_buckets(t, hashes) for t in texts)
            yield pd.Series([float(log_ratio[b].sum()) if len(b) else -np.inf for b in buckets], dtype="float64")

    return F.pandas_udf(of_batches, "double")(text)


def best_cut(good: np.ndarray, poor: np.ndarray) -> float:
    """The log weight that parts good from poor documents with the least sum of error rates.

    The cut lies midway between its neighbours.  Every document clears it when
    one of the classes has no example.
    """
    if not len(good) or not len(poor):
        return -np.inf
    both = np.sort(np.concatenate([good, poor]))
    cuts = np.concatenate([[-np.inf], (both[1:] + both[:-1]) / 2, [np.inf]])
    lost = np.searchsorted(np.sort(good), cuts) / max(1, len(good))
    passed = 1 - np.searchsorted(np.sort(poor), cuts) / len(poor)
    return float(cuts[np.argmin(lost + passed)])


def _gumbel(*cols: Column) -> Column:
    """Standard Gumbel noise, the same for the same values."""
    uniform = (F.pmod(F.xxhash64(F.lit("gumbel"), *cols), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def _sampled(docs: DataFrame, labels: DataFrame, max_labels: int, columns: Column | str) -> DataFrame:
    """The sampled rows with ``columns`` and ``doc_id, log_weight, sample_key``.

    Every row is written once with its key, so no text is scored a second time.
    """
    checkpoint_root(docs.sparkSession)
    known = bounded_labels(labels, max_labels).checkpoint()
    weight = log_weight(F.col("text"), fit_log_ratio(docs, known))
    path = f"{new_workspace(docs.sparkSession, 'quality')}/scored"
    (docs.select(columns, F.col("doc_id").alias("doc_id"), weight.alias("log_weight"))
     .withColumn("sample_key", F.col("log_weight") + _gumbel(F.col("doc_id"))).write.parquet(path))
    scored = docs.sparkSession.read.parquet(path)
    return scored.filter(F.col("sample_key") >= _smallest_key(scored, known))


def sample_quality(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """The sampled documents: ``doc_id, log_weight, sample_key``.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, quality`` (1
    good, 0 poor); other columns are ignored.  The sample holds the k largest
    keys; ties at the last key all stay.  Without labels of both kinds there is
    no cut, and every document stays.  An empty table gives an empty result.
    """
    return _sampled(docs, labels, max_labels, F.lit(0).alias("doc")).drop("doc")


def _smallest_key(scored: DataFrame, known: DataFrame) -> float:
    """The k-th largest sample key.

    An approximate quantile on either side of it leaves a few rows in a million
    between them, and those are counted out exactly.
    """
    # One weight for each labelled id, however often its row is repeated.
    seen = (scored.join(F.broadcast(known), "doc_id").groupBy("doc_id", "good")
            .agg(F.min("log_weight").alias("log_weight")).toPandas())
    cut = best_cut(*(seen.loc[seen["good"] == g, "log_weight"].to_numpy() for g in (1, 0)))
    rows, k = scored.agg(F.count(F.lit(1)), F.count_if(F.col("log_weight") >= cut)).first()
    if k in (0, rows):
        return -np.inf if k else np.inf
    key, share, margin = F.col("sample_key"), 1 - k / rows, 2 / SHARE_STEPS + 2 / rows
    low, high = scored.agg(F.percentile_approx(key, [max(0.0, share - margin), min(1.0, share + margin)],
                                               SHARE_STEPS)).first()[0]
    above = scored.filter(key > high).count()
    between = scored.filter((key >= low) & (key <= high)).groupBy("sample_key").agg(F.count(F.lit(1)).alias("rows"))
    reached = F.sum("rows").over(Window.orderBy(key.desc())) + above
    return between.withColumn("reached", reached).filter(F.col("reached") >= k).agg(F.max("sample_key")).first()[0]


def keep_quality(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """The documents of ``sample_quality`` with all their columns; no text is shuffled."""
    return _sampled(docs, labels, max_labels, F.struct("*").alias("doc")).select("doc.*")
