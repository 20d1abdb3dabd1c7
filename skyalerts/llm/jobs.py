"""Ready-made jobs: each applies one operator to a whole table of a folder.

Every function takes ``(spark, base_dir)`` and reads ``<table>.parquet`` from
that folder.  Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (byte_bpe, exact_dedup, importance_sampling, license_scan, packing, quality, simhash, token_counts,
               url_filter, vector_dedup, whitening)

#: Verdict, host and start of the path of the rules for web pages.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
             ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vector_near_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.98 or more."""
    return vector_dedup.near_duplicate_vectors(_table(spark, base_dir, "embeddings"), least_cosine=0.98)


def exact_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def byte_bpe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of what they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    digests = byte_bpe.round_trip_digests(F.col("text"), ranks)
    return _table(spark, base_dir, "documents").select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def simhash_near_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=4, max_distance=4)


def quality_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents sampled by quality, with their log weights."""
    return quality.sample_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def token_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.token_counts(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                     limit=2048)


def packing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                  capacity=2048, end_id=0)


def url_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deciding rule and verdict of every page's address."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.filter_urls(_table(spark, base_dir, "pages"), rules)


def whitened_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four strongest whitened components of every vector."""
    return whitening.whiten(_table(spark, base_dir, "embeddings"), components=4)


def license_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan.license_labels(_table(spark, base_dir, "documents"))


def benchmark_like_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights of all documents, and a sample of 5% that resembles the benchmark texts."""
    return importance_sampling.sample_like_target(_table(spark, base_dir, "documents"),
                                                  _table(spark, base_dir, "benchmark"), percent=5)
