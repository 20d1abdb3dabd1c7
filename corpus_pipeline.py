"""From raw documents to packed training sequences.

``run`` applies the stages in order: keep documents of good quality, keep one
document of each exact text, keep one of each near-duplicate group, and pack
what is left into sequences.  Every stage but the last returns the columns of
``documents``; its result is written as Parquet and read back as the next
stage's input, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyalerts.llm import exact_dedup, packing, quality, simhash
from skyalerts.llm.jobs import tokenizer_file
from skyalerts.session import checkpoint_root, new_workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier samples, fitted on the labels of the folder."""
    return quality.keep_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: 4-word shingles, at most 4 differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048, end_id=0)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, with the tables between them in the shared checkpoint folder."""
    checkpoint_root(spark)
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
