"""The quality classifier on held-out labels, and the stages of the corpus pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from skyalerts.llm import exact_dedup, quality, simhash


@pytest.fixture(scope="module")
def tables(spark):
    read = lambda t: spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet")
    return read("documents"), read("labels")


def test_held_out_labels(tables):
    docs, labels = tables
    held = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    kept = {r.doc_id for r in quality.sample_quality(docs, labels.filter(~held)).select("doc_id").collect()}
    rows = labels.filter(held & F.col("quality").isNotNull()).collect()
    good = np.mean([r.doc_id in kept for r in rows if r.quality == 1])
    poor = np.mean([r.doc_id not in kept for r in rows if r.quality == 0])
    assert good > 0.99 and poor > 0.97, (good, poor)


def test_odd_rows_and_empty_tables(spark):
    # Made-up texts: plain words against shouted junk.
    docs = spark.createDataFrame(
        [(i, "some plain words about the sky and stars" if i % 3 else "BUY!! NOW!! BUY!! NOW!! " * 5, 1.0, "x")
         for i in range(90)] + [(None, None, 1.0, "x"), (500, "", 1.0, "x"), (501, "word " * 100_000, 1.0, "x")],
        "doc_id long, text string, log_weight double, good string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), "x") for i in range(60)] + [(0, None, "x"), (None, 1, "x")],
                                   "doc_id long, quality int, text string")
    kept = quality.keep_quality(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {i for i in range(90) if i % 3} <= set(ids) and not {i for i in range(0, 90, 3)} & set(ids)
    assert sorted(r.doc_id or -1 for r in quality.sample_quality(docs, labels).collect()) == sorted(i or -1 for i in ids)
    assert quality.keep_quality(docs, labels.limit(0)).count() == docs.count()
    assert quality.keep_quality(docs.limit(0), labels).count() == 0


def test_sample_equals_brute_force(spark):
    # Made-up texts of two overlapping vocabularies, so that weights spread around the cut.
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{w}" for w in rng.integers(0, 40, 12) + (12 if i % 2 else 0)) for i in range(400)]
    texts[10] = texts[12] = ""
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5])] * 30
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    known = {i: i % 2 for i in range(200)}
    labels = spark.createDataFrame(list(known.items()), "doc_id long, quality int")

    raw, target = np.ones(quality.BUCKETS), np.ones(quality.BUCKETS)
    buckets = [quality.ngram_buckets(t, quality._TokenHashes()) for _, t in rows]
    for (i, _), found in zip(rows, buckets):
        for b in found:
            raw[b] += 1
            target[b] += known.get(i) == 1
    weights = [sum(np.log(target[b] / target.sum()) - np.log(raw[b] / raw.sum()) for b in found) if len(found) else -np.inf
               for found in buckets]
    by_id = {i: w for (i, _), w in zip(rows, weights)}
    cut = quality.best_cut(*(np.array([by_id[i] for i in known if known[i] == g]) for g in (1, 0)))
    k = sum(w >= cut for w in weights)
    noise = {r.doc_id: r.noise for r in docs.select("doc_id", quality._gumbel(F.col("doc_id")).alias("noise")).collect()}
    keys = [w + noise[i] for (i, _), w in zip(rows, weights)]
    last = sorted(keys, reverse=True)[k - 1]
    want = sorted(i for (i, _), key in zip(rows, keys) if key >= last - 1e-9)
    got = sorted(r.doc_id for r in quality.sample_quality(docs, labels).collect())
    assert 0 < k < len(rows) and got == want and not {10, 12} & set(got)


def test_best_cut():
    assert quality.best_cut(np.array([1.0, 2.0]), np.array([-3.0, -1.0])) == 0
    assert quality.best_cut(np.array([1.0]), np.array([])) == -np.inf


def test_each_stage_takes_effect(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("digest", F.lit("extra"))
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert "digest" in docs.columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and len(set(sizes[:3])) == 3
    assert exact_dedup.exact_duplicates(docs).filter("group_size > 1").count() == 0
    assert simhash.near_duplicates(docs).filter("doc_id != component_id").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == sizes[-1]
