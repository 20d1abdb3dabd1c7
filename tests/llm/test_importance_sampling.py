"""Importance sampling against a plain version.  All odd texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from conftest import data_dir
from skyalerts.llm import importance_sampling as sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " ", "one", "One, two", "A-b C_d 1.5", "été ÉTÉ naïve", "word " * 30_000, "x" * 100_000,
       "same text of more than twenty words " * 4, "same text of more than twenty words " * 4, "\x00\x7f~"]


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    runs = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(docs, target, percent=5):
    """Rows of the result, computed plainly."""
    split = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in split for b in f), Counter(b for x in target for b in features(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
            for b in range(10_000)]
    rows, long_enough = {}, []
    for i, words, found in split:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = (len(found), weight, score, None)
        long_enough += [(-score, i)] * (words >= 20)
    for rank, (_, i) in enumerate(sorted(long_enough)[:len(long_enough) * percent // 100], 1):
        rows[i] = (*rows[i][:3], rank)
    return sorted((i, *r) for i, r in rows.items())


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_equals_plain_version(spark, percent):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame(list(enumerate(ODD, 10_000)), "doc_id long, text string"))
    target = spark.read.parquet(f"{data_dir('sf0.001')}/benchmark.parquet")
    extra = docs.selectExpr("*", "1 as weight", "'x' as buckets", "2 as rank").repartition(6)
    got = sampling.sample_like_target(extra, target, percent)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    want = expected([tuple(r) for r in docs.collect()], [r.text for r in target.collect()], percent)
    assert sorted(map(tuple, got.collect())) == want


def test_ties_repeated_and_missing_ids(spark):
    text = "some words that are said again and again " * 3
    docs = spark.createDataFrame([(7, text)] * 40 + [(None, text)] * 2, "doc_id long, text string")
    rows = sampling.sample_like_target(docs, docs.limit(0).select("text"), 50).collect()
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, 22))
    assert all(r.score is None and r.rank is None for r in rows if r.doc_id is None)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sampling.sample_like_target(empty, empty).count() == 0
