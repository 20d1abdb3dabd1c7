"""Whitening against an eigenvector solver that sees all rows.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from skyalerts.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def expected(vectors, count=4, steps=256):
    """Covariance, eigenvalues and exact deviations, computed plainly."""
    rounded = {i: [math.floor(steps * float(np.float32(c))) for c in v] for i, v in vectors.items()}
    fit = sorted({tuple(x) for x in rounded.values()})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[(n * c - s) / n for c, s in zip(x, sums)] for x in fit])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    deviations = {i: sum((n * c - s) ** 2 for c, s in zip(x, sums)) for i, x in rounded.items()}
    whitened = {i: [(np.array([(n * c - s) / n for c, s in zip(x, sums)]) @ axes[:, -k]) / math.sqrt(values[-k])
                    for k in range(1, count + 1)] for i, x in rounded.items()}
    return n, deviations, whitened, [values[-k] / values.sum() for k in range(1, count + 1)]


def check(rows, vectors):
    n, deviations, whitened, shares = expected(vectors)
    assert len(rows) == 4 * len(vectors)
    signs = {}
    for r in rows:
        want = whitened[r.vec_id][r.component - 1]
        if abs(want) > 1e-3:
            sign = signs.setdefault(r.component, math.copysign(1, r.whitened * want))
            assert r.whitened == pytest.approx(sign * want, rel=1e-6, abs=1e-8)
        assert (r.n, r.deviation) == (n, deviations[r.vec_id])
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-6)
        assert r.identity_error < 1e-9


def test_given_vectors(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet")
    check(whitening.whiten(table).collect(), {r.vec_id: r.embedding for r in table.collect()})


def test_nearly_dependent_dimensions_copies_and_odd_rows(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(300, 5)) * [1000, 300, 30, 5, 1]
    vectors = {i: [*map(float, np.float32(v))] for i, v in enumerate(np.column_stack([base, base[:, 0] + 0.01 * base[:, 4]]))}
    vectors |= {1000 + i: vectors[0] for i in range(200)}
    nan, inf = float("nan"), float("inf")
    odd = [None, [nan] * 6, [inf, *[0.0] * 5], [None, *[0.0] * 5], [1.0, 2.0], []]
    rows = [(i, v, "x", 1) for i, v in vectors.items()] + [(5000 + i, v, "x", 1) for i, v in enumerate(odd)]
    check(whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect(), vectors)


def test_missing_variance(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5], "", 0), (1, [0.5, 0.5], "", 0), (None, [0.5, 0.5], "", 0)], SCHEMA)
    rows = whitening.whiten(same).collect()
    assert len(rows) == 6 and {(r.n, r.deviation, r.whitened, r.explained) for r in rows} == {(1, 0, None, None)}
    flat = [(i, [float(i % 7), 1.0, 2.0 * (i % 7)], "", 0) for i in range(50)]
    rows = whitening.whiten(spark.createDataFrame(flat, SCHEMA)).collect()
    first = [r.whitened for r in rows if r.component == 1]
    assert len(rows) == 150 and all(r.whitened is None for r in rows if r.component > 1)
    assert sorted(set(np.round(np.abs(first), 9))) == pytest.approx([0, 0.5, 1, 1.5])
    assert whitening.whiten(same.limit(0)).count() == 0
    huge = spark.createDataFrame([(i, [1e30 * i, float(i), i * i / 7], "", 0) for i in range(3)], SCHEMA)
    assert whitening.whiten(huge).filter(F.col("deviation").isNull()).count() == 9
