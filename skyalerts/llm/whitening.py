"""Whitening of vectors: uncorrelated components of unit variance, by shifted CholeskyQR.

The principal components of centred rows are the right singular vectors of the
factor R in rows = QR, and R is small.  CholeskyQR finds it from Gram matrices
alone: the Cholesky factor of the rows' Gram matrix makes them nearly
orthogonal by a triangular solve, and further passes over the solved rows remove
what is left.  The first pass shifts the Gram matrix, which keeps the factor
defined for rows that are almost or wholly dependent.  R is the product of the
passes' factors.

Squaring happens on rows that are orthogonal but for rounding, so small
components keep their precision, unlike in an eigenvector problem of the
covariance matrix.  Each pass sends one Gram matrix per task to be summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

PASSES = 3
COMPONENTS = 4
#: Steps of one unit that vectors are rounded down to.
STEPS = 256
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation.

    ``sums`` are exact column sums over ``n`` rows.  ``components`` has one unit
    vector per column, by falling variance; ``variances`` are theirs and
    ``total`` is that of all dimensions.  ``identity_error`` is the largest
    deviation of the whitened rows' covariance from the identity.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float | None


def finite(vector: Column) -> Column:
    """Whether a vector is not null and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: F.abs(c) < float("inf")), F.lit(False))


def stepped(vector: Column, steps: int = STEPS) -> Column:
    """The vector in whole steps, each entry rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * float(steps)))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()) if len(rows) else np.zeros((0, 0), np.int64)


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x - sums / n``; whole and fractional part of the mean are taken off one after the other."""
    return x.astype(float) - np.array([s // n for s in sums], float) - np.array([s % n / n for s in sums])


def _solve(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``r``."""
    out = np.empty_like(rows)
    for j in range(r.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
    return out


def _summed(rows: DataFrame, of_batch, size: int) -> np.ndarray:
    """Sum over all batches of an array of ``size`` numbers; each task adds up its own first."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += of_batch(_matrix(batch["x"])).ravel()
        yield pd.DataFrame({"at": np.arange(size), "value": total})

    sums = (rows.select("x").mapInPandas(add_up, "at long, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(size)
    total[sums["at"]] = sums["value"]
    return total


def _column_sums(rows: DataFrame) -> list[int]:
    """Exact sums of each position of ``x``."""
    sums = (rows.select(F.posexplode("x").alias("at", "value")).groupBy("at")
            .agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("total")).collect())
    return [int(total) for _, total in sorted(sums)]


def _cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular factor of the Gram matrix, shifted further while it is not positive definite."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, EPS * np.trace(gram))


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits a whitening on all rows of ``x`` (whole numbers, all of one length); ``None`` without any.

    Reads the rows once per pass, so they should be a stored table.
    """
    n, sums = rows.count(), _column_sums(rows)
    d = len(sums)
    if not n or not d:
        return None
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = _centred(x, n, sums)
        for r in factors:
            q = _solve(q, r)
        return q.T @ q

    for number in range(PASSES):
        g = _summed(rows, gram, d * d).reshape(d, d)
        if not np.trace(g):
            return Whitening(n, sums, np.eye(d)[:, :components], np.zeros(min(d, components)), 0.0, None)
        shift = 11 * (n * d + d * (d + 1)) * EPS / 2 * np.trace(g) if number == 0 else 0.0
        factors.append(_cholesky((g + g.T) / 2, shift))
    r = factors[0]
    for factor in factors[1:]:
        r = factor @ r
    _, singular, axes = np.linalg.svd(r)
    # Directions without variance only hold what is left of the shifts.
    variances = np.where(singular > 1000 * d * EPS * singular[0], singular ** 2 / n, 0)
    fit = Whitening(n, sums, axes[:components].T, variances[:components], float(variances.sum()), None)
    used = int((fit.variances > 0).sum())

    def moments(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([np.ones(len(x)), _whitened(fit, x)[:, :used]])
        return w.T @ w

    m = _summed(rows, moments, (used + 1) ** 2).reshape(used + 1, used + 1) / n
    covariance = m[1:, 1:] - np.outer(m[0, 1:], m[0, 1:])
    return replace(fit, identity_error=float(np.abs(covariance - np.eye(used)).max()))


def _whitened(fit: Whitening, x: np.ndarray) -> np.ndarray:
    """Whitened rows; NaN for components without variance."""
    scale = np.sqrt(np.where(fit.variances > 0, fit.variances, np.nan))
    return _centred(x, fit.n, fit.sums) @ fit.components / scale


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sums of ``(n * x - sums) ** 2`` by row; ``None`` beyond the range of a long."""
    widest = n * (float(np.abs(x).max()) + max(abs(s) / n for s in sums) + 1)
    exact = np.int64 if widest ** 2 * len(sums) < 2 ** 62 else object
    squares = ((n * x.astype(exact) - np.array(sums, exact)) ** 2).sum(axis=1).tolist()
    return [s if s < 2 ** 63 else None for s in squares]


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Whitened coordinates of every vector on the strongest components.

    Vectors are rounded down to whole ``steps`` of a unit, and the whitening is
    fitted on each distinct rounded vector once, so copies do not pull the
    components.  Returns one row for each vector and component (from 1): the id,
    ``component, n`` (vectors fitted on), ``deviation`` (the exact sum of squares
    of n * x - S, S being the column sums; null beyond the range of a long),
    ``whitened, explained`` (the component's share of the variance) and
    ``identity_error``.

    Null vectors and those with a null or non-finite entry are left out, as are
    vectors of another length than the most common one (ties: the longest).
    Components without variance have a null ``whitened`` value, and ``explained``
    is null when there is no variance at all.  Repeated rows and null ids are
    returned like any other; other columns are ignored.  Without any vector the
    result is empty.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_column), F.col(vector_column).alias("x")).filter(finite(F.col("x")))
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.filter(F.size("x") == (common["size"] if common else 0)).withColumn("x", stepped(F.col("x"), steps))
    fit = fit_whitening(rows.select("x").distinct().checkpoint(), components)

    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch)
            known = fit is not None and len(x) > 0
            yield pd.DataFrame({"deviation": pd.array(_deviations(x, fit.n, fit.sums) if known else [None] * len(x), "Int64"),
                                "whitened": list(_whitened(fit, x)) if known else [[]] * len(x)})

    shares = fit.variances / fit.total if fit and fit.total else []
    explained = F.array(*[F.lit(float(s)) for s in shares]).cast("array<double>")
    projected = rows.select(id_column, F.pandas_udf(project, "deviation long, whitened array<double>")("x").alias("of"))
    return (projected.select(id_column, "of.deviation", F.posexplode("of.whitened").alias("at", "value"))
            .select(id_column, (F.col("at") + 1).alias("component"),
                    F.lit(fit.n if fit else None).cast("long").alias("n"), "deviation",
                    F.when(~F.isnan("value"), F.col("value")).alias("whitened"),
                    F.get(explained, F.col("at")).alias("explained"),
                    F.lit(fit.identity_error if fit else None).cast("double").alias("identity_error")))
