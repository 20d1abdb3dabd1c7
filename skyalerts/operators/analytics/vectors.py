"""Vector search over supplied event-document embeddings.

``narrative_retrieval`` is exact: requests and event vectors are dealt into
blocks, every block of requests meets every block of vectors in a task of its
own, and a task hands on only its k best per request.  ``similar_events`` finds near-identical vectors with random-hyperplane
locality-sensitive hashing (bands of sign bits) and exact cosine on candidates.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The batch functions below run in Python workers; shipping this module by
# value means the workers need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Requests and event vectors that one task compares.
BLOCK_REQUESTS = 4096
BLOCK_VECTORS = 65536

HITS_SCHEMA = "query_id long, vec_id long, event_id string, score double"


def _as_matrix(col: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in col]) if len(col) else np.zeros((0, 0))


#: Event vectors scored at a time against a block of requests: 4096 x 1024 doubles is 32 MiB.
SCORE_SLICE = 1024


def _units(col: pd.Series) -> np.ndarray:
    m = _as_matrix(col)
    lengths = np.linalg.norm(m, axis=1, keepdims=True)
    return m / np.where(lengths > 0, lengths, np.nan)


def _top_hits(k: int):
    """The k best vectors of a block for each request of a block, ties by smaller ``vec_id``."""

    def score(requests: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if requests.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "event_id": [], "score": []})
        asked, ids = _units(requests["vector"]), vectors["vec_id"].to_numpy(np.int64)
        best = np.full((len(asked), 0), -np.inf)
        at = np.zeros((len(asked), 0), np.int64)
        for top in range(0, len(ids), SCORE_SLICE):
            # Unlike a matrix product, einsum rounds alike in blocks of any shape, so equal vectors tie.
            s = np.einsum("id,jd->ij", asked, _units(vectors["vector"].iloc[top:top + SCORE_SLICE]))
            s = np.nan_to_num(s, nan=-np.inf)
            place = np.broadcast_to(np.arange(top, top + s.shape[1]), s.shape)
            best, at = np.concatenate([best, s], axis=1), np.concatenate([at, place], axis=1)
            first = np.lexsort((ids[at], -best), axis=-1)[:, :k]
            best, at = np.take_along_axis(best, first, 1), np.take_along_axis(at, first, 1)
        return pd.DataFrame({"query_id": np.repeat(requests["query_id"].to_numpy(), at.shape[1]),
                             "vec_id": ids[at].reshape(-1),
                             "event_id": vectors["event_id"].to_numpy(object)[at].reshape(-1),
                             "score": best.reshape(-1)})

    return score


def narrative_retrieval(queries: DataFrame, vectors: DataFrame, k: int = 5,
                        block_requests: int = BLOCK_REQUESTS, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Top-k event vectors per request by cosine similarity (rank 1 best; ties smaller vec_id).

    A zero vector has no direction and scores minus infinity.
    """
    down = max(1, -(-queries.count() // block_requests))
    across = max(1, -(-vectors.count() // block_vectors))
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("query_id", "vector", deal("query_id", down).alias("row"), every(across).alias("column"))
    stored = vectors.select("vec_id", "event_id", "vector", deal("vec_id", across).alias("column"),
                            every(down).alias("row"))
    hits = (asked.groupBy("row", "column").cogroup(stored.groupBy("row", "column"))
            .applyInPandas(_top_hits(k), HITS_SCHEMA))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id").asc())
    return (hits.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "event_id", "score"))


#: Sign bits of a band for a small table; each doubling of the table adds one,
#: so that the vectors that share a band by chance stay few.
LEAST_BITS = 16
#: Share of pairs at the threshold that no band may bring together.
MISSED = 0.002
SEED = 20240615


def hash_shape(vectors: int, threshold: float) -> tuple[int, int]:
    """Bits of a band, and bands that miss at most ``MISSED`` of the pairs at the threshold."""
    bits = max(LEAST_BITS, math.ceil(math.log2(max(1, vectors))))
    same_side = 1 - math.acos(threshold) / math.pi
    return bits, math.ceil(math.log(MISSED) / math.log1p(-same_side**bits))


def _band_keys(bits: int, bands: int):
    """Hash codes of each vector: the sides of random planes it lies on, one code for each band."""
    weights = 1 << np.arange(bits, dtype=np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = None
        for pdf in batches:
            if not len(pdf):
                continue
            m = _as_matrix(pdf["vector"])
            if planes is None or planes.shape[1] != m.shape[1]:
                planes = np.random.default_rng(SEED).standard_normal((bands * bits, m.shape[1]))
            codes = ((m @ planes.T) >= 0).reshape(len(pdf), bands, bits) @ weights
            yield pd.DataFrame({"vec_id": pdf["vec_id"], "codes": list(codes)})

    return run


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, x: acc + x)


def similar_events(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Pairs of vectors of different events with cosine similarity at least ``threshold``.

    Candidates are pairs that share a hash band, taken from the first band that
    they share, so each comes up once.  Each gets the exact cosine, so no reported
    pair is false.  ``hash_shape`` sets the recall.  The hash codes are many times
    larger than the vectors' files that Spark judges them by, so their join asks
    for a shuffle on both sides.
    """
    v = vectors.select("vec_id", "event_id", "vector")
    shape = hash_shape(v.count(), threshold)
    hashed = v.select("vec_id", "vector").mapInPandas(_band_keys(*shape), "vec_id long, codes array<long>")
    keys = hashed.select("vec_id", "codes", F.posexplode("codes").alias("band", "code"))
    shared = F.zip_with("a.codes", "b.codes", lambda x, y: x == y)
    cand = (keys.alias("a").hint("merge").join(keys.alias("b").hint("merge"), ["band", "code"])
            .filter((F.col("a.vec_id") < F.col("b.vec_id")) & (F.array_position(shared, True) == F.col("band") + 1))
            .select(F.col("a.vec_id").alias("vec_id_a"), F.col("b.vec_id").alias("vec_id_b")))
    a = v.select(F.col("vec_id").alias("vec_id_a"), F.col("event_id").alias("event_id_a"),
                 F.col("vector").alias("_va"))
    b = v.select(F.col("vec_id").alias("vec_id_b"), F.col("event_id").alias("event_id_b"),
                 F.col("vector").alias("_vb"))
    scored = cand.join(a, "vec_id_a").join(b, "vec_id_b").filter(F.col("event_id_a") != F.col("event_id_b"))
    lengths = F.sqrt(_dot(F.col("_va"), F.col("_va"))) * F.sqrt(_dot(F.col("_vb"), F.col("_vb")))
    sim = F.try_divide(_dot(F.col("_va"), F.col("_vb")), lengths)  # NULL for a zero vector
    return (scored.withColumn("similarity", sim).filter(F.col("similarity") >= threshold)
            .select("vec_id_a", "vec_id_b", "event_id_a", "event_id_b", "similarity"))


# Reference SQL (DuckDB): exact scores of every pair, used to test the jobs.
NARRATIVE_RETRIEVAL_SQL = """
WITH s AS (
    SELECT q.query_id, v.vec_id, v.event_id,
           list_cosine_similarity(CAST(q.vector AS DOUBLE[]), CAST(v.vector AS DOUBLE[])) AS score
    FROM query_vectors q, event_vectors v
), r AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM s
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, event_id, score FROM r WHERE rank <= 5"""

SIMILAR_EVENTS_SQL = """
SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b, a.event_id AS event_id_a, b.event_id AS event_id_b,
       list_cosine_similarity(CAST(a.vector AS DOUBLE[]), CAST(b.vector AS DOUBLE[])) AS similarity
FROM event_vectors a JOIN event_vectors b ON a.vec_id < b.vec_id AND a.event_id <> b.event_id
WHERE list_cosine_similarity(CAST(a.vector AS DOUBLE[]), CAST(b.vector AS DOUBLE[])) >= 0.95"""
