"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Unit vectors are projected onto random directions.  On one direction, close
vectors lie close together, so a vector's partners fall into a window around
it nearly every time while other vectors do so now and then.  Sorting each
projection gives every vector's window by binary search; the collisions of
each pair are counted over all projections, and only pairs whose count reaches
a threshold are verified by their cosine.  Window and threshold follow from the
least cosine and the wanted recall: at the least cosine the difference of two
projections is normal with a known deviation, so the count is binomial.

Vectors are compared only within their label.  To keep tasks bounded, a label
is split at the medians of its first projections into cells of about
``CELL_ROWS`` vectors.  A vector is stored in one cell and asks for partners in
every cell that its window reaches.  A cell that stays large, such as a dense
group of near copies, is compared block by block in separate tasks.  Each task
returns link counts and a spanning forest of the links it finds, never the
pairs, so its output is no larger than its input.

Equal vectors are compared once and count as links of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.graph import connected_components
from ..session import checkpoint_root

PROJECTIONS = 24
#: Half width of a window, in deviations of a pair at the least cosine; wider where cells are split.
WINDOW_DEVIATIONS = 2.0
SPLIT_DEVIATIONS = 2.5
RECALL = 0.999
CELL_ROWS = 4096
MAX_SPLITS = 20
SEED = 7


def needed_collisions(projections: int, deviations: float, recall: float) -> int:
    """The largest count that a pair at the least cosine reaches with probability ``recall``."""
    p = math.erf(deviations / math.sqrt(2))
    reached = 0.0
    for count in range(projections, 0, -1):
        reached += math.comb(projections, count) * p**count * (1 - p) ** (projections - count)
        if reached >= recall:
            return count
    return 0


def directions(size: int, count: int) -> np.ndarray:
    """Random directions for vectors of one size, the same in every task."""
    return np.random.default_rng([SEED, size]).standard_normal((size, count))


def unit_vector(vector) -> np.ndarray | None:
    """The vector at length one in double precision, or None if it has no direction."""
    if vector is None or not len(vector):
        return None
    v = np.array(vector, dtype=np.float64)  # null components become NaN
    largest = np.abs(v).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    v /= largest
    return v / np.linalg.norm(v)


def _project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for vectors in batches:
        units = [unit_vector(v) for v in vectors]
        yield pd.DataFrame({
            "digest": [None if u is None else blake2b(u.tobytes(), digest_size=16).digest() for u in units],
            "unit": units,
            "at": [None if u is None else u @ directions(len(u), MAX_SPLITS) for u in units]})


def count_collisions(stored: np.ndarray, asking: np.ndarray, half_width: float) -> np.ndarray:
    """For every asking and stored vector, in how many projections the one lies in the other's window.

    Both arrays have a row for each projection.  Windows are ranges of ranks
    in the sorted projection, so a collision is one unsigned comparison.
    """
    counts = np.zeros((asking.shape[1], stored.shape[1]), np.uint8)
    for at, around in zip(stored, asking):
        order = np.argsort(at)
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        first = np.searchsorted(at, around - half_width, "left", order).astype(np.uint32)
        after = np.searchsorted(at, around + half_width, "right", order).astype(np.uint32)
        counts += (rank[None, :] - first[:, None]) < (after - first)[:, None]
    return counts


def find_links(stored: np.ndarray, asking: np.ndarray, least_cosine: float) -> np.ndarray:
    """Which asking vectors (rows) link to which stored ones (columns), as a boolean table."""
    project = directions(stored.shape[1], PROJECTIONS + MAX_SPLITS)[:, MAX_SPLITS:]
    deviation = math.sqrt(2 - 2 * least_cosine)
    needed = needed_collisions(PROJECTIONS, WINDOW_DEVIATIONS, RECALL)
    links = np.zeros((len(asking), len(stored)), bool)
    at = (stored @ project).T
    for top in range(0, len(asking), 256):
        part = asking[top:top + 256]
        near = count_collisions(at, (part @ project).T, WINDOW_DEVIATIONS * deviation) >= needed
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        cosines = part[rows] @ stored[columns].T
        links[np.ix_(top + rows, columns)] = near[np.ix_(rows, columns)] & (cosines >= least_cosine)
    return links


def spanning_forest(links: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> list[tuple[int, int]]:
    """Edges ``(vertex, smallest vertex)`` that connect what the links connect."""
    edges = []
    open_rows = links.any(axis=1)
    for start in np.flatnonzero(open_rows):
        if not open_rows[start]:
            continue
        rows, columns = np.zeros(len(row_ids), bool), np.zeros(len(column_ids), bool)
        fresh = np.array([start])
        while len(fresh):
            rows[fresh] = True
            new = links[fresh].any(axis=0) & ~columns
            columns |= new
            fresh = np.flatnonzero(links[:, new].any(axis=1) & ~rows)
        open_rows &= ~rows
        members = np.union1d(row_ids[rows], column_ids[columns])
        edges += [(int(m), int(members[0])) for m in members[1:]]
    return edges


def _compare(least_cosine: float):
    """Compares the asking with the stored vectors of one block."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy(bool)
        ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
        if not asks.any() or asks.all():
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        units = np.stack(block["unit"].to_numpy())
        links = find_links(units[~asks], units[asks], least_cosine)
        links &= ids[asks][:, None] != ids[~asks][None, :]
        counts = links.astype(np.float64) @ copies[~asks].astype(np.float64)
        some = counts > 0
        edges = spanning_forest(links, ids[asks], ids[~asks])
        return pd.concat([
            pd.DataFrame({"id": ids[asks][some], "links": counts[some].astype(np.int64), "root": ids[asks][some]}),
            pd.DataFrame(edges, columns=["id", "root"], dtype="int64").assign(links=0),
        ])[["id", "links", "root"]]

    return run


def _cells(classes: DataFrame, least_cosine: float) -> DataFrame:
    """Each vector with its ``home`` cell and all cells that its window reaches (``reach``)."""
    half = SPLIT_DEVIATIONS * math.sqrt(2 - 2 * least_cosine)

    def place(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for at, medians, splits in batches:
            rows = []
            for a, m, n in zip(at, medians, splits):
                side = a[:n] - np.asarray(m, dtype=np.float64)[:n]
                choices = [(0, 1) if abs(x) <= half else (int(x > 0),) for x in side]
                reach = [sum(bit << i for i, bit in enumerate(bits)) for bits in product(*choices)]
                rows.append((sum(int(x > 0) << i for i, x in enumerate(side)), reach))
            yield pd.DataFrame(rows, columns=["home", "reach"])

    n = F.count(F.lit(1))
    splits = F.least(F.lit(MAX_SPLITS), F.ceil(F.log2(F.greatest(F.lit(1.0), n / CELL_ROWS)))).cast("int")
    middle = F.array(*[F.percentile_approx(F.col("at")[i], 0.5, 1000) for i in range(MAX_SPLITS)])
    labels = classes.groupBy("label", "size").agg(splits.alias("splits"), middle.alias("medians"))
    cell = F.pandas_udf(place, "home long, reach array<long>")
    return (classes.join(labels, ["label", "size"])
            .select("id", "copies", "unit", "label", "size", cell("at", "medians", "splits").alias("cell"))
            .select("id", "copies", "unit", "label", "size", "cell.*"))


def vector_links(classes: DataFrame, least_cosine: float) -> DataFrame:
    """Link counts and connecting edges of distinct vectors.

    Takes ``id, copies, unit, at, label, size``.  Returns ``id, links, root``:
    the links found for ``id``, and an edge from ``id`` to ``root``.
    """
    key = ["label", "size", "cell"]
    placed = _cells(classes, least_cosine).checkpoint()
    stored = placed.withColumnRenamed("home", "cell").drop("reach").withColumn("asks", F.lit(False))
    asking = placed.withColumn("cell", F.explode("reach")).drop("reach", "home").withColumn("asks", F.lit(True))
    rows = stored.unionByName(asking)
    # Blocks of a cell: so many for its stored vectors, so many for the asking ones.
    blocks = lambda asks: F.ceil(F.count(F.when(F.col("asks") == asks, 1)) / CELL_ROWS).cast("int")
    sizes = rows.groupBy(key).agg(blocks(False).alias("across"), blocks(True).alias("down"))
    own, other = (F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)) for a, b in (("down", "across"), ("across", "down")))
    dealt = (rows.join(sizes.filter("across > 0"), key)
             .withColumn("own", F.pmod(F.xxhash64("id"), own).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
             .withColumn("row", F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")))
             .withColumn("column", F.when(F.col("asks"), F.col("other")).otherwise(F.col("own"))))
    return (dealt.select(*key, "row", "column", "id", "copies", "unit", "asks")
            .groupBy(*key, "row", "column")
            .applyInPandas(_compare(least_cosine), "id long, links long, root long"))


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Links between vectors of the same label and the groups they form.

    Takes ``vec_id, embedding, label`` (other columns are ignored) and returns
    one row for each input row: ``vec_id, n_links`` (other vectors at a cosine
    of ``least_cosine`` or more), ``component_id`` (smallest ``vec_id``
    reachable over links, its own included) and ``kept`` (``vec_id`` equals
    it).  Vectors without a label, null, empty or zero vectors and those with
    null or non-finite components link with nothing, as do rows without an id.
    Vectors of different sizes are not compared.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    project = F.pandas_udf(_project, "digest binary, unit array<double>, at array<double>")
    rows = (vectors.select("vec_id", "label", project(F.col("embedding")).alias("p"))
            .select("vec_id", "label", "p.*", F.size("p.unit").alias("size")).checkpoint())
    linkable = rows.filter("vec_id is not null and label is not null and unit is not null")
    same = ["label", "digest"]
    classes = (linkable.groupBy(same)
               .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                    F.first("unit").alias("unit"), F.first("at").alias("at"), F.first("size").alias("size")))
    found = vector_links(classes.drop("digest"), least_cosine).checkpoint()
    linked = connected_components(spark, found.filter("id != root").select(F.col("id").alias("src"),
                                                                          F.col("root").alias("dst")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (classes.select(*same, "id", "copies").join(counts, "id", "left")
             .join(linked, F.col("id") == F.col("vertex"), "left")
             .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")).checkpoint())
    known = linkable.select("vec_id", *same).join(named, same).select("vec_id", "n_links", "component_id")
    others = rows.filter("vec_id is null or label is null or unit is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.unionByName(others).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
