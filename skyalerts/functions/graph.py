"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of the edges ``src, dst``, by contraction.

    In each round every vertex moves to the first of itself and its neighbours
    in a random order, and on to where that one moves.  The edges are rewritten
    to where their ends have moved, and those that have become loops or repeats
    go.  A dense group so shrinks to very few edges in its first round, and a
    chain of any order loses a fixed share of its vertices in each.  Rounds go
    on until no edge is left; each leaves its moves and edges in the shared
    checkpoint folder, so no round recomputes another.
    Returns ``vertex, component`` with the component's smallest vertex.
    """
    checkpoint_root(spark)
    ends = edges.select("src", "dst").distinct().checkpoint()
    labels = ends.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct().withColumn(
        "label", F.col("vertex"))
    links = ends.filter("src != dst")
    number = 0
    while not links.isEmpty():
        def place(c: str) -> Column:
            return F.struct(F.xxhash64(F.lit(number), c).alias("place"), F.col(c).alias("at"))

        both = links.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"),
                                                                              F.col("src").alias("dst")))).alias("e"))
        first = (both.select("e.*").groupBy("src").agg(F.min(place("dst")).alias("near"))
                 .select("src", F.least("near", place("src"))["at"].alias("to")))
        further = first.select(F.col("src").alias("to"), F.col("to").alias("further"))
        moves = first.join(further, "to").select(F.col("src").alias("from"), F.col("further").alias("to")).checkpoint()
        links = (links.join(moves.withColumnsRenamed({"from": "src", "to": "a"}), "src")
                 .join(moves.withColumnsRenamed({"from": "dst", "to": "b"}), "dst")
                 .filter("a != b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
                 .distinct().checkpoint())
        labels = (labels.join(moves, F.col("label") == F.col("from"), "left")
                  .select("vertex", F.coalesce("to", "label").alias("label")))
        number += 1
    labels = labels.checkpoint()
    smallest = labels.groupBy("label").agg(F.min("vertex").alias("component"))
    return labels.join(smallest, "label").select("vertex", "component")
