"""One catalogue row per physical transient, whatever names missions gave it.

Notices are linked by a shared name, or when they are close in time and their
error circles overlap.  A busy hour or a bright event brings many notices that all
link to one another, so links are never listed pair by pair:

1. Notices that fall into the same cell are linked for sure.  A cell is shorter
   than the time window, holds circles of about one size, and is so narrow that
   any two of them overlap.
2. Cells within reach of each other are compared by a few notices each, those
   that lie outermost in place, time and size.
3. Only the notices of cells that are within reach but still unconnected are
   compared one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ...functions.graph import connected_components
from ...functions.sky import angular_separation, time_bucket
from ...functions.text import seconds_between
from ...session import checkpoint_root
from .crossmatch import best_position, circle_pairs

#: Circles with a radius below 2**SMALLEST degrees share a cell only if they have the same centre.
SMALLEST = -16


def _cell(row: Column, radius: Column, slot: Column) -> Column:
    """The cell of a notice, from its unit vector and error radius."""
    size = F.greatest(F.floor(F.log2(radius)), F.lit(SMALLEST - 1)).cast("int")
    # The diagonal of a cube of this side spans at most 2 * 2**size degrees.
    side = 2 * F.sin(F.radians(F.least(F.pow(F.lit(2.0), size), F.lit(90.0)))) / math.sqrt(3) * (1 - 1e-9)
    cube = [F.floor(F.col(f"at.{axis}") / side).cast("double") for axis in "xyz"]
    tiny, negative = radius < 2.0**SMALLEST, radius < 0
    place = (F.when(negative, F.array(row.cast("double"), F.lit(0.0), F.lit(0.0)))
             .when(tiny, F.array(F.col("ra"), F.col("dec"), F.lit(0.0))).otherwise(F.array(*cube)))
    return F.struct(slot.alias("slot"), F.when(negative, -1000).when(tiny, SMALLEST - 1).otherwise(size).alias("size"),
                    place.alias("place"))


def _unit_vector(ra: Column, dec: Column) -> Column:
    a, d = F.radians(ra), F.radians(dec)
    return F.struct((F.cos(d) * F.cos(a)).alias("x"), (F.cos(d) * F.sin(a)).alias("y"), F.sin(d).alias("z"))


def _linked(a: Column, b: Column, seconds: float) -> Column:
    """Whether two notices are close in time with overlapping circles."""
    near = F.abs(seconds_between(a["trigger_time"], b["trigger_time"])) <= seconds
    apart = angular_separation(a["ra"], a["dec"], b["ra"], b["dec"])
    return near & (apart <= a["ra_dec_error"] + b["ra_dec_error"])


def _cells(placed: DataFrame) -> DataFrame:
    """One row for each cell: its smallest ``node``, outermost notices, and a circle that bounds its reach."""
    notice = F.struct("trigger_time", "ra", "dec", "ra_dec_error")
    order = [F.col(c) for c in ("at.x", "at.y", "at.z", "trigger_time", "ra_dec_error")]
    outer = F.array_distinct(F.array(*[pick(notice, by) for by in order for pick in (F.min_by, F.max_by)]))
    wide = F.greatest(F.pow(F.lit(2.0), F.col("cell.size")), F.lit(2.0**SMALLEST))
    return (placed.groupBy("cell").agg(F.min("row").alias("node"), outer.alias("outer"), F.max("ra_dec_error").alias("widest"))
            .select("cell", "node", "outer", F.col("outer")[0]["ra"].alias("ra"), F.col("outer")[0]["dec"].alias("dec"),
                    # Members lie within the cell's diagonal of the first one.
                    (F.greatest("widest", F.lit(0.0)) + 2 * wide).alias("reach")))


def _cells_in_reach(cells: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of cells that may hold linked notices, with their outermost notices."""
    left = cells.select(F.col("node").alias("a"), F.col("outer").alias("outer_a"), F.col("ra").alias("l_ra"),
                        F.col("dec").alias("l_dec"), F.col("reach").alias("l_radius"), F.col("cell.slot").alias("slot"))
    nearby = F.explode(F.array(*[F.col("cell.slot") + k for k in (-1, 0, 1)]))
    right = cells.select(F.col("node").alias("b"), F.col("outer").alias("outer_b"), F.col("ra").alias("r_ra"),
                         F.col("dec").alias("r_dec"), F.col("reach").alias("r_radius"), nearby.alias("slot"))
    return circle_pairs(left, right, keys=["slot"]).filter("a < b").select("a", "b", "outer_a", "outer_b")


def _merged(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, transient``: the component of every node, its own number without an edge."""
    found = connected_components(nodes.sparkSession, edges.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return (nodes.join(found, nodes["node"] == found["vertex"], "left")
            .select("node", F.coalesce("component", "node").alias("transient")).checkpoint())


def link_notices(notices: DataFrame, seconds: float = 1000) -> DataFrame:
    """The notices with a column ``transient``, alike for all that are linked directly or over others.

    Notices without a time, position or error are linked by name only; names are
    the non-empty values of ``notice_ids``.
    """
    checkpoint_root(notices.sparkSession)
    rows = notices.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    located = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("ra", "dec", "ra_dec_error")]
    placed = (rows.filter(located[0] & located[1] & located[2] & F.col("trigger_time").isNotNull())
              .select("row", "trigger_time", "ra", "dec", "ra_dec_error", _unit_vector(F.col("ra"), F.col("dec")).alias("at"))
              .withColumn("cell", _cell(F.col("row"), F.col("ra_dec_error"), time_bucket(F.col("trigger_time"), seconds))))
    cells = _cells(placed).checkpoint()
    members = placed.join(cells.select("cell", "node"), "cell").drop("at", "cell").checkpoint()
    rows = rows.join(members.select("row", "node"), "row", "left").withColumn("node", F.coalesce("node", "row")).checkpoint()

    named = (rows.select("node", F.explode("notice_ids").alias("name")).filter("name != ''").distinct())
    by_name = (named.join(named.groupBy("name").agg(F.min("node").alias("first")), "name").filter("node != first")
               .select(F.col("first").alias("a"), F.col("node").alias("b")))
    reached = _cells_in_reach(cells).withColumn("linked", F.exists(
        "outer_a", lambda x: F.exists("outer_b", lambda y: _linked(x, y, seconds)))).drop("outer_a", "outer_b").checkpoint()
    nodes = rows.select("node").distinct().checkpoint()
    known = _merged(nodes, by_name.unionByName(reached.filter("linked").select("a", "b")))

    # Cells within reach that are still apart: all their notices decide.
    of = lambda side: known.select(F.col("node").alias(side), F.col("transient").alias(f"of_{side}"))
    apart = reached.filter(~F.col("linked")).join(of("a"), "a").join(of("b"), "b").filter("of_a != of_b")
    notice = F.struct("trigger_time", "ra", "dec", "ra_dec_error")
    side = lambda name: members.select(F.col("node").alias(name), notice.alias(f"notice_{name}")).distinct()
    late = (apart.join(side("a"), "a").join(side("b"), "b").filter(_linked(F.col("notice_a"), F.col("notice_b"), seconds))
            .select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct().checkpoint())
    if not late.isEmpty():
        groups = known.select(F.col("transient").alias("node")).distinct()
        final = _merged(groups, late).withColumnsRenamed({"node": "transient", "transient": "final"})
        known = known.join(final, "transient").select("node", F.col("final").alias("transient"))
    return rows.join(known, "node").drop("row", "node")


def unified_transients(notices: DataFrame, circulars: DataFrame, seconds: float = 1000) -> DataFrame:
    """One row per transient: its names, missions and messengers, first trigger, best position and circulars.

    Each notice counts for exactly one transient (see ``link_notices``).  The
    best position is the one with the smallest error, and circulars are counted
    by id when their event is one of the names.
    """
    linked = link_notices(notices.select("notice_ids", "mission_name", "messenger", "trigger_time", "ra", "dec",
                                         "ra_dec_error", "kafka_timestamp", "topic", "partition", "offset"), seconds).checkpoint()
    sorted_set = lambda c: F.array_sort(F.collect_set(c))
    names = (linked.select("transient", F.explode("notice_ids").alias("name")).filter("name != ''").distinct().checkpoint())
    told = (names.join(circulars.select(F.col("event_id").alias("name"), "circular_id").distinct(), "name")
            .groupBy("transient").agg(F.count_distinct("circular_id").alias("circulars")))
    return (linked.groupBy("transient")
            .agg(sorted_set("mission_name").alias("missions"), sorted_set("messenger").alias("messengers"),
                 F.count(F.lit(1)).alias("notices"), F.min("trigger_time").alias("first_trigger"),
                 best_position().alias("best"))
            .join(names.groupBy("transient").agg(sorted_set("name").alias("names")), "transient", "left")
            .join(told, "transient", "left")
            .select(F.coalesce("names", F.array().cast("array<string>")).alias("names"), "missions", "messengers", "notices",
                    "first_trigger", F.col("best.ra").alias("best_ra"), F.col("best.dec").alias("best_dec"),
                    F.col("best.ra_dec_error").alias("best_error"), F.coalesce("circulars", F.lit(0)).alias("circulars")))
