"""Error-circle cross-matching between alert positions and catalogues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ...functions.sky import angular_separation, circle_level, covering_cells, home_cell
from ...session import checkpoint_root

DEFAULT_CELL_DEG = 1.0


def _levels(circles: DataFrame) -> list[int]:
    """The grid levels that occur among the circles, a dozen at most."""
    return sorted(r["level"] for r in circles.select("level").distinct().collect())


def circle_pairs(left: DataFrame, right: DataFrame, cell_deg: float = DEFAULT_CELL_DEG,
                 keys: list[str] | None = None) -> DataFrame:
    """Pairs of circles whose centres are at most ``l_radius + r_radius`` degrees apart.

    ``left`` has ``l_ra, l_dec, l_radius`` and ``right`` has ``r_ra, r_dec,
    r_radius`` (other columns pass through; ``keys`` are extra equi-join
    columns present on both sides).  Circles without a position or radius pair
    with none.

    Every circle belongs to the grid level that fits it.  A pair meets at the
    coarser level of the two: the wider circle is copied to the few cells there
    that it touches when grown by half a cell, and the other waits in the cell
    of its centre.  So each pair meets in exactly one cell, and a wide circle adds
    a handful of rows.  The left side is written to the checkpoint folder, so
    that it is not computed twice.  The output adds ``sep_deg``.
    """
    checkpoint_root(left.sparkSession)
    sides = []
    for side, name in ((left, "l"), (right, "r")):
        ra, dec, radius = (F.col(f"{name}_{c}") for c in ("ra", "dec", "radius"))
        known = side.filter(ra.isNotNull() & dec.isNotNull() & radius.isNotNull())
        sides.append((known.withColumn("level", circle_level(radius, cell_deg)), ra, dec, radius))
    sides[0] = (sides[0][0].checkpoint(), *sides[0][1:])
    levels = [_levels(side[0]) for side in sides]

    def at_home(side: int, coarser: bool) -> DataFrame:
        circles, ra, dec, _ = sides[side]
        others = F.array(*map(F.lit, levels[1 - side])).cast("array<int>")
        above = F.filter(others, lambda x: x > F.col("level") if coarser else x >= F.col("level"))
        return (circles.withColumn("level", F.explode(above))
                .withColumn("cell", home_cell(ra, dec, F.col("level"), cell_deg)).drop("level"))

    def spread(side: int) -> DataFrame:
        circles, ra, dec, radius = sides[side]
        grown = radius + F.pow(F.lit(2.0), F.col("level")) * (cell_deg / 2)
        return circles.withColumn("cell", F.explode(covering_cells(ra, dec, grown, F.col("level"), cell_deg))).drop("level")

    on = [*(keys or []), "cell"]
    met = at_home(0, False).join(spread(1), on).unionByName(spread(0).join(at_home(1, True), on))
    sep = angular_separation(F.col("l_ra"), F.col("l_dec"), F.col("r_ra"), F.col("r_dec"))
    return (met.withColumn("sep_deg", sep)
            .filter(F.col("sep_deg") <= F.col("l_radius") + F.col("r_radius")).drop("cell"))


def catalog_sources(catalog: DataFrame) -> DataFrame:
    """Catalogue rows once per source id (listed copies are identical)."""
    return catalog.dropDuplicates(["source_id"])


def sky_crossmatch(notices: DataFrame, catalog: DataFrame, max_error_deg: float = 1.0,
                   cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Every catalogue source whose error circle overlaps a neutrino notice's circle.

    Notices: messenger ``Neutrino`` with a position and an error between 0
    and ``max_error_deg``.  A NULL source error counts as 0.
    """
    left = (notices.filter((F.col("messenger") == "Neutrino") & F.col("ra").isNotNull()
                           & F.col("dec").isNotNull()
                           & F.col("ra_dec_error").between(0, max_error_deg))
            .select("topic", "partition", "offset", "notice_id",
                    F.col("ra").alias("l_ra"), F.col("dec").alias("l_dec"),
                    F.col("ra_dec_error").alias("l_radius")))
    right = catalog_sources(catalog).select(
        "source_id", "source_type", F.col("ra").alias("r_ra"), F.col("dec").alias("r_dec"),
        F.coalesce(F.col("pos_error_deg"), F.lit(0.0)).alias("r_radius"))
    return (circle_pairs(left, right, cell_deg)
            .select("topic", "partition", "offset", "notice_id", "source_id", "source_type", "sep_deg"))


def best_position() -> Column:
    """Aggregate: the position with the smallest error (ties: latest record, greater broker position)."""
    known = F.col("ra").isNotNull() & F.col("dec").isNotNull() & F.col("ra_dec_error").isNotNull()
    order = F.struct((-F.col("ra_dec_error")).alias("e"), "kafka_timestamp", "topic", "partition", "offset")
    return F.max_by(F.struct("ra", "dec", "ra_dec_error"), F.when(known, order))


def best_positions(notices: DataFrame) -> DataFrame:
    """The best position of each notice id that has any."""
    return (notices.filter(F.col("notice_id").isNotNull()).groupBy("notice_id").agg(best_position().alias("b"))
            .filter(F.col("b").isNotNull())
            .select("notice_id", F.col("b.ra").alias("best_ra"), F.col("b.dec").alias("best_dec"),
                    F.col("b.ra_dec_error").alias("best_error")))


def catalog_enrichment(summary: DataFrame, notices: DataFrame, catalog: DataFrame,
                       cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Each summarised event with the nearest catalogue source inside its best error circle."""
    checkpoint_root(summary.sparkSession)
    pos = best_positions(notices).withColumnRenamed("notice_id", "event_id")
    # One row per event: a small table, written once and read by both joins.
    events = summary.select("event_id").join(pos, "event_id", "left").checkpoint()
    left = events.filter(F.col("best_ra").isNotNull()).select(
        "event_id", F.col("best_ra").alias("l_ra"), F.col("best_dec").alias("l_dec"),
        F.col("best_error").alias("l_radius"))
    right = catalog_sources(catalog).select(
        "source_id", "source_type", "redshift", F.col("ra").alias("r_ra"), F.col("dec").alias("r_dec"),
        F.coalesce(F.col("pos_error_deg"), F.lit(0.0)).alias("r_radius"))
    pairs = circle_pairs(left, right, cell_deg)
    nearest = (pairs.groupBy("event_id")
               .agg(F.min_by(F.struct("source_id", "source_type", "redshift", "sep_deg"),
                             F.struct("sep_deg", "source_id")).alias("_m"))
               .select("event_id", "_m.*"))
    return (events.select("event_id").join(nearest, "event_id", "left")
            .withColumn("enriched", F.col("source_id").isNotNull()))


def enriched_share(enrichment: DataFrame) -> DataFrame:
    """Share of events that gained a catalogue match."""
    return enrichment.agg(F.avg(F.col("enriched").cast("double")).alias("enriched_share"))


# Reference SQL (DuckDB): brute-force comparison of every pair, used to test
# the cell join.

def _sep_sql(ra1, dec1, ra2, dec2):
    return (f"degrees(2 * asin(sqrt(least(1.0, greatest(0.0, pow(sin(radians({dec2} - {dec1}) / 2), 2)"
            f" + cos(radians({dec1})) * cos(radians({dec2})) * pow(sin(radians({ra2} - {ra1}) / 2), 2))))))")


def reference_sql() -> dict[str, str]:
    from ..routing import RAW_MESSAGES_CTE_SQL as RAW
    from ..silver.notices import NOTICES_CTE_SQL as NOT
    sep = _sep_sql("n.ra", "n.dec", "s.ra", "s.dec")
    return {
        "sky_crossmatch": f"WITH {RAW}, {NOT}" + f""",
src AS (SELECT DISTINCT ON (source_id) * FROM source_catalog),
p AS (SELECT n.topic, n.partition, n."offset", n.notice_id, s.source_id, s.source_type,
             {sep} AS sep_deg, n.ra_dec_error + coalesce(s.pos_error_deg, 0) AS lim
      FROM notices n, src s
      WHERE n.messenger = 'Neutrino' AND n.ra IS NOT NULL AND n.dec IS NOT NULL
        AND n.ra_dec_error BETWEEN 0 AND 1.0)
SELECT topic, partition, "offset", notice_id, source_id, source_type, sep_deg FROM p
WHERE sep_deg <= lim""",
    }


def enrichment_reference_sql() -> str:
    """Brute-force DuckDB version of ``catalog_enrichment`` over the input tables."""
    from ..routing import RAW_MESSAGES_CTE_SQL as RAW
    from ..silver.circulars import CIRCULARS_CTE_SQL as CIRC
    from ..silver.notices import NOTICES_CTE_SQL as NOT
    sep = _sep_sql("p.p.ra", "p.p.dec", "s.ra", "s.dec")
    return f"WITH {RAW}, {CIRC}, {NOT}" + f""",
ev AS (SELECT DISTINCT event_id FROM circulars WHERE event_id IS NOT NULL),
p AS (SELECT notice_id, arg_max({{'ra': ra, 'dec': dec, 'e': ra_dec_error}},
                                (-ra_dec_error, kafka_timestamp, topic, partition, "offset")) AS p
      FROM notices WHERE ra IS NOT NULL AND dec IS NOT NULL AND ra_dec_error IS NOT NULL
      GROUP BY notice_id),
src AS (SELECT DISTINCT ON (source_id) * FROM source_catalog),
m AS (SELECT ev.event_id,
             arg_min({{'id': s.source_id, 't': s.source_type, 'z': s.redshift, 'sep': {sep}}},
                     ({sep}, s.source_id)) AS m
      FROM ev JOIN p ON p.notice_id = ev.event_id, src s
      WHERE {sep} <= p.p.e + coalesce(s.pos_error_deg, 0)
      GROUP BY ev.event_id)
SELECT ev.event_id, m.m.id AS source_id, m.m.t AS source_type, m.m.z AS redshift, m.m.sep AS sep_deg,
       m.m IS NOT NULL AS enriched
FROM ev LEFT JOIN m USING (event_id)"""
