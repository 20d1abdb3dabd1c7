"""Sky geometry as column expressions: separations and a grid of several cell sizes.

Pairs of error circles are found with an equi-join on grid cells instead of
a nested loop.  Cells double in size from level to level, and a circle belongs to
the smallest level whose cells are at least as wide as the circle.  At that
level it touches a handful of cells, however wide it is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def angular_separation(ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    """Great-circle separation in degrees (haversine; RA wraps at 360)."""
    d1, d2 = F.radians(dec1), F.radians(dec2)
    h = (F.pow(F.sin((d2 - d1) / 2), 2)
         + F.cos(d1) * F.cos(d2) * F.pow(F.sin(F.radians(ra2 - ra1) / 2), 2))
    return F.degrees(2 * F.asin(F.sqrt(F.least(F.lit(1.0), F.greatest(F.lit(0.0), h)))))


#: The top level; its cells are wider than the sky for any smallest cell of 0.1 degrees or more.
TOP_LEVEL = 12


def circle_level(radius: Column, cell_deg: float) -> Column:
    """The first level whose cells are at least as wide as the circle; cells of level 0 measure ``cell_deg``."""
    fit = F.ceil(F.log2(F.greatest(2 * radius / cell_deg, F.lit(1.0))))
    return F.least(fit, F.lit(TOP_LEVEL)).cast("int")


def _zones(size: Column) -> Column:
    return F.greatest(F.ceil(180.0 / size), F.lit(1)).cast("int")


def _zone(dec: Column, size: Column) -> Column:
    return F.least(_zones(size) - 1, F.greatest(F.lit(0), F.floor((dec + 90.0) / size))).cast("int")


def _zone_cells(zone: Column, size: Column) -> Column:
    """Cells of a declination zone: fewer near the poles, so that all are about as wide as high."""
    middle = F.least(F.abs((zone + 0.5) * size - 90.0), F.lit(90.0))
    return F.greatest(F.floor(360.0 * F.cos(F.radians(middle)) / size), F.lit(1)).cast("int")


def _cell(level: Column, zone: Column, number: Column) -> Column:
    return F.struct(level.alias("level"), zone.alias("zone"), number.cast("int").alias("number"))


def home_cell(ra: Column, dec: Column, level: Column, cell_deg: float) -> Column:
    """The cell of a level that holds a position."""
    size = F.pow(F.lit(2.0), level) * cell_deg
    zone = _zone(dec, size)
    count = _zone_cells(zone, size)
    return _cell(level, zone, F.pmod(F.floor(ra * count / 360.0), count))


def covering_cells(ra: Column, dec: Column, radius: Column, level: Column, cell_deg: float) -> Column:
    """Every cell of a level that a circle of ``radius`` degrees around (ra, dec) may touch.

    The RA half-width is the circle's widest extent, asin(sin r / cos(|dec|)),
    taken from a slightly larger circle, so the cover is a superset; circles
    that reach a pole take the whole of their zones.
    """
    size = F.pow(F.lit(2.0), level) * cell_deg
    r = radius + 1e-6
    reach = F.abs(dec) + r
    ratio = F.sin(F.radians(F.least(r, F.lit(90.0)))) / F.cos(F.radians(F.least(F.abs(dec), F.lit(89.999999))))
    width = F.when((reach >= 89.999999) | (ratio >= 1.0), F.lit(360.0)).otherwise(F.degrees(F.asin(ratio)) + 1e-6)

    def of_zone(zone: Column) -> Column:
        count = _zone_cells(zone, size)
        first, last = F.floor((ra - width) * count / 360.0), F.floor((ra + width) * count / 360.0)
        everywhere = last - first + 1 >= count
        numbers = F.sequence(F.when(everywhere, F.lit(0)).otherwise(first), F.when(everywhere, count - 1).otherwise(last))
        return F.transform(numbers, lambda n: _cell(level, zone, F.pmod(n, count)))

    return F.flatten(F.transform(F.sequence(_zone(dec - r, size), _zone(dec + r, size)), of_zone))


def time_bucket(ts: Column, width_s: float) -> Column:
    """Index of the ``width_s``-second bucket holding a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(width_s * 1_000_000.0)).cast("long")


def neighbour_buckets(ts: Column, width_s: float) -> Column:
    """The bucket of a timestamp and its two neighbours (covers +/- width_s)."""
    b = time_bucket(ts, width_s)
    return F.array(b - 1, b, b + 1)
