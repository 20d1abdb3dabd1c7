"""Fixed-width binary packets: forty signed big-endian 32-bit slots in 160 bytes.

Slots are read with column expressions (hex, base conversion, sign extension),
so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

import csv
from functools import lru_cache
from importlib import resources
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

PACKET_BYTES = 160

# Days from the packet epoch (1968-05-24) to the Unix epoch (1970-01-01).
EPOCH_OFFSET_DAYS = 587
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_CENTISECOND = 10_000
# First instant of year 10000 in Unix microseconds; later times are invalid.
MAX_MICROS = 253_402_300_800_000_000
# Day numbers beyond this cannot fall before year 10000 (checked before multiplying).
MAX_SAFE_DAY = 3_000_000


def slot(value: Column, i: int) -> Column:
    """Signed big-endian 32-bit integer at slot ``i`` (bytes 4i..4i+3), as a long."""
    hex4 = F.substring(F.hex(value), 8 * i + 1, 8)
    unsigned = F.conv(hex4, 16, 10).cast("long")
    return F.shiftright(F.shiftleft(unsigned, 32), 32)


@lru_cache(maxsize=1)
def packet_types() -> list[dict]:
    """The protocol's packet-type catalogue: code, name, mission family, status."""
    text = resources.files("skyalerts.data").joinpath("packet_types.csv").read_text()
    rows = []
    for r in csv.DictReader(text.splitlines()):
        rows.append({"code": int(r["code"]), "name": r["name"],
                     "family": r["family"] or None, "status": r["status"] or None})
    return rows


def _code_map(field: str) -> Column:
    pairs = [(r["code"], r[field]) for r in packet_types() if r[field] is not None]
    return F.create_map(*chain.from_iterable((F.lit(c), F.lit(v)) for c, v in pairs))


def packet_type_name(code: Column) -> Column:
    """Catalogue name of a type code, else ``UNKNOWN_<code>``."""
    return F.coalesce(F.try_element_at(_code_map("name"), code.cast("int")),
                      F.concat(F.lit("UNKNOWN_"), code.cast("string")))


def packet_type_family(code: Column) -> Column:
    return F.try_element_at(_code_map("family"), code.cast("int"))


def packet_type_status(code: Column) -> Column:
    return F.try_element_at(_code_map("status"), code.cast("int"))


def burst_micros(tjd: Column, sod_centi: Column) -> Column:
    """Unix microseconds of day ``tjd`` since the packet epoch plus ``sod_centi`` centiseconds.

    NULL when the day is not positive, the centiseconds are negative, or the
    instant falls after year 9999.  Centiseconds past one day roll over.
    """
    ok = (tjd > 0) & (sod_centi >= 0) & (tjd <= MAX_SAFE_DAY)
    micros = ((tjd.cast("long") - EPOCH_OFFSET_DAYS) * F.lit(MICROS_PER_DAY)
              + sod_centi.cast("long") * F.lit(MICROS_PER_CENTISECOND))
    return F.when(ok & (micros < F.lit(MAX_MICROS)), micros)


def iso_from_micros(micros: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` unless the fraction is zero (UTC)."""
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    rest = micros - days * F.lit(MICROS_PER_DAY)
    secs = F.floor(rest / F.lit(1_000_000))
    frac = rest - secs * F.lit(1_000_000)
    date_txt = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")
    hh = F.lpad(F.floor(secs / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor((secs % 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("string"), 2, "0")
    base = F.concat(date_txt, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss)
    return F.when(micros.isNull(), F.lit(None).cast("string")).when(
        frac == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))


def position_scale(ra_raw: Column, dec_raw: Column) -> Column:
    """10000 for fine-scale positions (RA > 36000, RA < 0 or |Dec| > 9000), else 100."""
    fine = (ra_raw > 36000) | (ra_raw < 0) | (F.abs(dec_raw) > 9000)
    return F.when(fine, F.lit(10000)).otherwise(F.lit(100))
