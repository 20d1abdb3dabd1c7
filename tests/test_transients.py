"""Transients united from notices, against all pairs compared one by one.  All notices are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from skyalerts.operators.analytics import transients

START = dt.datetime(2024, 6, 15, tzinfo=dt.timezone.utc)
SCHEMA = ("notice_ids array<string>, mission_name string, messenger string, trigger_time timestamp, ra double, "
          "dec double, ra_dec_error double, kafka_timestamp timestamp, topic string, partition int, offset long")


def separation(a, b):
    r1, d1, r2, d2 = map(math.radians, (a[4], a[5], b[4], b[5]))
    h = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((r2 - r1) / 2) ** 2
    return math.degrees(2 * math.asin(math.sqrt(min(1.0, h))))


def linked(a, b, seconds):
    if {n for n in a[0] or [] if n} & {n for n in b[0] or [] if n}:
        return True
    return (None not in (*a[3:7], *b[3:7]) and abs((a[3] - b[3]).total_seconds()) <= seconds
            and separation(a, b) <= a[6] + b[6])


def groups(rows, seconds):
    """Offsets of the notices of each group, by comparing all pairs."""
    left, found = list(range(len(rows))), []
    while left:
        group, edge = set(), [left[0]]
        while edge:
            i = edge.pop()
            if i not in group:
                group.add(i)
                edge += [j for j in left if j not in group and linked(rows[i], rows[j], seconds)]
        left = [i for i in left if i not in group]
        found.append(sorted(rows[i][-1] for i in group))
    return sorted(found)


def notice(i, names, seconds, ra, dec, error):
    at = None if seconds is None else START + dt.timedelta(seconds=seconds)
    return (names, f"M{i % 3}", None if i % 5 else "Neutrino", at, ra, dec, error, START, "t", 0, i)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(500):
        names = rng.choice([None, [], [""], [f"N{rng.randrange(400)}"], [f"N{rng.randrange(400)}", f"N{rng.randrange(400)}"]])
        centre = rng.choice([(10.0, 20.0), (359.9, -5.0), (50.0, 89.8), (rng.uniform(0, 360), rng.uniform(-90, 90))])
        spread = rng.choice([0, 0.01, 1, 5])
        ra = (centre[0] + rng.uniform(-spread, spread)) % 360
        dec = max(-90.0, min(90.0, centre[1] + rng.uniform(-spread, spread)))
        error = rng.choice([0.0, 1e-6, 0.01, 0.3, 2.0, rng.uniform(0, 1), rng.choice([-0.1, 25.0, None])])
        rows.append(notice(i, names, rng.choice([None, rng.uniform(0, 20_000), rng.uniform(0, 60_000)]), ra, dec, error))
    got = transients.link_notices(spark.createDataFrame(rows, SCHEMA).repartition(5), 500)
    found = got.groupBy("transient").agg(F.sort_array(F.collect_list("offset")).alias("o")).collect()
    assert sorted(r.o for r in found) == groups(rows, 500)


def test_a_dense_hour_is_linked_cell_by_cell(spark):
    rng = random.Random(3)
    rows = [notice(i, None, rng.uniform(0, 3600), 100 + rng.gauss(0, 1), 30 + rng.gauss(0, 1), 2.0) for i in range(20_000)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert transients.link_notices(table, 1000).select("transient").distinct().count() == 1


def test_catalogue_row(spark):
    rows = [notice(0, ["GRB 1", "EP 1"], 5, 10.0, 10.0, 1.0), notice(1, ["EP 1", ""], None, None, None, None),
            notice(2, ["X"], 900, 10.5, 10.0, 0.2), notice(3, None, None, 1.0, 1.0, 1.0)]
    circulars = spark.createDataFrame([("EP 1", 1), ("EP 1", 1), ("X", 2), ("X", None), ("Y", 3), (None, 4)],
                                      "event_id string, circular_id int")
    got = transients.unified_transients(spark.createDataFrame(rows, SCHEMA), circulars).orderBy("notices").collect()
    assert tuple(got[0])[:4] == ([], ["M0"], [], 1) and got[0].circulars == 0
    assert tuple(got[1])[:4] == (["EP 1", "GRB 1", "X"], ["M0", "M1", "M2"], ["Neutrino"], 3)
    assert (got[1].best_ra, got[1].best_dec, got[1].best_error, got[1].circulars) == (10.5, 10.0, 0.2, 2)
    empty = spark.createDataFrame([], SCHEMA)
    assert transients.unified_transients(empty, circulars).count() == 0
