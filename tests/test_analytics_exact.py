"""Analytics operators against brute-force versions on small built inputs."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from skyalerts.functions import sky
from skyalerts.operators import quality
from skyalerts.operators.analytics import crossmatch, events, vectors


def _sep(a, b):
    ra1, d1, ra2, d2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((ra2 - ra1) / 2) ** 2
    return math.degrees(2 * math.asin(math.sqrt(min(1.0, max(0.0, h)))))


def test_circle_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    left = [(i, rng.uniform(0, 360), rng.choice([rng.uniform(-90, 90), rng.uniform(85, 90), -89.9]),
             rng.choice([0.0, 0.3, 1.0, 2.5, 40.0])) for i in range(150)]
    right = [(j, rng.uniform(0, 360), rng.choice([rng.uniform(-90, 90), rng.uniform(86, 90)]),
              rng.choice([0.0, 0.2, 0.4, 3.0, 12.0, 95.0, 180.0])) for j in range(300)]
    # Points near the RA wrap and at the poles.
    left += [(1000, 359.9, 10.0, 0.5), (1001, 0.0, 90.0, 1.0)]
    right += [(2000, 0.1, 10.1, 0.0), (2001, 180.0, 89.5, 0.0)]
    ldf = spark.createDataFrame(left, "lid int, l_ra double, l_dec double, l_radius double")
    rdf = spark.createDataFrame(right, "rid int, r_ra double, r_dec double, r_radius double")
    want = sorted((l[0], r[0]) for l in left for r in right
                  if _sep(l[1:3], r[1:3]) <= l[3] + r[3] + 1e-12)
    for cell in (1.0, 0.7):
        got = sorted((r.lid, r.rid) for r in crossmatch.circle_pairs(ldf, rdf, cell_deg=cell).collect())
        assert got == want
    assert (1000, 2000) in got and (1001, 2001) in got


def test_wide_circles_touch_few_cells(spark):
    rng = random.Random(4)
    circles = [(rng.uniform(0, 360), rng.choice([-90.0, -85.0, 0.0, 88.0, rng.uniform(-90, 90)]), 10 ** rng.uniform(-3, 2.2))
               for _ in range(2000)]
    df = spark.createDataFrame(circles, "ra double, dec double, r double").withColumn("level", sky.circle_level(F.col("r"), 1.0))
    grown = F.col("r") + F.pow(F.lit(2.0), F.col("level")) / 2
    cells = sky.covering_cells(F.col("ra"), F.col("dec"), grown, F.col("level"), 1.0)
    assert df.select(F.max(F.size(cells)).alias("n")).first().n <= 40


def test_connected_components_equal_union_find(spark):
    rng = random.Random(5)
    names = [f"EV{i:03d}" for i in range(60)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(45)] + [
        (names[i], names[i + 1]) for i in range(40, 55)]  # a long chain
    edges = [(a, b) for a, b in edges if a != b]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    verts = {v for e in edges for v in e}
    comp = {v: min(u for u in verts if find(u) == find(v)) for v in verts}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in events.connected_components(spark, df).collect()}
    assert got == comp


def test_alias_links_are_stars(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["c", "c", ""],), (["d"],), (None,)],
                               "notice_ids array<string>")
    got = {(r.src, r.dst) for r in events.alias_links(df).collect()}
    assert got == {("a", "b"), ("a", "c")}


def test_late_records_blocks_equal_brute_force(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for p in range(3):
        t = t0
        for off in range(200):
            t = t + dt.timedelta(seconds=rng.randint(1, 100))
            ts = t - dt.timedelta(hours=rng.randint(1, 60)) if rng.random() < 0.05 else t
            rows.append(("topic", p, off, ts, 0))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                                     "timestampType int")
    got = {(r.partition, r.offset): r.lateness_seconds
           for r in quality.late_records(df, block=16).collect()}
    want = {}
    for p in range(3):
        prev = None
        for _, pp, off, ts, _ in [r for r in rows if r[1] == p]:
            if prev is not None and ts < prev:
                want[(p, off)] = (prev - ts).total_seconds()
            prev = ts if prev is None else max(prev, ts)
    assert got == want


def test_similar_events_recall_and_precision(spark):
    rng = random.Random(11)
    vecs = []
    vid = 0
    for e in range(60):
        base = [rng.gauss(0, 1) for _ in range(32)]
        for copy in range(2):
            noise = rng.choice([0.0, 0.05, 0.15, 0.3])
            v = [x + rng.gauss(0, noise) for x in base]
            vecs.append((vid, f"E{e}" if copy == 0 else f"E{e}-alias", v))
            vid += 1
    df = spark.createDataFrame(vecs, "vec_id long, event_id string, vector array<float>")
    got = {(r.vec_id_a, r.vec_id_b) for r in vectors.similar_events(df, 0.95).collect()}

    def cos(a, b):
        a = [float(x) for x in a]
        b = [float(x) for x in b]
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    import numpy as np
    f32 = {v[0]: np.asarray(v[2], dtype=np.float32) for v in vecs}
    want = {(a[0], b[0]) for a in vecs for b in vecs
            if a[0] < b[0] and a[1] != b[1] and cos(f32[a[0]], f32[b[0]]) >= 0.95}
    assert got <= want
    assert len(got) >= 0.95 * len(want)


def test_alias_components_on_sample_equal_union_find(spark):
    from conftest import data_dir
    from skyalerts.plans import analytics, inputs
    notices = inputs.family(spark, data_dir("sf0.01"), "notices")
    lists = [r.notice_ids for r in notices.select("notice_ids").collect() if r.notice_ids]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    linked = set()
    for ids in lists:
        names = sorted({x for x in ids if x})
        if len(names) >= 2:
            linked.update(names)
            for n in names[1:]:
                a, b = find(names[0]), find(n)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = {}
    for n in linked:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.event_name: (r.component_id, r.component_size)
           for r in analytics.event_alias_components_job(spark, data_dir("sf0.01")).collect()}
    assert got == want and len(got) > 0


def test_latency_quantiles_within_rank_bounds(spark):
    from conftest import data_dir
    from skyalerts.plans import analytics, inputs
    notices = inputs.family(spark, data_dir("sf0.01"), "notices")
    delays = {}
    for r in notices.select("mission", "kafka_timestamp", "trigger_time").collect():
        if r.kafka_timestamp and r.trigger_time:
            delays.setdefault(r.mission, []).append((r.kafka_timestamp - r.trigger_time).total_seconds())
    got = {r.mission: r for r in analytics.notice_latency_quantiles_job(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(delays)
    for m, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[m].n == n
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            lo = ds[max(0, min(n - 1, math.ceil((q - 0.01) * n) - 1))]
            hi = ds[max(0, min(n - 1, math.floor((q + 0.01) * n)))]
            assert lo - 1e-6 <= v <= hi + 1e-6, (m, q, v, lo, hi)


def test_heartbeat_gaps_across_empty_blocks(spark):
    rng = random.Random(13)
    t = dt.datetime(2024, 3, 1)
    times = []
    for _ in range(300):
        t = t + dt.timedelta(seconds=rng.choice([5, 30, 90, 400, 3000]))
        times.append(t)
    times += times[:10]  # equal times collapse
    df = spark.createDataFrame([(x,) for x in times], "kafka_timestamp timestamp")
    got = {(r.gap_start, r.gap_end): r.gap_seconds
           for r in quality.heartbeat_gaps(df, gap_s=200, block_s=60).collect()}
    uniq = sorted(set(times))
    want = {(a, b): (b - a).total_seconds() for a, b in zip(uniq, uniq[1:]) if (b - a).total_seconds() > 200}
    assert got == want and len(want) > 10


def test_retrieval_in_small_blocks_equals_one_block(spark):
    from conftest import data_dir
    from skyalerts.plans import inputs
    q = inputs.table(spark, data_dir("sf0.01"), "query_vectors")
    v = inputs.table(spark, data_dir("sf0.01"), "event_vectors")
    cols = ["query_id", "rank", "vec_id", "event_id", "score"]
    one = sorted(tuple(r[c] for c in cols) for r in vectors.narrative_retrieval(q, v, k=5).collect())
    many = sorted(tuple(r[c] for c in cols)
                  for r in vectors.narrative_retrieval(q, v, 5, block_requests=2, block_vectors=50).collect())
    assert one == many and len(one) == 5 * q.count()
