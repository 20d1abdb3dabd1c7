"""Near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from skyalerts.llm import vector_dedup


def rows_with_copies(n=400, size=32):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        centre = rng.standard_normal(size)
        for _ in range(rng.integers(1, 5)):
            spread = rng.choice([0.0, 0.02, 0.1, 0.2])
            v = (centre + spread * rng.standard_normal(size)) * rng.choice([1.0, 3.0])
            rows.append((len(rows), v.astype(np.float32).tolist(), int(i % 3)))
    dense = rng.standard_normal(size)
    for _ in range(150):
        v = dense + 0.05 * rng.standard_normal(size)
        rows.append((len(rows), v.astype(np.float32).tolist(), 1))
    return rows


def brute_force(rows, least=0.98):
    units = [vector_dedup.unit_vector(v) for _, v, _ in rows]
    links = {i: set() for i, _, _ in rows}
    for label in {r[2] for r in rows} - {None}:
        members = [k for k, r in enumerate(rows) if r[2] == label and units[k] is not None]
        table = np.stack([units[k] for k in members])
        for a, b in np.argwhere(table @ table.T >= least):
            if a != b:
                links[rows[members[a]][0]].add(rows[members[b]][0])
    component = {}
    for i in sorted(links):
        todo = [i] if i not in component else []
        while todo:
            j = todo.pop()
            if j not in component:
                component[j] = i
                todo += links[j]
    return links, component


@pytest.mark.parametrize("cell_rows", [4096, 60])
def test_links_equal_brute_force(spark, monkeypatch, cell_rows):
    # Tasks read the module's constants afresh; only the split into cells and blocks is made here.
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell_rows)
    rows = rows_with_copies()
    links, component = brute_force(rows)
    df = spark.createDataFrame([(*r, 0, "x") for r in rows],
                               "vec_id long, embedding array<float>, label int, id int, links string").repartition(6)
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert len(got) == len(rows)
    found, there = sum(r.n_links for r in got.values()), sum(map(len, links.values()))
    assert 0.98 * there <= found <= there
    assert all(r.n_links <= len(links[i]) for i, r in got.items())
    assert np.mean([r.component_id == component[i] for i, r in got.items()]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [1.0, 0.0], None), (4, None, 0), (5, [0.0, 0.0], 0),
            (6, [nan, 1.0], 0), (7, [inf, 1.0], 0), (8, [None, 1.0], 0), (9, [], 0), (None, [1.0, 0.0], 0),
            (10, [1.0, 0.0, 0.0], 0), (11, [2.0, 0.0], 0), (12, [1.0, 0.0], 1), (12, [1.0, 0.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted(map(str, ((r.vec_id, r.n_links, r.component_id, r.kept)
                           for r in vector_dedup.near_duplicate_vectors(df).collect())))
    linked = {1: 2, 2: 2, 11: 2, 12: 1}
    want = [str((i, linked.get(i, 0), 1 if i in (2, 11) else i, i not in (2, 11))) for i, _, _ in rows]
    assert got == sorted(want)
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_needed_collisions_keeps_the_recall():
    rng = np.random.default_rng(0)
    needed = vector_dedup.needed_collisions(24, 2.0, 0.999)
    hits = (np.abs(rng.standard_normal((100_000, 24))) <= 2).sum(axis=1)
    assert (hits >= needed).mean() >= 0.9985 and (hits > needed + 1).mean() < 0.9985
