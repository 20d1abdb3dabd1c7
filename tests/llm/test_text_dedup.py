"""Exact and near-duplicate operators against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from skyalerts.llm import exact_dedup, simhash

LONG = "long text " * 20_000
TEXTS = ["a  b", "a b", "a\t\nb", "a b ", "", None, " ", "  ", "A b", "a b", LONG, LONG, LONG + "x", "é", "é"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    rows += [(100 + i, rng.choice(["hot copy", "hot  copy", f"text {i}"])) for i in range(300)]
    rows += [(7, "  "), (None, "a b"), (None, "no id")]
    # Columns named like the operators' own.
    return spark.createDataFrame([(*r, "k", "d", 1) for r in rows],
                                 "doc_id long, text string, kept string, digest string, row int").repartition(5)


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_groups_equal_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    groups = {}
    for r in rows:
        groups.setdefault(normal(r.text), []).append(r.doc_id)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, keep, len(ids), sha) for i in ids]
    got = exact_dedup.exact_duplicates(docs).collect()
    order = lambda t: tuple(str(x) for x in t)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=order) == sorted(want, key=order)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_exact_result_holds_with_a_full_filter(docs, monkeypatch):
    want = sorted(map(str, exact_dedup.exact_duplicates(docs).drop("kept").collect()))
    monkeypatch.setattr(exact_dedup, "BLOCK_BITS", 2)  # nearly every row tests positive
    assert sorted(map(str, exact_dedup.exact_duplicates(docs).drop("kept").collect())) == want


def test_only_maybe_repeated_rows_are_shuffled(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), F.col("id") % 19_000).alias("text"))
    rows = docs.select("doc_id", exact_dedup.text_digest(F.col("text")).alias("digest"))
    blocks = exact_dedup.filter_blocks(20_000)
    tested = exact_dedup.with_maybe_repeated(rows, exact_dedup.bloom_filter(rows, blocks, 2), blocks)
    assert 2000 <= tested.filter("maybe_repeated").count() < 3000


def test_filters_of_digest_ranges_keep_single_texts_in_place(docs, spark):
    # 4 KB hold 1,024 rows, so 20,000 rows need 20 filters.
    ranges = exact_dedup.digest_ranges(20_000, 4096)
    texts = spark.range(20_000).select("id", exact_dedup.text_digest((F.col("id") % 19_000).cast("string")).alias("digest"))
    assert len(ranges) == 20
    assert texts.filter(sum(r.cast("int") for r in ranges) == 1).count() == 20_000
    blocks = exact_dedup.filter_blocks(1000, 4096)
    part = texts.filter(ranges[7])
    tested = exact_dedup.with_maybe_repeated(part, exact_dedup.bloom_filter(part, blocks, 2), blocks)
    assert tested.filter("maybe_repeated").count() < 0.2 * part.count()

    rows = lambda df: sorted(map(str, df.collect()))
    groups = lambda size: exact_dedup.exact_duplicates(docs, size).drop("kept")
    assert len(exact_dedup.digest_ranges(docs.count(), 256)) > 3
    assert rows(groups(256)) == rows(groups(1 << 20))
    kept = [normal(r.text) for r in exact_dedup.drop_exact_duplicates(docs, 256).collect()]
    assert sorted(kept) == sorted({normal(r.text) for r in docs.collect()})


def test_drop_exact_duplicates_keeps_one_whole_row_of_each_text(docs):
    got = exact_dedup.drop_exact_duplicates(docs)
    assert got.columns == docs.columns
    texts = [normal(r.text) for r in got.collect()]
    assert sorted(texts) == sorted({normal(r.text) for r in docs.collect()})


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert exact_dedup.drop_exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0


def brute_fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_definition():
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["The", "É", "x", "y\tz", "ÀB"]) for _ in range(n)) for n in range(40)]
    for text in [*texts, None, " \n", "word " * 3000]:
        assert simhash.text_fingerprint(text) == brute_fingerprint(text)


def test_covering_keys_meet_every_pair():
    for distance in range(7):
        shared = 8 - distance
        keys = simhash.covering_keys(shared, min(3, shared))
        assert all(any(set(k) <= set(s) for k in keys) for s in combinations(range(8), shared))


def test_fingerprint_links_equal_brute_force(spark):
    rng = random.Random(6)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(8)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for distance in (0, 3, 4, 6):
        want = {(min(a, b), max(a, b)) for a, b in combinations(signed, 2)
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
        got = simhash.fingerprint_links(df, distance).collect()
        assert len(got) == len(want) and {(r.a, r.b) for r in got} == want


def test_near_duplicate_groups_equal_brute_force(spark, docs):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        words = list(base) if i % 3 else [f"v{i}-{j}" for j in range(50)]
        words[rng.randrange(len(words))] = f"new{i}"
        rows.append((1000 + i, " ".join(words), "k", "d", 1))
    docs = docs.unionByName(spark.createDataFrame(rows, docs.schema))
    rows = docs.select("doc_id", "text").collect()
    prints = [brute_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
            group = [group[i] if g == group[j] else g for g in group]
    want = []
    for r, p, g in zip(rows, prints, group):
        ids = [x.doc_id for x, h in zip(rows, group) if h == g and x.doc_id is not None]
        want.append(str((r.doc_id, f"{p:016x}", min(ids, default=None))))
    got = simhash.near_duplicates(docs).collect()
    assert sorted(str((r.doc_id, r.fingerprint, r.component_id)) for r in got) == sorted(want)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in got} | {None}


def test_texts_that_share_an_id_are_judged_each(spark):
    one, other = "a text of some plain words about the sky", "quite another text that shares nothing with it"
    docs = spark.createDataFrame([(1, one), (5, one), (5, other)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == [(1, one), (5, other)]
