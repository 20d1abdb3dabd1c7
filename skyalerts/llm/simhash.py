"""Near-duplicate documents by SimHash fingerprints of word shingles.

A fingerprint has 64 bits; a bit is set when it is set in over half of the
XXH64 hashes of the document's shingles.  Two fingerprints link when they
differ in at most ``max_distance`` bits.

Links are found with an inverted index on the fingerprint's eight bytes and
their positions.  ``d`` differing bits touch at most ``d`` bytes, so linked
fingerprints share at least ``8 - d`` positional bytes.  Postings of single
bytes would hold one row in 256, so the index keys are small sets of
positional bytes, chosen so that every pair with the guaranteed number of
shared bytes meets under one of them.  Where two fingerprints meet, their
shared positional bytes are counted, pairs below the guaranteed number go, and
the bit distance verifies the rest.  A pair is returned by the first key it
shares and so only once.

Copies collapse into one fingerprint before the join, so a group of copies of
any size costs one index entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.graph import connected_components
from ..session import checkpoint_root

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BYTES = range(8)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash of a text; zero without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in np.split(hashes, range(65536, len(hashes), 65536)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a column, the 64 bits in a signed long."""

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            bits = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pd.Series(bits.view(np.int64))

    return F.pandas_udf(of_batches, "long")(text)


def covering_keys(shared: int, size: int) -> list[tuple[int, ...]]:
    """Sets of ``size`` byte positions such that any ``shared`` positions contain one of them."""
    keys: list[tuple[int, ...]] = []
    open_sets = [set(c) for c in combinations(BYTES, shared)]
    while open_sets:
        best = max(combinations(BYTES, size), key=lambda k: sum(s.issuperset(k) for s in open_sets))
        keys.append(best)
        open_sets = [s for s in open_sets if not s.issuperset(best)]
    return keys


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs of distinct fingerprints at most ``max_distance`` bits apart, each once.

    Takes a column ``fingerprint`` (long) without repeats and returns
    ``a, b`` with ``a < b``.  ``max_distance`` is at most 6.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6")
    shared = 8 - max_distance
    keys = covering_keys(shared, min(3, shared))
    masks = [sum(255 << 8 * p for p in key) for key in keys]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def postings(name: str) -> DataFrame:
        fp = F.col("fingerprint")
        entries = F.array(*[F.struct(F.lit(i).alias("key"), fp.bitwiseAND(F.lit(m).cast("long")).alias("bytes"))
                            for i, m in enumerate(signed)])
        return prints.select(fp.alias(name), F.inline(entries))

    differ = F.col("a").bitwiseXOR(F.col("b"))
    same = [differ.bitwiseAND(F.lit((255 << 8 * p) - (1 << 64) * (p == 7)).cast("long")) == 0 for p in BYTES]
    tally = sum((s.cast("int") for s in same[1:]), same[0].cast("int"))
    # First key that the pair shares, looked up by the set of its equal bytes.
    first = [next((i for i, key in enumerate(keys) if all(s >> p & 1 for p in key)), -1) for s in range(256)]
    equal = sum((F.shiftleft(s.cast("int"), p) for p, s in enumerate(same[1:], 1)), same[0].cast("int"))
    owner = F.element_at(F.array(*[F.lit(i) for i in first]), equal + 1)
    return (postings("a").join(postings("b"), ["key", "bytes"])
            .filter(F.col("a") < F.col("b"))
            .filter((tally >= shared) & (F.bit_count(differ) <= max_distance))
            .filter(F.col("key") == owner)
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The near-duplicate group of every document.

    Takes ``doc_id, text`` (other columns are ignored) and returns one row for
    each input row: ``doc_id, fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links.  Null and empty
    texts have fingerprint zero and link like any other.  A null ``doc_id``
    never names a group; a group of null ids only has a null ``component_id``.
    An empty table gives an empty result.
    """
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return _groups(docs, shingle_words, max_distance).select("doc_id", digits.alias("fingerprint"), "component_id")


def _groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``doc_id, text_md5, fingerprint, component_id`` of every document."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select("doc_id", _text_md5(F.col("text")).alias("text_md5"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = fingerprint_links(prints.select("fingerprint"), max_distance)
    linked = connected_components(spark, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    members = linked.join(prints, linked["vertex"] == prints["fingerprint"])
    groups = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = (prints.join(linked, prints["fingerprint"] == linked["vertex"], "left")
             .join(groups, "component", "left")
             .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")).checkpoint())
    return rows.join(named, "fingerprint").select("doc_id", "text_md5", "fingerprint", "component_id")


def _text_md5(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents that stay, one of each near-duplicate group, with all their columns.

    The one with the smallest id stays.  Rows with a null id cannot be told
    apart by id and stay.  Different texts under one id are judged each on its own.
    """
    dropped = (_groups(docs, shingle_words, max_distance).filter("doc_id != component_id")
               .select(F.col("doc_id").alias("id"), "text_md5").distinct())
    same = (docs["doc_id"] == dropped["id"]) & (_text_md5(docs["text"]) == dropped["text_md5"])
    return docs.join(dropped, same, "left_anti")
