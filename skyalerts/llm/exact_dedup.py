"""Exact de-duplication of texts behind a two-pass Bloom filter.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space.  The first pass turns every text digest into a position
of a blocked Bloom filter and counts how often each position is hit; only
positions hit at least twice are set.  The second pass tests every row against
that filter: a row with an unset position is surely the only one with its text
and passes straight through, and only the others are shuffled and grouped by
digest.  False positives cost a little shuffle and never change the result.

One hash function with many bits for each row beats several here: the first
pass then shuffles one small row for each text instead of one for each function.

A filter that would outgrow its bound is split: digests are cut into ranges, and
each range gets a filter of its own, one after the other.  The share of false
positives so stays the same at every size of the table.

Null texts count as empty.  Rows with a null ``doc_id`` take part in their
group and stay only if no row of the group has an id.  When a document row is
repeated, one of the repetitions stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_workspace

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Bits of one filter block, the size that ``bitmap_construct_agg`` builds.
BLOCK_BITS = 32768
#: Filter bits for each row: about 3% of the single texts test positive.
BITS_PER_ROW = 32
#: Largest filter that is broadcast.
MAX_FILTER_BYTES = 64 << 20
#: Most ranges of digests, told apart by their first four hex digits.
MAX_RANGES = 1 << 16


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with each run of white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ").cast("binary"), 256)


def _position(digest: Column, blocks: int) -> tuple[Column, Column]:
    """The filter block of a digest and its bit in that block."""
    h = F.xxhash64(digest)
    return F.pmod(h, F.lit(blocks)).cast("int"), F.pmod(F.shiftright(h, 40), F.lit(BLOCK_BITS))


def bloom_filter(digests: DataFrame, blocks: int, least_hits: int = 1) -> DataFrame:
    """Blocks of the bits that at least so many rows of ``digest`` have hit.

    Returns ``block, bits``, one row for each block with a set bit and so at
    most ``blocks`` rows of 4 KB.
    """
    block, bit = _position(F.col("digest"), blocks)
    hits = digests.groupBy(block.alias("block"), bit.alias("bit")).agg(F.count(F.lit(1)).alias("hits"))
    return (hits.filter(F.col("hits") >= least_hits).groupBy("block")
            .agg(F.bitmap_construct_agg("bit").alias("bits")))


def with_maybe_repeated(rows: DataFrame, repeats: DataFrame, blocks: int) -> DataFrame:
    """Second pass: adds ``maybe_repeated`` to rows with a column ``digest``.

    The filter is broadcast; ``filter_blocks`` bounds its size.
    """
    block, bit = _position(F.col("digest"), blocks)
    tested = rows.withColumn("block", block).join(F.broadcast(repeats), "block", "left")
    byte = F.substring(F.col("bits"), (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(bit, F.lit(8)).cast("int")) == 1
    return tested.withColumn("maybe_repeated", F.col("bits").isNotNull() & is_set).drop("block", "bits")


def filter_blocks(rows: int, max_bytes: int = MAX_FILTER_BYTES) -> int:
    """Blocks of a filter for so many rows, within ``max_bytes`` (one block at least)."""
    return max(1, min(rows * BITS_PER_ROW // BLOCK_BITS + 1, max_bytes * 8 // BLOCK_BITS))


def digest_ranges(rows: int, max_bytes: int = MAX_FILTER_BYTES) -> list[Column]:
    """Conditions on ``digest`` that cut the rows into ranges whose filters stay within ``max_bytes``."""
    number = min(MAX_RANGES, max(1, -(-rows * BITS_PER_ROW // (max_bytes * 8))))
    starts = [f"{i * MAX_RANGES // number:04x}" for i in range(number)]
    return [(F.col("digest") >= low) & (F.col("digest") < high)
            for low, high in zip(starts, [*starts[1:], "g"])]


def _first_of_group(suspects: DataFrame) -> DataFrame:
    """``digest, group_size, first_id, first_row`` of each text among the suspects.

    Written to the checkpoint folder, so that a join with it shuffles both
    sides by digest and Spark can split the partition of a hot text.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    return (suspects.groupBy("digest")
            .agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("first"))
            .select("digest", "group_size", F.col("first.doc_id").alias("first_id"),
                    F.col("first.row").alias("first_row")).checkpoint())


def _grouped(rows: DataFrame, blocks: int) -> DataFrame:
    """The groups of rows ``doc_id, digest, row``, behind one filter."""
    tested = with_maybe_repeated(rows, bloom_filter(rows, blocks, least_hits=2), blocks)
    alone = tested.filter(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    suspects = tested.filter("maybe_repeated")
    grouped = suspects.join(_first_of_group(suspects), "digest").select(
        "doc_id", F.col("first_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first_row")).alias("kept"), F.col("digest").alias("text_sha256"))
    return alone.unionByName(grouped)


def exact_duplicates(docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """The group of every document with an equal text.

    Takes ``doc_id, text`` (other columns are ignored) and returns one row for
    each input row: ``doc_id, keep_id`` (the smallest id of the group),
    ``group_size, kept, text_sha256``.  An empty table gives an empty result.

    Digests are written once, sorted within each file, so that a range of them
    reads only its own pages.
    """
    spark = docs.sparkSession
    path = f"{new_workspace(spark, 'digests')}/rows"
    (docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row"))
     .sortWithinPartitions("digest").write.parquet(path))
    rows = spark.read.parquet(path)
    count = rows.count()
    ranges = digest_ranges(count, max_filter_bytes)
    blocks = filter_blocks(-(-count // len(ranges)), max_filter_bytes)
    if len(ranges) == 1:
        return _grouped(rows, blocks)
    # Each range is finished before the next, so that only one filter is held at a time.
    result, *others = [_grouped(rows.filter(part), blocks).checkpoint() for part in ranges]
    for other in others:
        result = result.unionByName(other)
    return result


def drop_exact_duplicates(docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """The documents that stay, one for each distinct text, with all their columns.

    Groups are found on digests alone.  A filter of the repeated digests then
    lets nearly all texts that occur once stay in their partition.  Rows of the
    others are shuffled by text and id together, which spreads a hot text over
    all tasks.  The filter grows with the repeated texts only; beyond 50 million
    of them in 64 MB, over 10% of the single texts are shuffled too.
    """
    groups = exact_duplicates(docs, max_filter_bytes).filter("group_size > 1").select(
        "doc_id", "keep_id", "kept", F.col("text_sha256").alias("digest")).checkpoint()
    repeated = groups.filter("kept").select("digest")
    blocks = filter_blocks(repeated.count(), max_filter_bytes)
    whole = docs.select(F.struct("*").alias("doc"), text_digest(F.col("text")).alias("digest"))
    tested = with_maybe_repeated(whole, bloom_filter(repeated, blocks), blocks)
    alone = tested.filter(~F.col("maybe_repeated")).select("doc.*")
    suspects = tested.filter("maybe_repeated").withColumn("doc_id", F.col("doc.doc_id"))
    copies = groups.filter(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).select("digest", "doc_id")
    same = (suspects["digest"] == copies["digest"]) & suspects["doc_id"].eqNullSafe(copies["doc_id"])
    stay = (suspects.join(copies, same, "left_anti")
            .dropDuplicates(["digest", "doc_id"]).select("doc.*"))
    return alone.unionByName(stay)
