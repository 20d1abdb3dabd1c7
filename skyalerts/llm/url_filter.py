"""Block and allow rules for web addresses.

A rule names a host and the start of a path, such as ``example.net/en/``, and
fits that host and its subdomains.  Each address is spelled out as the rules
that could fit it: every suffix of its host with no more labels than the longest
rule's, with every start of its path that is as long as some rule's.  A blocked Bloom filter of the listed rules drops
nearly all of these candidates where they are made; an exact hash join with
the list then removes the false positives.  An address that no rule fits is
allowed, since it is not listed.

The list can hold millions of rules: only the filter, of bounded size, is
broadcast for certain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Filter blocks of 4 KB: one for so many rules, and at most so many (64 MB).
RULES_PER_BLOCK = 2048
MAX_BLOCKS = 16384
BLOCK_BITS = 32768


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    found = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    empty = F.lit("")
    return F.when(found, F.translate(rest, UPPER, LOWER)).otherwise(empty), F.when(found, path).otherwise(empty)


def _positions(rule: Column, blocks: int) -> tuple[Column, Column, Column]:
    h = F.xxhash64(rule)
    return (F.pmod(h, F.lit(blocks)).cast("int"), F.pmod(F.shiftright(h, 33), F.lit(BLOCK_BITS)),
            F.pmod(F.shiftright(h, 48), F.lit(BLOCK_BITS)))


def _is_set(bits: Column, bit: Column) -> Column:
    byte = F.substring(bits, (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(bit, F.lit(8)).cast("int")) == 1


def rule_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """The Bloom filter of a column ``rule``: ``block, bits``, at most ``blocks`` rows of 4 KB."""
    block, first, second = _positions(F.col("rule"), blocks)
    return (rules.select(block.alias("block"), F.explode(F.array(first, second)).alias("bit"))
            .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")))


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that decides on every address.

    ``pages`` has ``page_id, url`` and ``rules`` has ``host, path, verdict``
    (``allow`` or ``block``); other columns are ignored.  Returns one row for
    each page row: ``page_id, host, path, rule`` (null if none fits) and
    ``verdict``.  Of several fitting rules the longest decides; a rule listed
    with both verdicts blocks.  Rules with a null host or path are left out.
    Addresses may be of any length; an empty table gives an empty result.
    """
    checkpoint_root(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"),
                        F.monotonically_increasing_id().alias("row")).checkpoint()
    listed = (rules.filter("host is not null and path is not null")
              .select(F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule"),
                      F.length("path").alias("path_chars"), F.size(F.split("host", r"\.")).alias("labels"), "verdict")
              .groupBy("rule").agg(F.max("verdict").alias("verdict"), F.first("path_chars").alias("path_chars"),
                                   F.max("labels").alias("labels"))
              .checkpoint())
    lengths = sorted(r[0] for r in listed.select("path_chars").distinct().collect())  # few: paths are short
    most_labels = listed.agg(F.max("labels")).first()[0] or 1
    blocks = min(MAX_BLOCKS, listed.count() // RULES_PER_BLOCK + 1)

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.greatest(F.size(labels) - most_labels + 1, F.lit(1)), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]),
                      lambda p: p.isNotNull()) if lengths else F.array().cast("array<string>")
    candidates = (rows.select("row", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
                  .select("row", F.explode(F.transform("starts", lambda p: F.concat("suffix", p))).alias("rule")))
    block, first, second = _positions(F.col("rule"), blocks)
    possible = (candidates.withColumn("block", block)
                .join(F.broadcast(rule_filter(listed, blocks)), "block")
                .filter(_is_set(F.col("bits"), first) & _is_set(F.col("bits"), second))
                .select("row", "rule"))
    longest = (possible.join(listed, "rule").groupBy("row")
               .agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("hit")))
    return (rows.join(longest, "row", "left")
            .select("page_id", "host", "path", F.col("hit.rule").alias("rule"),
                    F.coalesce("hit.verdict", F.lit("allow")).alias("verdict")))
