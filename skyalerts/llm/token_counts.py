"""Token counts of whole texts by two tiers of remembered word lengths.

The first tier is a compact table of the token counts of the words that are
most frequent in the corpus; it is broadcast.  To find them each partition
counts its own words and hands on only its top ones, so words are never
shuffled.  A word that the table lacks is looked up in the second tier, a
cache that each worker fills with what it encodes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_tokens import read_tokenizer, word_ids, words

#: Words in the broadcast table, words that a partition proposes for it, and
#: the longest word (in characters) that either holds.
FREQUENT_WORDS = 30_000
PARTITION_WORDS = 5_000
MAX_WORD_CHARS = 48
#: Words that a partition counts at a time; beyond it, rare ones are forgotten.
COUNTED_WORDS = 300_000


def _top_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The most frequent words of a partition, in bounded memory.

    When too many words are held, those below the average count are dropped,
    so counts of rare words may be low.  They only steer what is cached.
    """
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(words(text))
            if len(counts) > COUNTED_WORDS:
                least = 1 + counts.total() // len(counts)
                counts = Counter({w: n for w, n in counts.items() if n > least})
    top = [(w, n) for w, n in counts.most_common(PARTITION_WORDS) if 0 < len(w) <= MAX_WORD_CHARS]
    yield pd.DataFrame(top, columns=["word", "uses"]).astype({"word": "object", "uses": "int64"})


def frequent_words(docs: DataFrame, limit: int = FREQUENT_WORDS) -> list[str]:
    """At most ``limit`` words that are frequent over all documents."""
    top = docs.select("text").mapInPandas(_top_words, "word string, uses long")
    ranked = top.groupBy("word").agg(F.sum("uses").alias("uses")).orderBy(F.desc("uses"), "word")
    return [r["word"] for r in ranked.limit(limit).collect()]


class TokenLengths(dict):
    """Token counts of words: the frequent ones at hand, the others through the worker's cache."""

    def __init__(self, frequent: dict[str, int], spec: str):
        super().__init__(frequent)
        self._others = word_ids(spec)

    def __missing__(self, word: str) -> int:
        return len(self._others[word]) // 4

    def of_text(self, text: str | None) -> int:
        """The token count of a whole text."""
        found = words(text)
        self._others.learn([w for w in found if w not in self])
        return sum(map(self.__getitem__, found))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Size of every document: ``doc_id, n_bytes`` (UTF-8), ``n_tokens, over_limit``.

    Takes ``doc_id, text`` (other columns are ignored) and returns one row for
    each input row.  Counts are the tokenizer's own, without begin or end
    tokens.  Null and empty texts have no tokens.
    """
    spec = read_tokenizer(tokenizer_path)
    encoded = word_ids(spec)
    table = {w: len(encoded[w]) // 4 for w in frequent_words(docs)}
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = TokenLengths(shared.value, spec)
        for texts in batches:
            yield pd.Series(list(map(lengths.of_text, texts)), dtype="int64")

    n_tokens = F.pandas_udf(count, "long")(F.col("text"))
    return (docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                        n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
