"""Finds short licence notices in documents, also when they are slightly misspelt.

Texts are reduced to their words (see ``plain_words``).  A notice may differ from
its wording by a few edits: characters inserted, left out or replaced.  Its
wording is cut into one piece more than the edits allowed, so at least one piece
must occur unchanged, however the edits fall.  One pass over the text finds all
pieces of all notices.  Around each, a place with the exact wording counts as it
is, and elsewhere the ``regex`` library's bounded-error matching decides and
gives the span.

Names such as "mit" or "cc by" are too short to tell a misspelling from another
word, so the opening of a notice can be set to match exactly.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .plain_words import plain_words


class Notice(NamedTuple):
    """A notice in plain words: ``opening`` matches exactly, ``rest`` with up to ``edits`` edits."""

    label: str
    opening: str
    rest: str
    edits: int

    @property
    def wording(self) -> str:
        return self.opening + self.rest


#: Licence names whose exact places are counted.
NAMES = (
    Notice("gpl", "gnu ", "general public license", 2),
    Notice("apache", "", "apache license", 1),
    Notice("cc-by", "cc by", "", 0),
    Notice("mit", "mit ", "license", 1),
)
#: Sentences and longer names that tell a licence, or a variant of it, too.
SENTENCES = (
    Notice("gpl", "", "you can redistribute it and or modify it under the terms of the gnu general public license", 8),
    Notice("lgpl", "gnu ", "lesser general public license", 2),
    Notice("agpl", "gnu ", "affero general public license", 2),
    Notice("apache", "", "licensed under the apache license version 2 0", 4),
    Notice("mit", "", "permission is hereby granted free of charge to any person obtaining a copy of this software", 8),
    Notice("bsd", "", "redistribution and use in source and binary forms with or without modification are permitted", 8),
    Notice("mpl", "", "mozilla public license", 2),
    Notice("cc-by-sa", "cc by sa", "", 0),
    Notice("cc-by-nc", "cc by nc", "", 0),
    Notice("cc-by-nd", "cc by nd", "", 0),
    Notice("cc-by", "", "creative commons attribution", 2),
)


class Span(NamedTuple):
    """A notice found: its number in the list, its place in the plain words, and its edits."""

    notice: int
    start: int
    end: int
    edits: int


class NoticeScanner:
    """Looks for a list of notices in plain texts."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            wording, count = notice.wording, notice.edits + 1
            cuts = [len(wording) * k // count for k in range(count + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(wording[start:end], []).append((number, start))
        self._pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self._pieces.add_word(piece, (len(piece), uses))
        self._pieces.make_automaton()
        self._patterns = [regex.compile(rf"(?b)(?<![^ ]){regex.escape(n.opening, literal_spaces=True)}"
                                        rf"(?:{regex.escape(n.rest, literal_spaces=True)}){{e<={n.edits}}}(?![^ ])")
                          for n in notices]

    def scan(self, text: str) -> list[Span]:
        """All exact places of every notice, and misspelt ones that overlap no other span of the same notice."""
        exact: set[tuple[int, int]] = set()
        nearly: set[Span] = set()
        for last, (length, uses) in self._pieces.iter(text):
            for number, offset in uses:
                wording = self.notices[number].wording
                start = last + 1 - length - offset
                end = start + len(wording)
                if (start >= 0 and text.startswith(wording, start) and text[start - 1:start] in ("", " ")
                        and text[end:end + 1] in ("", " ")):
                    exact.add((number, start))
                elif edits := self.notices[number].edits:
                    # The match starts and ends within ``edits`` of where the piece puts it; one more shows the boundary.
                    base = max(0, start - edits - 1)
                    found = self._patterns[number].search(text[base:end + 2 * edits + 1])
                    if found:
                        nearly.add(Span(number, base + found.start(), base + found.end(), sum(found.fuzzy_counts)))
        return sorted(self._apart(exact, nearly), key=lambda s: (s.start, s.notice))

    def _apart(self, exact: set[tuple[int, int]], nearly: set[Span]) -> Iterator[Span]:
        starts: dict[int, list[int]] = {}
        for number, start in sorted(exact):
            starts.setdefault(number, []).append(start)
            yield Span(number, start, start + len(self.notices[number].wording), 0)
        covered: dict[int, int] = {}
        for span in sorted(nearly):
            known = starts.get(span.notice, [])
            before = bisect_left(known, span.end)
            free = not before or known[before - 1] + len(self.notices[span.notice].wording) <= span.start
            if free and span.start >= covered.get(span.notice, 0):
                covered[span.notice] = span.end
                yield span


@lru_cache(maxsize=4)
def _scanner(notices: tuple[Notice, ...]) -> NoticeScanner:
    return NoticeScanner(notices)


NOTICES = "array<struct<label: string, wording: string, found: string, first_word: long, last_word: long, edits: int>>"


def find_notices(text: Column, notices: tuple[Notice, ...] = NAMES + SENTENCES) -> Column:
    """The notices in each text: ``n_words`` of the text and ``notices``, in the order of their places.

    Each has its ``label`` and ``wording``, the words ``found``, the numbers of the
    first and last of them in the text (from 0) and the ``edits`` between the two.
    Null and empty texts have no words.
    """
    listed = [tuple(n) for n in notices]

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = _scanner(tuple(Notice(*n) for n in listed))
        for texts in batches:
            yield pd.DataFrame([_report(scanner, t) for t in texts], columns=["n_words", "notices"])

    return F.pandas_udf(scan, f"n_words long, notices {NOTICES}")(text.cast("binary"))


def _report(scanner: NoticeScanner, text: bytes | None) -> tuple[int, list[dict]]:
    plain = plain_words(text).decode("utf-8", "replace")
    rows, at, word = [], 0, 0
    for span in scanner.scan(plain):
        word += plain.count(" ", at, span.start)
        at = span.start
        found = plain[span.start:span.end]
        notice = scanner.notices[span.notice]
        rows.append({"label": notice.label, "wording": notice.wording, "found": found, "first_word": word,
                     "last_word": word + found.count(" "), "edits": span.edits})
    return (plain.count(" ") + 1 if plain else 0), rows


def license_labels(docs: DataFrame, names: tuple[Notice, ...] = NAMES,
                   sentences: tuple[Notice, ...] = SENTENCES) -> DataFrame:
    """The licences that each document names.

    Takes ``doc_id, text`` (other columns are ignored) and returns one row for
    each input row: ``doc_id, n_words``; ``n_base``, the exact places of
    ``names``, with ``first_word`` and ``last_word``, the smallest and largest
    word at which one starts (null without any); ``base_labels``, theirs, and
    ``labels``, those of all notices found, each sorted and joined by commas;
    ``score``, 1 for an exact notice, less the share of characters edited for
    the best misspelt one, and 0 for none; and the ``notices`` themselves.  Null
    and empty texts have none, and an empty table gives an empty result.
    """
    wordings = [n.wording for n in names]
    found = docs.select("doc_id", find_notices(F.col("text"), (*names, *sentences)).alias("of")).select("doc_id", "of.*")
    base = F.filter("notices", lambda n: (n["edits"] == 0) & n["wording"].isin(wordings))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda n: n["label"]))), ",")
    closeness = F.transform("notices", lambda n: 1 - n["edits"] / F.greatest(F.length(n["wording"]), F.lit(1)))
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"), F.array_max("base.first_word").alias("last_word"),
        joined(F.col("base")).alias("base_labels"), joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"), "notices")
