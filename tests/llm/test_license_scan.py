"""Licence notices against a plain search.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import regex

from conftest import data_dir
from skyalerts.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def exact_places(text):
    words = words_of(text)
    return len(words), sorted((i, label) for phrase, label in NAMES.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def check(rows, texts):
    for r in rows:
        n_words, places = exact_places(texts[r.doc_id])
        at = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (n_words, len(places)), texts[r.doc_id]
        assert (r.first_word, r.last_word) == ((min(at), max(at)) if at else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score == 1 or not places)


def test_exact_names_in_given_and_random_texts(spark):
    given = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()}
    rng = random.Random(5)
    parts = ["GNU", "general", "Public", "license", "mit", "MIT License", "apache", "cc", "by", "CC-BY", "permit", "é",
             "licence", " ", ".", "\n", "_", "-"]
    texts = given | {-i: " ".join(rng.choices(parts, k=rng.choice([3, 30, 200]))) for i in range(1, 500)}
    texts |= {-1000: None, -1001: "", -1002: "...", -1003: "mit license " * 50_000, -1004: "m" * 300_000,
              -1005: "cc by" + " \n" * 100_000 + "mit\x00license"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, labels string")
    rows = license_scan.license_labels(docs.repartition(6)).collect()
    assert len(rows) == len(texts)
    check(rows, texts)


def test_misspelt_notices_are_found_with_their_spans(spark):
    texts = {
        1: "Released under the MIT licence.", 2: "GNU Generl Public Licence, version 3", 3: "You permit license fees",
        4: "Permission is herby granted, free of charge, to any persons obtaining a copy of this software",
        5: "Licensed under CC BY-NC 4.0", 6: "a plain text about the sky", 7: "Apache\nLicence, then MIT License",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in license_scan.license_labels(docs).collect()}
    assert {i: r.labels for i, r in rows.items()} == {
        1: "mit", 2: "gpl", 3: "", 4: "mit", 5: "cc-by,cc-by-nc", 6: "", 7: "apache,mit"}
    assert [(n.found, n.first_word, n.last_word, n.edits) for n in rows[1].notices] == [("mit licence", 3, 4, 1)]
    assert rows[2].notices[0].edits == 2 and 0.9 < rows[2].score < 1 and rows[6].score == 0


def test_no_misspelling_within_the_bound_is_missed():
    rng = random.Random(9)
    notice = license_scan.Notice("any", "", "some licence notice to find", 3)
    scanner = license_scan.NoticeScanner((notice,))
    library = regex.compile(r"(?<![^ ])(?:some licence notice to find){e<=3}(?![^ ])")
    for _ in range(500):
        text = list(notice.rest)
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = rng.choice(["", "x", "q "])
        whole = re.sub(" +", " ", "before it " + "".join(text) + " and after").strip()
        assert bool(scanner.scan(whole)) == bool(library.search(whole)), whole


def test_empty_table(spark):
    assert license_scan.license_labels(spark.createDataFrame([], "doc_id long, text string")).count() == 0
