"""Licence scan against a plain search, and expressions by hand. All texts are made up for the tests."""

from __future__ import annotations

import re

import pytest

from viewpulse.llm import licenses

TEXTS = [
    "Released under the MIT License.",
    "Under the MIT license, under\nthe   mit-license; Licensed under CC BY-NC 4.0.",
    "é under the mit license x under the mit license",
    "Licensed under the Apache License, Version 2.0. All rights reserved.",
    "the mit license under",
    "",
    None,
    "license " * 3000 + "under the mit license " * 2000,
]


def test_places_and_labels_match_a_plain_search(spark):
    rows = [(k, text, "x", 1) for k, text in enumerate(TEXTS)] + [(None, TEXTS[0], "x", 1), (0, TEXTS[0], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_words string, found int")
    for row, (_, text, *_) in zip(docs.select("doc_id", licenses.scan(docs["text"]).alias("f")).collect(), rows):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words, places, labels = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered), [], set()
        for phrase, label in licenses.PHRASES.items():
            wanted = phrase.split()
            at = [k for k in range(len(words)) if words[k : k + len(wanted)] == wanted]
            places += at
            labels |= {label} if at else set()
        found = row["f"]
        assert (found["n_words"], found["n_places"]) == (len(words), len(places))
        assert (found["first_word"], found["last_word"]) == (min(places, default=None), max(places, default=None))
        assert found["phrase_labels"] == sorted(labels) and labels <= set(found["labels"])
        assert 0 <= found["score"] <= 1
    assert docs.limit(0).select(licenses.scan(docs["text"])).count() == 0


@pytest.mark.parametrize(
    ("expression", "labels", "restriction"),
    [
        ("MIT", {"mit"}, 0.1),
        ("MIT OR GPL-2.0-only AND CC-BY-NC-4.0", {"mit", "gpl", "cc-by-nc"}, 0.1),
        ("( MIT OR GPL-2.0-only ) AND MPL-2.0", {"mit", "gpl", "mpl"}, 0.4),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", {"gpl", "mit"}, 0.4),
        ("gpl-3.0 and", {"gpl"}, 0.7),
        ("( ( AGPL-3.0 or MIT", {"agpl", "mit"}, 0.1),
        ("MIT ) MPL-2.0", {"mit"}, 0.1),
        ("Mitre-1", {"unknown"}, 1.0),
    ],
)
def test_expressions(expression, labels, restriction):
    assert licenses.evaluate(expression.split()) == (labels, restriction)


def test_expressions_without_a_licence():
    for expression in ("", "(", "and MIT", ")", "( )"):
        assert licenses.evaluate(expression.split()) is None


def test_tags_are_read_up_to_the_end_of_their_line():
    scan = licenses.Scanner(licenses.PHRASES).scan
    assert scan(b"/* SPDX-License-Identifier: (MIT OR GPL-2.0-only) */\nApache")["labels"] == ["gpl", "mit"]
    assert scan(b'{"license": "MPL-2.0"}')["labels"] == ["mpl"]
    assert scan(b"License: see below")["labels"] == []
    assert scan(b"SPDX-License-Identifier: House-Rules-1")["score"] == 1.0
