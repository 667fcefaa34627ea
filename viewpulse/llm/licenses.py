"""Find the licences that texts name, and judge how far their terms restrict reuse.

One Aho-Corasick automaton finds notice phrases and identifier tags among a
text's words. The expression that follows a tag, such as ``MIT OR (GPL-2.0-only
WITH Classpath-exception-2.0)``, is evaluated with a shunting yard.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases whose places are counted, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Other phrases that name a licence.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "mit license": "mit",
    "apache license": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: Words after which a licence expression may stand.
SPDX_TAG = "spdx license identifier"
TAGS = (SPDX_TAG, "license", "licence", "license expression")
#: Labels, which are also how identifiers begin, and how far their terms restrict reuse.
RESTRICTION = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "zlib": 0.1,
    "apache-2": 0.1,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.4,
    "cc-by-sa": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.9,
    "cc-by-nc": 0.9,
    "unknown": 1.0,
    "all-rights-reserved": 1.0,
}
#: Often stands above a licence, and then doesn't take back what that grants.
RESERVED = "all-rights-reserved"
#: An exception lets other works link to one under a strict licence.
WITH_EXCEPTION = 0.4
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
WORDS_ONLY = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))
OPENING = re.compile(rb"""["']?[ \t]*[:=][ \t]*["']?""")
TOKEN = re.compile(rb"[ \t]*([()]|[0-9A-Za-z][0-9A-Za-z.+-]*)")

SCAN_DDL = "n_words bigint, n_places bigint, first_word bigint, last_word bigint, phrase_labels array<string>, labels array<string>, score double"
LABELS = pa.list_(pa.string())
SCAN = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "n_places", "first_word", "last_word")]
    + [("phrase_labels", LABELS), ("labels", LABELS), ("score", pa.float64())]
)


class Terms(NamedTuple):
    """The licences an expression names, and how far it restricts reuse."""

    labels: frozenset[str]
    restriction: float


def terms_of(identifier: str) -> Terms:
    """Terms of one licence identifier; versions don't matter, and a licence not listed counts as the strictest."""
    fitting = [label for label in RESTRICTION if re.match(re.escape(label) + r"(?![a-uw-z])", identifier.lower())]
    label = max(fitting, key=len, default="unknown")
    return Terms(frozenset([label]), RESTRICTION[label])


def _combined(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":
        return Terms(left.labels, min(left.restriction, WITH_EXCEPTION))
    choose = min if operator == "or" else max
    return Terms(left.labels | right.labels, choose(left.restriction, right.restriction))


def evaluate(tokens: Iterable[str]) -> Terms | None:
    """Terms of an expression, by a shunting yard: a choice counts as its mildest licence, a conjunction as its strictest.

    The expression ends where a token doesn't fit. An operator without a right side
    is left out, brackets left open are closed, and None means that no licence was named.
    """
    values: list[Terms] = []
    operators: list[str] = []
    wants_value = True

    def apply() -> None:
        right, left = values.pop(), values.pop()
        values.append(_combined(operators.pop(), left, right))

    for token in tokens:
        operator = token.lower()
        if wants_value and token == "(":
            operators.append(token)
        elif wants_value and operator not in PRECEDENCE and token != ")":
            values.append(terms_of(token))
            wants_value = False
        elif not wants_value and operator in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[operator]:
                apply()
            operators.append(operator)
            wants_value = True
        elif not wants_value and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    while wants_value and operators and values:
        if operators.pop() != "(":
            break
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return values[0] if values else None


class Scanner:
    """Finds counted phrases, notices and tags in one pass over a text's words."""

    def __init__(self, phrases: Mapping[str, str]):
        self.automaton = ahocorasick.Automaton()
        self.phrases, self.labels = dict(phrases), {**NOTICES, **phrases}
        for phrase in {*phrases, *NOTICES, *TAGS}:
            self.automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> dict:
        words = text.translate(WORDS_ONLY).split()
        joined = f" {b' '.join(words).decode('latin-1')} "
        places, phrase_labels, notices, tags = [], set(), {}, []
        word = at = 0
        for last, phrase in self.automaton.iter(joined):
            start = last - len(phrase.encode()) - 1
            word += joined.count(" ", at, start) - joined.count(" ", start, at)
            at = start
            if phrase in self.phrases:
                places.append(word)
                phrase_labels.add(self.phrases[phrase])
            if phrase in self.labels:
                notices[word] = max(notices.get(word, ""), phrase, key=len)
            if phrase in TAGS:
                tags.append((word + phrase.count(" "), phrase == SPDX_TAG))
        found = [Terms(frozenset([label]), RESTRICTION.get(label, 1.0)) for label in {self.labels[phrase] for phrase in notices.values()}]
        found += _tagged(text, dict(sorted(tags))) if tags else []
        granted = [terms for terms in found if terms.labels != {RESERVED}] or found
        return {
            "n_words": len(words),
            "n_places": len(places),
            "first_word": min(places, default=None),
            "last_word": max(places, default=None),
            "phrase_labels": sorted(phrase_labels),
            "labels": sorted(phrase_labels.union(*(terms.labels for terms in found))),
            "score": max((terms.restriction for terms in granted), default=0.0),
        }


def _tagged(text: bytes, tags: dict[int, bool]) -> list[Terms]:
    """Terms of the expressions after tags, given by their last word; only an SPDX tag may name a licence not listed."""
    found = []
    for number, word in enumerate(WORD.finditer(text)):
        if number in tags and (opening := OPENING.match(text, word.end())):
            tokens, at = [], opening.end()
            while token := TOKEN.match(text, at):
                tokens.append(token[1].decode())
                at = token.end()
            terms = evaluate(tokens)
            if terms and (tags[number] or "unknown" not in terms.labels):
                found.append(terms)
    return found


@cache
def _scanner(phrases: tuple[tuple[str, str], ...]) -> Scanner:
    return Scanner(dict(phrases))


def scan(text: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """Struct of what a text says about licences.

    ``n_words``; ``n_places``, ``first_word`` and ``last_word`` of the given ``phrases`` (lower-case words joined by
    one space, each with a label); their labels ``phrase_labels``; ``labels`` with those of notices and tagged
    expressions too; ``score``, how far the strictest terms restrict reuse, from 0 (not at all, or none found) to 1.
    Words are runs of ASCII letters, digits and other characters above ASCII. A null or empty text has none.
    """
    given = tuple(phrases.items())

    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([_scanner(given).scan(t or b"") for t in texts.cast(pa.binary()).to_pylist()], SCAN)

    scanned.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(scanned, SCAN_DDL)(text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence labels, the places of the main notices, and how far its terms restrict reuse."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = docs.select("doc_id", scan(docs["text"]).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.col("found.n_places").alias("n_base"),
        "found.first_word",
        "found.last_word",
        F.array_join("found.phrase_labels", ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"),
        "found.score",
    )
