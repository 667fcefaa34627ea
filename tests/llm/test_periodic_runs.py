"""Runs of words against a brute-force search over every period."""

from __future__ import annotations

import random

from viewpulse.llm import periodic_runs


def plain_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(least, 2 * period) and at > start:
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted(((*run, period) for run, period in found.items()), key=lambda run: (run[0], run[2]))


def texts() -> list[str | None]:
    rng, made = random.Random(3), [None, "", " \n ", "one", "a " * 5000, "a b\tc  " * 40, "x " * 11, "x " * 12]
    for _ in range(400):
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 40]))}" for _ in range(rng.choice([5, 12, 30, 90]))]
        words += words[: rng.randrange(1, 9)] * rng.randrange(9)
        made.append(" ".join(words))
    return made


def test_runs_and_collapsed_texts_match_brute_force(spark):
    rows = [(k, text, "x") for k, text in enumerate(texts())] + [(None, "a b " * 9, "x"), (1, "a b " * 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    for least in (12, 2):
        got = {(row["doc_id"], row["n_words"]): row for row in periodic_runs.find_runs(docs, least).collect()}
        for doc, text, _ in rows:
            words = (text or "").encode().split()
            expected = plain_runs(words, least)
            gone = {at for start, length, period in expected for at in range(start + period, start + length)}
            row = got[doc, len(words)]
            assert [tuple(run) for run in row["runs"]] == expected
            assert bytes(row["collapsed"]) == b" ".join(word for at, word in enumerate(words) if at not in gone)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_longest_run_comes_first(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "b c " * 6 + "d"), (2, "no runs here")], "doc_id int, text string")
    rows = {row["doc_id"]: row for row in periodic_runs.run_digests(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 12, 1, 12000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[2]["collapsed_sha256"] and rows[2]["runs_sha256"]
