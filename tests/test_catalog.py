"""Catalog features, tags, genres and search against reference SQL or brute force."""

from __future__ import annotations

import ast
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import assert_same_rows, duckdb_rows
from viewpulse.functions import duration_minutes, duration_minutes_without_days, parse_tag_list, word_count, piece_count
from viewpulse.plans import catalog

CASES = [
    (catalog.duration_minutes, catalog.DURATION_MINUTES_SQL),
    (catalog.keyword_counts, catalog.KEYWORD_COUNTS_SQL),
    (catalog.upload_age, catalog.UPLOAD_AGE_SQL),
    (catalog.filter_by_upload_date, catalog.FILTER_BY_UPLOAD_DATE_SQL),
    (catalog.filter_by_duration, catalog.FILTER_BY_DURATION_SQL),
    (catalog.filter_by_genre, catalog.FILTER_BY_GENRE_SQL),
    (catalog.search_videos, catalog.SEARCH_VIDEOS_SQL),
    (catalog.genre_catalog_job, catalog.GENRE_CATALOG_JOB_SQL),
    (catalog.tag_frequency, catalog.TAG_FREQUENCY_SQL),
    (catalog.top_tags, catalog.TOP_TAGS_SQL),
    (catalog.approx_heavy_tags, catalog.APPROX_HEAVY_TAGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables_dir), duckdb_rows(tables_dir, sql))


def _latest_pull_tags(tables_dir, idx):
    return duckdb_rows(
        tables_dir,
        f"""SELECT video_tags FROM video_pulls WHERE snapshot_idx = {idx} AND video_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) = 1""",
    )


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tag_frequency_equals_python_literal_parse(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = Counter()
    for (text,) in _latest_pull_tags(tables_dir, 1):
        if text is not None:
            expected.update(t.lower() for t in ast.literal_eval(text))
    got = {r["tag"]: r["tag_count"] for r in catalog.tag_frequency(spark, tables_dir).collect()}
    assert got == dict(expected)


def test_top_tags_ranks_by_count_then_tag(spark, sf001):
    rows = catalog.top_tags(spark, sf001, k=63).collect()
    counts = {r["tag"]: r["tag_count"] for r in catalog.tag_frequency(spark, sf001).collect()}
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:63]
    assert [(r["rank"], r["tag"], r["tag_count"]) for r in rows] == [(i + 1, t, c) for i, (t, c) in enumerate(want)]


def test_heavy_tags_are_the_tags_above_one_percent(spark, sf001):
    clean = duckdb_rows(
        sf001,
        """SELECT video_tags FROM video_pulls WHERE video_id IS NOT NULL AND snapshot_idx IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_idx ORDER BY fetched_at DESC) = 1""",
    )
    counts = Counter()
    for (text,) in clean:
        if text is not None:
            counts.update(t.lower() for t in ast.literal_eval(text))
    n = sum(counts.values())
    got = {r["tag"]: r["count_est"] for r in catalog.approx_heavy_tags(spark, sf001).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    for tag, est in got.items():
        assert counts[tag] >= 0.005 * n
        assert counts[tag] <= est <= counts[tag] + 0.001 * n


tag_text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(tag_text, max_size=6))
def test_parse_tag_list_inverts_python_printing(spark, tags):
    printed = repr(tags)
    (row,) = spark.createDataFrame([(printed,)], "t string").select(parse_tag_list("t").alias("p")).collect()
    assert row["p"] == tags


def test_parse_tag_list_edge_cases(spark):
    # Made-up tag texts: an escaped no-break space, quotes of both kinds, an empty list and NULL.
    rows = [("['xmas\\xa0mix', \"rock'n'roll\", '']",), ("[]",), (None,), ("['a\\\\b', 'it\\'s \"x\"']",)]
    got = [r["p"] for r in spark.createDataFrame(rows, "t string").select(parse_tag_list("t").alias("p")).collect()]
    assert got == [["xmas\xa0mix", "rock'n'roll", ""], [], None, ["a\\b", "it's \"x\""]]


@pytest.mark.parametrize(
    "text,minutes,legacy",
    [
        ("PT1H2M3S", 62.05, 62.05),
        ("PT45S", 0.75, 0.75),
        ("PT3M", 3.0, 3.0),
        ("PT10H", 600.0, 600.0),
        ("PT1H30S", 60.5, 60.5),
        ("P0D", 0.0, 0.0),
        ("", 0.0, 0.0),
        (None, 0.0, 0.0),
        ("P1DT2H3M4S", 1563.0 + 4 / 60, 3.0 + 4 / 60),
        ("P1DT3M4S", 1443.0 + 4 / 60, 4 / 60),
        ("62.05", 62.05, 0.0),
        ("np.float64(1.5)", 0.0, 0.0),
    ],
)
def test_duration_minutes(spark, text, minutes, legacy):
    (row,) = (
        spark.createDataFrame([(text,)], "d string")
        .select(duration_minutes("d").alias("m"), duration_minutes_without_days("d").alias("l"))
        .collect()
    )
    assert row["m"] == pytest.approx(minutes)
    assert row["l"] == pytest.approx(legacy)


@pytest.mark.parametrize(
    "text,words,pieces",
    [
        ("Christmas CHRISTMAS christmas!", 2, 1),
        ("a\xa0christmas", 1, 1),
        ("#christmas", 0, 1),
        ("", 0, 0),
        (None, 0, 0),
        ("['christmas christmas', 'Merry Christmas', 'pop']", 0, 2),
        ("christmas,pop", 0, 1),
        ("x\tchristmas\nchristmas\x1cchristmas", 3, 1),
    ],
)
def test_keyword_counts(spark, text, words, pieces):
    (row,) = (
        spark.createDataFrame([(text,)], "t string")
        .select(word_count("t", "christmas").alias("w"), piece_count("t", "christmas").alias("p"))
        .collect()
    )
    assert (row["w"], row["p"]) == (words, pieces)


@settings(max_examples=40, deadline=None)
@given(st.lists(tag_text, max_size=6))
def test_printed_tags_parse_back(spark, tags):
    from viewpulse.functions import format_tag_list

    df = spark.createDataFrame([(tags,)], "t array<string>")
    (row,) = df.select(format_tag_list("t").alias("p")).select(parse_tag_list("p").alias("back"), "p").collect()
    assert row["back"] == tags
    assert ast.literal_eval(row["p"]) == tags
