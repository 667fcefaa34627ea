"""Text search, uncovered tags, ingest tracing and reports from CSV files; all small rows are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duckdb_rows
from viewpulse.functions.tags import parse_tag_list
from viewpulse.plans import catalog, discovery, growth, jobs, snapshot_files, text_search
from viewpulse.plans.history import clean_rows
from viewpulse.session import run_dir
from viewpulse.sources.files import SNAPSHOT_ORDER, STATS_SCHEMA, export_catalog_csv, read_stats_csv, write_csv
from viewpulse.sources.tables import read_table

VIDEOS = [
    ("a", "Rainy Night", "['piano', 'Café']", "deep sleep_music"),
    ("b", "Rainy night", "['piano', 'Café']", "deep sleep_music"),
    ("b", "Rainy night", "['piano', 'Café']", "deep sleep_music"),
    ("c", "night night NIGHT", "[]", None),
    ("d", None, None, None),
    ("e", "CAFÉ 24/7", None, "jazz, jazz & more jazz " * 30),
]


def plain_search(videos: dict[str, str], searches: list[str], k: int) -> list[tuple]:
    words = {video: re.findall(r"[^\W_]+", text.lower()) for video, text in videos.items()}
    average, found = sum(map(len, words.values())) / len(words), []
    for search in searches:
        scores = defaultdict(float)
        for term in set(re.findall(r"[^\W_]+", search.lower())):
            holders = sum(term in text for text in words.values())
            for video, text in words.items():
                if f := Counter(text)[term]:
                    rarity = math.log(1 + (len(words) - holders + 0.5) / (holders + 0.5))
                    scores[video] += rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(text) / average))
        best = sorted(scores, key=lambda video: (-round(scores[video], 6), video))[:k]
        found += [(search, rank, video, scores[video]) for rank, video in enumerate(best, 1)]
    return found


def test_search_ranks_like_a_plain_version_and_reuses_its_index(spark):
    columns = "video_id string, video_title string, video_tags string, video_description string"
    path = run_dir(spark, "test_index")
    text_search.write_index(spark.createDataFrame(VIDEOS, columns), path)
    texts = {row[0]: " ".join(re.sub(r"^\[|\]$", "", part or "") for part in row[1:]) for row in VIDEOS}
    for searches in (["rainy night piano", "Café jazz", "café café"], ["NIGHT 24", "no such word", "", "sleep"]):
        found = text_search.search_index(spark, path, searches, k=2)
        assert_same_rows(found.drop("video_title"), plain_search(texts, searches, 2))
    assert text_search.search_index(spark, path, []).count() == 0


def test_search_of_the_playlist(spark, sf0001):
    videos = read_table(spark, sf0001, "playlist_videos").select("*", parse_tag_list("video_tags").alias("list")).collect()
    texts = {r["video_id"]: " ".join([r["video_title"] or "", *(r["list"] or []), r["video_description"] or ""]) for r in videos}
    expected = plain_search(texts, list(text_search.SEARCHES), 20)
    assert_same_rows(text_search.text_search_job(spark, sf0001).drop("video_title"), expected)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_uncovered_tags_match_a_plain_count(spark, request, folder):
    tables = request.getfixturevalue(folder)
    spellings = [row["spelling"].lower() for row in read_table(spark, tables, "genre_keywords").collect()]
    other = {row["video_id"]: row["other"] for row in catalog.genre_catalog_job(spark, tables).collect()}
    tags = read_table(spark, tables, "playlist_videos").select("video_id", parse_tag_list("video_tags").alias("tags"))
    carried = {(row["video_id"], tag.lower()) for row in tags.collect() for tag in row["tags"] or []}
    videos, no_genre = Counter(), Counter()
    for video, tag in carried:
        if tag and not any(spelling in tag for spelling in spellings):
            videos[tag] += 1
            no_genre[tag] += other[video]
    assert_same_rows(discovery.genre_discovery_job(spark, tables), [(tag, n, no_genre[tag]) for tag, n in videos.items()])


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_ingest_tracing_matches_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(discovery.ingest_reconciliation_job(spark, tables), duckdb_rows(tables, discovery.INGEST_RECONCILIATION_SQL))


@pytest.fixture(scope="module")
def files(spark, sf0001):
    """The clean rows of every pull as one snapshot file each."""
    folder = run_dir(spark, "test_files")
    rows = clean_rows(read_table(spark, sf0001, "video_pulls"), [name for name in SNAPSHOT_ORDER if name != "video_id"]).checkpoint()
    for idx in range(7):
        export_catalog_csv(rows.where(F.col("snapshot_idx") == idx).drop("snapshot_idx"), f"{folder}/{idx}")
    return [f"{folder}/{idx}" for idx in range(7)]


def test_growth_from_files_equals_that_from_tables(spark, sf0001, files):
    out = run_dir(spark, "test_growth")
    found = snapshot_files.growth_from_files(spark, files, sf0001, out)
    assert_same_rows(found, duckdb_rows(sf0001, growth.GROWTH_SUMMARY_SQL))
    assert_same_rows(spark.read.parquet(f"{out}/days_increasing"), duckdb_rows(sf0001, growth.NEW_UPLOAD_SUMMARY_SQL))
    assert_same_rows(spark.read.parquet(f"{out}/tag_counts"), duckdb_rows(sf0001, catalog.TAG_FREQUENCY_SQL))
    stats = read_stats_csv(spark, f"{out}/stats")
    assert_same_rows(stats, duckdb_rows(sf0001, jobs.SNAPSHOT_ALIGNMENT_JOB_SQL))


def test_a_series_that_lacks_a_file_is_refused(spark, sf0001, files):
    with pytest.raises(ValueError, match="6 files for 7 pulls"):
        snapshot_files.growth_from_files(spark, files[:-1], sf0001)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        snapshot_files.growth_from_files(spark, [*files[:-1], files[-1] + "-missing"], sf0001)


def test_features_from_files_keep_large_counts_and_drop_bad_cells(spark, sf0001, files):
    path, out = run_dir(spark, "test_stats"), run_dir(spark, "test_features")
    wide = spark.createDataFrame(duckdb_rows(sf0001, jobs.SNAPSHOT_ALIGNMENT_JOB_SQL), STATS_SCHEMA)
    write_csv(wide, f"{path}/plain")
    found = snapshot_files.features_from_files(spark, f"{path}/plain", files[1], sf0001, out)
    assert_same_rows(found, duckdb_rows(sf0001, jobs.FEATURE_TABLE_JOB_SQL))
    assert_same_rows(spark.read.parquet(f"{out}/total_inc"), duckdb_rows(sf0001, growth.GROWTH_SUMMARY_SQL))
    assert_same_rows(spark.read.parquet(f"{out}/top_inc"), duckdb_rows(sf0001, growth.TOP_GROWTH_SUMMARY_SQL))
    odd_cells = wide.withColumns({"view22": F.lit("12.5"), "view23": F.lit("9000000000"), "view_24": F.lit("9000000007")})
    write_csv(odd_cells.toDF(*(f"c{k}" for k in range(len(wide.columns)))), f"{path}/odd")
    rows = snapshot_files.features_from_files(spark, f"{path}/odd", files[1], sf0001).collect()
    assert len(rows) == found.count()
    assert {(r["view22"], r["view_inc_23"], r["view_inc_24_noon"]) for r in rows} == {(None, None, 7)}
