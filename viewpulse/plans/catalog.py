"""Catalog features, tag counts, genre labels and search.

Text features are computed per raw row with built-in expressions (one regular
expression scan each), then the latest row of a pull is picked per video. The
genre catalog is one projection over the playlist export: no join, no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions import (
    duration_minutes as minutes_expr,
)
from viewpulse.functions import (
    duration_minutes_without_days,
    parse_date,
    piece_count,
    upload_age_days,
    word_count,
)
from viewpulse.operators import genres as G
from viewpulse.operators import tags as T
from viewpulse.operators.series_rows import latest_rows
from viewpulse.plans.common import sql_minutes, sql_minutes_without_days, sql_tag_list
from viewpulse.session import run_dir
from viewpulse.sources.tables import read_table

KEYWORD = "christmas"
AS_OF = dt.date(2021, 12, 26)

# DuckDB pattern of white space for the reference SQL below.
_SPACE_SPLIT = r"'[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+'"


def _pull_rows(spark, tables_dir):
    return read_table(spark, tables_dir, "video_pulls")


def duration_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each playlist video's length in minutes, counting days, beside the value that drops them."""
    catalog = read_table(spark, tables_dir, "playlist_videos")
    return (
        catalog.where(F.col("video_id").isNotNull())
        .select(
            "video_id",
            minutes_expr("duration_count").alias("minutes"),
            duration_minutes_without_days("duration_count").alias("minutes_no_days"),
        )
        .distinct()
    )


DURATION_MINUTES_SQL = f"""
SELECT DISTINCT video_id, {sql_minutes('duration_count')} AS minutes,
       {sql_minutes_without_days('duration_count')} AS minutes_no_days
FROM playlist_videos WHERE video_id IS NOT NULL
"""


def keyword_counts(spark: SparkSession, tables_dir: str, keyword: str = KEYWORD, snapshot_idx: int = 1) -> DataFrame:
    """Occurrences of the keyword in each video's title, description and tags in one pull."""
    return latest_rows(
        _pull_rows(spark, tables_dir),
        snapshot_idx,
        {
            "title_count": word_count("video_title", keyword),
            "description_count": word_count("video_description", keyword),
            "tags_count": piece_count("video_tags", keyword),
        },
    )


KEYWORD_COUNTS_SQL = f"""
WITH clean AS (
  SELECT * FROM video_pulls WHERE snapshot_idx = 1 AND video_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) = 1
)
SELECT video_id,
  CAST(coalesce(len(list_filter(string_split_regex(lower(video_title), {_SPACE_SPLIT}), lambda x: x = 'christmas')), 0) AS INTEGER) AS title_count,
  CAST(coalesce(len(list_filter(string_split_regex(lower(video_description), {_SPACE_SPLIT}), lambda x: x = 'christmas')), 0) AS INTEGER) AS description_count,
  CAST(coalesce(len(list_filter(string_split(lower(video_tags), ','), lambda x: contains(x, 'christmas'))), 0) AS INTEGER) AS tags_count
FROM clean
"""


def upload_age(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, snapshot_idx: int = 1) -> DataFrame:
    """Days from each tracked video's upload date to ``as_of``; 100 when the date is missing."""
    return latest_rows(
        _pull_rows(spark, tables_dir), snapshot_idx, {"upload_days": upload_age_days("upload_date", as_of)}
    )


UPLOAD_AGE_SQL = """
WITH clean AS (
  SELECT * FROM video_pulls WHERE snapshot_idx = 1 AND video_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) = 1
)
SELECT video_id,
  CAST(coalesce(date_diff('day', CAST(TRY_STRPTIME(upload_date, '%Y-%m-%d') AS DATE), DATE '2021-12-26'), 100) AS INTEGER) AS upload_days
FROM clean
"""


def _pull_tags(spark, tables_dir, snapshot_idx):
    return latest_rows(_pull_rows(spark, tables_dir), snapshot_idx, ["video_tags"])


def tag_frequency(spark: SparkSession, tables_dir: str, snapshot_idx: int = 1) -> DataFrame:
    """How often each lower-cased tag occurs in the tag lists of one pull."""
    return T.tag_frequency(_pull_tags(spark, tables_dir, snapshot_idx))


def top_tags(spark: SparkSession, tables_dir: str, k: int = 63, min_count: int = 1, snapshot_idx: int = 1) -> DataFrame:
    """The most frequent tags of one pull, by falling count."""
    return T.top_tags(T.tag_frequency(_pull_tags(spark, tables_dir, snapshot_idx)), k, min_count)


def approx_heavy_tags(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Tags making up at least ``share`` of all tag occurrences over every clean row of every pull.

    The raw rows are read once: per-tag counts are aggregated map-side and
    checkpointed, and the total comes from those counts.
    """
    rows = _pull_rows(spark, tables_dir).where(F.col("video_id").isNotNull() & F.col("snapshot_idx").isNotNull())
    clean = rows.groupBy("video_id", "snapshot_idx").agg(F.max_by(F.col("video_tags"), F.col("fetched_at")).alias("video_tags"))
    counts = T.tag_frequency(clean).checkpoint()
    return T.heavy_tags(counts, share)


def _labelled_playlist(spark, tables_dir):
    catalog = read_table(spark, tables_dir, "playlist_videos")
    taxonomy = G.load_taxonomy(read_table(spark, tables_dir, "genre_keywords"))
    return G.label_genres(catalog, taxonomy)


def genre_catalog_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Label each playlist video with genre flags, ``other`` and a watch URL; write the genre catalog.

    The catalog is written as Parquet to ``output_dir`` (a fresh folder below the
    shared folder by default) and returned as read back from there.
    """
    out = output_dir or run_dir(spark, "genre_catalog") + "/genre_catalog"
    _labelled_playlist(spark, tables_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def filter_by_genre(spark: SparkSession, tables_dir: str, genres=("jazz", "lofi"), match: str = "any") -> DataFrame:
    """Playlist videos carrying any (or all) of the chosen genres."""
    labelled = _labelled_playlist(spark, tables_dir)
    return G.filter_by_genre(labelled, list(genres), match).select("video_id", *genres)


def filter_by_upload_date(spark: SparkSession, tables_dir: str, start="2020-01-01", end="2021-06-30") -> DataFrame:
    """Playlist videos uploaded within ``[start, end]``; a missing bound is open."""
    catalog = read_table(spark, tables_dir, "playlist_videos")
    return G.filter_by_upload_date(catalog, start, end).select("video_id", parse_date("upload_date").alias("upload_date"))


FILTER_BY_UPLOAD_DATE_SQL = """
SELECT video_id, CAST(TRY_STRPTIME(upload_date, '%Y-%m-%d') AS DATE) AS upload_date
FROM playlist_videos
WHERE CAST(TRY_STRPTIME(upload_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2021-06-30'
"""


def filter_by_duration(spark: SparkSession, tables_dir: str, lo=30, hi=180) -> DataFrame:
    """Playlist videos whose length in minutes lies in ``[lo, hi]``; a missing bound is open."""
    catalog = read_table(spark, tables_dir, "playlist_videos")
    return G.filter_by_duration(catalog, lo, hi).select("video_id", minutes_expr("duration_count").alias("duration_minutes"))


FILTER_BY_DURATION_SQL = f"""
SELECT video_id, {sql_minutes('duration_count')} AS duration_minutes
FROM playlist_videos
WHERE {sql_minutes('duration_count')} BETWEEN 30 AND 180
"""


def search_videos(
    spark: SparkSession,
    tables_dir: str,
    genres=("study",),
    start=None,
    end=None,
    lo=10,
    hi=None,
    sort_by: str = "view_count",
    k: int = 50,
) -> DataFrame:
    """Search the genre catalog by genres, upload dates and minutes, ranked by a counter."""
    labelled = _labelled_playlist(spark, tables_dir)
    hits = G.search(labelled, list(genres), "any", start, end, lo, hi, sort_by, k, keep=["video_title", "URL"])
    return hits.select("rank", "video_id", "video_title", sort_by, "URL")


_GENRE_HIT = (
    "EXISTS (SELECT 1 FROM genre_keywords g WHERE g.genre = '{genre}' "
    "AND contains(lower(p.video_tags), lower(g.spelling)))"
)

FILTER_BY_GENRE_SQL = f"""
SELECT video_id, jazz, lofi FROM (
  SELECT p.video_id,
         CASE WHEN {_GENRE_HIT.format(genre='jazz')} THEN 1 ELSE 0 END AS jazz,
         CASE WHEN {_GENRE_HIT.format(genre='lofi')} THEN 1 ELSE 0 END AS lofi
  FROM playlist_videos p
) WHERE jazz = 1 OR lofi = 1
"""

SEARCH_VIDEOS_SQL = f"""
WITH hits AS (
  SELECT DISTINCT p.* FROM playlist_videos p
  WHERE {_GENRE_HIT.format(genre='study')}
    AND TRY_STRPTIME(p.upload_date, '%Y-%m-%d') IS NOT NULL
    AND {sql_minutes('p.duration_count')} >= 10
)
SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, video_id) AS INTEGER) AS rank,
       video_id, video_title, v AS view_count, 'https://www.youtube.com/watch?v=' || video_id AS URL
FROM (SELECT *, TRY_CAST(NULLIF(regexp_extract(view_count, '^\\s*([0-9]+)(?:\\.[0-9]+)?\\s*$', 1), '') AS BIGINT) AS v FROM hits)
ORDER BY rank LIMIT 50
"""


# Genre names of the stored taxonomy, in its output order; the reference SQL
# below tests each against the taxonomy table.
_GENRES = ["lofi", "hiphop", "relax", "chill", "study", "jazz", "beat", "sleep", "meditation", "lounge", "cafe", "piano"]

GENRE_CATALOG_JOB_SQL = (
    "SELECT p.*, "
    + ", ".join(f"CASE WHEN {_GENRE_HIT.format(genre=g)} THEN 1 ELSE 0 END AS {g}" for g in _GENRES)
    + ", CASE WHEN "
    + " AND ".join(f"NOT {_GENRE_HIT.format(genre=g)}" for g in _GENRES)
    + " THEN 1 ELSE 0 END AS other, 'https://www.youtube.com/watch?v=' || p.video_id AS URL FROM playlist_videos p"
)


_PULL1_TAGS = f"""
WITH clean AS (
  SELECT video_tags FROM video_pulls WHERE snapshot_idx = 1 AND video_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) = 1
),
occurrences AS (SELECT lower(unnest({sql_tag_list('video_tags')})) AS tag FROM clean),
counts AS (SELECT tag, CAST(count(*) AS BIGINT) AS tag_count FROM occurrences GROUP BY tag)
"""

TAG_FREQUENCY_SQL = _PULL1_TAGS + "SELECT tag, tag_count FROM counts\n"

TOP_TAGS_SQL = (
    _PULL1_TAGS
    + """SELECT CAST(row_number() OVER (ORDER BY tag_count DESC, tag) AS INTEGER) AS rank, tag, tag_count
FROM counts ORDER BY rank LIMIT 63
"""
)

# Reference SQL: the counts here are exact, which is within the estimate's allowed error.
APPROX_HEAVY_TAGS_SQL = f"""
WITH clean AS (
  SELECT video_tags FROM video_pulls WHERE video_id IS NOT NULL AND snapshot_idx IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_idx ORDER BY fetched_at DESC) = 1
),
occurrences AS (SELECT lower(unnest({sql_tag_list('video_tags')})) AS tag FROM clean),
counts AS (SELECT tag, count(*) AS c FROM occurrences GROUP BY tag)
SELECT tag, CAST(c AS BIGINT) AS count_est FROM counts WHERE c >= 0.01 * (SELECT sum(c) FROM counts)
"""
