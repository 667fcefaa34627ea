"""The workload's stored tables and their declared schemas.

Each table is a Parquet dataset named ``<name>.parquet`` in one folder. Reading
with a declared schema keeps a job's types stable when a writer changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS, DT = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType(), DateType()

# Catalog columns shared by pulls, playlist exports and the store, in snapshot order.
CATALOG_TEXT_COLUMNS = [
    "video_id",
    "channel_id",
    "video_title",
    "video_tags",
    "video_description",
    "upload_date",
    "view_count",
    "like_count",
    "subscriber_count",
    "comment_count",
    "duration_count",
]

VIDEO_PULLS = _schema(
    ("video_id", S),
    ("snapshot_idx", I),
    ("fetched_at", TS),
    ("channel_id", S),
    ("video_title", S),
    ("video_tags", S),
    ("video_description", S),
    ("upload_date", S),
    ("view_count", S),
    ("like_count", S),
    ("subscriber_count", S),
    ("comment_count", S),
    ("duration_count", S),
)

PLAYLIST_VIDEOS = _schema(*[(c, S) for c in CATALOG_TEXT_COLUMNS])

VIDEO_STORE = _schema(
    ("video_id", S),
    ("channel_id", S),
    ("video_title", S),
    ("video_tags", S),
    ("video_description", S),
    ("upload_date", DT),
    ("view_count", L),
    ("like_count", L),
    ("subscriber_count", L),
    ("comment_count", L),
    ("duration_count", D),
)

SEARCH_ITEM = StructType(
    [
        StructField("kind", S),
        StructField("id", _schema(("kind", S), ("videoId", S), ("playlistId", S))),
        StructField("snippet", _schema(("title", S), ("publishedAt", S))),
    ]
)

SEARCH_PAGES = _schema(
    ("response_id", L),
    ("channel_id", S),
    ("channel_seq", I),
    ("page_no", I),
    ("fetched_at", TS),
    ("nextPageToken", S),
    ("items", ArrayType(SEARCH_ITEM)),
)

DETAILS_ITEM = StructType(
    [
        StructField("statistics", _schema(("viewCount", S), ("likeCount", S), ("commentCount", S))),
        StructField("contentDetails", _schema(("duration", S))),
        StructField("snippet", _schema(("tags", ArrayType(S)), ("description", S))),
    ]
)

VIDEO_DETAILS = _schema(
    ("response_id", L),
    ("video_id", S),
    ("part", S),
    ("fetched_at", TS),
    ("items", ArrayType(DETAILS_ITEM)),
)

CHANNEL_STATS = _schema(
    ("response_id", L),
    ("channel_id", S),
    ("fetched_at", TS),
    ("items", ArrayType(StructType([StructField("statistics", _schema(("subscriberCount", S), ("hiddenSubscriberCount", BooleanType())))]))),
)

PULL_CALENDAR = _schema(
    ("snapshot_idx", I),
    ("label", S),
    ("pulled_at", TS),
    ("pull_day", DT),
    ("wide_suffix", S),
    ("inc_suffix", S),
)

UPLOAD_COHORTS = _schema(("upload_day", DT), ("label", S), ("snapshot_idx", I))

GENRE_KEYWORDS = _schema(("genre", S), ("spelling", S), ("genre_order", I))

SCHEMAS: dict[str, StructType] = {
    "video_pulls": VIDEO_PULLS,
    "playlist_videos": PLAYLIST_VIDEOS,
    "video_store": VIDEO_STORE,
    "search_pages": SEARCH_PAGES,
    "video_details": VIDEO_DETAILS,
    "channel_stats": CHANNEL_STATS,
    "pull_calendar": PULL_CALENDAR,
    "upload_cohorts": UPLOAD_COHORTS,
    "genre_keywords": GENRE_KEYWORDS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


RESPONSE_SCHEMAS = {name: SCHEMAS[name] for name in ("search_pages", "video_details", "channel_stats")}


def read_json_responses(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Saved API responses kept as JSON lines, read with the declared nested schema of ``kind``.

    ``kind`` is ``search_pages``, ``video_details`` or ``channel_stats``. Fields the
    schema does not name are ignored; missing ones read as NULL.
    """
    return spark.read.schema(RESPONSE_SCHEMAS[kind]).json(path)
