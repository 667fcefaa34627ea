"""From saved API responses to the catalog snapshot.

The crawl saved every search page, three detail responses per video and one
statistics response per channel. These jobs turn them into typed rows with
declared nested schemas, generators and per-key aggregations that pick the
latest response; nothing is fetched or looped over on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.session import run_dir
from viewpulse.sources import responses as R
from viewpulse.sources.files import export_catalog_csv
from viewpulse.sources.tables import read_table


def flatten_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed video item of every saved search page, repeats kept."""
    hits = R.flatten_search_pages(read_table(spark, tables_dir, "search_pages"))
    return hits.drop("fetched_at")


FLATTEN_SEARCH_PAGES_SQL = """
SELECT response_id, channel_id, channel_seq, page_no, CAST(pos AS INTEGER) AS pos,
       item.id.videoId AS video_id, item.snippet.title AS title, item.snippet.publishedAt AS published_at
FROM (SELECT response_id, channel_id, channel_seq, page_no,
             unnest(items) AS item, unnest(generate_series(1, len(items))) AS pos
      FROM search_pages)
WHERE item.id.kind = 'youtube#video' AND item.id.videoId IS NOT NULL
"""


def dedup_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl's hit list: each video's first listing, with cleaned title and upload date."""
    return R.first_listing(R.flatten_search_pages(read_table(spark, tables_dir, "search_pages")))


DEDUP_FIRST_SEEN_SQL = """
WITH hits AS (
  SELECT response_id, channel_id, channel_seq, page_no, fetched_at, pos,
         item.id.videoId AS video_id, item.snippet.title AS title, item.snippet.publishedAt AS published_at
  FROM (SELECT response_id, channel_id, channel_seq, page_no, fetched_at,
               unnest(items) AS item, unnest(generate_series(1, len(items))) AS pos
        FROM search_pages)
  WHERE item.id.kind = 'youtube#video' AND item.id.videoId IS NOT NULL
)
SELECT video_id, channel_id, channel_seq, page_no, replace(title, '&amp;', '') AS video_title,
       CAST(TRY_STRPTIME(split_part(published_at, 'T', 1), '%Y-%m-%d') AS DATE) AS upload_date
FROM hits
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY channel_seq, page_no, fetched_at, response_id, pos) = 1
"""


def extract_video_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's three detail responses combined into typed counters, duration, tags and description."""
    return R.video_details(read_table(spark, tables_dir, "video_details"))


def extract_channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's subscriber count from its latest saved response, or 0."""
    return R.channel_subscribers(read_table(spark, tables_dir, "channel_stats"))


EXTRACT_CHANNEL_STATS_SQL = """
SELECT channel_id,
       coalesce(CASE WHEN regexp_full_match(c, '[0-9]+') THEN TRY_CAST(c AS BIGINT) END, 0) AS subscriber_count
FROM (
  SELECT channel_id, items[1].statistics.subscriberCount AS c FROM channel_stats
  WHERE channel_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
"""


def snapshot_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11-column catalog snapshot of every listed video with a statistics item."""
    first_seen = R.first_listing(R.flatten_search_pages(read_table(spark, tables_dir, "search_pages")))
    details = R.video_details(read_table(spark, tables_dir, "video_details"))
    channels = R.channel_subscribers(read_table(spark, tables_dir, "channel_stats"))
    return R.assemble_snapshot(first_seen, details, channels)


def search_ingest_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the catalog snapshot from saved responses, write it as a table and as snapshot CSV.

    Writes ``snapshot`` (Parquet) and ``snapshot_csv`` below ``output_dir`` (a
    fresh folder below the shared folder by default) and returns the table as
    read back.
    """
    out = output_dir or run_dir(spark, "search_ingest")
    snapshot = snapshot_from_responses(spark, tables_dir)
    snapshot.write.mode("errorifexists").parquet(f"{out}/snapshot")
    written = spark.read.parquet(f"{out}/snapshot")
    export_catalog_csv(written, f"{out}/snapshot_csv", index=True)
    return written


def _details_sql() -> str:
    from viewpulse.plans.common import sql_minutes

    return f"""
latest AS (
  SELECT * FROM video_details WHERE video_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, part ORDER BY fetched_at DESC, response_id DESC) = 1
),
details AS (
  SELECT s.video_id,
         CASE WHEN regexp_full_match(s.items[1].statistics.viewCount, '[0-9]+')
              THEN TRY_CAST(s.items[1].statistics.viewCount AS BIGINT) END AS view_count,
         coalesce(CASE WHEN regexp_full_match(s.items[1].statistics.likeCount, '[0-9]+')
              THEN TRY_CAST(s.items[1].statistics.likeCount AS BIGINT) END, 0) AS like_count,
         coalesce(CASE WHEN regexp_full_match(s.items[1].statistics.commentCount, '[0-9]+')
              THEN TRY_CAST(s.items[1].statistics.commentCount AS BIGINT) END, 0) AS comment_count,
         CASE WHEN d.items[1].contentDetails.duration IS NULL THEN 0.0
              ELSE {sql_minutes('d.items[1].contentDetails.duration')} END AS duration_count,
         coalesce(t.items[1].snippet.tags, CAST([] AS VARCHAR[])) AS video_tags,
         coalesce(t.items[1].snippet.description, '') AS video_description
  FROM latest s
  LEFT JOIN latest d ON d.video_id = s.video_id AND d.part = 'contentDetails'
  LEFT JOIN latest t ON t.video_id = s.video_id AND t.part = 'snippet'
  WHERE s.part = 'statistics' AND len(s.items) > 0
)"""


EXTRACT_VIDEO_DETAILS_SQL = "WITH " + _details_sql() + "\nSELECT * FROM details\n"

SEARCH_INGEST_JOB_SQL = (
    "WITH "
    + _details_sql()
    + """,
hits AS ("""
    + DEDUP_FIRST_SEEN_SQL
    + """),
subs AS ("""
    + EXTRACT_CHANNEL_STATS_SQL
    + """)
SELECT h.channel_id, h.video_id, h.video_title, d.video_tags, d.video_description, h.upload_date,
       d.view_count, d.like_count, coalesce(s.subscriber_count, 0) AS subscriber_count, d.comment_count,
       d.duration_count
FROM hits h JOIN details d ON d.video_id = h.video_id LEFT JOIN subs s ON s.channel_id = h.channel_id
"""
)
