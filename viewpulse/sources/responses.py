"""Saved API responses: search listings, video details and channel statistics.

Responses are stored as rows with a nested ``items`` array (declared schemas in
:mod:`viewpulse.sources.tables`). These functions flatten them with built-in
generators and pick, per key, the latest response, all inside aggregations
that run map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions import clean_title, date_before_t, duration_minutes
from viewpulse.operators.joins import lookup_join

VIDEO_KIND = "youtube#video"


def parse_digits(c: Column) -> Column:
    """Digit text to ``long``; anything else is NULL."""
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("long"))


def _latest() -> Column:
    """Ordering of responses: latest fetch first, ties to the larger response id."""
    return F.struct(F.col("fetched_at"), F.col("response_id"))


def flatten_search_pages(pages: DataFrame) -> DataFrame:
    """One row per listed video item of every saved page, repeats kept.

    ``pos`` is the item's 1-based place on its page. Playlist and channel items
    and empty pages give no rows; titles and publish times are unchanged.
    """
    items = pages.select(
        "response_id",
        "channel_id",
        "channel_seq",
        "page_no",
        "fetched_at",
        F.posexplode("items").alias("p", "item"),
    )
    return items.where((F.col("item.id.kind") == VIDEO_KIND) & F.col("item.id.videoId").isNotNull()).select(
        "response_id",
        "channel_id",
        "channel_seq",
        "page_no",
        "fetched_at",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("item.id.videoId").alias("video_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.publishedAt").alias("published_at"),
    )


def first_listing(hits: DataFrame) -> DataFrame:
    """The first listing of each video by channel order, page, fetch time, response and position.

    Titles lose every ``&amp;``; the upload date is the date before ``T`` of the
    publish time, without a time-zone shift. The minimum is taken map-side
    first, so a video listed many times is reduced before the shuffle.
    """
    first = hits.groupBy("video_id").agg(
        F.min(
            F.struct(
                "channel_seq", "page_no", "fetched_at", "response_id", "pos", "channel_id", "title", "published_at"
            )
        ).alias("f")
    )
    return first.select(
        "video_id",
        F.col("f.channel_id").alias("channel_id"),
        F.col("f.channel_seq").alias("channel_seq"),
        F.col("f.page_no").alias("page_no"),
        clean_title(F.col("f.title")).alias("video_title"),
        date_before_t(F.col("f.published_at")).alias("upload_date"),
    )


def video_details(responses: DataFrame) -> DataFrame:
    """One row per video whose latest statistics response has an item, with ingest defaults.

    Per (video, part) the latest response wins and only its first item counts.
    Views have no default; likes and comments default to 0, duration to 0.0
    minutes, tags to an empty list and the description to ''.
    """
    first = F.try_element_at(F.col("items"), F.lit(1))

    def latest_of(part: str, value: Column) -> Column:
        return F.max_by(
            F.struct(F.size("items").alias("n"), value.alias("v")),
            F.when(F.col("part") == part, _latest()),
        )

    per_video = responses.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
        latest_of("statistics", first["statistics"]).alias("s"),
        latest_of("contentDetails", first["contentDetails"]["duration"]).alias("d"),
        latest_of("snippet", first["snippet"]).alias("t"),
    )
    return per_video.where(F.col("s.n") > 0).select(
        "video_id",
        parse_digits(F.col("s.v.viewCount")).alias("view_count"),
        F.coalesce(parse_digits(F.col("s.v.likeCount")), F.lit(0).cast("long")).alias("like_count"),
        F.coalesce(parse_digits(F.col("s.v.commentCount")), F.lit(0).cast("long")).alias("comment_count"),
        F.coalesce(F.when(F.col("d.v").isNotNull(), duration_minutes(F.col("d.v"))), F.lit(0.0)).alias(
            "duration_count"
        ),
        F.coalesce(F.col("t.v.tags"), F.array().cast("array<string>")).alias("video_tags"),
        F.coalesce(F.col("t.v.description"), F.lit("")).alias("video_description"),
    )


def channel_subscribers(responses: DataFrame) -> DataFrame:
    """Each channel's subscriber count from its latest response; 0 when absent, hidden or not digits."""
    latest = responses.where(F.col("channel_id").isNotNull()).groupBy("channel_id").agg(
        F.max_by(F.try_element_at(F.col("items"), F.lit(1))["statistics"]["subscriberCount"], _latest()).alias("c")
    )
    return latest.select("channel_id", F.coalesce(parse_digits(F.col("c")), F.lit(0).cast("long")).alias("subscriber_count"))


SNAPSHOT_COLUMNS = [
    "channel_id",
    "video_id",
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


def assemble_snapshot(first_seen: DataFrame, details: DataFrame, channels: DataFrame) -> DataFrame:
    """The 11-column snapshot: each first listing with its details and its channel's subscribers.

    Both sides of the details join are keyed by ``video_id`` already, so the
    join reuses their partitioning. Channel statistics are a per-channel
    lookup joined left, hot channels spread, since one channel can own a large
    share of the videos; a channel without a response gets 0 subscribers.
    """
    joined = lookup_join(
        first_seen.join(details, "video_id", "inner"), channels, "channel_id", "left", spread_by=["video_id"]
    )
    return joined.select(
        *[
            F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) if c == "subscriber_count" else F.col(c)
            for c in SNAPSHOT_COLUMNS
        ]
    )
