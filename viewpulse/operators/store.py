"""The stored catalog's rules and the operations that keep it current.

The store holds one row per video with no NULLs. A pull is typed into the
store's columns, checked against the store's rules (bad rows are quarantined
with the rule they break), and merged: matched videos take the incoming
values but keep their stored upload date, new videos are inserted, and the
rest stay as they are. The merge is one full outer join on ``video_id`` with a
presence marker on each side, so an incoming NULL never hides behind
``coalesce`` and running it twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions import counter_is_valid, duration_minutes, parse_counter, parse_date

STORE_COLUMNS = [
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
TEXT_COLUMNS = ["channel_id", "video_title", "video_tags", "video_description"]
COUNT_COLUMNS = ["view_count", "like_count", "subscriber_count", "comment_count"]
# Counters that default to 0 when a stored row is written; views have no default.
DEFAULT_ZERO = ["like_count", "subscriber_count", "comment_count"]
MAX_KEY_LENGTH = 255

STORE_DDL = (
    "video_id STRING, channel_id STRING, video_title STRING, video_tags STRING, video_description STRING, "
    "upload_date DATE, view_count BIGINT, like_count BIGINT, subscriber_count BIGINT, comment_count BIGINT, "
    "duration_count DOUBLE"
)


def typed_pull(rows: DataFrame, snapshot_idx: int) -> DataFrame:
    """One row per video of pull ``snapshot_idx`` (latest fetch wins) in the store's columns and types."""
    picked = (
        rows.where((F.col("snapshot_idx") == snapshot_idx))
        .groupBy("video_id")
        .agg(F.max_by(F.struct(*[c for c in STORE_COLUMNS if c != "video_id"]), F.col("fetched_at")).alias("r"))
    )
    return picked.select(
        "video_id",
        *[F.col(f"r.{c}").alias(c) for c in TEXT_COLUMNS],
        parse_date(F.col("r.upload_date")).alias("upload_date"),
        *[parse_counter(F.col(f"r.{c}")).alias(c) for c in COUNT_COLUMNS],
        duration_minutes(F.col("r.duration_count")).alias("duration_count"),
    ).select(*STORE_COLUMNS)


def breaks(typed: DataFrame) -> Column:
    """The first store rule a typed incoming row breaks, or NULL."""
    return (
        F.when(F.col("video_id").isNull(), F.lit("null:video_id"))
        .when(F.length("video_id") > MAX_KEY_LENGTH, F.lit("key_too_long"))
        .when(F.col("view_count").isNull(), F.lit("null:view_count"))
        .when(F.col("upload_date").isNull(), F.lit("null:upload_date"))
    )


def split_valid(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that may enter the store with defaults filled, quarantined rows with the rule broken)."""
    checked = typed.withColumn("rule", breaks(typed))
    valid = with_store_defaults(checked.where(F.col("rule").isNull()).drop("rule"))
    return valid, checked.where(F.col("rule").isNotNull())


def with_store_defaults(df: DataFrame) -> DataFrame:
    """NULL likes, comments and subscribers become 0; NULL text becomes ''."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit("")).alias(c)
            if c in TEXT_COLUMNS
            else F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
            if c in DEFAULT_ZERO
            else F.col(c)
            for c in STORE_COLUMNS
        ]
    )


def upsert(stored: DataFrame, incoming: DataFrame, keep_stored=("upload_date",)) -> DataFrame:
    """Merge incoming rows into the stored ones by ``video_id``.

    Matched rows take every incoming column except ``keep_stored``; new rows are
    inserted; stored rows not seen stay unchanged. ``incoming`` must hold one
    row per video.
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in STORE_COLUMNS], F.lit(True).alias("_s"))
    i = incoming.select(*[F.col(c).alias(f"i_{c}") for c in STORE_COLUMNS], F.lit(True).alias("_i"))
    joined = s.join(i, F.col("s_video_id") == F.col("i_video_id"), "full_outer")
    out = []
    for c in STORE_COLUMNS:
        if c in keep_stored:
            value = F.when(F.col("_s").isNotNull(), F.col(f"s_{c}")).otherwise(F.col(f"i_{c}"))
        else:
            value = F.when(F.col("_i").isNotNull(), F.col(f"i_{c}")).otherwise(F.col(f"s_{c}"))
        out.append(value.alias(c))
    return joined.select(*out)


def existing_videos(incoming_ids: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming ids equal to a stored id (exact match: case and spaces matter)."""
    return incoming_ids.join(stored.select("video_id"), "video_id", "left_semi")


def new_videos(incoming_ids: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming ids with no equal stored id; with :func:`existing_videos` a partition of the incoming ids."""
    return incoming_ids.join(stored.select("video_id"), "video_id", "left_anti")


VALIDATED_COLUMNS = [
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


def rule_violations(raw: DataFrame) -> DataFrame:
    """``(video_id, rule)`` for every store rule broken by any raw row, before any dedup.

    Rules: ``null:<column>`` when a value is NULL or, for counters and the
    upload date, does not parse; ``duplicate_key`` when a video has several rows;
    ``key_too_long`` when its id exceeds 255 characters. Both aggregations run
    map-side first, so a video with many rows is reduced before the shuffle.
    """
    tests = []
    for c in VALIDATED_COLUMNS:
        bad = F.col(c).isNull()
        if c in COUNT_COLUMNS:
            bad = ~counter_is_valid(c)
        elif c == "upload_date":
            bad = parse_date(c).isNull()
        tests.append(F.when(bad, F.lit(f"null:{c}")))
    tests.append(F.when(F.length("video_id") > MAX_KEY_LENGTH, F.lit("key_too_long")))
    per_row = raw.select("video_id", F.explode(F.filter(F.array(*tests), lambda r: r.isNotNull())).alias("rule"))
    duplicates = (
        raw.groupBy("video_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("video_id", F.lit("duplicate_key").alias("rule"))
    )
    return per_row.unionByName(duplicates).distinct()


def change_audit(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """For stored videos seen again: counter changes and whether the incoming upload date differs."""
    s = stored.select("video_id", *[F.col(c).alias(f"s_{c}") for c in ("upload_date", "view_count", "like_count", "comment_count")])
    joined = incoming.join(s, "video_id", "inner")
    return joined.select(
        "video_id",
        (F.col("view_count") - F.col("s_view_count")).alias("view_delta"),
        (F.col("like_count") - F.col("s_like_count")).alias("like_delta"),
        (F.col("comment_count") - F.col("s_comment_count")).alias("comment_delta"),
        (F.col("upload_date").isNotNull() & ~F.col("upload_date").eqNullSafe(F.col("s_upload_date"))).alias(
            "date_conflict"
        ),
    )
