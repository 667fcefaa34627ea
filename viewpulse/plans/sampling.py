"""Approximate summaries and reproducible samples of the pull series.

Sketch aggregations (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) keep a fixed-size buffer per group and merge map-side, so a channel
or interval holding a third of all rows costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators.series import aligned, increment_intervals, increments_long, typed_pull_rows, video_series
from viewpulse.operators.stats import sample_flag
from viewpulse.plans.common import pulls_and_calendar
from viewpulse.sources.tables import read_table


def approx_distinct_videos_per_channel(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct videos per channel over all pulls (relative standard error ``rsd``)."""
    rows = read_table(spark, tables_dir, "video_pulls")
    return rows.groupBy("channel_id").agg(F.approx_count_distinct("video_id", rsd).cast("long").alias("videos_est"))


def approx_increment_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000, holdout: int = 1) -> DataFrame:
    """Median, 90th and 99th percentile of view increments per interval over aligned videos.

    Each value is an actual increment whose rank is within ``1/accuracy`` of the exact rank.
    """
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    indices = [p.snapshot_idx for p in pulls]
    series = aligned(video_series(typed_pull_rows(rows), indices, values=("view_count",)), indices)
    incs = increments_long(series, increment_intervals(pulls, holdout), counters=("view_count",))
    q = F.percentile_approx("view_inc", [0.5, 0.9, 0.99], accuracy)
    return (
        incs.where(F.col("view_inc").isNotNull())
        .groupBy("snapshot_idx")
        .agg(q.alias("q"))
        .select("snapshot_idx", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def sample_videos(spark: SparkSession, tables_dir: str, seed: int = 7, fraction: float = 0.1) -> DataFrame:
    """Every raw pull row of a reproducible one-in-ten sample of videos (chosen by a seeded hash of the id)."""
    rows = read_table(spark, tables_dir, "video_pulls")
    return rows.where(sample_flag("video_id", seed, fraction)).select("video_id", "snapshot_idx", "fetched_at", "view_count")


SAMPLE_VIDEOS_SQL = """
SELECT video_id, snapshot_idx, fetched_at, view_count FROM video_pulls
WHERE ('0x' || substr(md5('7:' || video_id), 1, 8))::BIGINT % 1000 < 100
"""
