"""Reports from CSV files alone: one snapshot file per pull, or the wide statistics file and one snapshot."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions import duration_minutes, piece_count, upload_age_days, word_count
from viewpulse.operators.series import COUNTERS, SHORT, aligned, increment_intervals, increments_long, load_calendar, summarize_increments
from viewpulse.operators.tags import tag_frequency
from viewpulse.plans.growth import SUMMARY_COLUMNS, load_cohorts, summarize_cohorts
from viewpulse.plans.jobs import AS_OF, KEYWORD, cohort_rows_of_series, summarize_prediction_table, statistics_series, wide_statistics
from viewpulse.session import run_dir
from viewpulse.sources.files import STATS_COLUMNS, read_snapshot_csv, read_snapshot_series, read_stats_csv, write_csv
from viewpulse.sources.tables import read_table


def growth_from_files(spark: SparkSession, files: Sequence[str], tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Growth per interval from one snapshot CSV file per pull, named in the order of the pulls.

    The pull calendar and upload cohorts come from ``tables_dir``. Below ``output_dir`` (a fresh shared folder by default)
    go ``stats`` (wide statistics as CSV), ``days_increasing`` (new uploads) and ``tag_counts`` (of the second pull).
    A series that lacks a file, or has one too many, is refused before anything is written.
    """
    pulls = load_calendar(read_table(spark, tables_dir, "pull_calendar"))
    if len(files) != len(pulls):
        raise ValueError(f"the series has {len(files)} files for {len(pulls)} pulls")
    # Each file holds a video once, so no fetch time has to decide between rows.
    series = read_snapshot_series(spark, [(pull.label, path) for pull, path in zip(pulls, files)])
    place = F.element_at(F.lit([pull.snapshot_idx for pull in pulls]), F.col("snapshot_idx") + 1)
    rows = series.withColumns({"snapshot_idx": place, "fetched_at": F.timestamp_seconds(F.lit(0))})
    out = output_dir or run_dir(spark, "snapshot_files")
    cohorts = load_cohorts(spark, tables_dir)
    statistics_series(rows, pulls, cohorts).write.mode("errorifexists").parquet(f"{out}/series")
    videos = spark.read.parquet(f"{out}/series")
    write_csv(wide_statistics(rows, pulls, videos), f"{out}/stats")
    summarize_cohorts(cohort_rows_of_series(videos, cohorts)).write.parquet(f"{out}/days_increasing")
    tag_frequency(read_snapshot_csv(spark, files[1])).write.parquet(f"{out}/tag_counts")
    together = aligned(videos, [pull.snapshot_idx for pull in pulls])
    return summarize_increments(increments_long(together, increment_intervals(pulls))).select(*SUMMARY_COLUMNS)


def _counter_columns() -> dict[tuple[str, int], str]:
    """The statistics column of each counter and pull: after the id, every pull has views, likes and comments in this order."""
    counters = [name for name in STATS_COLUMNS if name not in ("video_id", "subscriber_count")]
    return {(COUNTERS[k % 3], k // 3): name for k, name in enumerate(counters)}


def features_from_files(
    spark: SparkSession,
    stats_file: str,
    snapshot_file: str,
    tables_dir: str,
    output_dir: str | None = None,
    keyword: str = KEYWORD,
    as_of: dt.date = AS_OF,
    k: int = 500,
) -> DataFrame:
    """The prediction table from the wide statistics CSV, read by position, and the second pull's snapshot CSV.

    It has one row per video in both files. Below ``output_dir`` (a fresh shared folder by default) go ``clearing_table``,
    ``total_inc`` and, for the ``k`` most viewed videos of the first pull, ``top_inc``. A counter that isn't a
    whole number is NULL, and so is every increment that needs it.
    """
    pulls = load_calendar(read_table(spark, tables_dir, "pull_calendar"))
    column = _counter_columns()
    texts = read_snapshot_csv(spark, snapshot_file).select(
        "video_id",
        upload_age_days("upload_date", as_of).alias("upload_days"),
        word_count("video_title", keyword).alias("title"),
        word_count("video_description", keyword).alias("description"),
        piece_count("video_tags", keyword).alias("tags"),
        duration_minutes("duration_count").alias("duration"),
    )
    stats = read_stats_csv(spark, stats_file)
    last = len(pulls) - 1
    increments = [
        (F.col(column[name, i]) - F.col(column[name, i - 1])).alias(f"{SHORT[name]}_inc_{pulls[i].inc_suffix}")
        for name in COUNTERS
        for i in range(1, last)
    ]
    firsts = [F.col(column[name, 0]).alias(alias) for name, alias in zip(COUNTERS, ("view22", "like_22", "comment_22"))]
    lasts = [F.col(column[name, last]).alias(f"{SHORT[name]}_26") for name in ("like_count", "comment_count", "view_count")]
    joined = texts.join(stats.select(*STATS_COLUMNS), "video_id")
    table = joined.select(*texts.columns, "subscriber_count", *firsts, *increments, *lasts)

    out = output_dir or run_dir(spark, "feature_files")
    table.write.mode("errorifexists").parquet(f"{out}/clearing_table")
    table = spark.read.parquet(f"{out}/clearing_table")
    summarize_prediction_table(table, pulls).write.parquet(f"{out}/total_inc")
    top = table.orderBy(F.col("view22").desc_nulls_last(), "video_id").limit(k)
    summarize_prediction_table(top, pulls).write.parquet(f"{out}/top_inc")
    return table
