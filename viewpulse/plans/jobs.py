"""The batch jobs that turn pulls into the statistics, feature and summary tables.

``snapshot_alignment_job`` lays the pulls side by side for videos present in
all of them and writes the new-upload summary and tag counts beside it.
``feature_table_job`` builds the prediction table (descriptive features of the
second pull, baseline counters, increments and final counters) and writes the
growth summaries beside it, computed from the written table so the pulls are
aggregated once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions import duration_minutes, piece_count, upload_age_days, word_count
from viewpulse.operators.series import (
    COUNTERS,
    SHORT,
    Pull,
    aligned,
    increment_intervals,
    latest_in_pull,
    mean,
    typed_pull_rows,
    typed_with_details,
    value_col,
    video_series,
)
from viewpulse.operators.tags import tag_frequency
from viewpulse.operators.series_rows import latest_rows
from viewpulse.plans.common import ALIGNED_CTE, CLEAN_SERIES_CTE, pulls_and_calendar
from viewpulse.plans.growth import cohort_of_row, load_cohorts, summarize_cohorts
from viewpulse.session import collect_small, run_dir

KEYWORD = "christmas"
AS_OF = dt.date(2021, 12, 26)


def require_all_pulls(rows: DataFrame, pulls: list[Pull]) -> None:
    """Refuse a series that lacks any pull of the calendar."""
    present = {r[0] for r in collect_small(rows.select("snapshot_idx").distinct(), 100_000, "pull list")}
    missing = [p.snapshot_idx for p in pulls if p.snapshot_idx not in present]
    if missing:
        raise ValueError(f"the series lacks pulls {missing}")


def wide_statistics(rows: DataFrame, pulls: list[Pull], series: DataFrame | None = None) -> DataFrame:
    """One row per video present in every pull: its counters per pull, named by the pull's suffix.

    ``subscriber_count`` comes from the first pull. One hash aggregation by
    ``video_id``; no join. ``series`` may be a per-video series already built
    with :func:`statistics_series`.
    """
    indices = [p.snapshot_idx for p in pulls]
    first = indices[0]
    if series is None:
        series = statistics_series(rows, pulls)
    cols = [F.col("video_id")]
    for p in pulls:
        cols += [F.col(value_col("view_count", p.snapshot_idx)).alias(f"view_{p.wide_suffix}")]
        cols += [F.col(value_col("like_count", p.snapshot_idx)).alias(f"like_{p.wide_suffix}")]
        if p.snapshot_idx == first:
            cols += [F.col("subscriber_count")]
        cols += [F.col(value_col("comment_count", p.snapshot_idx)).alias(f"comment_{p.wide_suffix}")]
    return aligned(series, indices).select(*cols)


def statistics_series(rows: DataFrame, pulls: list[Pull], cohorts: list | None = None) -> DataFrame:
    """Per video: counters per pull, first-pull subscribers and, for each measuring pull, the cohort it names."""
    indices = [p.snapshot_idx for p in pulls]
    keep = [cohort_of_row(cohorts).alias("cohort")] if cohorts else []
    typed = typed_pull_rows(rows, counters=(*COUNTERS, "subscriber_count"), keep=keep)
    extra = [latest_in_pull("subscriber_count", indices[0]).alias("subscriber_count")]
    for p in sorted({int(c["snapshot_idx"]) for c in cohorts or []}):
        extra.append(latest_in_pull("cohort", p).alias(f"cohort_{p}"))
    return video_series(typed, indices, extra=extra)


def cohort_rows_of_series(series: DataFrame, cohorts: list) -> DataFrame:
    """The videos of each upload day with their counters in the measuring pull, from a per-video series."""
    entries = [
        F.struct(
            F.when(F.col(f"cohort_{int(c['snapshot_idx'])}") == k, F.lit(c["label"])).alias("date"),
            *[F.col(value_col(n, int(c["snapshot_idx"]))).alias(n) for n in COUNTERS],
        )
        for k, c in enumerate(cohorts)
    ]
    return series.select(F.inline(F.array(*entries))).where(F.col("date").isNotNull())


def snapshot_alignment_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the wide statistics table, the new-upload summary and the tag counts of the second pull.

    Outputs go below ``output_dir`` (a fresh folder below the shared folder by
    default) as ``stats``, ``days_increasing`` and ``tag_counts``; the statistics
    table is returned as read back. The statistics and the upload summary come
    from one per-video aggregation, checkpointed once; the tag counts read only
    the second pull.
    """
    out = output_dir or run_dir(spark, "snapshot_alignment")
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    require_all_pulls(rows, pulls)
    cohorts = load_cohorts(spark, tables_dir)
    series = statistics_series(rows, pulls, cohorts).checkpoint()
    wide_statistics(rows, pulls, series).write.mode("errorifexists").parquet(f"{out}/stats")
    summarize_cohorts(cohort_rows_of_series(series, cohorts)).write.mode("errorifexists").parquet(f"{out}/days_increasing")
    tags = latest_rows(rows, pulls[1].snapshot_idx, ["video_tags"])
    tag_frequency(tags).write.mode("errorifexists").parquet(f"{out}/tag_counts")
    return spark.read.parquet(f"{out}/stats")


def _wide_sql() -> str:
    suffixes = [(0, "22"), (1, "23"), (2, "24"), (3, "24_23"), (4, "25_9"), (5, "25_17"), (6, "26")]
    cols = []
    for i, sfx in suffixes:
        cols.append(f"max(CASE WHEN c.snapshot_idx = {i} THEN c.view_count END) AS view_{sfx}")
        cols.append(f"max(CASE WHEN c.snapshot_idx = {i} THEN c.like_count END) AS like_{sfx}")
        if i == 0:
            cols.append("max(CASE WHEN c.snapshot_idx = 0 THEN c.subscriber_count END) AS subscriber_count")
        cols.append(f"max(CASE WHEN c.snapshot_idx = {i} THEN c.comment_count END) AS comment_{sfx}")
    return (
        "WITH "
        + CLEAN_SERIES_CTE
        + ","
        + ALIGNED_CTE
        + "\nSELECT c.video_id, "
        + ",\n       ".join(cols)
        + "\nFROM clean c JOIN aligned a ON c.video_id = a.video_id GROUP BY c.video_id\n"
    )


# Reference SQL of the statistics table, with the stored calendar's suffixes.
SNAPSHOT_ALIGNMENT_JOB_SQL = _wide_sql()


def _inc_name(counter: str, pull: Pull) -> str:
    return f"{SHORT[counter]}_inc_{pull.inc_suffix}"


def prediction_table(
    rows: DataFrame,
    pulls: list[Pull],
    keyword: str = KEYWORD,
    as_of: dt.date = AS_OF,
    text_pull: int = 1,
    holdout: int = 1,
) -> DataFrame:
    """The 28-column prediction table of aligned videos.

    Text features are computed per raw row as numbers and the latest row of the
    text pull is picked inside the same hash aggregation as the counters, so the
    whole table is one aggregation by ``video_id`` and a projection.
    """
    indices = [p.snapshot_idx for p in pulls]
    first, text_idx, last = indices[0], pulls[text_pull].snapshot_idx, indices[-1]
    features = {
        "upload_days": upload_age_days("upload_date", as_of),
        "title": word_count("video_title", keyword),
        "description": word_count("video_description", keyword),
        "tags": piece_count("video_tags", keyword),
        "duration": duration_minutes("duration_count"),
    }
    typed = typed_with_details(rows, text_idx, features, counters=(*COUNTERS, "subscriber_count"))
    extra = [latest_in_pull(n, text_idx).alias(n) for n in features]
    extra.append(latest_in_pull("subscriber_count", first).alias("subscriber_count"))
    series = aligned(video_series(typed, indices, extra=extra), indices)
    intervals = increment_intervals(pulls, holdout)
    incs: list[Column] = []
    for c in COUNTERS:
        for a, b in intervals:
            incs.append((F.col(value_col(c, b.snapshot_idx)) - F.col(value_col(c, a.snapshot_idx))).alias(_inc_name(c, b)))
    return series.select(
        "video_id",
        *features.keys(),
        "subscriber_count",
        F.col(value_col("view_count", first)).alias("view22"),
        F.col(value_col("like_count", first)).alias("like_22"),
        F.col(value_col("comment_count", first)).alias("comment_22"),
        *incs,
        F.col(value_col("like_count", last)).alias("like_26"),
        F.col(value_col("comment_count", last)).alias("comment_26"),
        F.col(value_col("view_count", last)).alias("view_26"),
    )


def prediction_table_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction table built from the stored pulls."""
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    return prediction_table(rows, pulls)


def summarize_prediction_table(table: DataFrame, pulls: list[Pull], holdout: int = 1) -> DataFrame:
    """The growth summary per interval, from the increment columns of a prediction table."""
    structs = [
        F.struct(
            F.lit(b.snapshot_idx).cast("int").alias("snapshot_idx"),
            F.lit(b.label).alias("date"),
            *[F.col(_inc_name(c, b)).alias(f"{SHORT[c]}_inc") for c in COUNTERS],
        )
        for _, b in increment_intervals(pulls, holdout)
    ]
    long = table.select(F.inline(F.array(*structs)))
    return (
        long.groupBy("snapshot_idx", "date")
        .agg(
            F.sum("view_inc").alias("sum_view"),
            F.max("view_inc").alias("max_view"),
            mean(F.col("view_inc")).alias("avg_view"),
            mean(F.col("like_inc")).alias("avg_like"),
            mean(F.col("comment_inc")).alias("avg_comment"),
        )
        .orderBy("snapshot_idx")
    )


def feature_table_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 500) -> DataFrame:
    """Write the prediction table, its growth summary and the top-``k`` growth summary.

    Outputs go below ``output_dir`` (a fresh folder below the shared folder by
    default) as ``clearing_table``, ``total_inc`` and ``top_inc``. The summaries
    are computed from the written prediction table.
    """
    out = output_dir or run_dir(spark, "feature_table")
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    prediction_table(rows, pulls).write.mode("errorifexists").parquet(f"{out}/clearing_table")
    table = spark.read.parquet(f"{out}/clearing_table")
    summarize_prediction_table(table, pulls).write.mode("errorifexists").parquet(f"{out}/total_inc")
    top = table.orderBy(F.col("view22").desc_nulls_last(), F.col("video_id").asc()).limit(k)
    summarize_prediction_table(top, pulls).write.mode("errorifexists").parquet(f"{out}/top_inc")
    return table


_SPACE_SPLIT = r"'[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+'"


def _feature_sql() -> str:
    from viewpulse.plans.common import sql_minutes

    incs = []
    labels = [(1, "23"), (2, "24_noon"), (3, "24_night"), (4, "25_noon"), (5, "25_night")]
    for c, short in (("view_count", "view"), ("like_count", "like"), ("comment_count", "comment")):
        for i, lab in labels:
            incs.append(
                f"max(CASE WHEN c.snapshot_idx = {i} THEN c.{c} END) - max(CASE WHEN c.snapshot_idx = {i - 1} THEN c.{c} END) AS {short}_inc_{lab}"
            )
    text = f"""
  max(CASE WHEN c.snapshot_idx = 1 THEN CAST(coalesce(date_diff('day', CAST(TRY_STRPTIME(c.upload_date, '%Y-%m-%d') AS DATE), DATE '2021-12-26'), 100) AS INTEGER) END) AS upload_days,
  max(CASE WHEN c.snapshot_idx = 1 THEN CAST(coalesce(len(list_filter(string_split_regex(lower(c.video_title), {_SPACE_SPLIT}), lambda x: x = 'christmas')), 0) AS INTEGER) END) AS title,
  max(CASE WHEN c.snapshot_idx = 1 THEN CAST(coalesce(len(list_filter(string_split_regex(lower(c.video_description), {_SPACE_SPLIT}), lambda x: x = 'christmas')), 0) AS INTEGER) END) AS description,
  max(CASE WHEN c.snapshot_idx = 1 THEN CAST(coalesce(len(list_filter(string_split(lower(c.video_tags), ','), lambda x: contains(x, 'christmas'))), 0) AS INTEGER) END) AS tags,
  max(CASE WHEN c.snapshot_idx = 1 THEN {sql_minutes('c.duration_count')} END) AS duration,
  max(CASE WHEN c.snapshot_idx = 0 THEN c.subscriber_count END) AS subscriber_count,
  max(CASE WHEN c.snapshot_idx = 0 THEN c.view_count END) AS view22,
  max(CASE WHEN c.snapshot_idx = 0 THEN c.like_count END) AS like_22,
  max(CASE WHEN c.snapshot_idx = 0 THEN c.comment_count END) AS comment_22,
  """
    tail = """,
  max(CASE WHEN c.snapshot_idx = 6 THEN c.like_count END) AS like_26,
  max(CASE WHEN c.snapshot_idx = 6 THEN c.comment_count END) AS comment_26,
  max(CASE WHEN c.snapshot_idx = 6 THEN c.view_count END) AS view_26
"""
    return (
        "WITH "
        + CLEAN_SERIES_CTE
        + ","
        + ALIGNED_CTE
        + "\nSELECT c.video_id,"
        + text
        + ",\n  ".join(incs)
        + tail
        + "FROM clean c JOIN aligned a ON c.video_id = a.video_id GROUP BY c.video_id\n"
    )


# Reference SQL of the prediction table.
FEATURE_TABLE_JOB_SQL = _feature_sql()
