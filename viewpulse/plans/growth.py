"""Growth reports over the pull series.

Each function reads the stored tables from ``tables_dir`` and returns the report
as a DataFrame. All of them share one plan shape: parse counters per raw row,
one hash aggregation by ``video_id`` that keeps the latest row of each pull and
lays pulls side by side, then per-video column arithmetic and a small final
aggregation. The reference SQL beside each report states the same result for
DuckDB over tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions import parse_date, word_count
from viewpulse.operators.genres import OTHER, genre_flags, load_taxonomy
from viewpulse.operators.series import (
    COUNTERS,
    MAX_WIDE_PULLS,
    increments_long_form,
    SHORT,
    aligned,
    increment_intervals,
    latest_in_pull,
    increments_long,
    mean,
    seen_col,
    summarize_increments,
    top_by_views,
    typed_pull_rows,
    typed_with_details,
    value_col,
    video_series,
    with_rank,
)
from viewpulse.plans.common import ALIGNED_CTE, CLEAN_SERIES_CTE, INCREMENTS_CTE, pulls_and_calendar, sql_tag_list
from viewpulse.session import collect_small
from viewpulse.sources.tables import read_table

SUMMARY_COLUMNS = ["snapshot_idx", "date", "sum_view", "max_view", "avg_view", "avg_like", "avg_comment"]


def _aligned_series(spark, tables_dir):
    """Counters of the videos present in every pull, one row per video, and the pulls in order."""
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    indices = [p.snapshot_idx for p in pulls]
    series = aligned(video_series(typed_pull_rows(rows), indices), indices)
    return series, pulls


def _increments(spark, tables_dir, holdout: int, max_wide_pulls: int):
    """Increments of aligned videos, laid out wide for a short series and long for a long one."""
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    if len(pulls) > max_wide_pulls:
        return increments_long_form(rows, pulls, holdout)
    indices = [p.snapshot_idx for p in pulls]
    series = aligned(video_series(typed_pull_rows(rows), indices), indices)
    return increments_long(series, increment_intervals(pulls, holdout))


def growth_summary(spark: SparkSession, tables_dir: str, holdout: int = 1, max_wide_pulls: int = MAX_WIDE_PULLS) -> DataFrame:
    """How much views, likes and comments of aligned videos grew in each interval between pulls."""
    incs = _increments(spark, tables_dir, holdout, max_wide_pulls)
    return summarize_increments(incs).select(*SUMMARY_COLUMNS).orderBy("snapshot_idx")


GROWTH_SUMMARY_SQL = (
    "WITH "
    + CLEAN_SERIES_CTE
    + ","
    + ALIGNED_CTE
    + ","
    + INCREMENTS_CTE
    + r"""
SELECT i.snapshot_idx, k.label AS date,
       CAST(sum(i.view_inc) AS BIGINT) AS sum_view, max(i.view_inc) AS max_view,
       avg(i.view_inc) AS avg_view, avg(i.like_inc) AS avg_like, avg(i.comment_inc) AS avg_comment
FROM inc i JOIN pull_calendar k ON i.snapshot_idx = k.snapshot_idx
GROUP BY i.snapshot_idx, k.label
ORDER BY i.snapshot_idx
"""
)


def top_growth_summary(spark: SparkSession, tables_dir: str, k: int = 500, holdout: int = 1) -> DataFrame:
    """The growth summary over the ``k`` aligned videos with the most first-pull views, chosen once."""
    series, pulls = _aligned_series(spark, tables_dir)
    cohort = top_by_views(series, pulls[0].snapshot_idx, k)
    incs = increments_long(cohort, increment_intervals(pulls, holdout))
    return summarize_increments(incs).select(*SUMMARY_COLUMNS).orderBy("snapshot_idx")


TOP_GROWTH_SUMMARY_SQL = (
    "WITH "
    + CLEAN_SERIES_CTE
    + ","
    + r"""
aligned_all AS (
  SELECT video_id FROM clean
  WHERE snapshot_idx IN (SELECT snapshot_idx FROM pull_calendar)
  GROUP BY video_id
  HAVING count(*) = (SELECT count(*) FROM pull_calendar)
),
aligned AS (
  SELECT c.video_id FROM clean c JOIN aligned_all a ON c.video_id = a.video_id
  WHERE c.snapshot_idx = (SELECT min(snapshot_idx) FROM pull_calendar)
  ORDER BY c.view_count DESC NULLS LAST, c.video_id
  LIMIT 500
),"""
    + INCREMENTS_CTE
    + r"""
SELECT i.snapshot_idx, k.label AS date,
       CAST(sum(i.view_inc) AS BIGINT) AS sum_view, max(i.view_inc) AS max_view,
       avg(i.view_inc) AS avg_view, avg(i.like_inc) AS avg_like, avg(i.comment_inc) AS avg_comment
FROM inc i JOIN pull_calendar k ON i.snapshot_idx = k.snapshot_idx
GROUP BY i.snapshot_idx, k.label
ORDER BY i.snapshot_idx
"""
)


def counter_increments(
    spark: SparkSession, tables_dir: str, holdout: int = 1, max_wide_pulls: int = MAX_WIDE_PULLS
) -> DataFrame:
    """Per aligned video and interval, the change of each counter between adjacent pulls."""
    incs = _increments(spark, tables_dir, holdout, max_wide_pulls)
    return incs.select("video_id", "snapshot_idx", "view_inc", "like_inc", "comment_inc")


COUNTER_INCREMENTS_SQL = (
    "WITH "
    + CLEAN_SERIES_CTE
    + ","
    + ALIGNED_CTE
    + ","
    + INCREMENTS_CTE
    + r"""
SELECT video_id, snapshot_idx, view_inc, like_inc, comment_inc FROM inc
"""
)


def top_by_baseline(spark: SparkSession, tables_dir: str, k: int = 500) -> DataFrame:
    """The ``k`` aligned videos with the most views in the first pull, ranked."""
    series, pulls = _aligned_series(spark, tables_dir)
    first = pulls[0].snapshot_idx
    top = top_by_views(series, first, k).select("video_id", F.col(value_col("view_count", first)).alias("view_count"))
    ranked = with_rank(top, [F.col("view_count").desc_nulls_last(), F.col("video_id").asc()])
    return ranked.select("rank", "video_id", "view_count")


TOP_BY_BASELINE_SQL = (
    "WITH "
    + CLEAN_SERIES_CTE
    + ","
    + ALIGNED_CTE
    + r"""
SELECT CAST(row_number() OVER (ORDER BY c.view_count DESC NULLS LAST, c.video_id) AS INTEGER) AS rank,
       c.video_id, c.view_count
FROM clean c JOIN aligned a ON c.video_id = a.video_id
WHERE c.snapshot_idx = (SELECT min(snapshot_idx) FROM pull_calendar)
ORDER BY rank
LIMIT 500
"""
)


def _growth_parts(pulls, holdout: int, counter: str) -> tuple[Column, Column]:
    """Sum of a video's non-NULL increments (NULL if none) and how many there are."""
    incs = [
        F.col(value_col(counter, b.snapshot_idx)) - F.col(value_col(counter, a.snapshot_idx))
        for a, b in increment_intervals(pulls, holdout)
    ]
    n = sum((F.when(x.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for x in incs), F.lit(0))
    total = sum((F.coalesce(x, F.lit(0)) for x in incs), F.lit(0).cast("long"))
    return F.when(n > 0, total), n


def channel_growth_summary(spark: SparkSession, tables_dir: str, holdout: int = 1) -> DataFrame:
    """Per channel: its aligned videos and how much their counters grew over the intervals.

    A video's channel is the one of its first-pull row. The final aggregation is
    by channel and runs map-side first, so a channel owning many videos is
    reduced before the shuffle.
    """
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    indices = [p.snapshot_idx for p in pulls]
    channel = latest_in_pull("channel_id", pulls[0].snapshot_idx).alias("channel_id")
    typed = typed_with_details(rows, pulls[0].snapshot_idx, {"channel_id": F.col("channel_id")})
    series = video_series(typed, indices, extra=[channel])
    per_video = aligned(series, indices).select(
        "channel_id",
        *[
            part.alias(f"{SHORT[c]}_{name}")
            for c in COUNTERS
            for name, part in zip(("growth", "n"), _growth_parts(pulls, holdout, c))
        ],
    )
    return per_video.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("view_growth").alias("view_growth"),
        F.sum("like_growth").alias("like_growth"),
        F.sum("comment_growth").alias("comment_growth"),
        F.try_divide(F.sum("view_growth").cast("double"), F.sum("view_n").cast("double")).alias("avg_view_growth"),
    )


CHANNEL_GROWTH_SUMMARY_SQL = (
    "WITH "
    + CLEAN_SERIES_CTE
    + ","
    + ALIGNED_CTE
    + ","
    + INCREMENTS_CTE
    + r""",
chan AS (
  SELECT c.video_id, c.channel_id FROM clean c JOIN aligned a ON c.video_id = a.video_id
  WHERE c.snapshot_idx = (SELECT min(snapshot_idx) FROM pull_calendar)
)
SELECT ch.channel_id, CAST(count(DISTINCT ch.video_id) AS BIGINT) AS videos,
       CAST(sum(i.view_inc) AS BIGINT) AS view_growth,
       CAST(sum(i.like_inc) AS BIGINT) AS like_growth,
       CAST(sum(i.comment_inc) AS BIGINT) AS comment_growth,
       sum(i.view_inc) / count(i.view_inc) AS avg_view_growth
FROM chan ch JOIN inc i ON ch.video_id = i.video_id
GROUP BY ch.channel_id
"""
)


def top_growing_videos(spark: SparkSession, tables_dir: str, k: int = 100, holdout: int = 1) -> DataFrame:
    """The ``k`` aligned videos whose views grew most from the first to the last measured pull."""
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    indices = [p.snapshot_idx for p in pulls]
    first, last = pulls[0].snapshot_idx, pulls[len(pulls) - 1 - holdout].snapshot_idx
    series = aligned(video_series(typed_pull_rows(rows), indices, values=("view_count",)), indices)
    growth = (F.col(value_col("view_count", last)) - F.col(value_col("view_count", first))).alias("growth")
    order = [F.col("growth").desc(), F.col("video_id").asc()]
    top = series.select("video_id", growth).where(F.col("growth").isNotNull()).orderBy(*order).limit(k)
    channel = F.max_by(F.col("channel_id"), F.when(F.col("snapshot_idx") == first, F.col("fetched_at")))
    # The channel is looked up for the k winners only: a semi join keeps the scan
    # side small before its aggregation, and k rows are a proven broadcast size.
    chans = (
        rows.where(F.col("snapshot_idx") == first)
        .join(F.broadcast(top.select("video_id")), "video_id", "left_semi")
        .groupBy("video_id")
        .agg(channel.alias("channel_id"))
    )
    ranked = with_rank(top, order)
    return ranked.join(chans, "video_id", "left").select("rank", "video_id", "channel_id", "growth")


TOP_GROWING_VIDEOS_SQL = (
    "WITH "
    + CLEAN_SERIES_CTE
    + ","
    + ALIGNED_CTE
    + r""",
g AS (
  SELECT a.video_id, c0.channel_id, c5.view_count - c0.view_count AS growth
  FROM aligned a
  JOIN clean c0 ON c0.video_id = a.video_id AND c0.snapshot_idx = (SELECT min(snapshot_idx) FROM pull_calendar)
  JOIN clean c5 ON c5.video_id = a.video_id AND c5.snapshot_idx = (SELECT max(snapshot_idx) FROM pull_calendar) - 1
)
SELECT CAST(row_number() OVER (ORDER BY growth DESC, video_id) AS INTEGER) AS rank, video_id, channel_id, growth
FROM g WHERE growth IS NOT NULL
ORDER BY rank LIMIT 100
"""
)


FALLING_COUNTER_NAMES = {"view_count": "views", "like_count": "likes", "comment_count": "comments"}


def falling_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every video, interval and counter where a cumulative counter fell between consecutive present pulls.

    No alignment: a video missing from a pull is compared across the gap.
    """
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    indices = [p.snapshot_idx for p in pulls]
    series = video_series(typed_pull_rows(rows), indices)
    present = F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(i).cast("int").alias("idx"),
                    F.col(seen_col(i)).alias("seen"),
                    *[F.col(value_col(c, i)).alias(c) for c in COUNTERS],
                )
                for i in indices
            ]
        ),
        lambda x: x["seen"].isNotNull(),
    )
    pairs = series.select(
        "video_id",
        F.explode(
            F.transform(
                F.when(F.size(present) >= 2, F.sequence(F.lit(2), F.size(present))),
                lambda k: F.struct(F.element_at(present, k - 1).alias("prev"), F.element_at(present, k).alias("cur")),
            )
        ).alias("pair"),
    )
    drops = pairs.select(
        "video_id",
        F.col("pair.cur.idx").alias("snapshot_idx"),
        F.col("pair.prev.idx").alias("prev_idx"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("counter"),
                        (F.col(f"pair.prev.{c}") - F.col(f"pair.cur.{c}")).alias("drop"),
                    )
                    for c, name in FALLING_COUNTER_NAMES.items()
                ]
            )
        ),
    )
    return drops.where(F.col("drop") > 0)


FALLING_COUNTERS_SQL = (
    "WITH "
    + CLEAN_SERIES_CTE
    + r""",
steps AS (
  SELECT video_id, snapshot_idx,
         lag(snapshot_idx) OVER w AS prev_idx,
         lag(view_count) OVER w - view_count AS views,
         lag(like_count) OVER w - like_count AS likes,
         lag(comment_count) OVER w - comment_count AS comments
  FROM clean
  WHERE snapshot_idx IN (SELECT snapshot_idx FROM pull_calendar)
  WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_idx)
)
SELECT video_id, snapshot_idx, prev_idx, counter, "drop" FROM (
  SELECT video_id, snapshot_idx, prev_idx, 'views' AS counter, views AS "drop" FROM steps
  UNION ALL SELECT video_id, snapshot_idx, prev_idx, 'likes', likes FROM steps
  UNION ALL SELECT video_id, snapshot_idx, prev_idx, 'comments', comments FROM steps
) WHERE prev_idx IS NOT NULL AND "drop" > 0
"""
)


# Upload cohorts are a short list of days; more rows than this means a wrong input.
MAX_COHORTS = 10_000


def load_cohorts(spark: SparkSession, tables_dir: str) -> list:
    """Upload cohorts (day, label, measuring pull) as a short list, guarded in size."""
    cohorts = collect_small(read_table(spark, tables_dir, "upload_cohorts"), MAX_COHORTS, "upload cohorts")
    return [c for c in cohorts if c["upload_day"] is not None and c["snapshot_idx"] is not None]


def cohort_of_row(cohorts: list) -> Column:
    """Per raw row: the index of the cohort whose day its upload date text names in that cohort's pull, else NULL."""
    cohort_id = F.lit(None).cast("int")
    for k, c in reversed(list(enumerate(cohorts))):
        hit = (F.col("upload_date") == F.lit(c["upload_day"].isoformat())) & (F.col("snapshot_idx") == F.lit(int(c["snapshot_idx"])))
        cohort_id = F.when(hit, F.lit(k)).otherwise(cohort_id)
    return cohort_id


def summarize_cohorts(cohort_rows: DataFrame) -> DataFrame:
    """Per upload day: videos and their counters in the measuring pull."""
    return (
        cohort_rows.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("video_count"),
            F.sum("view_count").alias("sum_view"),
            F.max("view_count").alias("max_view"),
            mean(F.col("view_count")).alias("avg_view"),
            mean(F.col("like_count")).alias("avg_like"),
            mean(F.col("comment_count")).alias("avg_comment"),
        )
        .orderBy("date")
    )


def _cohort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of the measuring pulls whose upload date text names a cohort day, with the day's label.

    The cohort a raw row would fall in is computed per row as a small integer,
    so picking each (video, pull)'s latest row stays a hash aggregation.
    """
    cohorts = load_cohorts(spark, tables_dir)
    rows = read_table(spark, tables_dir, "video_pulls")
    measuring = sorted({int(c["snapshot_idx"]) for c in cohorts})
    typed = typed_pull_rows(rows.where(F.col("snapshot_idx").isin(measuring)), keep=(cohort_of_row(cohorts).alias("cohort"),))
    latest = typed.groupBy("video_id", "snapshot_idx").agg(
        *[F.max_by(F.col(c), F.col("fetched_at")).alias(c) for c in ("cohort", *COUNTERS)]
    )
    label = F.lit(None).cast("string")
    for k, c in enumerate(cohorts):
        label = F.when(F.col("cohort") == k, F.lit(c["label"])).otherwise(label)
    return latest.where(F.col("cohort").isNotNull()).select(label.alias("date"), "video_id", "snapshot_idx", *COUNTERS)


def select_upload_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The videos of each upload day as seen in the pull that measures that day, with typed counters."""
    return _cohort_rows(spark, tables_dir)


COHORT_ROWS_CTE = (
    CLEAN_SERIES_CTE
    + r""",
cohort_rows AS (
  SELECT u.label AS date, c.video_id, c.snapshot_idx, c.view_count, c.like_count, c.comment_count
  FROM clean c JOIN upload_cohorts u
    ON c.upload_date = strftime(u.upload_day, '%Y-%m-%d') AND c.snapshot_idx = u.snapshot_idx
)"""
)

SELECT_UPLOAD_COHORTS_SQL = "WITH " + COHORT_ROWS_CTE + "\nSELECT * FROM cohort_rows\n"


def new_upload_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload day: how many videos were uploaded and their cumulative counters in the measuring pull."""
    return summarize_cohorts(_cohort_rows(spark, tables_dir))


NEW_UPLOAD_SUMMARY_SQL = (
    "WITH "
    + COHORT_ROWS_CTE
    + r"""
SELECT date, CAST(count(*) AS BIGINT) AS video_count, CAST(sum(view_count) AS BIGINT) AS sum_view,
       max(view_count) AS max_view, avg(view_count) AS avg_view, avg(like_count) AS avg_like,
       avg(comment_count) AS avg_comment
FROM cohort_rows GROUP BY date ORDER BY date
"""
)


def cohort_growth_curve(spark: SparkSession, tables_dir: str, from_upload_day: bool = False) -> DataFrame:
    """For videos uploaded during the series: videos, total and mean views per upload day and pull.

    Every pull in which such a video has a row counts. With ``from_upload_day``
    only pulls dated on or after the upload day do (a pull fetched after
    midnight can carry a video whose upload date is the next day).
    """
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    days = [p.pull_day for p in pulls if p.pull_day is not None]
    first_day, last_day = min(days), max(days)
    typed = typed_pull_rows(
        rows.where(F.col("snapshot_idx").isin([p.snapshot_idx for p in pulls])),
        counters=("view_count",),
        keep=(parse_date("upload_date").alias("upload_day"),),
    )
    latest = typed.groupBy("video_id", "snapshot_idx").agg(
        F.max_by(F.col("upload_day"), F.col("fetched_at")).alias("upload_day"),
        F.max_by(F.col("view_count"), F.col("fetched_at")).alias("view_count"),
    )
    label = None
    for p in pulls:
        hit = F.col("snapshot_idx") == F.lit(p.snapshot_idx)
        label = F.when(hit, F.lit(p.label)) if label is None else label.when(hit, F.lit(p.label))
    in_series = latest.where(F.col("upload_day").between(F.lit(first_day), F.lit(last_day)))
    if from_upload_day:
        pull_day = F.lit(None).cast("date")
        for p in pulls:
            pull_day = F.when(F.col("snapshot_idx") == p.snapshot_idx, F.lit(p.pull_day)).otherwise(pull_day)
        in_series = in_series.where(pull_day >= F.col("upload_day"))
    return (
        in_series.groupBy("upload_day", "snapshot_idx")
        .agg(
            F.count(F.lit(1)).alias("videos"),
            F.sum("view_count").alias("sum_view"),
            mean(F.col("view_count")).alias("avg_view"),
        )
        .select("upload_day", "snapshot_idx", label.alias("label"), "videos", "sum_view", "avg_view")
    )


COHORT_GROWTH_CURVE_SQL = (
    "WITH "
    + CLEAN_SERIES_CTE
    + r""",
days AS (
  SELECT TRY_CAST(TRY_STRPTIME(upload_date, '%Y-%m-%d') AS DATE) AS upload_day, snapshot_idx, view_count
  FROM clean WHERE snapshot_idx IN (SELECT snapshot_idx FROM pull_calendar)
)
SELECT d.upload_day, d.snapshot_idx, k.label, CAST(count(*) AS BIGINT) AS videos,
       CAST(sum(d.view_count) AS BIGINT) AS sum_view, avg(d.view_count) AS avg_view
FROM days d JOIN pull_calendar k ON d.snapshot_idx = k.snapshot_idx
WHERE d.upload_day BETWEEN (SELECT min(pull_day) FROM pull_calendar) AND (SELECT max(pull_day) FROM pull_calendar)
GROUP BY d.upload_day, d.snapshot_idx, k.label
"""
)


def genre_growth_summary(spark: SparkSession, tables_dir: str, holdout: int = 1) -> DataFrame:
    """Per genre (and ``other``): aligned videos carrying it and how much their views grew.

    Flags come from each video's first-pull tag text; they are computed per raw
    row as integers so the latest first-pull value is picked inside the same
    hash aggregation as the counters.
    """
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    taxonomy = load_taxonomy(read_table(spark, tables_dir, "genre_keywords"))
    indices = [p.snapshot_idx for p in pulls]
    first = pulls[0].snapshot_idx
    names = [*taxonomy.keys(), OTHER]
    found = dict(zip(names, genre_flags(F.col("video_tags"), taxonomy)))
    typed = typed_with_details(rows, first, found, counters=("view_count",))
    flags = [latest_in_pull(g, first).alias(g) for g in names]
    series = aligned(video_series(typed, indices, values=("view_count",), extra=flags), indices)
    growth, n = _growth_parts(pulls, holdout, "view_count")
    per_video = series.select(growth.alias("view_growth"), n.alias("view_n"), *names)
    carried = per_video.select(
        "view_growth",
        "view_n",
        F.explode(F.filter(F.array(*[F.when(F.col(g) == 1, F.lit(g)) for g in names]), lambda x: x.isNotNull())).alias(
            "genre"
        ),
    )
    return carried.groupBy("genre").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("view_growth").alias("view_growth"),
        F.try_divide(F.sum("view_growth").cast("double"), F.sum("view_n").cast("double")).alias("avg_view_growth"),
    )


def keyword_growth_comparison(
    spark: SparkSession, tables_dir: str, keyword: str = "christmas", text_pull: int = 1, holdout: int = 1
) -> DataFrame:
    """View growth of aligned videos whose title names the keyword against those whose title does not.

    The title is read from pull ``text_pull`` (its position in the series).
    """
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    indices = [p.snapshot_idx for p in pulls]
    first, text_idx = pulls[0].snapshot_idx, pulls[text_pull].snapshot_idx
    typed = typed_with_details(rows, text_idx, {"title_count": word_count("video_title", keyword)}, counters=("view_count",))
    title = latest_in_pull("title_count", text_idx).alias("title_count")
    series = video_series(typed, indices, values=("view_count",), extra=[title])
    growth, n = _growth_parts(pulls, holdout, "view_count")
    per_video = aligned(series, indices).select(
        (F.col("title_count") > 0).alias("has_keyword"),
        growth.alias("g"),
        n.alias("n"),
        F.col(value_col("view_count", first)).alias("v0"),
    )
    return per_video.groupBy("has_keyword").agg(
        F.count(F.lit(1)).alias("videos"),
        F.try_divide(F.sum("g").cast("double"), F.sum("n").cast("double")).alias("avg_view_growth"),
        mean(F.col("v0")).alias("avg_baseline_views"),
    )


def tag_growth_summary(spark: SparkSession, tables_dir: str, holdout: int = 1) -> DataFrame:
    """Per lower-cased tag of the first pull: aligned videos carrying it and how much their views grew.

    A video listing a tag twice counts once for it. Tags are exploded per video
    after the per-video aggregation, and the count by tag runs map-side first,
    so a tag carried by most videos costs no more shuffle than a rare one.
    """
    from viewpulse.functions import parse_tag_list

    rows, pulls = pulls_and_calendar(spark, tables_dir)
    indices = [p.snapshot_idx for p in pulls]
    tags = latest_in_pull("video_tags", pulls[0].snapshot_idx).alias("video_tags")
    typed = typed_with_details(rows, pulls[0].snapshot_idx, {"video_tags": F.col("video_tags")}, counters=("view_count",))
    series = aligned(video_series(typed, indices, values=("view_count",), extra=[tags]), indices)
    growth, n = _growth_parts(pulls, holdout, "view_count")
    per_video = series.select(
        growth.alias("g"),
        n.alias("n"),
        F.explode(F.array_distinct(F.transform(parse_tag_list("video_tags"), F.lower))).alias("tag"),
    )
    return per_video.groupBy("tag").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("g").alias("view_growth"),
        F.try_divide(F.sum("g").cast("double"), F.sum("n").cast("double")).alias("avg_view_growth"),
    )


def interval_view_rates(spark: SparkSession, tables_dir: str, holdout: int = 1) -> DataFrame:
    """Per interval: its length in hours and the mean gain per hour of views, likes and comments.

    Pulls are unevenly spaced (half a day to a day and a half apart), so raw
    increments compare intervals of different lengths; dividing by the hours
    between the pulls' start times makes them comparable.
    """
    series, pulls = _aligned_series(spark, tables_dir)
    intervals = increment_intervals(pulls, holdout)
    hours = {b.snapshot_idx: (b.pulled_at_us - a.pulled_at_us) / 3_600_000_000.0 for a, b in intervals}
    incs = increments_long(series, intervals)
    hour_col = None
    for idx, h in hours.items():
        hit = F.col("snapshot_idx") == idx
        hour_col = F.when(hit, F.lit(h)) if hour_col is None else hour_col.when(hit, F.lit(h))
    summary = summarize_increments(incs)
    return summary.select(
        "snapshot_idx",
        "date",
        hour_col.alias("hours"),
        (F.col("avg_view") / hour_col).alias("views_per_hour"),
        (F.col("avg_like") / hour_col).alias("likes_per_hour"),
        (F.col("avg_comment") / hour_col).alias("comments_per_hour"),
    ).orderBy("snapshot_idx")


INTERVAL_VIEW_RATES_SQL = (
    "WITH "
    + CLEAN_SERIES_CTE
    + ","
    + ALIGNED_CTE
    + ","
    + INCREMENTS_CTE
    + r""",
spans AS (
  SELECT k.snapshot_idx, k.label,
         epoch(k.pulled_at - (SELECT p.pulled_at FROM pull_calendar p WHERE p.snapshot_idx = k.snapshot_idx - 1)) / 3600.0 AS hours
  FROM pull_calendar k
)
SELECT i.snapshot_idx, s.label AS date, s.hours,
       avg(i.view_inc) / s.hours AS views_per_hour, avg(i.like_inc) / s.hours AS likes_per_hour,
       avg(i.comment_inc) / s.hours AS comments_per_hour
FROM inc i JOIN spans s ON i.snapshot_idx = s.snapshot_idx
GROUP BY i.snapshot_idx, s.label, s.hours
ORDER BY i.snapshot_idx
"""
)


_PER_VIDEO_GROWTH_CTE = r"""
pv AS (SELECT video_id, sum(view_inc) AS g, count(view_inc) AS n FROM inc GROUP BY video_id)"""

GENRE_GROWTH_SUMMARY_SQL = (
    "WITH "
    + CLEAN_SERIES_CTE
    + ","
    + ALIGNED_CTE
    + ","
    + INCREMENTS_CTE
    + ","
    + _PER_VIDEO_GROWTH_CTE
    + r""",
tags0 AS (
  SELECT c.video_id, lower(c.video_tags) AS t FROM clean c JOIN aligned a ON c.video_id = a.video_id
  WHERE c.snapshot_idx = (SELECT min(snapshot_idx) FROM pull_calendar)
),
flags AS (
  SELECT DISTINCT t.video_id, g.genre FROM tags0 t
  JOIN (SELECT DISTINCT genre, lower(spelling) AS sp FROM genre_keywords) g ON contains(t.t, g.sp)
),
carried AS (
  SELECT video_id, genre FROM flags
  UNION ALL SELECT video_id, 'other' FROM tags0 WHERE video_id NOT IN (SELECT video_id FROM flags)
)
SELECT w.genre, CAST(count(*) AS BIGINT) AS videos, CAST(sum(pv.g) AS BIGINT) AS view_growth,
       CASE WHEN sum(pv.n) > 0 THEN sum(pv.g) / sum(pv.n) END AS avg_view_growth
FROM carried w JOIN pv ON w.video_id = pv.video_id
GROUP BY w.genre
"""
)

KEYWORD_GROWTH_COMPARISON_SQL = (
    "WITH "
    + CLEAN_SERIES_CTE
    + ","
    + ALIGNED_CTE
    + ","
    + INCREMENTS_CTE
    + ","
    + _PER_VIDEO_GROWTH_CTE
    + r""",
t1 AS (
  SELECT c.video_id,
         coalesce(len(list_filter(string_split_regex(lower(c.video_title), '[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+'),
                                  lambda x: x = 'christmas')), 0) AS title_count
  FROM clean c JOIN aligned a ON c.video_id = a.video_id WHERE c.snapshot_idx = 1
),
b0 AS (
  SELECT c.video_id, c.view_count FROM clean c JOIN aligned a ON c.video_id = a.video_id
  WHERE c.snapshot_idx = (SELECT min(snapshot_idx) FROM pull_calendar)
)
SELECT t1.title_count > 0 AS has_keyword, CAST(count(*) AS BIGINT) AS videos,
       CASE WHEN sum(pv.n) > 0 THEN sum(pv.g) / sum(pv.n) END AS avg_view_growth,
       avg(b0.view_count) AS avg_baseline_views
FROM t1 JOIN pv ON t1.video_id = pv.video_id JOIN b0 ON t1.video_id = b0.video_id
GROUP BY t1.title_count > 0
"""
)


def channel_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, from each video's latest row in the last pull: videos, views, and likes and comments per thousand views.

    Every video of the last pull counts, aligned or not. Ratios are of sums
    (NULL when the channel has no views), so large videos weigh in proportion.
    """
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    last = pulls[-1].snapshot_idx
    in_last = F.col("snapshot_idx") == last
    typed = typed_pull_rows(rows.where(in_last), keep=("channel_id",))
    per_video = typed.groupBy("video_id").agg(
        F.max_by(F.col("channel_id"), F.col("fetched_at")).alias("channel_id"),
        *[F.max_by(F.col(c), F.col("fetched_at")).alias(c) for c in COUNTERS],
    )
    views = F.sum("view_count")
    return per_video.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        views.alias("views"),
        F.try_divide(F.sum("like_count").cast("double") * F.lit(1000.0), views.cast("double")).alias("likes_per_1000_views"),
        F.try_divide(F.sum("comment_count").cast("double") * F.lit(1000.0), views.cast("double")).alias("comments_per_1000_views"),
    )


CHANNEL_ENGAGEMENT_SUMMARY_SQL = (
    "WITH "
    + CLEAN_SERIES_CTE
    + r""",
last AS (SELECT * FROM clean WHERE snapshot_idx = (SELECT max(snapshot_idx) FROM pull_calendar))
SELECT channel_id, CAST(count(*) AS BIGINT) AS videos, CAST(sum(view_count) AS BIGINT) AS views,
       CASE WHEN sum(view_count) <> 0 THEN sum(like_count) * 1000.0 / sum(view_count) END AS likes_per_1000_views,
       CASE WHEN sum(view_count) <> 0 THEN sum(comment_count) * 1000.0 / sum(view_count) END AS comments_per_1000_views
FROM last GROUP BY channel_id
"""
)


TAG_GROWTH_SUMMARY_SQL = (
    "WITH "
    + CLEAN_SERIES_CTE
    + ","
    + ALIGNED_CTE
    + ","
    + INCREMENTS_CTE
    + ","
    + _PER_VIDEO_GROWTH_CTE
    + f""",
tags AS (
  SELECT DISTINCT c.video_id, lower(unnest({sql_tag_list('c.video_tags')})) AS tag
  FROM clean c JOIN aligned a ON c.video_id = a.video_id
  WHERE c.snapshot_idx = (SELECT min(snapshot_idx) FROM pull_calendar)
)
SELECT t.tag, CAST(count(*) AS BIGINT) AS videos, CAST(sum(pv.g) AS BIGINT) AS view_growth,
       CASE WHEN sum(pv.n) > 0 THEN sum(pv.g) / sum(pv.n) END AS avg_view_growth
FROM tags t JOIN pv ON t.video_id = pv.video_id
GROUP BY t.tag
"""
)


def channel_upload_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and day of the series: how many of its tracked videos were uploaded that day.

    A video's channel and upload date are read from its latest row (highest
    pull, latest fetch). The count by channel and day runs map-side first.
    """
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    days = [p.pull_day for p in pulls if p.pull_day is not None]
    latest = (
        rows.where(F.col("video_id").isNotNull() & F.col("snapshot_idx").isNotNull())
        .groupBy("video_id")
        .agg(
            F.max_by(
                F.struct(parse_date("upload_date").alias("upload_day"), "channel_id"),
                F.struct("snapshot_idx", "fetched_at"),
            ).alias("v")
        )
    )
    in_series = latest.select("v.channel_id", "v.upload_day").where(
        F.col("upload_day").between(F.lit(min(days)), F.lit(max(days)))
    )
    return in_series.groupBy("channel_id", "upload_day").agg(F.count(F.lit(1)).alias("videos"))


CHANNEL_UPLOAD_CADENCE_SQL = r"""
WITH latest AS (
  SELECT video_id, channel_id, CAST(TRY_STRPTIME(upload_date, '%Y-%m-%d') AS DATE) AS upload_day
  FROM video_pulls WHERE video_id IS NOT NULL AND snapshot_idx IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY snapshot_idx DESC, fetched_at DESC) = 1
)
SELECT channel_id, upload_day, CAST(count(*) AS BIGINT) AS videos FROM latest
WHERE upload_day BETWEEN (SELECT min(pull_day) FROM pull_calendar) AND (SELECT max(pull_day) FROM pull_calendar)
GROUP BY channel_id, upload_day
"""


# Length bands in minutes, as (name, lower bound inclusive); each band runs to the next bound.
LENGTH_BANDS = [("under_5", 0.0), ("5_to_30", 5.0), ("30_to_120", 30.0), ("120_plus", 120.0)]


def duration_growth_summary(spark: SparkSession, tables_dir: str, text_pull: int = 1, holdout: int = 1) -> DataFrame:
    """View growth of aligned videos by length band, to relate length to growth without a model.

    Length is the duration in minutes of each video's row in pull ``text_pull``
    (its position in the series), read as in the prediction table.
    """
    from viewpulse.functions import duration_minutes

    rows, pulls = pulls_and_calendar(spark, tables_dir)
    indices = [p.snapshot_idx for p in pulls]
    text_idx = pulls[text_pull].snapshot_idx
    typed = typed_with_details(rows, text_idx, {"minutes": duration_minutes("duration_count")}, counters=("view_count",))
    extra = [latest_in_pull("minutes", text_idx).alias("minutes")]
    series = aligned(video_series(typed, indices, values=("view_count",), extra=extra), indices)
    band = None
    for name, lower in reversed(LENGTH_BANDS):
        hit = F.col("minutes") >= F.lit(lower)
        band = F.when(hit, F.lit(name)) if band is None else band.when(hit, F.lit(name))
    growth, n = _growth_parts(pulls, holdout, "view_count")
    per_video = series.select(band.alias("band"), growth.alias("g"), n.alias("n"))
    return per_video.groupBy("band").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("g").alias("view_growth"),
        F.try_divide(F.sum("g").cast("double"), F.sum("n").cast("double")).alias("avg_view_growth"),
    )


def _duration_growth_sql() -> str:
    from viewpulse.plans.common import sql_minutes

    band = "CASE " + " ".join(
        f"WHEN m >= {lower} THEN '{name}'" for name, lower in reversed(LENGTH_BANDS)
    ) + " END"
    return (
        "WITH "
        + CLEAN_SERIES_CTE
        + ","
        + ALIGNED_CTE
        + ","
        + INCREMENTS_CTE
        + ","
        + _PER_VIDEO_GROWTH_CTE
        + f""",
lengths AS (
  SELECT c.video_id, {sql_minutes('c.duration_count')} AS m FROM clean c JOIN aligned a ON c.video_id = a.video_id
  WHERE c.snapshot_idx = 1
)
SELECT {band} AS band, CAST(count(*) AS BIGINT) AS videos, CAST(sum(pv.g) AS BIGINT) AS view_growth,
       CASE WHEN sum(pv.n) > 0 THEN sum(pv.g) / sum(pv.n) END AS avg_view_growth
FROM lengths l JOIN pv ON l.video_id = pv.video_id
GROUP BY 1
"""
    )


# Reference SQL: view growth of aligned videos by length band.
DURATION_GROWTH_SUMMARY_SQL = _duration_growth_sql()
