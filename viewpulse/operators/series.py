"""The pull series: cleaning, per-video alignment and counter increments.

A pull is one fetch of every tracked video; its rows carry cumulative counters
as text. Pulls are kept long (one row per video and pull) and every per-video
question is answered by a single aggregation keyed by ``video_id`` that both
removes repeated rows and lays the pulls side by side. That aggregation runs
map-side first, so a video or channel with many rows is reduced before the
shuffle, and after it each video holds one value per pull: per-video work is
bounded by the number of pulls, whatever the data size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions import parse_counter
from viewpulse.session import collect_small

COUNTERS = ("view_count", "like_count", "comment_count")
SHORT = {"view_count": "view", "like_count": "like", "comment_count": "comment", "subscriber_count": "subscriber"}

# A calendar lists pulls, so it stays small; more rows than this means a wrong input.
MAX_PULLS = 10_000


@dataclass(frozen=True)
class Pull:
    snapshot_idx: int
    label: str
    wide_suffix: str | None
    inc_suffix: str | None
    pulled_at_us: int | None
    pull_day: object | None

    @property
    def pulled_at(self) -> Column:
        """The pull's start as a timestamp literal (kept as epoch microseconds, free of time zones)."""
        return F.timestamp_micros(F.lit(self.pulled_at_us))


def load_calendar(calendar: DataFrame) -> list[Pull]:
    """The pulls of a calendar table, in series order."""
    cols = calendar.columns
    start = F.unix_micros("pulled_at") if "pulled_at" in cols else F.lit(None).cast("long")
    rows = collect_small(calendar.select("*", start.alias("_pulled_at_us")), MAX_PULLS, "pull calendar")
    pulls = [
        Pull(
            snapshot_idx=int(r["snapshot_idx"]),
            label=r["label"],
            wide_suffix=r["wide_suffix"] if "wide_suffix" in cols else None,
            inc_suffix=r["inc_suffix"] if "inc_suffix" in cols else None,
            pulled_at_us=r["_pulled_at_us"],
            pull_day=r["pull_day"] if "pull_day" in cols else None,
        )
        for r in rows
    ]
    return sorted(pulls, key=lambda p: p.snapshot_idx)


def typed_pull_rows(pulls: DataFrame, counters=COUNTERS, keep=()) -> DataFrame:
    """Key, pull, fetch time and parsed counters of every raw row (repeats kept)."""
    return pulls.where(F.col("video_id").isNotNull() & F.col("snapshot_idx").isNotNull()).select(
        "video_id",
        "snapshot_idx",
        "fetched_at",
        *keep,
        *[parse_counter(c).alias(c) for c in counters],
    )


def typed_with_details(pulls: DataFrame, idx: int, details: dict[str, Column], counters=COUNTERS) -> DataFrame:
    """:func:`typed_pull_rows` with ``details`` evaluated on rows of pull ``idx`` and NULL on all others.

    The pull is read by a scan of its own, so the columns that ``details`` needs, often long texts, are read for no other pull.
    """
    detailed = typed_pull_rows(pulls.where(F.col("snapshot_idx") == idx), counters, [e.alias(n) for n, e in details.items()])
    return detailed.unionByName(typed_pull_rows(pulls.where(F.col("snapshot_idx") != idx), counters), allowMissingColumns=True)


def _latest_in_pull(value: Column, idx: int) -> Column:
    """The value of the row with the latest fetch time among a video's rows of pull ``idx``."""
    return F.max_by(value, F.when(F.col("snapshot_idx") == idx, F.col("fetched_at")))


def seen_col(idx: int) -> str:
    return f"seen_{idx}"


def value_col(name: str, idx: int) -> str:
    return f"{name}_{idx}"


def latest_in_pull(value, idx: int) -> Column:
    """Aggregate: ``value`` of a video's latest row in pull ``idx``."""
    return _latest_in_pull(F.col(value) if isinstance(value, str) else value, idx)


def video_series(rows: DataFrame, indices: list[int], values=COUNTERS, extra=()) -> DataFrame:
    """One row per video with, for each pull, its fetch time and the values of its latest row.

    ``seen_<i>`` is NULL when the video has no row in pull ``i``. Repeated rows
    of a pull collapse to the latest by ``fetched_at``; rows equal in fetch
    time are copies. ``extra`` adds aggregates such as :func:`latest_in_pull`
    of one pull. Values of fixed width keep this a hash aggregation; a text
    value turns it into a sort-based one.
    """
    aggs = []
    for i in indices:
        aggs.append(F.max(F.when(F.col("snapshot_idx") == i, F.col("fetched_at"))).alias(seen_col(i)))
        aggs.extend(_latest_in_pull(F.col(v), i).alias(value_col(v, i)) for v in values)
    return rows.where(F.col("snapshot_idx").isin(indices)).groupBy("video_id").agg(*aggs, *extra)


def aligned(series: DataFrame, indices: list[int]) -> DataFrame:
    """Videos present in every pull of ``indices``; a NULL counter still counts as present."""
    cond = F.lit(True)
    for i in indices:
        cond = cond & F.col(seen_col(i)).isNotNull()
    return series.where(cond)


def increment_intervals(pulls: list[Pull], holdout: int = 1) -> list[tuple[Pull, Pull]]:
    """Adjacent (earlier, later) pulls; the last ``holdout`` pulls only supply final counters."""
    usable = pulls[: len(pulls) - holdout] if holdout else pulls
    return list(zip(usable[:-1], usable[1:]))


def increments_long(
    series: DataFrame, intervals: list[tuple[Pull, Pull]], counters=COUNTERS, keep=()
) -> DataFrame:
    """One row per video and interval: later counter minus earlier, NULL if either is NULL.

    Falls stay negative; nothing is divided by elapsed time. ``snapshot_idx``
    names the later pull and ``date`` its label.
    """
    structs = [
        F.struct(
            F.lit(later.snapshot_idx).cast("int").alias("snapshot_idx"),
            F.lit(later.label).alias("date"),
            *[
                (F.col(value_col(c, later.snapshot_idx)) - F.col(value_col(c, earlier.snapshot_idx))).alias(
                    f"{SHORT[c]}_inc"
                )
                for c in counters
            ],
        )
        for earlier, later in intervals
    ]
    return series.select("video_id", *keep, F.inline(F.array(*structs)))


def mean(c: Column) -> Column:
    """Mean over non-NULL values as an exact long sum divided by a count.

    The sum is exact, so the result does not depend on partitioning.
    """
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def summarize_increments(incs: DataFrame) -> DataFrame:
    """Per interval: sum, max and mean of view increments; mean like and comment increments."""
    return (
        incs.groupBy("snapshot_idx", "date")
        .agg(
            F.sum("view_inc").alias("sum_view"),
            F.max("view_inc").alias("max_view"),
            mean(F.col("view_inc")).alias("avg_view"),
            mean(F.col("like_inc")).alias("avg_like"),
            mean(F.col("comment_inc")).alias("avg_comment"),
        )
    )


def top_by_views(series: DataFrame, idx: int, k: int, view: str = "view_count") -> DataFrame:
    """The ``k`` videos with the most views in pull ``idx``, NULLs last, ties by smaller id.

    Planned as a per-partition top-k merged in one task; only ``k`` rows move.
    """
    return series.orderBy(F.col(value_col(view, idx)).desc_nulls_last(), F.col("video_id").asc()).limit(k)


def with_rank(top: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of an already limited result 1..k in ``order``."""
    from pyspark.sql import Window

    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# Up to this many pulls the series is laid out one column group per pull; a longer
# series uses the long form, whose width does not grow with the number of pulls.
MAX_WIDE_PULLS = 64


def increments_long_form(rows: DataFrame, pulls: list[Pull], holdout: int = 1, counters=COUNTERS) -> DataFrame:
    """Increments of aligned videos computed on the long series, for series of many pulls.

    The latest row of each (video, pull) is picked map-side first; a window per
    video (at most one row per pull) then checks alignment and takes each
    pull's difference to the previous one. Same rows as :func:`increments_long`
    over :func:`video_series`, at the cost of a second shuffle.
    """
    from pyspark.sql import Window

    indices = [p.snapshot_idx for p in pulls]
    typed = typed_pull_rows(rows.where(F.col("snapshot_idx").isin(indices)), counters=counters)
    latest = typed.groupBy("video_id", "snapshot_idx").agg(
        *[F.max_by(F.col(c), F.col("fetched_at")).alias(c) for c in counters]
    )
    by_video = Window.partitionBy("video_id")
    ordered = by_video.orderBy("snapshot_idx")
    labels = {b.snapshot_idx: b.label for _, b in increment_intervals(pulls, holdout)}
    label = None
    for idx, text in labels.items():
        hit = F.col("snapshot_idx") == idx
        label = F.when(hit, F.lit(text)) if label is None else label.when(hit, F.lit(text))
    stepped = latest.select(
        "video_id",
        "snapshot_idx",
        F.count(F.lit(1)).over(by_video).alias("_pulls"),
        *[(F.col(c) - F.lag(c).over(ordered)).alias(f"{SHORT[c]}_inc") for c in counters],
    )
    return stepped.where((F.col("_pulls") == len(indices)) & F.col("snapshot_idx").isin(list(labels))).select(
        "video_id", F.col("snapshot_idx").cast("int").alias("snapshot_idx"), label.alias("date"),
        *[f"{SHORT[c]}_inc" for c in counters],
    )
