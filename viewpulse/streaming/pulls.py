"""Pull rows as a stream: latest counters, running pull totals, first sightings and catalog upserts.

Every job is one Structured Streaming aggregation whose result does not depend
on arrival order (a maximum or minimum of an ordered struct, or counts), run in
``update`` mode. Each micro-batch's changed keys are written exactly once by
batch id (:mod:`viewpulse.sources.batches`), and the current table is the
value of each key from the newest batch that changed it; a compaction after
each run folds the batches into one table so later reads start from it. Offsets and
aggregation state are checkpointed below the job's folder, so a stopped job
restarted on the same folder resumes without losing or doubling rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions import duration_minutes, parse_counter, parse_date
from viewpulse.operators.store import COUNT_COLUMNS, STORE_COLUMNS, TEXT_COLUMNS, breaks, upsert, with_store_defaults
from viewpulse.session import run_dir
from viewpulse.sources.batches import committed_batches, read_batches, write_batch
from viewpulse.sources.store import is_folder, markers, read_current, write_marker, write_version
from viewpulse.sources.tables import VIDEO_PULLS, read_table

SERIES_START = dt.date(2021, 12, 22)


def pull_stream(spark: SparkSession, folder: str, file_filter: str | None = "video_pulls.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Pull rows of the Parquet files in ``folder`` as a stream, with the declared schema.

    Where ``file_filter`` names a table that is itself a folder of part files, all of its files are read.
    """
    reader = spark.readStream.schema(VIDEO_PULLS)
    if file_filter and is_folder(spark, f"{folder}/{file_filter}"):
        folder, file_filter = f"{folder}/{file_filter}", None
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_updates(aggregated: DataFrame, root: str, on_batch=None) -> None:
    """Run ``aggregated`` in update mode until the source is drained, writing each batch's changes once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/updates", batch_id)
        if on_batch is not None:
            on_batch(batch.sparkSession, batch_id)

    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _compacted(spark: SparkSession, root: str) -> tuple[int | None, str | None]:
    """The newest committed compaction: the last batch it covers and its folder."""
    best = None
    for name in markers(spark, f"{root}/_compactions"):
        if name.startswith("upto-"):
            upto = int(name.split("-")[1])
            if best is None or upto > best[0]:
                best = (upto, f"{root}/compacted/{name}")
    return best if best is not None else (None, None)


def current(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """The current value of every key: its row from the newest batch that changed it.

    Reads the newest compaction (if any) and only the batches written after it.
    """
    upto, base_path = _compacted(spark, root)
    updates = read_batches(spark, f"{root}/updates", after=upto)
    parts = []
    if base_path is not None:
        parts.append(spark.read.parquet(base_path))
    if updates is not None:
        parts.append(updates)
    if not parts:
        return None
    combined = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in combined.columns if c not in (*keys, "batch_id")]
    latest = combined.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values], F.col("v.batch_id").alias("batch_id"))


# Batches written since the last compaction before a run compacts them.
COMPACT_EVERY = 8


def compact(spark: SparkSession, root: str, keys: list[str], every: int = COMPACT_EVERY) -> None:
    """Write the current value of every key as one table covering all committed batches.

    Runs once ``every`` batches have accumulated since the last compaction.
    Later reads start from it instead of every batch; a compaction that stops
    half-way has no marker and is ignored.
    """
    done = committed_batches(spark, f"{root}/updates")
    if not done:
        return
    upto = max(done)
    last = _compacted(spark, root)[0]
    if sum(1 for b in done if last is None or b > last) < every:
        return
    name = f"upto-{upto}-{uuid.uuid4().hex}"
    current(spark, root, keys).write.parquet(f"{root}/compacted/{name}")
    write_marker(spark, f"{root}/_compactions", name)


# -- latest counters ---------------------------------------------------------------------------


def latest_counters_aggregation(rows: DataFrame) -> DataFrame:
    """Per video, the row of its highest pull and, within it, its latest fetch."""
    latest = F.max(
        F.struct(
            "snapshot_idx",
            "fetched_at",
            "channel_id",
            parse_counter("view_count").alias("view_count"),
            parse_counter("like_count").alias("like_count"),
            parse_counter("comment_count").alias("comment_count"),
        )
    )
    return rows.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(latest.alias("l"))


def stream_latest_counters(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None, file_filter: str = "video_pulls.parquet") -> DataFrame:
    """Keep each video's latest counters as pull rows stream in; late rows never overwrite a later pull.

    Every run ends by committing them as a new version of the table ``<root>/table``, which is returned.
    """
    root = root or run_dir(spark, "latest_counters")
    run_updates(latest_counters_aggregation(pull_stream(spark, tables_dir, file_filter, files_per_batch)), root)
    compact(spark, root, ["video_id"])
    write_version(current(spark, root, ["video_id"]).select("video_id", "l.*"), f"{root}/table")
    return read_current(spark, f"{root}/table")


# -- pull totals -------------------------------------------------------------------------------


def pull_rows_aggregation(rows: DataFrame) -> DataFrame:
    """Raw rows counted per (pull, video, fetch time): the state the pull totals are read from."""
    return (
        rows.where(F.col("video_id").isNotNull() & F.col("snapshot_idx").isNotNull())
        .groupBy("snapshot_idx", "video_id", "fetched_at")
        .agg(F.count(F.lit(1)).alias("n"), F.max(parse_counter("view_count")).alias("view_count"))
    )


def pull_totals(state: DataFrame) -> DataFrame:
    """Per pull: distinct videos, views of each video's latest row, and rows fetched once a later pull began."""
    latest = state.groupBy("snapshot_idx", "video_id").agg(F.max_by(F.col("view_count"), F.col("fetched_at")).alias("v"))
    totals = latest.groupBy("snapshot_idx").agg(F.count(F.lit(1)).alias("videos"), F.sum("v").alias("sum_view"))
    firsts = state.groupBy("snapshot_idx").agg(F.min("fetched_at").alias("first_at"))
    # The earliest fetch of any later pull; a pull list is small, so this is a tiny window.
    from pyspark.sql import Window

    later = Window.orderBy(F.col("snapshot_idx").desc()).rowsBetween(Window.unboundedPreceding, -1)
    limits = firsts.select("snapshot_idx", F.min("first_at").over(later).alias("limit_at"))
    late = (
        state.join(limits, "snapshot_idx")
        .groupBy("snapshot_idx")
        .agg(F.sum(F.when(F.col("fetched_at") >= F.col("limit_at"), F.col("n")).otherwise(F.lit(0))).alias("late_rows"))
    )
    return totals.join(late, "snapshot_idx").select(
        F.col("snapshot_idx").cast("int"), "videos", "sum_view", F.col("late_rows").cast("long")
    )


def stream_pull_totals(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None, file_filter: str = "video_pulls.parquet") -> DataFrame:
    """Running per-pull totals of videos, views and late rows as pull rows stream in.

    After every micro-batch the totals are written to ``<root>/totals/batch_id=<id>``.
    """
    root = root or run_dir(spark, "pull_totals")
    keys = ["snapshot_idx", "video_id", "fetched_at"]

    def emit(session: SparkSession, batch_id: int) -> None:
        state = current(session, root, keys)
        if state is not None:
            write_batch(pull_totals(state), f"{root}/totals", batch_id)

    run_updates(pull_rows_aggregation(pull_stream(spark, tables_dir, file_filter, files_per_batch)), root, emit)
    compact(spark, root, keys)
    return pull_totals(current(spark, root, keys))


# -- first sightings ---------------------------------------------------------------------------


def first_seen_aggregation(rows: DataFrame) -> DataFrame:
    """Per video, its row of the lowest pull with the earliest fetch in that pull."""
    first = F.min(F.struct("snapshot_idx", "fetched_at", "channel_id", "upload_date"))
    return rows.where(F.col("video_id").isNotNull() & F.col("snapshot_idx").isNotNull()).groupBy("video_id").agg(first.alias("f"))


def first_seen_table(state: DataFrame, series_start: dt.date = SERIES_START) -> DataFrame:
    day = parse_date(F.col("f.upload_date"))
    return state.select(
        "video_id",
        F.col("f.snapshot_idx").alias("first_idx"),
        F.col("f.fetched_at").alias("first_fetched_at"),
        F.col("f.channel_id").alias("channel_id"),
        day.alias("upload_date"),
        F.coalesce(day >= F.lit(series_start), F.lit(False)).alias("new_upload"),
    )


def first_seen_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts emitted so far, one per video: its first sighting as known when it was first streamed."""
    return read_batches(spark, f"{root}/alerts").drop("batch_id")


def stream_first_seen(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None, file_filter: str = "video_pulls.parquet") -> DataFrame:
    """Each video's first appearance in any pull, with its upload date, as pull rows stream in.

    Each micro-batch appends alerts to ``<root>/alerts`` for videos that have none yet. A late row of an
    earlier pull corrects the returned table but raises no second alert.
    """
    root = root or run_dir(spark, "first_seen")

    def alert(session: SparkSession, batch_id: int) -> None:
        seen = read_batches(session, f"{root}/updates", after=batch_id - 1)
        if seen is None:
            return
        alerts = first_seen_table(seen.where(F.col("batch_id") == batch_id))
        earlier = read_batches(session, f"{root}/alerts")
        if earlier is not None:
            alerts = alerts.join(earlier.select("video_id"), "video_id", "left_anti")
        write_batch(alerts, f"{root}/alerts", batch_id)

    run_updates(first_seen_aggregation(pull_stream(spark, tables_dir, file_filter, files_per_batch)), root, alert)
    compact(spark, root, ["video_id"])
    return first_seen_table(current(spark, root, ["video_id"]))


# -- catalog upserts ---------------------------------------------------------------------------


def typed_stream_rows(rows: DataFrame) -> DataFrame:
    """Pull rows typed into the store's columns, with the rule an invalid row breaks."""
    typed = rows.select(
        "video_id",
        "snapshot_idx",
        "fetched_at",
        *TEXT_COLUMNS,
        parse_date("upload_date").alias("upload_date"),
        *[parse_counter(c).alias(c) for c in COUNT_COLUMNS],
        duration_minutes("duration_count").alias("duration_count"),
    )
    return typed.withColumn("rule", breaks(typed))


def upsert_aggregation(typed: DataFrame) -> DataFrame:
    """Per video and pull, that pull's latest row in the store's columns, and whether it is valid.

    A refresh applies each pull's latest row only when that row is valid, so
    validity is judged on the latest row of the pull, not row by row.
    """
    values = [c for c in STORE_COLUMNS if c != "video_id"]
    latest = F.max(F.struct("fetched_at", F.col("rule").isNull().alias("valid"), *values))
    return typed.where(F.col("video_id").isNotNull()).groupBy("video_id", "snapshot_idx").agg(latest.alias("l"))


def apply_to_store(stored: DataFrame, state: DataFrame) -> DataFrame:
    """Stored rows merged with the streamed state, as refreshing the store pull by pull would.

    Per video, the valid latest row of its highest pull gives the values; the
    valid latest row of its lowest pull inserted it and gives a new video's
    upload date; stored upload dates win; unseen stored rows stay.
    """
    per_video = state.where(F.col("l.valid")).groupBy("video_id").agg(
        F.max_by(F.col("l"), F.col("snapshot_idx")).alias("last"),
        F.min_by(F.col("l.upload_date"), F.col("snapshot_idx")).alias("upload_date"),
    )
    values = [F.col(f"last.{c}").alias(c) for c in STORE_COLUMNS if c not in ("video_id", "upload_date")]
    return upsert(stored, with_store_defaults(per_video.select("video_id", "upload_date", *values)))


def stream_catalog_upsert(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None, file_filter: str = "video_pulls.parquet") -> DataFrame:
    """Apply streamed pull rows to the stored catalog as upserts; invalid rows are quarantined.

    Every run ends by committing the merged catalog, with all its columns, as a new version of
    the table ``<root>/store``. Its dates and counters are returned.
    """
    root = root or run_dir(spark, "catalog_upsert")
    typed = typed_stream_rows(pull_stream(spark, tables_dir, file_filter, files_per_batch))
    quarantine = (
        typed.where(F.col("rule").isNotNull())
        .writeStream.format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/quarantine_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_updates(upsert_aggregation(typed), root)
    quarantine.awaitTermination()
    compact(spark, root, ["video_id", "snapshot_idx"])
    state = current(spark, root, ["video_id", "snapshot_idx"])
    write_version(apply_to_store(read_table(spark, tables_dir, "video_store"), state), f"{root}/store")
    return read_current(spark, f"{root}/store").select(
        "video_id", "upload_date", "view_count", "like_count", "comment_count", "subscriber_count"
    )


# Reference SQL of the final tables, as if all rows had arrived in one batch.
_COUNTER = r"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([0-9]+)(?:\.[0-9]+)?\s*$', 1), '') AS BIGINT)"

STREAM_LATEST_COUNTERS_SQL = f"""
SELECT video_id, snapshot_idx, fetched_at, channel_id,
       {_COUNTER.format(c='view_count')} AS view_count,
       {_COUNTER.format(c='like_count')} AS like_count,
       {_COUNTER.format(c='comment_count')} AS comment_count
FROM video_pulls WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY snapshot_idx DESC, fetched_at DESC,
                           {_COUNTER.format(c='view_count')} DESC NULLS LAST) = 1
"""

STREAM_PULL_TOTALS_SQL = f"""
WITH clean AS (
  SELECT snapshot_idx, video_id, {_COUNTER.format(c='view_count')} AS v FROM video_pulls
  WHERE video_id IS NOT NULL AND snapshot_idx IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_idx, video_id ORDER BY fetched_at DESC,
                             {_COUNTER.format(c='view_count')} DESC NULLS LAST) = 1
),
firsts AS (SELECT snapshot_idx, min(fetched_at) AS first_at FROM video_pulls
           WHERE video_id IS NOT NULL GROUP BY snapshot_idx),
late AS (
  SELECT p.snapshot_idx, CAST(sum(CASE WHEN p.fetched_at >= (SELECT min(f.first_at) FROM firsts f
                                                            WHERE f.snapshot_idx > p.snapshot_idx)
                               THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
  FROM video_pulls p WHERE p.video_id IS NOT NULL GROUP BY p.snapshot_idx
)
SELECT c.snapshot_idx, CAST(count(*) AS BIGINT) AS videos, CAST(sum(c.v) AS BIGINT) AS sum_view, l.late_rows
FROM clean c JOIN late l USING (snapshot_idx) GROUP BY c.snapshot_idx, l.late_rows
"""

STREAM_FIRST_SEEN_SQL = """
SELECT video_id, snapshot_idx AS first_idx, fetched_at AS first_fetched_at, channel_id,
       CAST(TRY_STRPTIME(upload_date, '%Y-%m-%d') AS DATE) AS upload_date,
       coalesce(CAST(TRY_STRPTIME(upload_date, '%Y-%m-%d') AS DATE) >= DATE '2021-12-22', false) AS new_upload
FROM video_pulls WHERE video_id IS NOT NULL AND snapshot_idx IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY snapshot_idx, fetched_at, channel_id NULLS FIRST,
                           upload_date NULLS FIRST) = 1
"""

_PULL_TYPED = r"""
typed AS (
  SELECT video_id, snapshot_idx, fetched_at,
         CAST(TRY_STRPTIME(upload_date, '%Y-%m-%d') AS DATE) AS upload_date,
         {view} AS view_count, {like} AS like_count, {comment} AS comment_count, {subs} AS subscriber_count
  FROM video_pulls WHERE video_id IS NOT NULL
),
latest AS (
  SELECT *, (length(video_id) <= 255 AND view_count IS NOT NULL AND upload_date IS NOT NULL) AS valid FROM typed
  QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_idx ORDER BY fetched_at DESC) = 1
)"""

STREAM_CATALOG_UPSERT_SQL = (
    "WITH "
    + _PULL_TYPED.format(
        view=_COUNTER.format(c="view_count"),
        like=_COUNTER.format(c="like_count"),
        comment=_COUNTER.format(c="comment_count"),
        subs=_COUNTER.format(c="subscriber_count"),
    )
    + """,
last AS (SELECT * FROM latest WHERE valid
         QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY snapshot_idx DESC) = 1),
first AS (SELECT video_id, upload_date FROM latest WHERE valid
          QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY snapshot_idx) = 1)
SELECT coalesce(s.video_id, l.video_id) AS video_id,
       CASE WHEN s.video_id IS NOT NULL THEN s.upload_date ELSE f.upload_date END AS upload_date,
       CASE WHEN l.video_id IS NOT NULL THEN l.view_count ELSE s.view_count END AS view_count,
       CASE WHEN l.video_id IS NOT NULL THEN coalesce(l.like_count, 0) ELSE s.like_count END AS like_count,
       CASE WHEN l.video_id IS NOT NULL THEN coalesce(l.comment_count, 0) ELSE s.comment_count END AS comment_count,
       CASE WHEN l.video_id IS NOT NULL THEN coalesce(l.subscriber_count, 0) ELSE s.subscriber_count END AS subscriber_count
FROM video_store s FULL OUTER JOIN last l ON s.video_id = l.video_id LEFT JOIN first f ON f.video_id = l.video_id
"""
)
