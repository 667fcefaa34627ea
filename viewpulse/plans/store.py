"""Keeping the stored catalog current: checks, audits, appends, reloads and upserts.

The store is a Parquet table of one row per video. These jobs read a pull,
type it into the store's columns, check it against the store's rules and
change the store only through whole new versions (see
:mod:`viewpulse.sources.store`) or SQL table commands on a path-based table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions import counter_is_valid
from viewpulse.operators import store as S
from viewpulse.operators.series import load_calendar
from viewpulse.plans.common import sql_minutes
from viewpulse.session import run_dir
from viewpulse.sources import store as V
from viewpulse.sources.tables import read_table

REFRESH_PULL = 6


def _typed_pull(spark, tables_dir, snapshot_idx):
    return S.typed_pull(read_table(spark, tables_dir, "video_pulls"), snapshot_idx)


def _incoming_ids(spark, tables_dir, snapshot_idx):
    return read_table(spark, tables_dir, "video_pulls").where(F.col("snapshot_idx") == snapshot_idx).select("video_id").distinct()


def validate_catalog(spark: SparkSession, tables_dir: str, snapshot_idx: int = REFRESH_PULL) -> DataFrame:
    """Every raw row of a pull that breaks the store's rules, as ``(video_id, rule)``."""
    raw = read_table(spark, tables_dir, "video_pulls").where(F.col("snapshot_idx") == snapshot_idx)
    return S.rule_violations(raw)


_COUNTER_OK = r"regexp_full_match({c}, '\s*[0-9]+(?:\.[0-9]+)?\s*')"

VALIDATE_CATALOG_SQL = (
    "WITH raw AS (SELECT * FROM video_pulls WHERE snapshot_idx = 6)\n"
    + "\nUNION\n".join(
        [
            f"SELECT video_id, 'null:{c}' AS rule FROM raw WHERE "
            + (
                f"{c} IS NULL OR NOT {_COUNTER_OK.format(c=c)}"
                if c in S.COUNT_COLUMNS
                else f"TRY_STRPTIME({c}, '%Y-%m-%d') IS NULL"
                if c == "upload_date"
                else f"{c} IS NULL"
            )
            for c in S.VALIDATED_COLUMNS
        ]
        + [
            "SELECT video_id, 'key_too_long' FROM raw WHERE length(video_id) > 255",
            "SELECT video_id, 'duplicate_key' FROM raw GROUP BY video_id HAVING count(*) > 1",
        ]
    )
)


def existing_videos(spark: SparkSession, tables_dir: str, snapshot_idx: int = REFRESH_PULL) -> DataFrame:
    """Incoming pull videos that are already stored."""
    return S.existing_videos(_incoming_ids(spark, tables_dir, snapshot_idx), read_table(spark, tables_dir, "video_store"))


EXISTING_VIDEOS_SQL = """
SELECT DISTINCT video_id FROM video_pulls
WHERE snapshot_idx = 6 AND video_id IN (SELECT video_id FROM video_store)
"""


def new_videos(spark: SparkSession, tables_dir: str, snapshot_idx: int = REFRESH_PULL) -> DataFrame:
    """Incoming pull videos that are not stored yet."""
    return S.new_videos(_incoming_ids(spark, tables_dir, snapshot_idx), read_table(spark, tables_dir, "video_store"))


NEW_VIDEOS_SQL = """
SELECT DISTINCT p.video_id FROM video_pulls p
WHERE p.snapshot_idx = 6 AND NOT EXISTS (SELECT 1 FROM video_store s WHERE s.video_id = p.video_id)
"""

# DuckDB text of a pull typed into the store's columns (latest fetch per video).
_TYPED_PULL_SQL = r"""
typed AS (
  SELECT video_id, channel_id, video_title, video_tags, video_description,
         CAST(TRY_STRPTIME(upload_date, '%Y-%m-%d') AS DATE) AS upload_date,
         TRY_CAST(NULLIF(regexp_extract(view_count, '^\s*([0-9]+)(?:\.[0-9]+)?\s*$', 1), '') AS BIGINT) AS view_count,
         TRY_CAST(NULLIF(regexp_extract(like_count, '^\s*([0-9]+)(?:\.[0-9]+)?\s*$', 1), '') AS BIGINT) AS like_count,
         TRY_CAST(NULLIF(regexp_extract(subscriber_count, '^\s*([0-9]+)(?:\.[0-9]+)?\s*$', 1), '') AS BIGINT) AS subscriber_count,
         TRY_CAST(NULLIF(regexp_extract(comment_count, '^\s*([0-9]+)(?:\.[0-9]+)?\s*$', 1), '') AS BIGINT) AS comment_count,
         {minutes} AS duration_count
  FROM video_pulls WHERE snapshot_idx = {idx}
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) = 1
)"""


def catalog_change_audit(spark: SparkSession, tables_dir: str, snapshot_idx: int = REFRESH_PULL) -> DataFrame:
    """For stored videos seen again in a pull: counter changes and upload-date conflicts."""
    return S.change_audit(read_table(spark, tables_dir, "video_store"), _typed_pull(spark, tables_dir, snapshot_idx))


CATALOG_CHANGE_AUDIT_SQL = (
    "WITH "
    + _TYPED_PULL_SQL.format(idx=6, minutes=sql_minutes("duration_count"))
    + """
SELECT t.video_id, t.view_count - s.view_count AS view_delta, t.like_count - s.like_count AS like_delta,
       t.comment_count - s.comment_count AS comment_delta,
       (t.upload_date IS NOT NULL AND t.upload_date IS DISTINCT FROM s.upload_date) AS date_conflict
FROM typed t JOIN video_store s ON t.video_id = s.video_id
"""
)


def refresh_catalog(
    spark: SparkSession, root: str, rows: DataFrame, snapshot_idx: int, quarantine_dir: str, initial: DataFrame
) -> DataFrame:
    """Upsert the valid rows of one pull into the versioned store at ``root``, which starts from ``initial``.

    Invalid rows go to ``quarantine_dir`` with the rule they break. The merged
    table is written as a new version, which becomes current when its write
    commits; if another writer commits first, the rows are merged into its version.
    The merge is idempotent, so a rerun after a stop gives the same table.
    """
    valid, bad = S.split_valid(S.typed_pull(rows, snapshot_idx))
    bad.write.mode("errorifexists").parquet(f"{quarantine_dir}/run-{uuid.uuid4().hex}")
    return V.change_table(spark, root, lambda stored: S.upsert(stored, valid), initial)


def catalog_refresh_job(
    spark: SparkSession, tables_dir: str, snapshot_idx: int = REFRESH_PULL, store_root: str | None = None
) -> DataFrame:
    """Upsert the clean rows of one pull into the stored catalog, keeping stored upload dates.

    Without ``store_root`` the versioned store lies in a new folder below the
    shared folder. A store without a version starts from the stored catalog table.
    """
    run = run_dir(spark, "catalog_refresh")
    root = store_root or f"{run}/store"
    rows = read_table(spark, tables_dir, "video_pulls")
    stored = read_table(spark, tables_dir, "video_store").select(*S.STORE_COLUMNS)
    return refresh_catalog(spark, root, rows, snapshot_idx, f"{run}/quarantine", stored)


_STORE_ROW_SQL = """
SELECT video_id, coalesce(channel_id, '') AS channel_id, coalesce(video_title, '') AS video_title,
       coalesce(video_tags, '') AS video_tags, coalesce(video_description, '') AS video_description,
       upload_date, view_count, coalesce(like_count, 0) AS like_count,
       coalesce(subscriber_count, 0) AS subscriber_count, coalesce(comment_count, 0) AS comment_count,
       duration_count
"""

CATALOG_REFRESH_JOB_SQL = (
    "WITH "
    + _TYPED_PULL_SQL.format(idx=6, minutes=sql_minutes("duration_count"))
    + """,
valid AS ("""
    + _STORE_ROW_SQL
    + """  FROM typed WHERE video_id IS NOT NULL AND length(video_id) <= 255 AND view_count IS NOT NULL AND upload_date IS NOT NULL
)
SELECT s.video_id, s.channel_id, s.video_title, s.video_tags, s.video_description, s.upload_date,
       s.view_count, s.like_count, s.subscriber_count, s.comment_count, s.duration_count
FROM video_store s WHERE s.video_id NOT IN (SELECT video_id FROM valid)
UNION ALL
SELECT v.video_id, v.channel_id, v.video_title, v.video_tags, v.video_description,
       coalesce(s.upload_date, v.upload_date), v.view_count, v.like_count, v.subscriber_count, v.comment_count,
       v.duration_count
FROM valid v LEFT JOIN video_store s ON s.video_id = v.video_id
"""
)


def append_catalog(spark: SparkSession, tables_dir: str, snapshot_idx: int = 0, target: str | None = None) -> DataFrame:
    """Append the not-yet-stored videos of a pull to a stored table; nothing is merged.

    ``target`` is a Parquet table to append to; without it, a copy of the stored
    catalog is made in a fresh folder below the shared folder. Rows without
    views or an upload date are left out.
    """
    if target is None:
        target = run_dir(spark, "append_catalog") + "/store"
        read_table(spark, tables_dir, "video_store").select(*S.STORE_COLUMNS).write.parquet(target)
    typed = S.with_store_defaults(S.typed_pull(read_table(spark, tables_dir, "video_pulls"), snapshot_idx))
    complete = typed.where(F.col("view_count").isNotNull() & F.col("upload_date").isNotNull())
    batch = complete.join(spark.read.parquet(target).select("video_id"), "video_id", "left_anti")
    batch.write.mode("append").parquet(target)
    return spark.read.parquet(target)


APPEND_CATALOG_SQL = (
    "WITH "
    + _TYPED_PULL_SQL.format(idx=0, minutes=sql_minutes("duration_count"))
    + """
SELECT video_id, channel_id, video_title, video_tags, video_description, upload_date,
       view_count, like_count, subscriber_count, comment_count, duration_count FROM video_store
UNION ALL
"""
    + _STORE_ROW_SQL
    + """FROM typed WHERE view_count IS NOT NULL
  AND upload_date IS NOT NULL AND video_id NOT IN (SELECT video_id FROM video_store)
"""
)


def create_catalog_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Create the stored catalog table ``name`` at ``location`` unless it exists; return it.

    An existing table is left untouched. An insert that omits ``upload_date``
    stores the current date.
    """
    columns = S.STORE_DDL.replace("upload_date DATE", "upload_date DATE DEFAULT current_date()")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def create_catalog_table_over_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the catalog table under the name of one that already holds the stored catalog.

    The existing table keeps its rows, which are returned unchanged.
    """
    run = run_dir(spark, "create_catalog")
    name = f"viewpulse_catalog_{uuid.uuid4().hex[:12]}"
    read_table(spark, tables_dir, "video_store").select(*S.STORE_COLUMNS).write.option("path", f"{run}/existing").saveAsTable(name)
    return create_catalog_table(spark, name, f"{run}/table")


CREATE_CATALOG_TABLE_SQL = """
SELECT video_id, channel_id, video_title, video_tags, video_description, upload_date,
       view_count, like_count, subscriber_count, comment_count, duration_count FROM video_store
"""


def truncate_catalog(spark: SparkSession, tables_dir: str, snapshot_idx: int = REFRESH_PULL) -> DataFrame:
    """Empty the stored table, keep its schema, and reload it in full from one pull."""
    run = run_dir(spark, "truncate_catalog")
    database = f"viewpulse_{uuid.uuid4().hex[:12]}"
    # A managed table in a database placed in the run folder: TRUNCATE needs a managed table.
    spark.sql(f"CREATE DATABASE {database} LOCATION '{run}/db'")
    name = f"{database}.catalog"
    read_table(spark, tables_dir, "video_store").select(*S.STORE_COLUMNS).write.saveAsTable(name)
    spark.sql(f"TRUNCATE TABLE {name}")
    valid, _ = S.split_valid(S.typed_pull(read_table(spark, tables_dir, "video_pulls"), snapshot_idx))
    valid.select(*S.STORE_COLUMNS).write.insertInto(name)
    return spark.table(name)


TRUNCATE_CATALOG_SQL = (
    "WITH "
    + _TYPED_PULL_SQL.format(idx=6, minutes=sql_minutes("duration_count"))
    + _STORE_ROW_SQL
    + """FROM typed WHERE video_id IS NOT NULL AND length(video_id) <= 255 AND view_count IS NOT NULL
  AND upload_date IS NOT NULL
"""
)


def pull_quality_audit(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per pull: rows, videos, exact repeats, re-fetches, late rows and unparsable view counts.

    Rows with unparsable views are written to ``quarantine_dir`` (a fresh folder
    below the shared folder by default) so a bad pull can be inspected before
    loading.
    """
    rows = read_table(spark, tables_dir, "video_pulls")
    pulls = load_calendar(read_table(spark, tables_dir, "pull_calendar"))
    late = None
    for earlier, later in zip(pulls[:-1], pulls[1:]):
        hit = (F.col("snapshot_idx") == earlier.snapshot_idx) & (F.col("fetched_at") >= later.pulled_at)
        late = F.when(hit, F.lit(1)) if late is None else late.when(hit, F.lit(1))
    late = (late.otherwise(F.lit(0)) if late is not None else F.lit(0)).alias("late")
    bad_view = (~counter_is_valid("view_count")).cast("int").alias("bad")
    out = quarantine_dir or run_dir(spark, "pull_quality") + "/bad_views"
    rows.where(~counter_is_valid("view_count")).write.mode("errorifexists").parquet(out)
    # Rows equal in pull, video and fetch time are copies of one row, so counting
    # those keys counts distinct rows without shuffling the text columns.
    per_fetch = rows.select("snapshot_idx", "video_id", "fetched_at", late, bad_view).groupBy(
        "snapshot_idx", "video_id", "fetched_at"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("late").alias("late"), F.sum("bad").alias("bad"))
    per_video = per_fetch.groupBy("snapshot_idx", "video_id").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("fetches"),
        F.sum("late").alias("late"),
        F.sum("bad").alias("bad"),
    )
    return per_video.groupBy("snapshot_idx").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("videos"),
        (F.sum("n") - F.sum("fetches")).alias("exact_repeats"),
        F.sum((F.col("fetches") > 1).cast("long")).alias("refetches"),
        F.sum("late").cast("long").alias("late_rows"),
        F.sum("bad").cast("long").alias("bad_views"),
    )


PULL_QUALITY_AUDIT_SQL = r"""
WITH r AS (
  SELECT p.*, n.pulled_at AS next_at FROM video_pulls p
  LEFT JOIN pull_calendar n ON n.snapshot_idx = (
    SELECT min(snapshot_idx) FROM pull_calendar c WHERE c.snapshot_idx > p.snapshot_idx)
),
base AS (
  SELECT snapshot_idx, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT video_id) AS BIGINT) AS videos,
         CAST(sum(CASE WHEN next_at IS NOT NULL AND fetched_at >= next_at THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
         CAST(sum(CASE WHEN view_count IS NULL OR NOT regexp_full_match(view_count, '\s*[0-9]+(?:\.[0-9]+)?\s*') THEN 1 ELSE 0 END) AS BIGINT) AS bad_views
  FROM r GROUP BY snapshot_idx
),
dist AS (SELECT snapshot_idx, count(*) AS d FROM (SELECT DISTINCT * FROM video_pulls) GROUP BY snapshot_idx),
ref AS (
  SELECT snapshot_idx, CAST(count(*) AS BIGINT) AS refetches FROM (
    SELECT snapshot_idx, video_id FROM video_pulls GROUP BY snapshot_idx, video_id HAVING count(DISTINCT fetched_at) > 1)
  GROUP BY snapshot_idx
)
SELECT b.snapshot_idx, b.rows, b.videos, CAST(b.rows - d.d AS BIGINT) AS exact_repeats,
       coalesce(f.refetches, 0) AS refetches, b.late_rows, b.bad_views
FROM base b JOIN dist d USING (snapshot_idx) LEFT JOIN ref f USING (snapshot_idx)
"""
