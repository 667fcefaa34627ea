"""Loading pulls into a typed long series table, one pull at a time.

Each pull is typed and written to its own attempt folder, partitioned by
``snapshot_idx``; a commit record naming the attempt is written only after the
data has committed. A rerun skips pulls that have a commit record, and a pull
whose load stopped half-way is simply loaded again into a new attempt: readers
only ever see committed attempts, so nothing is lost or doubled and nothing
already written has to be deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions import duration_minutes, parse_counter, parse_date, parse_tag_list
from viewpulse.session import collect_small, run_dir
from viewpulse.sources.files import export_catalog_csv, read_snapshot_csv, write_csv
from viewpulse.sources.store import markers, write_marker
from viewpulse.sources.tables import read_table

SERIES_COLUMNS = [
    "video_id",
    "snapshot_idx",
    "fetched_at",
    "channel_id",
    "video_title",
    "video_tags",
    "video_description",
    "upload_date",
    "view_count",
    "like_count",
    "subscriber_count",
    "comment_count",
    "duration_minutes",
]
_RAW = [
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


def typed_series(rows: DataFrame) -> DataFrame:
    """One typed row per (video, pull); among repeats the latest fetch wins and copies collapse.

    Counters are parsed, the upload date and tag list typed, durations turned
    into minutes; text is unchanged. The pick runs map-side first.
    """
    latest = (
        rows.where(F.col("video_id").isNotNull() & F.col("snapshot_idx").isNotNull())
        .groupBy("video_id", "snapshot_idx")
        .agg(F.max_by(F.struct("fetched_at", *_RAW), F.col("fetched_at")).alias("r"))
    )
    return latest.select(
        "video_id",
        "snapshot_idx",
        F.col("r.fetched_at").alias("fetched_at"),
        F.col("r.channel_id").alias("channel_id"),
        F.col("r.video_title").alias("video_title"),
        parse_tag_list(F.col("r.video_tags")).alias("video_tags"),
        F.col("r.video_description").alias("video_description"),
        parse_date(F.col("r.upload_date")).alias("upload_date"),
        *[parse_counter(F.col(f"r.{c}")).alias(c) for c in ("view_count", "like_count", "subscriber_count", "comment_count")],
        duration_minutes(F.col("r.duration_count")).alias("duration_minutes"),
    )


def _attempt_path(target: str, snapshot_idx: int, attempt: str) -> str:
    return f"{target}/loads/snapshot_idx={snapshot_idx}/attempt={attempt}"


def _committed(spark: SparkSession, target: str) -> dict[int, str]:
    """Committed pulls and the attempt folder each commit names."""
    done: dict[int, str] = {}
    for name in sorted(markers(spark, f"{target}/_commits")):
        if name.startswith("pull-"):
            _, idx, attempt = name.split("-", 2)
            done[int(idx)] = _attempt_path(target, int(idx), attempt)
    return done


def load_pull(spark: SparkSession, rows: DataFrame, target: str, snapshot_idx: int) -> str:
    """Type one pull into a new attempt folder, then record its commit. Returns the attempt folder."""
    attempt = uuid.uuid4().hex
    path = _attempt_path(target, snapshot_idx, attempt)
    # The pull and attempt live in the folder names, as partition values; each
    # attempt is its own output folder, so loads of different pulls can run at once.
    typed_series(rows.where(F.col("snapshot_idx") == snapshot_idx)).drop("snapshot_idx").write.parquet(path)
    write_marker(spark, f"{target}/_commits", f"pull-{snapshot_idx}-{attempt}", dt.datetime.now(dt.timezone.utc).isoformat())
    return path


def read_series(spark: SparkSession, target: str) -> DataFrame:
    """The series table: the committed attempt of every loaded pull."""
    paths = list(_committed(spark, target).values())
    if not paths:
        raise FileNotFoundError(f"no committed pull below {target}")
    table = spark.read.option("basePath", f"{target}/loads").parquet(*paths)
    return table.select(*[F.col(c).cast("int").alias(c) if c == "snapshot_idx" else F.col(c) for c in SERIES_COLUMNS])


def load_series(spark: SparkSession, rows: DataFrame, target: str, pulls: list[int], parallelism: int = 4) -> DataFrame:
    """Load each pull of ``pulls`` not yet committed at ``target``; return the table.

    Pulls are independent, so up to ``parallelism`` of them load at once.
    """
    from concurrent.futures import ThreadPoolExecutor

    done = _committed(spark, target)
    todo = [idx for idx in pulls if idx not in done]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(lambda idx: load_pull(spark, rows, target, idx), todo))
    return read_series(spark, target)


def incremental_series_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load every pull of the stored pull rows into a typed long series table, resuming if stopped."""
    rows = read_table(spark, tables_dir, "video_pulls")
    pulls = sorted(r[0] for r in collect_small(rows.select("snapshot_idx").distinct().where(F.col("snapshot_idx").isNotNull()), 100_000, "pull list"))
    return load_series(spark, rows, target or run_dir(spark, "series") + "/series", pulls)


REPORT_COLUMNS = ["video_id", "snapshot_idx", "video_title", "video_tags", "video_description", "view_count"]


def write_report_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None, snapshot_idx: int = 0) -> DataFrame:
    """Write the first pull's clean rows as a CSV report and return the report as read back.

    Tags are joined by ', ' into text. The report is written in the shared
    dialect, which reads back unchanged; writing to an existing path fails.
    """
    out = output_dir or run_dir(spark, "report") + "/report_csv"
    rows = read_table(spark, tables_dir, "video_pulls").where(F.col("snapshot_idx") == snapshot_idx)
    report = typed_series(rows).select(
        "video_id",
        "snapshot_idx",
        "video_title",
        F.array_join("video_tags", ", ").alias("video_tags"),
        "video_description",
        "view_count",
    )
    write_csv(report, out)
    return read_snapshot_csv(spark, out).select(*REPORT_COLUMNS)


def export_catalog(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the stored catalog as snapshot CSV (tags as a list literal, with a row index) and read it back."""
    out = output_dir or run_dir(spark, "export") + "/catalog_csv"
    catalog = read_table(spark, tables_dir, "video_store").withColumn("video_tags", parse_tag_list("video_tags"))
    export_catalog_csv(catalog, out, index=True)
    return read_snapshot_csv(spark, out)


def _series_sql() -> str:
    from viewpulse.plans.common import sql_minutes, sql_tag_list

    counter = r"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([0-9]+)(?:\.[0-9]+)?\s*$', 1), '') AS BIGINT) AS {c}"
    return f"""
series AS (
  SELECT video_id, snapshot_idx, fetched_at, channel_id, video_title,
         {sql_tag_list('video_tags')} AS video_tags, video_description,
         CAST(TRY_STRPTIME(upload_date, '%Y-%m-%d') AS DATE) AS upload_date,
         {counter.format(c='view_count')}, {counter.format(c='like_count')},
         {counter.format(c='subscriber_count')}, {counter.format(c='comment_count')},
         {sql_minutes('duration_count')} AS duration_minutes
  FROM video_pulls WHERE video_id IS NOT NULL AND snapshot_idx IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_idx ORDER BY fetched_at DESC) = 1
)"""


INCREMENTAL_SERIES_LOAD_SQL = "WITH " + _series_sql() + "\nSELECT * FROM series\n"

WRITE_REPORT_CSV_SQL = (
    "WITH "
    + _series_sql()
    + """
SELECT video_id, CAST(snapshot_idx AS VARCHAR) AS snapshot_idx, NULLIF(video_title, '') AS video_title,
       NULLIF(array_to_string(video_tags, ', '), '') AS video_tags,
       NULLIF(video_description, '') AS video_description, CAST(view_count AS VARCHAR) AS view_count
FROM series WHERE snapshot_idx = 0
"""
)


def _export_sql() -> str:
    from viewpulse.functions.tags import HEX_ESCAPED
    from viewpulse.plans.common import sql_tag_list

    escape = "replace(replace(replace(replace(replace(t, '\\', '\\\\'), '''', '\\'''), chr(10), '\\n'), chr(13), '\\r'), chr(9), '\\t')"
    for raw in HEX_ESCAPED:
        escape = f"replace({escape}, chr({ord(raw)}), '\\x{ord(raw):02x}')"
    printed = f"'[' || array_to_string(list_transform({sql_tag_list('video_tags')}, lambda t: '''' || {escape} || ''''), ', ') || ']'"
    return f"""
SELECT NULLIF(channel_id, '') AS channel_id, NULLIF(video_id, '') AS video_id, NULLIF(video_title, '') AS video_title,
       {printed} AS video_tags, NULLIF(video_description, '') AS video_description,
       strftime(upload_date, '%Y-%m-%d') AS upload_date, CAST(view_count AS VARCHAR) AS view_count,
       CAST(like_count AS VARCHAR) AS like_count, CAST(subscriber_count AS VARCHAR) AS subscriber_count,
       CAST(comment_count AS VARCHAR) AS comment_count, CAST(duration_count AS VARCHAR) AS duration_count
FROM video_store
"""


# Reference SQL: the stored catalog as its snapshot export reads back.
EXPORT_CATALOG_CSV_SQL = _export_sql()
