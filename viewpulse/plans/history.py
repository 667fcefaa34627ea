"""What happened to each tracked video over time: versions of its texts, and gains per calendar day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.operators.series import COUNTERS, SHORT, typed_pull_rows
from viewpulse.session import run_dir
from viewpulse.sources.tables import read_table

TEXTS = ("video_title", "video_tags", "video_description", "upload_date")
DAY_US = 86_400_000_000


def clean_rows(pulls: DataFrame, columns) -> DataFrame:
    """One row per video and pull with the ``columns`` of its latest fetch."""
    known = pulls.where(F.col("video_id").isNotNull() & F.col("snapshot_idx").isNotNull())
    latest = known.groupBy("video_id", "snapshot_idx").agg(F.max_by(F.struct(*columns), "fetched_at").alias("latest"))
    return latest.select("video_id", "snapshot_idx", "latest.*")


def text_versions(rows: DataFrame) -> DataFrame:
    """Versions of each video's texts from clean ``rows`` (video_id, snapshot_idx, texts).

    A version starts where a text differs from the video's previous row; NULL equals NULL alone. Rows may
    carry ``version, from_idx, changed`` of a version that began earlier.
    """
    carried = {"version": "int", "from_idx": "int", "changed": "array<string>"}
    rows = rows.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in carried.items() if name not in rows.columns))
    video = Window.partitionBy("video_id").orderBy("snapshot_idx")
    before = F.lag(F.struct("snapshot_idx", *TEXTS)).over(video)
    rows = rows.withColumn("before", before)
    differs = [F.when(~F.col(name).eqNullSafe(F.col(f"before.{name}")), F.lit(name)) for name in TEXTS]
    found = F.when(F.col("before").isNotNull(), F.array_compact(F.array(*differs)))
    rows = rows.withColumn("found", found).withColumn("last", F.max("snapshot_idx").over(Window.partitionBy("video_id")))
    starts = rows.where(F.col("before").isNull() | (F.size("found") > 0))
    following = F.lead("before.snapshot_idx").over(video)
    first_version = F.coalesce(F.first("version").over(video), F.lit(1))
    return starts.select(
        "video_id",
        (first_version + F.row_number().over(video) - 1).alias("version"),
        F.coalesce("from_idx", "snapshot_idx").alias("from_idx"),
        F.coalesce(following, "last").alias("to_idx"),
        *TEXTS,
        F.coalesce("found", "changed", F.array().cast("array<string>")).alias("changed"),
        following.isNull().alias("is_current"),
    )


def extend_history(history: DataFrame, pulls: DataFrame) -> DataFrame:
    """``history`` with the rows of later pulls added; the same as building it from all pulls at once."""
    current = history.where("is_current").select("video_id", F.col("to_idx").alias("snapshot_idx"), *TEXTS, "version", "from_idx", "changed")
    extended = text_versions(current.unionByName(clean_rows(pulls, TEXTS), allowMissingColumns=True))
    return history.where("not is_current").unionByName(extended)


def metadata_history_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every version of each video's title, tags, description and upload date, and return the table.

    ``from_idx`` and ``to_idx`` are the first and last pull that show a version, ``changed`` names what differs from the one before.
    """
    path = output_dir or run_dir(spark, "metadata_history")
    text_versions(clean_rows(read_table(spark, tables_dir, "video_pulls"), TEXTS)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


METADATA_HISTORY_SQL = """
WITH clean AS (
  SELECT * FROM video_pulls WHERE video_id IS NOT NULL AND snapshot_idx IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_idx ORDER BY fetched_at DESC) = 1
), compared AS (
  SELECT *, lag(snapshot_idx) OVER w AS prev,
    list_filter([CASE WHEN video_title IS DISTINCT FROM lag(video_title) OVER w THEN 'video_title' END,
                 CASE WHEN video_tags IS DISTINCT FROM lag(video_tags) OVER w THEN 'video_tags' END,
                 CASE WHEN video_description IS DISTINCT FROM lag(video_description) OVER w THEN 'video_description' END,
                 CASE WHEN upload_date IS DISTINCT FROM lag(upload_date) OVER w THEN 'upload_date' END], lambda x: x IS NOT NULL) AS differs
  FROM clean WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_idx)
), numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR len(differs) > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY video_id ORDER BY snapshot_idx) AS version
  FROM compared
)
SELECT video_id, CAST(version AS INTEGER) AS version, min(snapshot_idx) AS from_idx, max(snapshot_idx) AS to_idx,
  arg_min(ROW(video_title), snapshot_idx)[1] AS video_title, arg_min(ROW(video_tags), snapshot_idx)[1] AS video_tags,
  arg_min(ROW(video_description), snapshot_idx)[1] AS video_description, arg_min(ROW(upload_date), snapshot_idx)[1] AS upload_date,
  CASE WHEN version = 1 THEN [] ELSE arg_min(differs, snapshot_idx) END AS changed,
  version = max(version) OVER (PARTITION BY video_id) AS is_current
FROM numbered GROUP BY video_id, version
"""


def _midnight(day: Column, time_zone: str) -> Column:
    """The instant at which ``day`` begins in the time zone, in microseconds of UTC."""
    return F.unix_micros(F.make_timestamp(F.year(day), F.month(day), F.day(day), F.lit(0), F.lit(0), F.lit(0), F.lit(time_zone)))


def daily_gains(pulls: DataFrame, time_zone: str) -> DataFrame:
    """``(video_id, day, view_gain, like_gain, comment_gain)``: counters at a day's end minus at its start.

    Between two readings a counter is taken to change evenly in time; before the first and after the last it is unknown.
    Of readings at the same instant that of the latest pull counts. Days without any known gain have no row.
    """
    typed = typed_pull_rows(pulls)
    latest = typed.groupBy("video_id", "snapshot_idx").agg(
        F.max("fetched_at").alias("fetched_at"), *(F.max_by(name, "fetched_at").alias(name) for name in COUNTERS)
    )
    readings = F.inline(F.array(*(F.struct(F.lit(SHORT[name]).alias("counter"), F.col(name).alias("value")) for name in COUNTERS)))
    long = latest.repartition("video_id").select("video_id", F.unix_micros("fetched_at").alias("at"), "snapshot_idx", readings)
    long = long.where("value IS NOT NULL").groupBy("video_id", "counter", "at").agg(F.max_by("value", "snapshot_idx").alias("value"))
    series = Window.partitionBy("video_id", "counter").orderBy("at")
    steps = long.select("*", F.lead("at").over(series).alias("next_at"), F.lead("value").over(series).alias("next_value"))
    # UTC days around a step hold every local day that begins within it.
    first, last = (F.floor(F.col(name) / DAY_US).cast("int") for name in ("at", "end"))
    steps = steps.withColumn("end", F.coalesce("next_at", "at"))
    days = steps.select("*", F.explode(F.transform(F.sequence(first - 1, last + 1), F.date_from_unix_date)).alias("day"))
    days = days.withColumn("midnight", _midnight(F.col("day"), time_zone))
    known = days.where((F.col("midnight") == F.col("at")) | ((F.col("midnight") > F.col("at")) & (F.col("midnight") < F.col("next_at"))))
    share = (F.col("midnight") - F.col("at")) / (F.col("next_at") - F.col("at"))
    level = F.col("value") + F.coalesce((F.col("next_value") - F.col("value")) * share, F.lit(0.0))
    levels = known.select("video_id", "counter", "day", level.alias("level"))
    by_day = Window.partitionBy("video_id", "counter").orderBy("day")
    gain = F.when(F.lead("day").over(by_day) == F.date_add("day", 1), F.lead("level").over(by_day) - F.col("level"))
    gains = levels.withColumn("gain", gain).where("gain IS NOT NULL")
    columns = [F.max(F.when(F.col("counter") == SHORT[name], F.col("gain"))).alias(f"{SHORT[name]}_gain") for name in COUNTERS]
    return gains.groupBy("video_id", "day").agg(*columns)


def daily_growth_job(spark: SparkSession, tables_dir: str, time_zone: str = "America/Los_Angeles") -> DataFrame:
    """Views, likes and comments that each tracked video gained per calendar day of a time zone."""
    return daily_gains(read_table(spark, tables_dir, "video_pulls"), time_zone)
