"""Find what stands out: breakout videos, tags that no genre covers, and videos lost between ingest steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.functions.tags import parse_tag_list
from viewpulse.operators.genres import OTHER, genre_flags, load_taxonomy
from viewpulse.operators.series import aligned, increment_intervals, increments_long, latest_in_pull, typed_with_details, video_series
from viewpulse.plans.common import ALIGNED_CTE, CLEAN_SERIES_CTE, INCREMENTS_CTE, pulls_and_calendar
from viewpulse.session import run_dir
from viewpulse.sources.responses import flatten_search_pages
from viewpulse.sources.tables import read_table

#: Turns a median deviation into the standard deviation of normally distributed values.
NORMAL = 0.6745
#: Ranges of values by which a large group is split.
RANGES = 1024


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``median`` of the ``value`` column, the mean of the two middle values for an even count.

    Equal values are counted first, and only the narrow range of values that holds the middle is put in order, so
    a group may hold any share of the rows.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n"))
    counts = counts.withColumn("range", F.floor(F.col(value) * RANGES))
    in_order = Window.partitionBy(*keys).orderBy("range")
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("n"))
    ranges = ranges.select(
        *keys, "range", (F.sum("n").over(in_order) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy(*keys)).alias("total")
    )
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    joined = counts.join(ranges, [*keys, "range"])
    end = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "range").orderBy(value))
    placed = joined.withColumn("end", end)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("end") >= rank) & (F.col("end") - F.col("n") < rank), F.col(value)))

    return placed.groupBy(*keys).agg(((at(lower) + at(upper)) / 2).alias("median"))


def growth_outliers(spark: SparkSession, tables_dir: str, cutoff: float = 3.5) -> DataFrame:
    """Aligned videos whose views grew far more in an interval than is typical for their channel.

    Growth is compared as a logarithm; ``score`` is its distance from the channel's median in median deviations,
    scaled to standard deviations. Channels whose videos mostly grow alike have no outliers.
    """
    rows, pulls = pulls_and_calendar(spark, tables_dir)
    indices = [pull.snapshot_idx for pull in pulls]
    typed = typed_with_details(rows, indices[0], {"channel_id": F.col("channel_id")}, counters=("view_count",))
    series = video_series(typed, indices, values=("view_count",), extra=[latest_in_pull("channel_id", indices[0]).alias("channel_id")])
    incs = increments_long(aligned(series, indices), increment_intervals(pulls), counters=("view_count",), keep=["channel_id"])
    grown = incs.where("view_inc IS NOT NULL").select(
        "video_id", "snapshot_idx", "channel_id", "view_inc", F.log1p(F.greatest(F.col("view_inc"), F.lit(0))).alias("x")
    )
    folder = run_dir(spark, "growth_outliers")
    grown.write.parquet(folder)
    grown, keys = spark.read.parquet(folder), ["snapshot_idx", "channel_id"]
    typical = grown.join(exact_medians(grown, keys, "x"), keys).withColumn("distance", F.abs(F.col("x") - F.col("median")))
    spread = exact_medians(typical, keys, "distance").withColumnRenamed("median", "spread").where("spread > 0")
    score = NORMAL * (F.col("x") - F.col("median")) / F.col("spread")
    scored = typical.join(spread, keys).withColumn("score", score).where(F.col("score") > cutoff)
    return scored.select("video_id", "snapshot_idx", "channel_id", "view_inc", "score")


GROWTH_OUTLIERS_SQL = (
    "WITH " + CLEAN_SERIES_CTE + "," + ALIGNED_CTE + "," + INCREMENTS_CTE + """,
grown AS (
  SELECT i.video_id, i.snapshot_idx, c.channel_id, i.view_inc, ln(1 + greatest(i.view_inc, 0)) AS x
  FROM inc i JOIN clean c ON c.video_id = i.video_id AND c.snapshot_idx = (SELECT min(snapshot_idx) FROM pull_calendar)
  WHERE i.view_inc IS NOT NULL
), typical AS (SELECT *, median(x) OVER (PARTITION BY snapshot_idx, channel_id) AS m FROM grown),
spread AS (SELECT *, median(abs(x - m)) OVER (PARTITION BY snapshot_idx, channel_id) AS s FROM typical)
SELECT video_id, snapshot_idx, channel_id, view_inc, 0.6745 * (x - m) / s AS score
FROM spread WHERE s > 0 AND 0.6745 * (x - m) / s > 3.5
"""
)


def genre_discovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags that hold no spelling of any genre, with the videos that carry them and those of them without a genre."""
    taxonomy = load_taxonomy(read_table(spark, tables_dir, "genre_keywords"))
    videos = read_table(spark, tables_dir, "playlist_videos").dropDuplicates(["video_id"])
    other = genre_flags(F.col("video_tags"), taxonomy)[-1]
    tags = F.array_distinct(F.transform(parse_tag_list("video_tags"), F.lower))
    counts = videos.select(other, F.explode(tags).alias("tag")).groupBy("tag").agg(F.count("*").alias("videos"), F.sum(OTHER).alias("no_genre"))
    covered = F.lit(False)
    for spelling in sorted({spelling.lower() for spellings in taxonomy.values() for spelling in spellings}):
        covered = covered | F.col("tag").contains(spelling)
    return counts.where((F.col("tag") != "") & ~covered)


def ingest_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each video was seen: listing, details, pulls and stored catalog.

    The four tables are put below each other and reduced once by video, so none is joined and no video is lost.
    """
    nothing = {"statistics": "boolean", "response": "struct<fetched_at: timestamp, response_id: bigint>", "snapshot_idx": "int"}

    def seen(rows: DataFrame, source: str, **columns: Column) -> DataFrame:
        others = [columns.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in nothing.items()]
        return rows.select("video_id", F.lit(source).alias("source"), *others)

    details = read_table(spark, tables_dir, "video_details").where("part = 'statistics'")
    response = F.struct("fetched_at", "response_id")
    found = seen(flatten_search_pages(read_table(spark, tables_dir, "search_pages")), "listed")
    # A video whose only responses are of other parts still gets its row.
    found = found.union(seen(read_table(spark, tables_dir, "video_details"), "details"))
    found = found.union(seen(details, "details", statistics=F.size("items") > 0, response=response))
    found = found.union(seen(read_table(spark, tables_dir, "video_pulls"), "pulls", snapshot_idx=F.col("snapshot_idx")))
    found = found.union(seen(read_table(spark, tables_dir, "video_store"), "stored"))
    return found.where("video_id IS NOT NULL").groupBy("video_id").agg(
        F.max(F.col("source") == "listed").alias("listed"),
        F.coalesce(F.max_by("statistics", "response"), F.lit(False)).alias("detailed"),
        F.size(F.collect_set("snapshot_idx")).alias("pulls"),
        F.min("snapshot_idx").alias("first_idx"),
        F.max("snapshot_idx").alias("last_idx"),
        F.max(F.col("source") == "stored").alias("stored"),
    )


INGEST_RECONCILIATION_SQL = """
WITH hits AS (SELECT DISTINCT i.id.videoId AS video_id FROM (SELECT unnest(items) AS i FROM search_pages)
              WHERE i.id.kind = 'youtube#video' AND i.id.videoId IS NOT NULL),
latest AS (SELECT video_id, len(items) > 0 AS has FROM video_details WHERE part = 'statistics'
           QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, response_id DESC) = 1),
p AS (SELECT video_id, count(DISTINCT snapshot_idx) AS n, min(snapshot_idx) AS a, max(snapshot_idx) AS b FROM video_pulls GROUP BY 1),
ids AS (SELECT video_id FROM hits UNION SELECT video_id FROM video_details UNION SELECT video_id FROM video_pulls UNION SELECT video_id FROM video_store)
SELECT ids.video_id, hits.video_id IS NOT NULL, coalesce(latest.has, false), coalesce(p.n, 0)::INTEGER, p.a, p.b,
       ids.video_id IN (SELECT video_id FROM video_store)
FROM ids LEFT JOIN hits ON ids.video_id = hits.video_id LEFT JOIN latest ON ids.video_id = latest.video_id
LEFT JOIN p ON ids.video_id = p.video_id WHERE ids.video_id IS NOT NULL
"""
