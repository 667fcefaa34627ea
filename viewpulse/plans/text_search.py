"""Search the playlist's words: an inverted index, written once, and a ranking in which rare words count more."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.functions.tags import parse_tag_list
from viewpulse.session import run_dir
from viewpulse.sources.tables import read_table

SEARCHES = ("rainy night piano", "deep sleep", "Café jazz", "study beats")
TERM = r"[\p{L}\p{N}]+"
#: How fast repeats of a term stop to count, and how much a long text weakens them.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def terms(text):
    """Maximal runs of letters and digits of a text in lower case; none for NULL."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM), F.lit(0))


def write_index(videos: DataFrame, path: str) -> None:
    """Write ``videos`` (title, number of terms) and ``terms`` (term, video, count, number of terms) below ``path``.

    Each video counts once, however many rows it has. Terms are written in order, so a search reads few row groups.
    """
    spark = videos.sparkSession
    tags = F.array_join(parse_tag_list("video_tags"), " ")
    words = F.concat(*(terms(text) for text in (F.col("video_title"), tags, F.col("video_description"))))
    once = videos.dropDuplicates(["video_id"]).select("video_id", "video_title", words.alias("words"))
    once.write.parquet(f"{path}/words")
    once = spark.read.parquet(f"{path}/words").withColumn("terms", F.size("words"))
    once.select("video_id", "video_title", "terms").write.parquet(f"{path}/videos")
    places = once.select("video_id", "terms", F.explode("words").alias("term"))
    counts = places.groupBy("video_id", "terms", "term").agg(F.count("*").alias("count"))
    counts.repartitionByRange("term", "video_id").sortWithinPartitions("term", "video_id").write.parquet(f"{path}/terms")


def search_index(spark: SparkSession, path: str, searches, k: int = 20) -> DataFrame:
    """The ``k`` best videos for each of the ``searches``, by the index below ``path``.

    A video scores, for each distinct term of the search that it holds, by how often it does and how few others do.
    Scores equal in 6 decimals are ordered by video id. A search without a known term has no rows.
    """
    wanted = [(search, term) for search in dict.fromkeys(searches) for term in _search_terms(search)]
    videos = spark.read.parquet(f"{path}/videos")
    total, average = videos.agg(F.count("*"), F.avg("terms")).first()
    found = spark.read.parquet(f"{path}/terms").where(F.col("term").isin(sorted({term for _, term in wanted})))
    holders = found.groupBy("term").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (total - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weights = spark.createDataFrame(wanted, "search string, term string").join(holders, "term").withColumn("rarity", rarity)
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("terms") / F.lit(average or 1.0)
    weight = F.col("rarity") * (1 + SATURATION) * F.col("count") / (F.col("count") + SATURATION * length)
    scores = found.join(F.broadcast(weights), "term").groupBy("search", "video_id").agg(F.sum(weight).alias("score"))
    best = Window.partitionBy("search").orderBy(F.round("score", 6).desc(), "video_id")
    top = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return F.broadcast(top).join(videos, "video_id").select("search", "rank", "video_id", "video_title", "score")


def _search_terms(search: str) -> list[str]:
    """Distinct terms of a search, split as the texts are."""
    return list(dict.fromkeys(re.findall(r"[^\W_]+", search.lower())))


def text_search_job(spark: SparkSession, tables_dir: str, searches=SEARCHES, k: int = 20, index_dir: str | None = None) -> DataFrame:
    """Index the playlist's titles, tags and descriptions, and rank the videos for each search.

    The index is written to ``index_dir`` (a fresh shared folder by default); ``search_index`` answers further searches from it.
    """
    path = index_dir or run_dir(spark, "text_index")
    write_index(read_table(spark, tables_dir, "playlist_videos"), path)
    return search_index(spark, path, searches, k)
