"""Tag counts.

Each occurrence of a lower-cased tag counts, so a tag listed twice by one video
counts twice. Counting is one aggregation by tag that runs map-side first: a
tag carried by a third of all videos is reduced inside each task before any row
is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.tags import parse_tag_list


def tag_occurrences(df: DataFrame, tags_col: str = "video_tags", raw: bool = False) -> DataFrame:
    """One row per tag occurrence, lower-cased; accents, spaces and empty tags kept.

    With ``raw`` the printed list is cut as plain text instead: brackets removed,
    split on comma and space, quote marks kept, and ``[]`` giving one empty token:
    the plain-text count, kept to compare with tag counts made that way.
    """
    if raw:
        tokens = F.split(F.lower(F.translate(F.col(tags_col), "[]", "")), ", ")
        return df.where(F.col(tags_col).isNotNull()).select(F.explode(tokens).alias("tag"))
    return df.select(F.explode(F.transform(parse_tag_list(tags_col), F.lower)).alias("tag"))


def tag_frequency(df: DataFrame, tags_col: str = "video_tags", raw: bool = False) -> DataFrame:
    """``(tag, tag_count)`` over every occurrence."""
    return tag_occurrences(df, tags_col, raw).groupBy("tag").agg(F.count(F.lit(1)).alias("tag_count"))


def top_tags(counts: DataFrame, k: int = 63, min_count: int = 1) -> DataFrame:
    """The ``k`` most frequent tags with at least ``min_count`` occurrences, ranked.

    Ties are broken by the tag in code-point order.
    """
    order = [F.col("tag_count").desc(), F.col("tag").asc()]
    top = counts.where(F.col("tag_count") >= min_count).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "tag", "tag_count"
    )


def heavy_tags(counts: DataFrame, share: float = 0.01) -> DataFrame:
    """Tags whose count is at least ``share`` of all occurrences, with their counts.

    ``counts`` should be materialised (cached or checkpointed) by the caller:
    the total is taken from it, so the raw rows are scanned once.
    """
    total = counts.agg(F.sum("tag_count").alias("n")).first()["n"] or 0
    return counts.where(F.col("tag_count") >= F.lit(share * total)).select(
        "tag", F.col("tag_count").alias("count_est")
    )
