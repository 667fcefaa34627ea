"""Genre labels from tags, and the catalog search built on them.

A genre is set when the lower-cased tag text contains any of its spellings as a
substring, so ``the beatles`` sets ``beat`` and ``Lo-Fi`` sets ``lofi``. Several
genres may be set at once; ``other`` is set exactly when none is.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions import (
    duration_minutes,
    parse_counter,
    parse_date,
    watch_url,
)
from viewpulse.session import collect_small

OTHER = "other"
# A taxonomy is a short word list; more rows than this means a wrong input.
MAX_TAXONOMY_ROWS = 10_000


def load_taxonomy(keywords: DataFrame) -> "OrderedDict[str, list[str]]":
    """Genre to spellings, genres in output order."""
    rows = collect_small(keywords.select("genre", "spelling", "genre_order"), MAX_TAXONOMY_ROWS, "genre taxonomy")
    order: dict[str, int] = {}
    spellings: dict[str, list[str]] = {}
    for r in rows:
        if r["genre"] is None or r["spelling"] is None:
            continue
        order[r["genre"]] = min(order.get(r["genre"], r["genre_order"] or 0), r["genre_order"] or 0)
        spellings.setdefault(r["genre"], [])
        if r["spelling"].lower() not in spellings[r["genre"]]:
            spellings[r["genre"]].append(r["spelling"].lower())
    return OrderedDict((g, spellings[g]) for g in sorted(order, key=lambda g: (order[g], g)))


def genre_flag(tags: Column, spellings: list[str]) -> Column:
    """1 when the lower-cased tag text contains any spelling, else 0 (also for NULL tags)."""
    text = F.lower(tags)
    hit = F.lit(False)
    for s in spellings:
        hit = hit | text.contains(F.lit(s))
    return F.coalesce(hit, F.lit(False)).cast("int")


def genre_flags(tags: Column, taxonomy: "OrderedDict[str, list[str]]") -> list[Column]:
    """One 0/1 column per genre in taxonomy order, then ``other``."""
    flags = [genre_flag(tags, sp).alias(g) for g, sp in taxonomy.items()]
    none_set = F.lit(True)
    for g, sp in taxonomy.items():
        none_set = none_set & (genre_flag(tags, sp) == 0)
    return [*flags, none_set.cast("int").alias(OTHER)]


def label_genres(catalog: DataFrame, taxonomy, tags_col: str = "video_tags") -> DataFrame:
    """Every catalog column unchanged, then the genre flags, ``other`` and the watch ``URL``.

    One projection: no join and no shuffle, and repeated rows stay repeated.
    """
    return catalog.select(*catalog.columns, *genre_flags(F.col(tags_col), taxonomy), watch_url("video_id").alias("URL"))


def filter_by_genre(labelled: DataFrame, genres: list[str], match: str = "any") -> DataFrame:
    """Rows whose chosen genre flags are set: any of them, or all with ``match='all'``."""
    if not genres:
        return labelled
    tests = [F.col(g) == 1 for g in genres]
    cond = tests[0]
    for t in tests[1:]:
        cond = (cond & t) if match == "all" else (cond | t)
    return labelled.where(cond)


def filter_by_upload_date(catalog: DataFrame, start=None, end=None, col: str = "upload_date") -> DataFrame:
    """Rows whose upload date lies in ``[start, end]``; a missing bound is open.

    Rows whose date is NULL, empty or unparsable are dropped.
    """
    day = parse_date(col)
    cond = day.isNotNull()
    if start is not None:
        cond = cond & (day >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (day <= F.lit(end).cast("date"))
    return catalog.where(cond)


def filter_by_duration(catalog: DataFrame, lo=None, hi=None, col: str = "duration_count") -> DataFrame:
    """Rows whose length in minutes lies in ``[lo, hi]``; a missing bound is open."""
    minutes = duration_minutes(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (minutes >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (minutes <= F.lit(float(hi)))
    return catalog.where(cond)


SORT_KEYS = ("view_count", "comment_count", "like_count", "subscriber_count")


def search(
    labelled: DataFrame,
    genres: list[str] | None = None,
    match: str = "any",
    start=None,
    end=None,
    lo=None,
    hi=None,
    sort_by: str = "view_count",
    k: int = 50,
    keep: list[str] | None = None,
) -> DataFrame:
    """Filter by genres, upload dates and minutes, then the top ``k`` by a counter.

    Exact repeated rows count once. With ``keep`` only those columns (with the
    key and the sort counter) are carried past the filters, so removing repeats
    shuffles narrow rows; this equals removing repeated whole rows for catalogs
    in which rows sharing a video id are copies of one another. Order: counter
    descending, NULLs last, ties by smaller id. Only the top ``k`` rows leave
    their partitions.
    """
    if sort_by not in SORT_KEYS:
        raise ValueError(f"sort_by must be one of {SORT_KEYS}")
    hits = filter_by_genre(labelled, genres or [], match)
    hits = filter_by_upload_date(hits, start, end)
    hits = filter_by_duration(hits, lo, hi)
    if keep is not None:
        hits = hits.select(*dict.fromkeys(["video_id", sort_by, *keep]))
    hits = hits.dropDuplicates()
    key = parse_counter(sort_by)
    top = hits.withColumn("_sort", key).orderBy(F.col("_sort").desc_nulls_last(), F.col("video_id").asc()).limit(k)
    from pyspark.sql import Window

    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("_sort").desc_nulls_last(), F.col("video_id").asc())).cast("int")
    ).withColumn(sort_by, F.col("_sort")).drop("_sort")
