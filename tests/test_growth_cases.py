"""Hand-made pull series: alignment, held-out pull, NULLs, falls and partition independence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewpulse.plans import growth
from viewpulse.sources.tables import PULL_CALENDAR, VIDEO_PULLS

LABELS = ["12-22", "12-23", "12-24_noon", "12-24_night", "12-25_noon", "12-25_night", "12-26"]
SUFFIX = ["22", "23", "24", "24_23", "25_9", "25_17", "26"]
INC = [None, "23", "24_noon", "24_night", "25_noon", "25_night", None]

# Made-up views per pull (None: no row; "NULL": a row whose count does not parse).
VIEWS = {
    "a": [100, 110, 130, 160, 200, 250, 310],
    "b": [100, 95, 95, 100, 100, 101, 102],
    "c": [10, "NULL", 30, 40, 50, 60, 70],
    "d": [900, 901, 902, None, 904, 905, 906],
    "e": [800, 801, 802, 803, 804, 805, None],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("series")
    base = dt.datetime(2021, 12, 22, 21, 0)
    rows = []
    for vid, views in VIEWS.items():
        for idx, v in enumerate(views):
            if v is None:
                continue
            text = "n/a" if v == "NULL" else f"{v}.0" if vid == "b" and idx == 2 else str(v)
            fetched = base + dt.timedelta(hours=12 * idx, minutes=5)
            row = (vid, idx, fetched, "ch", "t", "[]", "", "2021-01-01", text, "1", "5", "0", "PT1M")
            rows.append(row)
            if vid == "a" and idx == 3:
                # A re-fetch with higher counters later in the same pull, and an exact copy of it.
                refetch = (vid, idx, fetched + dt.timedelta(minutes=30), "ch", "t", "[]", "", "2021-01-01", "161", "1", "5", "0", "PT1M")
                rows += [refetch, refetch]
    spark.createDataFrame(rows, VIDEO_PULLS).write.parquet(str(folder / "video_pulls.parquet"))
    calendar = [
        (i, LABELS[i], base + dt.timedelta(hours=12 * i), (base + dt.timedelta(hours=12 * i)).date(), SUFFIX[i], INC[i])
        for i in range(7)
    ]
    spark.createDataFrame(calendar, PULL_CALENDAR).write.parquet(str(folder / "pull_calendar.parquet"))
    return str(folder)


def test_growth_summary_by_hand(spark, tables):
    rows = {r["snapshot_idx"]: r for r in growth.growth_summary(spark, tables).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    # a, b and c are aligned; d misses pull 3 and e the held-out pull 6. a's pull 3 is its re-fetch (161).
    assert [rows[i]["sum_view"] for i in range(1, 6)] == [5, 20, 46, 49, 61]
    assert [rows[i]["max_view"] for i in range(1, 6)] == [10, 20, 31, 39, 50]
    assert rows[1]["avg_view"] == pytest.approx(2.5)
    assert rows[5]["avg_view"] == pytest.approx(61 / 3)
    assert [rows[i]["date"] for i in range(1, 6)] == LABELS[1:6]


def test_increments_sum_to_last_minus_first(spark, tables):
    incs = growth.counter_increments(spark, tables).where(F.col("video_id").isin("a", "b")).collect()
    by_video = {}
    for r in incs:
        by_video.setdefault(r["video_id"], []).append(r["view_inc"])
    assert sum(by_video["a"]) == 250 - 100 and sum(by_video["b"]) == 101 - 100
    assert set(by_video) == {"a", "b"}


def test_top_by_baseline_breaks_ties_by_id(spark, tables):
    ranked = [(r["rank"], r["video_id"]) for r in growth.top_by_baseline(spark, tables, k=2).collect()]
    assert ranked == [(1, "a"), (2, "b")]


def test_falling_counters_cross_gaps(spark, tables):
    drops = {(r["video_id"], r["snapshot_idx"], r["prev_idx"], r["counter"]): r["drop"] for r in growth.falling_counters(spark, tables).collect()}
    assert drops == {("b", 1, 0, "views"): 5}


def test_results_do_not_depend_on_input_splits(spark, sf001):
    whole = sorted(tuple(r) for r in growth.growth_summary(spark, sf001).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = sorted(tuple(r) for r in growth.growth_summary(spark, sf001).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert split == whole
