"""Text versions, daily gains and outliers against plain versions; all small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import median
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duckdb_rows, normalized
from viewpulse.operators.series import typed_pull_rows
from viewpulse.plans import discovery, history
from viewpulse.sources.tables import read_table

TEXTS = "video_title string, video_tags string, video_description string, upload_date string"


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_versions_match_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(history.metadata_history_job(spark, tables), duckdb_rows(tables, history.METADATA_HISTORY_SQL))


def test_adding_pulls_one_at_a_time_gives_the_same_history(spark, odd):
    pulls = read_table(spark, odd, "video_pulls")
    grown = history.text_versions(history.clean_rows(pulls.where("snapshot_idx = 0"), history.TEXTS))
    for idx in range(1, 7):
        grown = history.extend_history(grown, pulls.where(F.col("snapshot_idx") == idx)).checkpoint()
    whole = history.text_versions(history.clean_rows(pulls, history.TEXTS))
    assert_same_rows(grown.select(*whole.columns), [tuple(row) for row in whole.collect()])


def test_null_differs_from_empty_and_former_texts_come_back(spark):
    titles = ["A", None, None, "", "A", "a"]
    at = dt.datetime(2021, 12, 22)
    rows = [("v", k, at + dt.timedelta(days=k), title, None, None, None) for k, title in enumerate(titles)]
    rows.append(("v", 5, at, "replaced by the later fetch", None, None, None))
    pulls = spark.createDataFrame(rows, f"video_id string, snapshot_idx int, fetched_at timestamp, {TEXTS}")
    found = history.text_versions(history.clean_rows(pulls, history.TEXTS)).orderBy("version").collect()
    assert [(r["from_idx"], r["to_idx"], r["video_title"]) for r in found] == [(0, 0, "A"), (1, 2, None), (3, 3, ""), (4, 4, "A"), (5, 5, "a")]
    assert [r["changed"] for r in found] == [[]] + [["video_title"]] * 4
    assert [r["is_current"] for r in found] == [False] * 4 + [True]


def plain_gains(rows: list, zone: str) -> dict:
    latest, series = {}, defaultdict(dict)
    for row in rows:
        key = row["video_id"], row["snapshot_idx"]
        if key not in latest or row["at"] > latest[key]["at"]:
            latest[key] = row
    for (video, _), row in sorted(latest.items()):
        for name in ("view_count", "like_count", "comment_count"):
            if row[name] is not None:
                series[video, name][row["at"]] = row[name]
    found = defaultdict(dict)
    for (video, name), readings in series.items():
        times = sorted(readings)

        def level(at: float) -> float | None:
            if not times[0] <= at <= times[-1]:
                return None
            before = max(t for t in times if t <= at)
            after = min(t for t in times if t >= at)
            share = (at - before) / (after - before) if after > before else 0
            return readings[before] + (readings[after] - readings[before]) * share

        day = dt.datetime.fromtimestamp(times[0] / 1e6, ZoneInfo(zone)).date()
        while (start := dt.datetime.combine(day, dt.time(), ZoneInfo(zone)).timestamp() * 1e6) <= times[-1]:
            end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), ZoneInfo(zone)).timestamp() * 1e6
            if level(start) is not None and level(end) is not None:
                found[video, day][name] = level(end) - level(start)
            day += dt.timedelta(days=1)
    return found


def _compare_gains(pulls, zone: str) -> int:
    rows = typed_pull_rows(pulls).select("*", F.unix_micros("fetched_at").alias("at")).collect()
    expected = plain_gains(rows, zone)
    got = {(r["video_id"], r["day"]): r for r in history.daily_gains(pulls, zone).collect()}
    assert set(got) == set(expected)
    for key, gains in expected.items():
        for name in ("view", "like", "comment"):
            assert got[key][f"{name}_gain"] == pytest.approx(gains.get(f"{name}_count"), abs=1e-4)
    return len(got)


def test_daily_gains_match_a_plain_version(spark, sf0001):
    assert _compare_gains(read_table(spark, sf0001, "video_pulls"), "America/Los_Angeles") > 100


def test_daily_gains_over_gaps_equal_instants_and_clock_changes(spark):
    utc = dt.timezone.utc
    readings = [
        ("gap", 0, dt.datetime(2021, 11, 5, 12, tzinfo=utc), "10"),
        ("gap", 3, dt.datetime(2021, 11, 9, 12, tzinfo=utc), "970"),
        ("tie", 0, dt.datetime(2021, 3, 13, 8, tzinfo=utc), "5"),
        ("tie", 1, dt.datetime(2021, 3, 15, 7, tzinfo=utc), "100"),
        ("tie", 2, dt.datetime(2021, 3, 15, 7, tzinfo=utc), "52"),
        ("once", 0, dt.datetime(2021, 3, 15, 7, tzinfo=utc), "52"),
        ("fall", 0, dt.datetime(2021, 7, 1, tzinfo=utc), "500"),
        ("fall", 1, dt.datetime(2021, 7, 4, tzinfo=utc), "n/a"),
        ("fall", 2, dt.datetime(2021, 7, 5, tzinfo=utc), "100"),
    ]
    rows = [(*row, "7", None) for row in readings]
    kinds = "video_id string, snapshot_idx int, fetched_at timestamp, view_count string, like_count string, comment_count string"
    pulls = spark.createDataFrame(rows, kinds)
    assert _compare_gains(pulls, "America/Los_Angeles") > 6
    gains = {(r["video_id"], str(r["day"])): r["view_gain"] for r in history.daily_gains(pulls, "America/Los_Angeles").collect()}
    # The clocks go back on 7 November, so that day has 25 hours at 10 views an hour; 14 March has 23.
    assert gains["gap", "2021-11-07"] == pytest.approx(250)
    assert gains["tie", "2021-03-13"] + gains["tie", "2021-03-14"] == pytest.approx(47)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outliers_match_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    expected = duckdb_rows(tables, discovery.GROWTH_OUTLIERS_SQL)
    assert expected
    assert_same_rows(discovery.growth_outliers(spark, tables), expected)


def test_medians_of_even_odd_equal_and_hot_groups(spark):
    groups = {"even": [1.0, 2.0, 4.0, 9.0], "odd": [3.0, 1.0, 2.0], "same": [5.0] * 6, "one": [0.25], "close": [0.1, 0.10001, 0.1, 0.10002]}
    groups["hot"] = [float(k * k % 997) / 7 for k in range(5000)]
    rows = [(name, value) for name, values in groups.items() for value in values] + [("odd", None), ("none", None)]
    found = discovery.exact_medians(spark.createDataFrame(rows, "name string, x double"), ["name"], "x").collect()
    assert normalized(map(tuple, found)) == normalized((name, median(values)) for name, values in groups.items())
