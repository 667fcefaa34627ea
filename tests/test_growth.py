"""Growth reports against their reference SQL, on the stored tables and on the odd copy."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duckdb_rows
from viewpulse.plans import growth

CASES = [
    (growth.growth_summary, growth.GROWTH_SUMMARY_SQL),
    (growth.top_growth_summary, growth.TOP_GROWTH_SUMMARY_SQL),
    (growth.counter_increments, growth.COUNTER_INCREMENTS_SQL),
    (growth.top_by_baseline, growth.TOP_BY_BASELINE_SQL),
    (growth.channel_growth_summary, growth.CHANNEL_GROWTH_SUMMARY_SQL),
    (growth.top_growing_videos, growth.TOP_GROWING_VIDEOS_SQL),
    (growth.falling_counters, growth.FALLING_COUNTERS_SQL),
    (growth.select_upload_cohorts, growth.SELECT_UPLOAD_COHORTS_SQL),
    (growth.new_upload_summary, growth.NEW_UPLOAD_SUMMARY_SQL),
    (growth.cohort_growth_curve, growth.COHORT_GROWTH_CURVE_SQL),
    (growth.genre_growth_summary, growth.GENRE_GROWTH_SUMMARY_SQL),
    (growth.keyword_growth_comparison, growth.KEYWORD_GROWTH_COMPARISON_SQL),
    (growth.channel_engagement_summary, growth.CHANNEL_ENGAGEMENT_SUMMARY_SQL),
    (growth.tag_growth_summary, growth.TAG_GROWTH_SUMMARY_SQL),
    (growth.channel_upload_cadence, growth.CHANNEL_UPLOAD_CADENCE_SQL),
    (growth.duration_growth_summary, growth.DURATION_GROWTH_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables_dir), duckdb_rows(tables_dir, sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_interval_view_rates(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(growth.interval_view_rates(spark, tables_dir), duckdb_rows(tables_dir, growth.INTERVAL_VIEW_RATES_SQL))


def test_tag_growth_summary_equals_brute_force(spark, sf001):
    import ast

    incs = duckdb_rows(sf001, growth.COUNTER_INCREMENTS_SQL)
    per_video = {}
    for vid, _, view_inc, _, _ in incs:
        g, n = per_video.get(vid, (0, 0))
        per_video[vid] = (g + (view_inc or 0), n + (view_inc is not None))
    tags = duckdb_rows(
        sf001,
        """SELECT video_id, video_tags FROM video_pulls WHERE snapshot_idx = 0
           QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) = 1""",
    )
    want = {}
    for vid, text in tags:
        if vid not in per_video or text is None:
            continue
        g, n = per_video[vid]
        for tag in {t.lower() for t in ast.literal_eval(text)}:
            v, s, c = want.get(tag, (0, 0, 0))
            want[tag] = (v + 1, s + g, c + n)
    got = {r["tag"]: (r["videos"], r["view_growth"], r["avg_view_growth"]) for r in growth.tag_growth_summary(spark, sf001).collect()}
    assert set(got) == set(want)
    for tag, (v, s, c) in want.items():
        assert got[tag][0] == v and got[tag][1] == (s if c else None)
        assert got[tag][2] == pytest.approx(s / c if c else None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_long_form_equals_wide_form(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    for query, sql in ((growth.growth_summary, growth.GROWTH_SUMMARY_SQL), (growth.counter_increments, growth.COUNTER_INCREMENTS_SQL)):
        assert_same_rows(query(spark, tables_dir, max_wide_pulls=1), duckdb_rows(tables_dir, sql))


def test_cohort_curve_from_upload_day_drops_earlier_pulls(spark, sf001):
    every = {(r["upload_day"], r["snapshot_idx"]): r["videos"] for r in growth.cohort_growth_curve(spark, sf001).collect()}
    later = {(r["upload_day"], r["snapshot_idx"]): r["videos"] for r in growth.cohort_growth_curve(spark, sf001, from_upload_day=True).collect()}
    days = dict(duckdb_rows(sf001, "SELECT snapshot_idx, pull_day FROM pull_calendar"))
    assert all(days[idx] >= day for day, idx in later)
    assert all(every[key] >= n for key, n in later.items())
