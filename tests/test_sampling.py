"""Sketches against exact answers, and the sample against its hash rule."""

from __future__ import annotations

import numpy as np

from tests.conftest import assert_same_rows, duckdb_rows
from viewpulse.plans import growth, sampling


def test_distinct_videos_per_channel_within_error(spark, sf001):
    exact = dict(duckdb_rows(sf001, "SELECT channel_id, count(DISTINCT video_id) FROM video_pulls GROUP BY channel_id"))
    got = dict((r[0], r[1]) for r in sampling.approx_distinct_videos_per_channel(spark, sf001).collect())
    assert set(got) == set(exact)
    ok = sum(abs(got[c] - n) <= (1 if n < 100 else 0.06 * n) for c, n in exact.items())
    assert ok >= 0.99 * len(exact)


def test_increment_quantiles_are_actual_values_near_exact_ranks(spark, sf001):
    incs = duckdb_rows(sf001, growth.COUNTER_INCREMENTS_SQL)
    by_interval = {}
    for _, idx, view_inc, _, _ in incs:
        if view_inc is not None:
            by_interval.setdefault(idx, []).append(view_inc)
    for r in sampling.approx_increment_quantiles(spark, sf001).collect():
        values = np.sort(np.array(by_interval[r["snapshot_idx"]]))
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sample_follows_the_hash_rule(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(sampling.sample_videos(spark, folder), duckdb_rows(folder, sampling.SAMPLE_VIDEOS_SQL))
