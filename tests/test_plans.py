"""Physical plans: built-in expressions only, no cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from viewpulse.plans import catalog, growth, ingest, jobs, store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANNED = [
    growth.growth_summary,
    growth.top_growth_summary,
    growth.channel_growth_summary,
    growth.falling_counters,
    growth.genre_growth_summary,
    growth.keyword_growth_comparison,
    growth.tag_growth_summary,
    growth.channel_upload_cadence,
    growth.interval_view_rates,
    growth.channel_engagement_summary,
    catalog.keyword_counts,
    catalog.tag_frequency,
    catalog.search_videos,
    ingest.dedup_first_seen,
    ingest.extract_video_details,
    store.validate_catalog,
    store.catalog_change_audit,
    jobs.prediction_table_of,
]


@pytest.mark.parametrize("query", PLANNED, ids=[q.__name__ for q in PLANNED])
def test_no_python_and_no_cartesian_product(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_flagship_reads_only_what_it_needs(spark, sf0001):
    plan = _plan(growth.growth_summary(spark, sf0001))
    assert "video_description" not in plan and "video_title" not in plan
    assert "PushedFilters: [IsNotNull(video_id), IsNotNull(snapshot_idx), In(snapshot_idx" in plan


def test_flagship_shuffles_twice_before_ordering(spark, sf0001):
    plan = _plan(growth.growth_summary(spark, sf0001))
    assert plan.count("hashpartitioning") == 2


WINDOWED = [
    growth.top_by_baseline,
    growth.top_growing_videos,
    catalog.top_tags,
    catalog.search_videos,
    growth.falling_counters,
]


def _nodes(node):
    if node.nodeName().endswith("QueryStage"):
        yield from _nodes(node.plan())
        return
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _nodes(node.executedPlan())
        return
    yield node
    children = node.children().iterator()
    while children.hasNext():
        yield from _nodes(children.next())


@pytest.mark.parametrize("query", WINDOWED, ids=[q.__name__ for q in WINDOWED])
def test_unpartitioned_windows_only_over_limited_rows(spark, sf0001, query):
    df = query(spark, sf0001)
    df.collect()
    windows = 0
    for node in _nodes(df._jdf.queryExecution().executedPlan()):
        if node.nodeName() == "Window":
            windows += 1
            if node.partitionSpec().isEmpty():
                below = {n.nodeName() for n in _nodes(node)}
                assert below & {"TakeOrderedAndProject", "GlobalLimit", "CollectLimit"}, below
    assert windows > 0 or query is growth.falling_counters
