"""Connected components against repeated merging, and how many jobs they take."""

from __future__ import annotations

import random

from viewpulse.llm.components import connected_components


def test_long_chains_and_tangles_are_joined_to_their_smallest_node(spark):
    rng = random.Random(7)
    links = [(k, k + 1) for k in range(-60, 60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(110)]
    root = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == sorted(root.items())


def test_components_take_few_steps(spark):
    links = spark.createDataFrame([(0, k) for k in range(1, 50)], "a bigint, b bigint")
    group = "components of a star"
    spark.sparkContext.setJobGroup(group, group)
    try:
        connected_components(links)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) <= 9
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
