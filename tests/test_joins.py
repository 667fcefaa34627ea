"""Lookup joins with hot keys give the rows of a plain join."""

from __future__ import annotations

from viewpulse.operators.joins import lookup_join


def test_spread_lookup_equals_a_plain_join(spark):
    # Made-up rows: one hot channel owns most videos; one channel has no lookup row.
    big = spark.createDataFrame(
        [(f"v{i}", "hot" if i % 4 else f"c{i % 7}") for i in range(400)] + [("lonely", "missing")],
        "video_id string, channel_id string",
    )
    lookup = spark.createDataFrame([("hot", 10)] + [(f"c{i}", i) for i in range(7)], "channel_id string, subs long")
    plain = sorted(tuple(r) for r in big.join(lookup, "channel_id", "left").collect())
    salted = sorted(tuple(r) for r in lookup_join(big, lookup, "channel_id", buckets=5).collect())
    assert plain == salted and len(salted) == 401
    assert ("missing", "lonely", None) in salted
