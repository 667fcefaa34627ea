"""Recommendations: nothing heard before, odd rows, and held-out plays against the most played videos."""

from __future__ import annotations

import random
from collections import Counter

from viewpulse.plans.recommendations import numbered, recommend


def _made_up_plays(listeners=240, videos=120, tastes=4, seed=5):
    """Made-up plays: a listener plays videos of one taste, and now and then any other."""
    draw = random.Random(seed)
    plays = []
    for user in range(listeners):
        own = [v for v in range(videos) if v % tastes == user % tastes]
        chosen = set(draw.sample(own, 12)) | set(draw.sample(range(videos), 2))
        plays += [(user, f"v{v:03d}") for v in sorted(chosen)]
    draw.shuffle(plays)
    return plays


def test_beats_the_most_played_videos_on_held_out_plays(spark):
    plays = _made_up_plays()
    held, known = plays[: len(plays) // 5], plays[len(plays) // 5 :]
    odd = [(None, "v001"), (1, None), (2, "not in the playlist")]
    videos = spark.createDataFrame([(f"v{v:03d}",) for v in range(120)] + [("v000",), (None,)], "video_id string")
    rows = recommend(spark.createDataFrame(known + odd, "user_id long, video_id string"), videos, tastes=8).collect()
    got = {(r["user_id"], r["video_id"]) for r in rows}
    assert len(got) == len(rows) and not got & set(known)
    assert Counter(r["user_id"] for r in rows) == {user: 10 for user in {u for u, _ in known}}
    by_user = {}
    for r in sorted(rows, key=lambda r: (r["user_id"], r["rank"])):
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["score"]))
    assert all([n for n, _ in found] == list(range(1, 11)) for found in by_user.values())
    assert all(a[1] >= b[1] for found in by_user.values() for a, b in zip(found, found[1:]))

    popular = [video for video, _ in Counter(v for _, v in known).most_common()]
    heard = set(known)
    most_played = {(u, v) for u in by_user for v in [v for v in popular if (u, v) not in heard][:10]}
    assert len(got & set(held)) > 2 * len(most_played & set(held))


def test_no_plays_give_no_rows(spark):
    videos = spark.createDataFrame([("a",)], "video_id string")
    assert recommend(spark.createDataFrame([], "user_id long, video_id string"), videos).collect() == []


def test_numbers_have_no_gaps(spark):
    keys = spark.createDataFrame([(i % 5000 or None,) for i in range(10_000)], "k long")
    assert sorted(r["n"] for r in numbered(keys, "k", "n").collect()) == list(range(4999))
