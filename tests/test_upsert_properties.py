"""The store merge against a plain-Python merge on generated tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from viewpulse.operators.store import STORE_COLUMNS, STORE_DDL, upsert

# Generated store rows: made-up ids, channels, dates and view counts.
keys = st.sampled_from([f"v{i}" for i in range(8)])
row = st.tuples(
    st.sampled_from(["c1", "c2", ""]),
    st.sampled_from([dt.date(2021, 12, 20), dt.date(2021, 12, 24), None]),
    st.one_of(st.none(), st.integers(0, 10**12)),
)


def _full(key, values):
    channel, day, views = values
    return (key, channel, "t", "[]", "d", day, views, 1, 2, 3, 1.5)


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(keys, row, max_size=6), st.dictionaries(keys, row, max_size=6))
def test_upsert_matches_python_merge_and_is_idempotent(spark, stored, incoming):
    s_rows = [_full(k, v) for k, v in stored.items()]
    i_rows = [_full(k, v) for k, v in incoming.items()]
    s_df = spark.createDataFrame(s_rows, STORE_DDL)
    i_df = spark.createDataFrame(i_rows, STORE_DDL)
    want = {r[0]: r for r in s_rows}
    for r in i_rows:
        if r[0] in want:
            kept_date = want[r[0]][5]
            want[r[0]] = r[:5] + (kept_date,) + r[6:]
        else:
            want[r[0]] = r
    once = upsert(s_df, i_df)
    got = {tuple(r)[0]: tuple(r) for r in once.collect()}
    assert got == want
    twice = {tuple(r)[0]: tuple(r) for r in upsert(once, i_df).collect()}
    assert twice == got
    assert once.columns == STORE_COLUMNS
