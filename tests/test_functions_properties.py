"""Column expressions against plain-Python definitions on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from viewpulse.functions import duration_minutes, parse_counter, piece_count, word_count

# Outer white space is ASCII white space; digits are ASCII digits.
COUNTER = re.compile(r"[ \t\n\x0b\f\r]*([0-9]+)(?:\.[0-9]+)?[ \t\n\x0b\f\r]*")
ISO = re.compile(r"P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?")


def python_counter(text):
    if text is None:
        return None
    m = COUNTER.fullmatch(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if value < 2**63 else None


def python_minutes(text):
    if text is None:
        return 0.0
    t = text.strip(" ")
    m = ISO.fullmatch(t)
    if m:
        d, h, mi, s = (float(x) if x else 0.0 for x in m.groups())
        return 1440 * d + 60 * h + mi + s / 60
    if re.fullmatch(r"[0-9]+(?:\.[0-9]+)?", t):
        return float(t)
    return 0.0


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr("t")).collect()]


counter_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t\n]?[0-9]{1,21}(\.[0-9]{0,3})?[ \t\n]?\Z"),
    st.sampled_from(["\x851", "\xa0 2"]),
    st.sampled_from(["n/a", "", " ", "1e5", "-3", "12,000", "7.", ".5"]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(counter_text, min_size=1, max_size=20))
def test_parse_counter(spark, values):
    assert _eval(spark, values, parse_counter) == [python_counter(v) for v in values]


iso_text = st.builds(
    lambda d, h, m, s: "P" + (f"{d}D" if d is not None else "") + (
        "T" + (f"{h}H" if h is not None else "") + (f"{m}M" if m is not None else "") + (f"{s}S" if s is not None else "")
        if any(x is not None for x in (h, m, s))
        else ""
    ),
    *[st.one_of(st.none(), st.integers(0, 99)) for _ in range(4)],
)
duration_text = st.one_of(st.none(), iso_text, st.from_regex(r"\A[0-9]{1,4}(\.[0-9]{1,2})?\Z"), st.sampled_from(["", "P1W", "PT1.5S", "np.float64(3.5)"]))


@settings(max_examples=60, deadline=None)
@given(st.lists(duration_text, min_size=1, max_size=20))
def test_duration_minutes(spark, values):
    got = _eval(spark, values, duration_minutes)
    for g, v in zip(got, values):
        assert abs(g - python_minutes(v)) <= 1e-9 * max(1.0, abs(g))


spaces = st.sampled_from([" ", "\t", "\n", "\xa0", " ", "　", "\x1c", "\x85", "  "])
words = st.sampled_from(["christmas", "Christmas", "CHRISTMAS", "christmas!", "#christmas", "xmas", "christmass", "a", ""])
texts = st.one_of(st.none(), st.lists(st.tuples(words, spaces), max_size=8).map(lambda parts: "".join(w + s for w, s in parts)))


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_word_and_piece_counts(spark, values):
    got_words = _eval(spark, values, lambda c: word_count(c, "christmas"))
    got_pieces = _eval(spark, values, lambda c: piece_count(c, "christmas"))
    for v, w, p in zip(values, got_words, got_pieces):
        want_w = 0 if v is None else sum(t == "christmas" for t in v.lower().split())
        want_p = 0 if v is None else sum("christmas" in piece for piece in v.lower().split(","))
        assert (w, p) == (want_w, want_p), v
