"""Counter parsing.

Pulls carry view, like, comment and subscriber counts as text: mostly digits,
sometimes a float rendering such as ``123.0``, sometimes ``n/a``, an empty
string or NULL. Every job reads them through :func:`parse_counter` so that one
rule decides what a number is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, optionally followed by a fraction that is dropped, with outer white space allowed.
COUNTER_PATTERN = r"^\s*([0-9]+)(?:\.[0-9]+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_counter(c) -> Column:
    """Text counter to ``long``: trimmed digits, an optional ``.digits`` part dropped.

    Anything else (``n/a``, empty, NULL, a value beyond the long range) is NULL.
    Runs as a JVM expression, so it stays inside whole-stage code generation.
    """
    digits = F.regexp_extract(_col(c), COUNTER_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("long"))


def counter_is_valid(c) -> Column:
    """True when the text parses as a counter."""
    return F.coalesce(_col(c).rlike(COUNTER_PATTERN), F.lit(False))
