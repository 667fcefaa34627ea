"""Joins of a large table to a per-key lookup whose keys can be hot.

One channel may own a third of all videos, so a plain shuffle join on the
channel sends a third of the rows to one task. The lookup is joined on the key
plus a salt: rows of the large side are spread over ``buckets`` salts and the
lookup is copied once per salt, so no task receives more than its share of a
hot key. Where the lookup's copies turn out small at run time, adaptive execution
broadcasts them instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    buckets: int = 32,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Join ``lookup`` (one row per ``key``) to ``big``, hot keys spread over ``buckets`` tasks.

    ``spread_by`` names columns of ``big`` whose hash picks a row's salt (all columns by default).
    """
    if how not in ("left", "inner"):
        raise ValueError("a lookup join keeps the rows of the large side: use 'left' or 'inner'")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in (spread_by or big.columns)]), F.lit(buckets)).cast("int")
    spread = big.withColumn("_salt", salt)
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return spread.join(copies, [key, "_salt"], how).drop("_salt")
