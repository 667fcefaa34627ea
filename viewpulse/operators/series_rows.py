"""Whole rows: those of one pull, one per video, and tables stacked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(rows: DataFrame, snapshot_idx: int, columns) -> DataFrame:
    """``video_id`` and ``columns`` of each video's latest row in pull ``snapshot_idx``.

    ``columns`` is a list of column names or a mapping of output names to
    expressions evaluated per raw row before the latest row is picked, so that
    derived numbers keep the aggregation buffer small. The pull filter reaches
    the Parquet scan.
    """
    exprs = {c: F.col(c) for c in columns} if not isinstance(columns, dict) else dict(columns)
    picked = rows.where((F.col("snapshot_idx") == snapshot_idx) & F.col("video_id").isNotNull())
    # One aggregate per column: numbers then stay in a hash aggregation, which a struct would turn into a sort.
    return (
        picked.select("video_id", "fetched_at", *[e.alias(n) for n, e in exprs.items()])
        .groupBy("video_id")
        .agg(*[F.max_by(F.col(n), F.col("fetched_at")).alias(n) for n in exprs])
    )


def stack(*frames: DataFrame) -> DataFrame:
    """Tables one after the other, duplicates kept; columns matched by name, absent ones NULL."""
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
