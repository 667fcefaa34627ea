"""Feature preparation for the view regressions: correlations, imputation, split, assembly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.operators.blocks import merged
from viewpulse.operators.series import mean

LABEL = "view_26"
TEXT_FEATURES = ["title", "tags", "description"]
BASELINE_FEATURE = "view22"


def feature_list(table_columns: list[str], label: str = LABEL) -> list[str]:
    """The regression features: prediction-table columns after the key and upload age, up to the label."""
    cols = [c for c in table_columns if c not in ("video_id", "upload_days")]
    return cols[: cols.index(label)] if label in cols else cols


def feature_sets(features: list[str]) -> dict[str, list[str]]:
    """All features; all but the baseline views; all but the text counts."""
    return {
        "all": list(features),
        "no_baseline": [f for f in features if f != BASELINE_FEATURE],
        "no_text": [f for f in features if f not in TEXT_FEATURES],
    }


def _pair_moments(x):
    """Pairwise count, means, squared deviations, co-deviations, minima and maxima of the columns of ``x`` (NaN = missing).

    Entry [a, b] is taken over the rows where both column a and column b are
    present; values are centred on the block's column means before summing.
    """
    present = ~np.isnan(x)
    weights = present.astype(float)
    counts = present.sum(axis=0)
    centre = np.where(counts > 0, np.nansum(np.where(present, x, 0.0), axis=0) / np.maximum(counts, 1), 0.0)
    d = np.where(present, x - centre, 0.0)
    n = weights.T @ weights
    s = d.T @ weights
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_dev = np.where(n > 0, s / n, 0.0)
    mu = centre[:, None] + mean_dev
    m2 = (d * d).T @ weights - s * mean_dev
    co = d.T @ d - s * mean_dev.T
    low, high = np.where(present, x, np.inf), np.where(present, x, -np.inf)
    lows = np.stack([low[rows].min(axis=0, initial=np.inf) for rows in present.T], axis=1)
    highs = np.stack([high[rows].max(axis=0, initial=-np.inf) for rows in present.T], axis=1)
    return np.stack([n, mu, m2, co, lows, highs])


def _merge_moments(left, right):
    """Combine pairwise moments of two disjoint row sets (Chan, Golub and LeVeque)."""
    n1, mu1, a1, c1, low1, high1 = left
    n2, mu2, a2, c2, low2, high2 = right
    n = n1 + n2
    with np.errstate(divide="ignore", invalid="ignore"):
        w = np.where(n > 0, n1 * n2 / n, 0.0)
        mu = np.where(n > 0, (n1 * mu1 + n2 * mu2) / n, 0.0)
    delta = mu2 - mu1
    merged_deviations = a1 + a2 + delta * delta * w, c1 + c2 + delta * delta.T * w
    return np.stack([n, mu, *merged_deviations, np.minimum(low1, low2), np.maximum(high1, high2)])


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over rows where both are present.

    One pass over the rows: each partition reduces its Arrow batches to pairwise
    moments with numpy, and tasks merge those. NULL when fewer than two rows
    remain or a column is constant on them.
    """
    k = len(cols)

    def moments(batches):
        import pandas as pd

        acc = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            block = _pair_moments(pdf.to_numpy(dtype=float, na_value=np.nan))
            acc = block if acc is None else _merge_moments(acc, block)
        if acc is not None:
            yield pd.DataFrame({"m": [acc.ravel()]})

    def merge(a, b):
        return _merge_moments(a.reshape(-1, k, k), b.reshape(-1, k, k)).ravel()

    numeric = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    total = merged(numeric.mapInPandas(moments, "m array<double>"), merge)
    rows = [(a, b, None) for a in cols for b in cols]
    if total is not None:
        n, _, m2, co, low, high = total.reshape(-1, k, k)
        spread = (low < high) & (m2 > 0)
        known = (n >= 2) & spread & spread.T
        with np.errstate(divide="ignore", invalid="ignore"):
            values = np.clip(co / np.sqrt(m2 * m2.T), -1.0, 1.0)
        rows = [(cols[a], cols[b], float(values[a, b]) if known[a, b] else None) for a in range(k) for b in range(k)]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Mean of each column's non-NULL values, exact for integer columns (one aggregation)."""
    types = dict(df.dtypes)
    aggs = [
        (mean(F.col(c)) if types[c] in ("int", "bigint", "smallint", "tinyint") else F.avg(F.col(c).cast("double"))).alias(c)
        for c in cols
    ]
    row = df.agg(*aggs).first()
    return {c: row[c] for c in cols}


def impute_means(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Cast ``cols`` to double and replace NULLs by the column mean (taken over ``fit_on``, default ``df``).

    A column with no values stays NULL. Means are a model-sized summary: one
    value per column comes to the driver and goes back as a literal.
    """
    means = column_means(fit_on if fit_on is not None else df, cols)
    out = []
    for c in df.columns:
        if c in cols:
            value = F.col(c).cast("double")
            if means[c] is not None:
                value = F.coalesce(value, F.lit(float(means[c])))
            out.append(value.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def validation_flag(key: str = "video_id", seed: int = 1, fraction: float = 0.2):
    """True for about ``fraction`` of keys: the first 8 hex digits of MD5('<seed>:<key>') mod 100.

    Depends only on the key, so the split is the same at every size and partitioning.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(100)) < F.lit(int(round(fraction * 100)))


def sample_flag(key: str = "video_id", seed: int = 7, fraction: float = 0.1):
    """True for about ``fraction`` of keys: the first 8 hex digits of MD5('<seed>:<key>') mod 1000."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(1000)) < F.lit(int(round(fraction * 1000)))


def assemble(df: DataFrame, features: list[str], label: str = LABEL, key: str = "video_id", keep=()) -> DataFrame:
    """``key``, the feature values as ``array<double>`` in order, the label as double, then ``keep``."""
    return df.select(
        key,
        F.array(*[F.col(f).cast("double") for f in features]).alias("features"),
        F.col(label).cast("double").alias("label"),
        *keep,
    )
