"""Regressions and feature preparation against numpy and pandas on the same rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest
from viewpulse.operators import stats as S
from viewpulse.plans.jobs import prediction_table_of


@pytest.fixture(scope="module")
def table(spark, sf001):
    return prediction_table_of(spark, sf001).toPandas()


def _xy(pdf):
    x = np.vstack(pdf["features"].to_numpy())
    return x, pdf["label"].to_numpy(dtype=float)


def _bayesian_ridge_reference(x, y, max_iter=300, tol=1e-3):
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    n, p = xc.shape
    alpha, lam = 1.0 / (np.var(yc) + np.finfo(float).eps), 1.0
    u, sv, vt = np.linalg.svd(xc, full_matrices=False)
    eig = sv**2
    old = None
    for it in range(max_iter):
        w = vt.T @ (sv / (eig + lam / alpha) * (u.T @ yc))
        rss = np.sum((yc - xc @ w) ** 2)
        gamma = np.sum(alpha * eig / (lam + alpha * eig))
        lam = (gamma + 2e-6) / (w @ w + 2e-6)
        alpha = (n - gamma + 2e-6) / (rss + 2e-6)
        if old is not None and np.sum(np.abs(old - w)) < tol:
            break
        old = w
    w = vt.T @ (sv / (eig + lam / alpha) * (u.T @ yc))
    return w, ym - xm @ w, alpha, lam


def test_correlation_edge_cases_and_partitioning(spark):
    # Made-up columns: y = 2x, z = -x, a constant, and scattered NULLs.
    rows = [(float(i), 2.0 * i, -float(i), 5.0, (float(i) if i % 3 else None)) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "x double, y double, z double, c double, w double")
    cols = ["x", "y", "z", "c", "w"]
    one = {(r[0], r[1]): r[2] for r in S.correlation_matrix(df.repartition(1), cols).collect()}
    many = {(r[0], r[1]): r[2] for r in S.correlation_matrix(df.repartition(7), cols).collect()}
    assert one[("x", "y")] == pytest.approx(1.0) and one[("x", "z")] == pytest.approx(-1.0)
    assert one[("x", "c")] is None and one[("c", "c")] is None
    assert one[("x", "w")] == pytest.approx(1.0) and one[("w", "w")] == pytest.approx(1.0)
    for key, v in one.items():
        assert (v is None and many[key] is None) or v == pytest.approx(many[key], abs=1e-12)


def test_correlation_of_large_values_with_a_tiny_spread(spark):
    # Made-up columns: x varies by units around ten billion, same never varies, half is often missing.
    rows = [(1e10 + i % 3, 2.0 * (i % 3), 7e15, None if i % 2 else float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "x double, y double, same double, half double").repartition(7)
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in S.correlation_matrix(df, df.columns).collect()}
    assert got["x", "y"] == pytest.approx(1.0)
    assert all(got["same", c] is None and got[c, "same"] is None for c in df.columns)
    kept = [r for r in rows if r[3] is not None]
    # Means near ten billion are exact to a millionth only.
    assert got["x", "half"] == pytest.approx(np.corrcoef([r[0] - 1e10 for r in kept], [r[3] for r in kept])[0, 1], abs=1e-6)
