"""Statistics and feature jobs against reference SQL; their side outputs against the reports."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duckdb_rows
from viewpulse.plans import growth, jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_snapshot_alignment_job(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    out = str(tmp_path / "align")
    stats = jobs.snapshot_alignment_job(spark, tables_dir, output_dir=out)
    assert len(stats.columns) == 23
    assert_same_rows(stats, duckdb_rows(tables_dir, jobs.SNAPSHOT_ALIGNMENT_JOB_SQL))
    assert_same_rows(spark.read.parquet(f"{out}/days_increasing"), duckdb_rows(tables_dir, growth.NEW_UPLOAD_SUMMARY_SQL))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_table_job(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    out = str(tmp_path / "features")
    table = jobs.feature_table_job(spark, tables_dir, output_dir=out)
    assert len(table.columns) == 28 and table.columns[-1] == "view_26"
    assert_same_rows(table, duckdb_rows(tables_dir, jobs.FEATURE_TABLE_JOB_SQL))
    assert_same_rows(spark.read.parquet(f"{out}/total_inc"), duckdb_rows(tables_dir, growth.GROWTH_SUMMARY_SQL))
    assert_same_rows(spark.read.parquet(f"{out}/top_inc"), duckdb_rows(tables_dir, growth.TOP_GROWTH_SUMMARY_SQL))


def test_alignment_rejects_a_missing_pull(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from viewpulse.operators.series import load_calendar
    from viewpulse.sources.tables import read_table

    rows = read_table(spark, sf001, "video_pulls").where(F.col("snapshot_idx") != 3)
    with pytest.raises(ValueError):
        jobs.require_all_pulls(rows, load_calendar(read_table(spark, sf001, "pull_calendar")))
