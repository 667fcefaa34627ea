"""Series loading, report CSV and catalog export: round trips and restarts."""

from __future__ import annotations

import ast

import pytest
from pyspark.sql import functions as F

from tests.conftest import duckdb_rows, normalized
from viewpulse.plans import loads
from viewpulse.sources.tables import read_table


def _expected_series(tables_dir):
    rows = duckdb_rows(
        tables_dir,
        r"""SELECT video_id, snapshot_idx, fetched_at, channel_id, video_title, video_tags, video_description,
                  CAST(TRY_STRPTIME(upload_date, '%Y-%m-%d') AS DATE),
                  TRY_CAST(NULLIF(regexp_extract(view_count, '^\s*([0-9]+)(?:\.[0-9]+)?\s*$', 1), '') AS BIGINT)
           FROM video_pulls WHERE video_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_idx ORDER BY fetched_at DESC) = 1""",
    )
    return [
        (v, i, ts, ch, t, None if tags is None else ast.literal_eval(tags), d, up, views)
        for v, i, ts, ch, t, tags, d, up, views in rows
    ]


def _got(df):
    return [
        tuple(r)
        for r in df.select(
            "video_id", "snapshot_idx", "fetched_at", "channel_id", "video_title", "video_tags",
            "video_description", "upload_date", "view_count",
        ).collect()
    ]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_series_load_equals_clean_series(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    table = loads.incremental_series_load(spark, tables_dir, target=str(tmp_path / "series"))
    assert table.columns == loads.SERIES_COLUMNS
    assert normalized(_got(table)) == normalized(_expected_series(tables_dir))


def test_series_load_resumes_without_loss_or_doubling(spark, sf001, tmp_path):
    target = str(tmp_path / "series")
    rows = read_table(spark, sf001, "video_pulls")
    loads.load_series(spark, rows, target, [5, 2, 0])
    # A stopped load: data written for pull 3 but never committed.
    typed = loads.typed_series(rows.where(F.col("snapshot_idx") == 3))
    typed.limit(10).drop("snapshot_idx").write.parquet(f"{target}/loads/snapshot_idx=3/attempt=stopped")
    table = loads.load_series(spark, rows, target, [0, 1, 2, 3, 4, 5, 6])
    whole = loads.incremental_series_load(spark, sf001, target=str(tmp_path / "fresh"))
    assert normalized(_got(table)) == normalized(_got(whole))
    assert table.count() == table.select("video_id", "snapshot_idx").distinct().count()


def test_report_csv_reads_back_unchanged(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    back = loads.write_report_csv(spark, sf001, output_dir=out)
    rows = read_table(spark, sf001, "video_pulls").where(F.col("snapshot_idx") == 0)
    src = loads.typed_series(rows).select(
        "video_id", F.col("snapshot_idx").cast("string"), "video_title",
        F.array_join("video_tags", ", ").alias("video_tags"), "video_description",
        F.col("view_count").cast("string"),
    )
    want = normalized([tuple(None if v == "" else v for v in r) for r in src.collect()])
    assert normalized([tuple(r) for r in back.collect()]) == want
    with pytest.raises(Exception):
        loads.write_report_csv(spark, sf001, output_dir=out)


def test_catalog_export_reads_back(spark, sf001, tmp_path):
    back = loads.export_catalog(spark, sf001, output_dir=str(tmp_path / "export"))
    store = {r["video_id"]: r for r in read_table(spark, sf001, "video_store").collect()}
    got = back.collect()
    assert len(got) == len(store)
    for r in got:
        s = store[r["video_id"]]
        assert ast.literal_eval(r["video_tags"]) == ast.literal_eval(s["video_tags"])
        assert r["video_description"] == (s["video_description"] or None)
        assert r["upload_date"] == s["upload_date"].isoformat()
        assert int(r["view_count"]) == s["view_count"]
        assert float(r["duration_count"]) == s["duration_count"]


def test_snapshot_series_reads_pulls_in_order(spark, sf001, tmp_path):
    from viewpulse.sources.files import export_catalog_csv, read_snapshot_series

    rows = read_table(spark, sf001, "video_pulls")
    pulls = []
    for idx, label in ((0, "12-22"), (1, "12-23"), (2, "12-24_noon")):
        path = str(tmp_path / f"pull{idx}")
        export_catalog_csv(rows.where(F.col("snapshot_idx") == idx), path, index=True)
        pulls.append((label, path))
    series = read_snapshot_series(spark, pulls)
    counts = {r["snapshot_idx"]: (r["label"], r["n"]) for r in series.groupBy("snapshot_idx", "label").agg(F.count("*").alias("n")).collect()}
    want = {r["snapshot_idx"]: r["count"] for r in rows.where(F.col("snapshot_idx") <= 2).groupBy("snapshot_idx").count().collect()}
    assert counts == {0: ("12-22", want[0]), 1: ("12-23", want[1]), 2: ("12-24_noon", want[2])}


def test_raw_tag_tokens_keep_quotes(spark):
    from viewpulse.operators.tags import tag_frequency

    # Made-up tag lists in the printed form.
    df = spark.createDataFrame([("['a', 'B c']",), ("['x, y']",), ("[]",)], "video_tags string")
    got = {r["tag"]: r["tag_count"] for r in tag_frequency(df, raw=True).collect()}
    assert got == {"'a'": 1, "'b c'": 1, "'x": 1, "y'": 1, "": 1}
    clean = {r["tag"]: r["tag_count"] for r in tag_frequency(df).collect()}
    assert clean == {"a": 1, "b c": 1, "x, y": 1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_series_and_report_match_reference_sql(spark, request, folder, tmp_path):
    from tests.conftest import assert_same_rows

    tables_dir = request.getfixturevalue(folder)
    series = loads.incremental_series_load(spark, tables_dir, target=str(tmp_path / "series"))
    assert_same_rows(series, duckdb_rows(tables_dir, loads.INCREMENTAL_SERIES_LOAD_SQL))
    report = loads.write_report_csv(spark, tables_dir, output_dir=str(tmp_path / "report"))
    assert_same_rows(report, duckdb_rows(tables_dir, loads.WRITE_REPORT_CSV_SQL))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_matches_reference_sql(spark, request, folder, tmp_path):
    from tests.conftest import assert_same_rows

    tables_dir = request.getfixturevalue(folder)
    back = loads.export_catalog(spark, tables_dir, output_dir=str(tmp_path / "export"))
    assert_same_rows(back, duckdb_rows(tables_dir, loads.EXPORT_CATALOG_CSV_SQL))
