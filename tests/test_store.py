"""Stored catalog jobs against reference SQL, plus idempotence and table behaviour."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from tests.conftest import assert_same_rows, duckdb_rows, normalized
from viewpulse.plans import store

CASES = [
    (store.validate_catalog, store.VALIDATE_CATALOG_SQL),
    (store.existing_videos, store.EXISTING_VIDEOS_SQL),
    (store.new_videos, store.NEW_VIDEOS_SQL),
    (store.catalog_change_audit, store.CATALOG_CHANGE_AUDIT_SQL),
    (store.catalog_refresh_job, store.CATALOG_REFRESH_JOB_SQL),
    (store.append_catalog, store.APPEND_CATALOG_SQL),
    (store.truncate_catalog, store.TRUNCATE_CATALOG_SQL),
    (store.create_catalog_table_over_store, store.CREATE_CATALOG_TABLE_SQL),
    (store.pull_quality_audit, store.PULL_QUALITY_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables_dir), duckdb_rows(tables_dir, sql))


def test_refresh_is_idempotent(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    first = normalized([tuple(r) for r in store.catalog_refresh_job(spark, sf001, store_root=root).collect()])
    second = normalized([tuple(r) for r in store.catalog_refresh_job(spark, sf001, store_root=root).collect()])
    assert first == second


def test_existing_and_new_partition_the_incoming_ids(spark, sf001):
    existing = {r[0] for r in store.existing_videos(spark, sf001).collect()}
    new = {r[0] for r in store.new_videos(spark, sf001).collect()}
    incoming = {r[0] for r in duckdb_rows(sf001, "SELECT DISTINCT video_id FROM video_pulls WHERE snapshot_idx = 6")}
    assert existing.isdisjoint(new) and existing | new == incoming


def test_create_catalog_table_defaults_upload_date_to_today(spark, tmp_path):
    name = f"viewpulse_test_{uuid.uuid4().hex[:8]}"
    table = store.create_catalog_table(spark, name, str(tmp_path / "t"))
    assert table.count() == 0
    assert [f.name for f in table.schema.fields][:6] == [
        "video_id", "channel_id", "video_title", "video_tags", "video_description", "upload_date",
    ]
    spark.sql(f"INSERT INTO {name} (video_id, view_count) VALUES ('a', 1)")
    (row,) = spark.table(name).collect()
    assert row["upload_date"] == dt.date.today()
    # Creating again leaves the existing table and its row in place.
    assert store.create_catalog_table(spark, name, str(tmp_path / "other")).count() == 1


def test_markers_and_versions_without_the_jvm(spark, tmp_path, monkeypatch):
    # Sessions that cannot reach the JVM (for example over Spark Connect) record markers as tiny tables.
    from viewpulse.sources import store as V

    monkeypatch.setattr(V, "_jvm_fs", lambda spark_, path: None)
    folder = str(tmp_path / "markers")
    assert V.markers(spark, folder) == []
    V.write_marker(spark, folder, "pull-3-abc", "x")
    V.write_marker(spark, folder, "pull-5-def", "y")
    assert V.markers(spark, folder) == ["pull-3-abc", "pull-5-def"]
    root = str(tmp_path / "table")
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    assert V.write_version(df, root) == 1
    assert V.write_version(df.withColumn("v", df.v + 1), root) == 2
    assert [tuple(r) for r in V.read_current(spark, root).collect()] == [("a", 2)]


def test_markers_with_the_jvm(spark, tmp_path):
    from viewpulse.sources import store as V

    folder = str(tmp_path / "markers")
    V.write_marker(spark, folder, "batch-1-abc")
    assert V.markers(spark, folder) == ["batch-1-abc"]


def test_two_writers_both_end_up_in_the_store(spark, tmp_path, monkeypatch):
    from viewpulse.sources import store as V

    root = str(tmp_path / "table")
    start = spark.createDataFrame([("a", 1)], "k string, v int")

    def add(key):
        return lambda stored: stored.unionByName(spark.createDataFrame([(key, 1)], "k string, v int"))

    def slow(stored):
        # Another writer commits while this change is being made, but only the first time.
        if V.current_version(spark, root) == 1:
            V.change_table(spark, root, add("quick"), start)
        return add("slow")(stored)

    V.write_version(start, root)
    got = V.change_table(spark, root, slow, start)
    assert sorted(r["k"] for r in got.collect()) == ["a", "quick", "slow"]
    assert V.committed_versions(spark, root) == [1, 2, 3]
    assert not V.claim_marker(spark, f"{root}/_versions", "v00000003", "late")
    monkeypatch.setattr(V, "_jvm_fs", lambda spark_, path: None)
    assert not V.claim_marker(spark, f"{root}/_versions", "v00000003", "late")
