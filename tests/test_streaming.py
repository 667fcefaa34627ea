"""Streaming jobs: final tables against reference SQL, arrival order, restarts and the batch refresh."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duckdb_rows, normalized
from viewpulse.plans import store
from viewpulse.sources.batches import committed_batches, read_batches
from viewpulse.sources.store import committed_versions, read_current
from viewpulse.sources.tables import read_table
from viewpulse.streaming import pulls as P

CASES = [
    (P.stream_latest_counters, P.STREAM_LATEST_COUNTERS_SQL),
    (P.stream_pull_totals, P.STREAM_PULL_TOTALS_SQL),
    (P.stream_first_seen, P.STREAM_FIRST_SEEN_SQL),
    (P.stream_catalog_upsert, P.STREAM_CATALOG_UPSERT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_final_table_matches_reference_sql(spark, request, folder, query, sql, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables_dir, root=str(tmp_path / "job")), duckdb_rows(tables_dir, sql))


def _landing(spark, tables_dir, folder, parts=6, seed=0):
    """Pull rows split into files of a made-up arrival order (pulls interleaved, late rows last)."""
    rows = read_table(spark, tables_dir, "video_pulls").withColumn("_part", F.pmod(F.xxhash64("video_id", "fetched_at"), F.lit(parts)))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    for k, part in enumerate(order):
        rows.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"arrival-{k:02d}"))
    return sorted(os.path.join(folder, d) for d in os.listdir(folder))


def _move_files(sources, target):
    os.makedirs(target, exist_ok=True)
    for src in sources:
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(target, f"{os.path.basename(src)}-{name}"))


@pytest.mark.parametrize("query,sql", CASES[:3], ids=[q.__name__ for q, _ in CASES[:3]])
def test_restart_and_arrival_order_do_not_change_the_result(spark, sf001, tmp_path, query, sql):
    staged = _landing(spark, sf001, str(tmp_path / "staged"))
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "job")
    _move_files(staged[:3], landing)
    _run(query, spark, landing, root)
    _move_files(staged[3:], landing)
    got = _run(query, spark, landing, root)
    assert_same_rows(got, duckdb_rows(sf001, sql))


def _run(query, spark, landing, root):
    return query(spark, landing, root=root, files_per_batch=1, file_filter="*.parquet")


def test_catalog_upsert_equals_refreshing_pull_by_pull(spark, sf001, tmp_path):
    got = P.stream_catalog_upsert(spark, sf001, root=str(tmp_path / "stream"))
    store_root = str(tmp_path / "store")
    table = None
    for idx in range(7):
        table = store.catalog_refresh_job(spark, sf001, snapshot_idx=idx, store_root=store_root)
    want = table.select("video_id", "upload_date", "view_count", "like_count", "comment_count", "subscriber_count")
    assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in want.collect()])
    written = read_current(spark, str(tmp_path / "stream" / "store"))
    assert normalized([tuple(r) for r in written.collect()]) == normalized([tuple(r) for r in table.collect()])
    quarantined = spark.read.parquet(str(tmp_path / "stream" / "quarantine"))
    assert {r[0] for r in quarantined.select("rule").distinct().collect()} <= {"null:view_count", "null:upload_date"}
    assert quarantined.where(F.col("view_count").isNotNull() & F.col("upload_date").isNotNull()).count() == 0 < quarantined.count()


def test_videos_are_alerted_once_even_across_a_restart(spark, sf001, tmp_path):
    staged = _landing(spark, sf001, str(tmp_path / "staged"))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "first")
    _move_files(staged[:3], landing)
    _run(P.stream_first_seen, spark, landing, root)
    before = {tuple(r) for r in P.first_seen_alerts(spark, root).collect()}
    _move_files(staged[3:], landing)
    table = _run(P.stream_first_seen, spark, landing, root)
    alerts = [tuple(r) for r in P.first_seen_alerts(spark, root).collect()]
    assert before < set(alerts)
    ids = [row[0] for row in alerts]
    assert len(ids) == len(set(ids)) and set(ids) == {r["video_id"] for r in table.collect()}
    # Later rows of these videos changed the state in several batches, which must not show in the alerts.
    updates = read_batches(spark, f"{root}/updates")
    assert updates.groupBy("video_id").count().where("count > 1").count() > 0


def test_latest_counters_are_a_stored_table_after_every_run(spark, sf0001, tmp_path):
    root = str(tmp_path / "latest")
    first = sorted(tuple(r) for r in P.stream_latest_counters(spark, sf0001, root=root).collect())
    P.stream_latest_counters(spark, sf0001, root=root)
    assert committed_versions(spark, f"{root}/table") == [1, 2]
    assert sorted(tuple(r) for r in read_current(spark, f"{root}/table").collect()) == first


def test_totals_are_written_for_every_batch(spark, sf001, tmp_path):
    staged = _landing(spark, sf001, str(tmp_path / "staged"))
    landing = str(tmp_path / "landing")
    _move_files(staged, landing)
    totals_root = str(tmp_path / "totals")
    P.stream_pull_totals(spark, landing, root=totals_root, files_per_batch=2, file_filter="*.parquet")
    batches = committed_batches(spark, f"{totals_root}/updates")
    emitted = committed_batches(spark, f"{totals_root}/totals")
    assert len(batches) >= 3 and set(emitted) == set(batches)


def test_compaction_keeps_the_current_values(spark, sf001, tmp_path):
    staged = _landing(spark, sf001, str(tmp_path / "staged"))
    landing = str(tmp_path / "landing")
    _move_files(staged, landing)
    root = str(tmp_path / "latest")
    before = P.stream_latest_counters(spark, landing, root=root, files_per_batch=1, file_filter="*.parquet")
    rows_before = sorted(tuple(r) for r in before.collect())
    P.compact(spark, root, ["video_id"], every=1)
    assert P._compacted(spark, root)[0] is not None
    after = sorted(tuple(r) for r in P.stream_latest_counters(spark, landing, root=root, file_filter="*.parquet").collect())
    assert after == rows_before


def test_a_folder_of_part_files_streams_like_one_file(spark, sf0001, tmp_path):
    pulls_table = spark.read.parquet(f"{sf0001}/video_pulls.parquet")
    pulls_table.repartition(4).write.parquet(str(tmp_path / "tables" / "video_pulls.parquet"))
    single = P.stream_latest_counters(spark, sf0001, root=str(tmp_path / "single"))
    parts = P.stream_latest_counters(spark, str(tmp_path / "tables"), root=str(tmp_path / "parts"))
    assert parts.count() > 0
    assert_same_rows(parts, [tuple(row) for row in single.collect()])
