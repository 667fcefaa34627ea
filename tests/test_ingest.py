"""Saved responses to catalog rows, against reference SQL and a brute-force reading."""

from __future__ import annotations

import re

import pytest

from tests.conftest import assert_same_rows, duckdb_rows
from viewpulse.plans import ingest

CASES = [
    (ingest.flatten_search_pages, ingest.FLATTEN_SEARCH_PAGES_SQL),
    (ingest.dedup_first_seen, ingest.DEDUP_FIRST_SEEN_SQL),
    (ingest.extract_channel_stats, ingest.EXTRACT_CHANNEL_STATS_SQL),
    (ingest.extract_video_details, ingest.EXTRACT_VIDEO_DETAILS_SQL),
    (ingest.snapshot_from_responses, ingest.SEARCH_INGEST_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables_dir), duckdb_rows(tables_dir, sql))


def _minutes(text):
    m = re.fullmatch(r"P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?", (text or "").strip())
    if m:
        d, h, mi, s = (float(x) if x else 0.0 for x in m.groups())
        return 1440 * d + 60 * h + mi + s / 60
    if re.fullmatch(r"[0-9]+(?:\.[0-9]+)?", (text or "").strip()):
        return float(text.strip())
    return 0.0


def _digits(text):
    return int(text) if text is not None and re.fullmatch(r"[0-9]+", text) else None


def brute_force_details(tables_dir):
    rows = duckdb_rows(tables_dir, "SELECT video_id, part, fetched_at, response_id, items FROM video_details")
    latest = {}
    for vid, part, ts, rid, items in rows:
        key = (vid, part)
        if key not in latest or (ts, rid) > latest[key][0]:
            latest[key] = ((ts, rid), items)
    out = []
    for vid in {k[0] for k in latest}:
        stats = latest.get((vid, "statistics"), (None, []))[1]
        if not stats:
            continue
        s = stats[0]["statistics"] or {}
        dur_items = latest.get((vid, "contentDetails"), (None, []))[1]
        dur = (dur_items[0]["contentDetails"] or {}).get("duration") if dur_items else None
        snip_items = latest.get((vid, "snippet"), (None, []))[1]
        snip = (snip_items[0]["snippet"] or {}) if snip_items else {}
        out.append(
            (
                vid,
                _digits(s.get("viewCount")),
                _digits(s.get("likeCount")) or 0,
                _digits(s.get("commentCount")) or 0,
                _minutes(dur) if dur is not None else 0.0,
                list(snip.get("tags") or []) if snip.get("tags") is not None else [],
                snip.get("description") if snip.get("description") is not None else "",
            )
        )
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_extract_video_details_matches_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(ingest.extract_video_details(spark, tables_dir), brute_force_details(tables_dir))


def test_search_ingest_writes_table_and_readable_csv(spark, sf001, tmp_path):
    from viewpulse.sources.files import read_snapshot_csv

    out = str(tmp_path / "ingest")
    table = ingest.search_ingest_job(spark, sf001, output_dir=out)
    assert table.columns == [
        "channel_id", "video_id", "video_title", "video_tags", "video_description", "upload_date",
        "view_count", "like_count", "subscriber_count", "comment_count", "duration_count",
    ]
    n = table.count()
    assert n == table.select("video_id").distinct().count()
    hits = ingest.dedup_first_seen(spark, sf001)
    details = ingest.extract_video_details(spark, sf001)
    assert n == hits.join(details, "video_id").count()
    back = read_snapshot_csv(spark, f"{out}/snapshot_csv")
    assert back.count() == n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_snapshot_rows_equal_brute_force_assembly(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    details = {d[0]: d for d in brute_force_details(tables_dir)}
    hits = duckdb_rows(tables_dir, ingest.DEDUP_FIRST_SEEN_SQL)
    subs = dict(duckdb_rows(tables_dir, ingest.EXTRACT_CHANNEL_STATS_SQL))
    want = []
    for vid, channel, _, _, title, upload in hits:
        if vid not in details:
            continue
        _, views, likes, comments, minutes, tags, desc = details[vid]
        want.append((channel, vid, title, tags, desc, upload, views, likes, subs.get(channel, 0), comments, minutes))
    assert_same_rows(ingest.snapshot_from_responses(spark, tables_dir), want)


def test_json_responses_read_back_with_declared_schema(spark, sf001, tmp_path):
    from viewpulse.sources import responses as R
    from viewpulse.sources.tables import read_json_responses, read_table

    for kind in ("search_pages", "video_details", "channel_stats"):
        path = str(tmp_path / kind)
        read_table(spark, sf001, kind).write.json(path)
        back = read_json_responses(spark, path, kind)
        assert back.schema == read_table(spark, sf001, kind).schema
        assert back.count() == read_table(spark, sf001, kind).count()
    hits = R.flatten_search_pages(read_json_responses(spark, str(tmp_path / "search_pages"), "search_pages"))
    assert hits.count() == R.flatten_search_pages(read_table(spark, sf001, "search_pages")).count()
