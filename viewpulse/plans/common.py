"""Inputs shared by the jobs, read from a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators.series import Pull, load_calendar
from viewpulse.sources.tables import read_table


def pulls_and_calendar(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[Pull]]:
    """Raw pull rows and the pull calendar in series order."""
    return read_table(spark, tables_dir, "video_pulls"), load_calendar(read_table(spark, tables_dir, "pull_calendar"))


# DuckDB text of the clean series: counters parsed, one row per video and pull,
# the latest fetch winning. Shared by the reference SQL of the series jobs.
CLEAN_SERIES_CTE = r"""
clean AS (
  SELECT video_id, snapshot_idx, fetched_at, channel_id, video_title, video_tags,
         video_description, upload_date,
         TRY_CAST(NULLIF(regexp_extract(view_count, '^\s*([0-9]+)(?:\.[0-9]+)?\s*$', 1), '') AS BIGINT) AS view_count,
         TRY_CAST(NULLIF(regexp_extract(like_count, '^\s*([0-9]+)(?:\.[0-9]+)?\s*$', 1), '') AS BIGINT) AS like_count,
         TRY_CAST(NULLIF(regexp_extract(comment_count, '^\s*([0-9]+)(?:\.[0-9]+)?\s*$', 1), '') AS BIGINT) AS comment_count,
         TRY_CAST(NULLIF(regexp_extract(subscriber_count, '^\s*([0-9]+)(?:\.[0-9]+)?\s*$', 1), '') AS BIGINT) AS subscriber_count,
         duration_count
  FROM video_pulls
  WHERE video_id IS NOT NULL AND snapshot_idx IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_idx ORDER BY fetched_at DESC) = 1
)"""

# Videos present in every pull of the calendar.
ALIGNED_CTE = r"""
aligned AS (
  SELECT video_id FROM clean
  WHERE snapshot_idx IN (SELECT snapshot_idx FROM pull_calendar)
  GROUP BY video_id
  HAVING count(*) = (SELECT count(*) FROM pull_calendar)
)"""

# Increments of aligned videos for the intervals ending at pulls 1 .. last-1.
INCREMENTS_CTE = r"""
stepped AS (
  SELECT c.video_id, c.snapshot_idx,
         c.view_count - lag(c.view_count) OVER w AS view_inc,
         c.like_count - lag(c.like_count) OVER w AS like_inc,
         c.comment_count - lag(c.comment_count) OVER w AS comment_inc
  FROM clean c JOIN aligned a ON c.video_id = a.video_id
  WHERE c.snapshot_idx IN (SELECT snapshot_idx FROM pull_calendar)
  WINDOW w AS (PARTITION BY c.video_id ORDER BY c.snapshot_idx)
),
inc AS (
  SELECT * FROM stepped
  WHERE snapshot_idx BETWEEN (SELECT min(snapshot_idx) FROM pull_calendar) + 1
                         AND (SELECT max(snapshot_idx) FROM pull_calendar) - 1
)"""


# DuckDB pieces of the reference SQL below.
_ISO = r"'^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$'"


def _sql_part(text: str, pattern: str, group: int) -> str:
    return f"coalesce(TRY_CAST(NULLIF(regexp_extract({text}, {pattern}, {group}), '') AS DOUBLE), 0)"


def sql_minutes(col: str) -> str:
    """DuckDB expression of a duration text in minutes, as :func:`viewpulse.functions.duration_minutes`."""
    t = f"trim({col})"
    iso = " + ".join(
        [f"1440*{_sql_part(t, _ISO, 1)}", f"60*{_sql_part(t, _ISO, 2)}", _sql_part(t, _ISO, 3), f"{_sql_part(t, _ISO, 4)}/60"]
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, {_ISO}) THEN {iso} "
        f"WHEN regexp_full_match({t}, '^[0-9]+(?:\\.[0-9]+)?$') THEN CAST({t} AS DOUBLE) ELSE 0.0 END)"
    )


def sql_minutes_without_days(col: str) -> str:
    """DuckDB expression of the day-dropping minutes, as :func:`viewpulse.functions.duration_minutes_without_days`."""
    t = f"trim({col})"
    day_blind = " + ".join(
        [
            f"60*{_sql_part(t, repr('^(?:PT)?([0-9]+)H'), 1)}",
            _sql_part(t, repr("(?:^(?:PT)?|H)([0-9]+)M"), 1),
            f"{_sql_part(t, repr('(?:^(?:PT)?|[HM])([0-9]+)S'), 1)}/60",
        ]
    )
    return f"(CASE WHEN regexp_full_match({t}, {_ISO}) THEN {day_blind} ELSE 0.0 END)"


def sql_tag_list(col: str) -> str:
    """DuckDB expression of a printed Python list of strings as a list of the strings it denotes."""
    element = r"""'(?s)''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"'"""
    piece = r"""'(?s)\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\.|[^\\]+'"""
    decode = (
        "CASE WHEN starts_with(p, '\\x') THEN chr(('0x' || p[3:4])::INTEGER) "
        "WHEN starts_with(p, '\\u') THEN chr(('0x' || p[3:6])::INTEGER) "
        "WHEN starts_with(p, '\\U') THEN chr(('0x' || p[3:10])::INTEGER) "
        "WHEN p = '\\\\' THEN '\\' WHEN p = '\\''' THEN '''' WHEN p = '\\\"' THEN '\"' "
        "WHEN p = '\\n' THEN chr(10) WHEN p = '\\r' THEN chr(13) WHEN p = '\\t' THEN chr(9) "
        "WHEN p = '\\a' THEN chr(7) WHEN p = '\\b' THEN chr(8) WHEN p = '\\f' THEN chr(12) WHEN p = '\\v' THEN chr(11) "
        "ELSE p END"
    )
    return (
        f"list_transform(regexp_extract_all({col}, {element}), lambda e: "
        f"array_to_string(list_transform(regexp_extract_all(e[2:-2], {piece}), lambda p: {decode}), ''))"
    )
