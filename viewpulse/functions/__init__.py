"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from viewpulse.functions.counters import counter_is_valid, parse_counter
from viewpulse.functions.durations import duration_minutes, duration_minutes_without_days
from viewpulse.functions.tags import format_tag_list, parse_tag_list
from viewpulse.functions.text import (
    clean_title,
    date_before_t,
    parse_date,
    piece_count,
    upload_age_days,
    watch_url,
    word_count,
)

__all__ = [
    "clean_title",
    "counter_is_valid",
    "date_before_t",
    "duration_minutes",
    "duration_minutes_without_days",
    "format_tag_list",
    "parse_counter",
    "parse_date",
    "parse_tag_list",
    "piece_count",
    "upload_age_days",
    "watch_url",
    "word_count",
]
