"""Text, date and URL derivations used as features and catalog columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words, as Python's str.split() sees them: Unicode
# white space plus the four information separators U+001C..U+001F (a regular
# expression class body, read with Unicode character classes on).
WORD_SEPARATORS = r"\s\x{1c}-\x{1f}"

# Watch page address of a video; the id follows it.
WATCH_URL_PREFIX = "https://www.youtube.com/watch?v="

# Upload dates are read with this pattern only.
DATE_PATTERN = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(word: str) -> str:
    return r"\Q" + word.replace(r"\E", r"\E\\E\Q") + r"\E"


def word_count(c, keyword: str) -> Column:
    """Number of white-space separated tokens equal to ``keyword``, ignoring case.

    ``christmas!`` or ``#christmas`` are other tokens and do not count. NULL gives 0.
    One regular-expression scan per value, so the count stays in the JVM.
    """
    pattern = (
        f"(?U)(?<![^{WORD_SEPARATORS}])"
        f"{_quoted(keyword.lower())}"
        f"(?![^{WORD_SEPARATORS}])"
    )
    return _count_if_present(F.lower(_col(c)), keyword.lower(), pattern)


def _count_if_present(lowered: Column, word: str, pattern: str) -> Column:
    """Regex count, run only on values that contain ``word`` at all (a plain substring test first)."""
    counted = F.when(lowered.contains(F.lit(word)), F.regexp_count(lowered, F.lit(pattern))).otherwise(F.lit(0))
    return F.coalesce(counted, F.lit(0)).cast("int")


def piece_count(c, keyword: str, sep: str = ",") -> Column:
    """Number of ``sep``-separated pieces containing ``keyword``, each counted once.

    Matching ignores case. NULL gives 0.
    """
    other = f"[^{_quoted(sep)}]*"
    pattern = f"{other}{_quoted(keyword.lower())}{other}"
    return _count_if_present(F.lower(_col(c)), keyword.lower(), pattern)


def clean_title(c) -> Column:
    """Delete every ``&amp;``; other entities and the spaces around stay."""
    return F.replace(_col(c), F.lit("&amp;"), F.lit(""))


def date_before_t(c) -> Column:
    """The ``yyyy-MM-dd`` date written before ``T``, with no time-zone shift; NULL if unparsable."""
    return parse_date(F.substring_index(_col(c), "T", 1))


def parse_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL when empty or unparsable."""
    return F.try_to_date(_col(c), DATE_PATTERN)


def upload_age_days(c, as_of: dt.date | str, default: int = 100) -> Column:
    """Days from the upload date text to ``as_of``; negative for later uploads.

    ``default`` when the text is NULL, empty or not a date.
    """
    as_of_date = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    return F.coalesce(F.datediff(as_of_date, parse_date(c)), F.lit(default)).cast("int")


def watch_url(video_id, prefix: str = WATCH_URL_PREFIX) -> Column:
    """Watch page address of a video."""
    return F.concat(F.lit(prefix), _col(video_id))
