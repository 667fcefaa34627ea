"""Video lengths.

Durations arrive as ISO-8601 text (``PT1H2M3S``, ``P1DT2H3M4S``, ``P0D``) or,
for rows written by an older export, as minutes in plain decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole ISO duration with optional day, hour, minute and second parts.
ISO_DURATION = r"^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$"
# Minutes written as a plain decimal number.
PLAIN_MINUTES = r"^[0-9]+(?:\.[0-9]+)?$"
# Part patterns of a day-blind reading: hours only at the start, minutes after
# the start or an hour part, seconds after the start, an hour or a minute part.
DAY_BLIND_HOURS = r"^(?:PT)?([0-9]+)H"
DAY_BLIND_MINUTES = r"(?:^(?:PT)?|H)([0-9]+)M"
DAY_BLIND_SECONDS = r"(?:^(?:PT)?|[HM])([0-9]+)S"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(text: Column, pattern: str, group: int) -> Column:
    value = F.regexp_extract(text, pattern, group)
    return F.coalesce(F.when(value != "", value.try_cast("double")), F.lit(0.0))


def duration_minutes(c) -> Column:
    """Minutes as ``1440*D + 60*H + M + S/60``.

    ISO text counts every part; plain decimal text passes through; NULL, empty
    or malformed text gives 0.0.
    """
    text = F.trim(_col(c))
    iso = (
        F.lit(1440.0) * _part(text, ISO_DURATION, 1)
        + F.lit(60.0) * _part(text, ISO_DURATION, 2)
        + _part(text, ISO_DURATION, 3)
        + _part(text, ISO_DURATION, 4) / F.lit(60.0)
    )
    return (
        F.when(text.rlike(ISO_DURATION), iso)
        .when(text.rlike(PLAIN_MINUTES), text.try_cast("double"))
        .otherwise(F.lit(0.0))
    )


def duration_minutes_without_days(c) -> Column:
    """Minutes of the day-blind reading, which loses day parts.

    Kept beside :func:`duration_minutes` to compare with feature tables that
    were computed this way.

    For ISO text without a day part this equals :func:`duration_minutes`. With a
    day part, the days and the first time part after ``T`` are lost
    (``P1DT2H3M4S`` gives 3.0667). Plain decimals and malformed text give 0.0.
    """
    text = F.trim(_col(c))
    day_blind = (
        F.lit(60.0) * _part(text, DAY_BLIND_HOURS, 1)
        + _part(text, DAY_BLIND_MINUTES, 1)
        + _part(text, DAY_BLIND_SECONDS, 1) / F.lit(60.0)
    )
    return F.when(text.rlike(ISO_DURATION), day_blind).otherwise(F.lit(0.0))
