"""Rendering epoch times as ``yyyyMMdd`` days, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# 0001-01-02 to 9999-12-30 as days since 1970-01-01, so that the date has four year digits in every zone.
DATED_DAYS = (-719_161, 2_932_895)
# Zone-less epoch; cast from text so no session zone is involved.
_EPOCH_TEXT = "1970-01-01 00:00:00"


def epoch_day_number(ms: Column) -> Column:
    """Days since 1970-01-01 (UTC) of an epoch-millisecond value, floored."""
    return F.floor(ms / F.lit(MS_PER_DAY))


def epoch_ms_to_day(ms: Column, tz: str | None = "UTC") -> Column:
    """Calendar date of epoch milliseconds ``ms`` in zone ``tz``, as 8 digits ``yyyyMMdd``.

    Times outside the years 1 to 9999 have no such date and give an empty text.

    UTC is computed with integer arithmetic.  Other zones go through a
    zone-less timestamp so the result never depends on the session time zone.
    """
    day = epoch_day_number(ms)
    dated = day.between(*DATED_DAYS)
    if tz is None or tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        date = F.date_from_unix_date(F.when(dated, day).cast("int"))
    else:
        wall_utc = F.timestamp_add("MILLISECOND", F.when(dated, ms), F.lit(_EPOCH_TEXT).cast("timestamp_ntz"))
        date = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc))
    return F.when(dated, F.date_format(date, "yyyyMMdd")).when(ms.isNotNull(), F.lit(""))


def timestamp_to_day(ts: Column, tz: str | None = "UTC") -> Column:
    """Calendar date of a timestamp in zone ``tz`` as ``yyyyMMdd``."""
    return epoch_ms_to_day(F.unix_millis(ts), tz)
