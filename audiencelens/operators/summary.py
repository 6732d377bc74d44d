"""Usage summary: events and total duration per subscriber and app.

The summary aggregates before anything is joined: partial aggregation runs on
the map side, so a subscriber holding a large share of the log (monitoring
lines, for instance) is collapsed to one row per app in each task before the
shuffle on ``(mdn, app_id)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.time import epoch_ms_to_day


def checked_sum(col: str) -> Column:
    """Sum of a BIGINT column that fails on 64-bit overflow instead of wrapping."""
    return F.coalesce(F.try_sum(col), F.raise_error(F.lit(f"64-bit overflow summing {col}")).cast("long"))


def summarize_usage(events: DataFrame, tz: str = "UTC", keys: Sequence[str] = ("mdn", "app_id")) -> DataFrame:
    """One row per ``keys`` group: ``day`` of the latest event, ``use_count``, ``total_duration``.

    Days do not split groups; ``day`` renders the group's latest ``event_ms`` in
    zone ``tz``.  Ids are exact strings and empty ids are ordinary values.
    """
    agg = events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("use_count"),
        checked_sum("duration").alias("total_duration"),
        F.max("event_ms").alias("last_event_ms"),
    )
    return agg.select(
        epoch_ms_to_day(F.col("last_event_ms"), tz).alias("day"),
        *keys,
        "use_count",
        "total_duration",
    )


def summarize_usage_by_day(events: DataFrame) -> DataFrame:
    """One row per UTC event day, ``mdn`` and ``app_id`` with line count and duration sum."""
    agg = events.groupBy(epoch_ms_to_day(F.col("event_ms")).alias("day"), "mdn", "app_id").agg(
        F.count(F.lit(1)).alias("use_count"),
        checked_sum("duration").alias("total_duration"),
    )
    return agg.select("day", "mdn", "app_id", "use_count", "total_duration")


def summarize_usage_by_concat_key(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Summary keyed by ``mdn`` and ``app_id`` glued together with no separator.

    Pairs such as ``('1', '23')`` and ``('12', '3')`` share the key ``'123'``;
    the merged group's ids and day come from its greatest
    ``(event_ms, mdn, app_id)``.
    """
    # Pairs first: only their few rows are compared as texts.
    pairs = events.groupBy("mdn", "app_id").agg(
        F.count(F.lit(1)).alias("use_count"), checked_sum("duration").alias("total_duration"), F.max("event_ms").alias("event_ms")
    )
    agg = pairs.groupBy(F.concat("mdn", "app_id").alias("usage_key")).agg(
        F.sum("use_count").alias("use_count"),
        checked_sum("total_duration").alias("total_duration"),
        F.max(F.struct("event_ms", "mdn", "app_id")).alias("last"),
    )
    return agg.select(
        "usage_key",
        epoch_ms_to_day(F.col("last.event_ms"), tz).alias("day"),
        F.col("last.mdn").alias("mdn"),
        F.col("last.app_id").alias("app_id"),
        "use_count",
        "total_duration",
    )


def line_digest(line: str = "line") -> Column:
    """SHA-256 of a line's bytes, which stands for its text when lines are compared."""
    return F.unhex(F.sha2(line, 256))


def drop_repeated_lines(events_with_line: DataFrame) -> DataFrame:
    """Keep one event per distinct raw line text (byte-wise), whatever its id or file.

    The result has the digest of the text in place of ``line``.
    """
    return events_with_line.withColumn("line", line_digest()).distinct()


def drop_empty(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` has length greater than zero; spaces are not empty."""
    return df.where(F.length(F.col(column)) > 0)
