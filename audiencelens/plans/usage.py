"""Jobs over the raw usage log: scanning, validation, typing and the usage summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.functions.time import epoch_ms_to_day
from audiencelens.operators.summary import (
    drop_empty,
    drop_repeated_lines,
    summarize_usage,
    summarize_usage_by_concat_key,
    summarize_usage_by_day,
)
from audiencelens.plans import common
from audiencelens.sources import tables
from audiencelens.sources.usage_log import scan_usage_log as _scan
from audiencelens.sources.usage_log import validate_usage_log as _validate

LOCAL_ZONE = "Asia/Shanghai"


def scan_usage_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line split on ``|``: ``line_id, field_count, fields``."""
    return _scan(tables.usage_lines(spark, tables_dir, "line_id", "line"))


def validate_usage_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with the first failing check: ``line_id, source_file, reason``."""
    return _validate(tables.usage_lines(spark, tables_dir, "line_id", "source_file", "line"))


def project_usage_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed usage events: ``line_id, mdn, event_ms, duration, app_id``."""
    return common.usage_events(spark, tables_dir)


def event_day(spark: SparkSession, tables_dir: str, local_zone: str = LOCAL_ZONE) -> DataFrame:
    """Each event's day in UTC and in ``local_zone``: ``line_id, day_utc, day_local``."""
    events = common.usage_events(spark, tables_dir)
    return events.select(
        "line_id",
        epoch_ms_to_day(F.col("event_ms"), "UTC").alias("day_utc"),
        epoch_ms_to_day(F.col("event_ms"), local_zone).alias("day_local"),
    )


def usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and total duration per ``(mdn, app_id)`` over all days."""
    return common.usage_summary(spark, tables_dir)


def usage_concat_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary by the legacy glued key ``mdn || app_id``, reproducing merged groups."""
    return summarize_usage_by_concat_key(common.usage_events(spark, tables_dir, keep=()))


def filter_empty_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows with a non-empty ``app_id``."""
    return drop_empty(common.usage_summary(spark, tables_dir), "app_id")


def usage_summary_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and total duration per UTC day, ``mdn`` and ``app_id``."""
    return summarize_usage_by_day(common.usage_events(spark, tables_dir, keep=()))


def usage_summary_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage summary counting each distinct line text once (re-deliveries ignored)."""
    events = common.usage_events(spark, tables_dir, keep=("line",))
    return summarize_usage(drop_repeated_lines(events).drop("line"))
