"""Building blocks shared by the jobs: usage events, summary, weights, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencelens.operators.profiles import ORDER_APP_ID, build_profiles
from audiencelens.operators.sizing import broadcast_if_small
from audiencelens.operators.summary import summarize_usage
from audiencelens.operators.weights import attach_weights
from audiencelens.sources import tables
from audiencelens.sources.app_weights import current_weights
from audiencelens.sources.usage_log import DEFAULT_LAYOUT, UsageLayout, project_usage_fields


def usage_events(
    spark: SparkSession,
    tables_dir: str,
    keep: tuple[str, ...] = ("line_id",),
    layout: UsageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Typed events of the valid usage lines, with the ``keep`` columns of the raw table."""
    lines = tables.usage_lines(spark, tables_dir, *dict.fromkeys(keep + ("line",)))
    return project_usage_fields(lines, layout, keep)


def weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current app weights: latest well-formed line per app."""
    return current_weights(tables.app_weight_lines(spark, tables_dir))


def usage_summary(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Usage summary over all valid lines."""
    return summarize_usage(usage_events(spark, tables_dir, keep=()), tz)


def summary_of(spark: SparkSession, tables_dir: str, subscribers: DataFrame) -> DataFrame:
    """Usage summary of the ``mdn`` values in ``subscribers`` only; others are dropped before any shuffle."""
    events = usage_events(spark, tables_dir, keep=())
    return summarize_usage(events.join(broadcast_if_small(subscribers.select("mdn").distinct()), "mdn", "left_semi"))


def matched_summary(spark: SparkSession, tables_dir: str, tz: str = "UTC", with_name: bool = False) -> DataFrame:
    """Summary rows whose non-empty app has current weights, with the raw weights attached."""
    return attach_weights(usage_summary(spark, tables_dir, tz), weights(spark, tables_dir), with_name)


def profiles(spark: SparkSession, tables_dir: str, tz: str = "UTC", order: str = ORDER_APP_ID) -> DataFrame:
    """Rounded profiles, one per subscriber with a matched app."""
    return build_profiles(matched_summary(spark, tables_dir, tz), ("mdn",), order)
