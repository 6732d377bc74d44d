"""Report jobs over the usage log, the summary and the weight catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.operators import reports
from audiencelens.operators.profiles import build_profiles, dominant_segments
from audiencelens.operators.store import loadable_profiles
from audiencelens.plans import common
from audiencelens.schemas import SCORES
from audiencelens.sources import tables
from audiencelens.sources.usage_log import validate_usage_log


def app_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: lines, distinct subscribers, total duration and whether it is catalogued."""
    return reports.app_reach(common.usage_events(spark, tables_dir, keep=()), common.weights(spark, tables_dir))


def app_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: exact lines and duration, approximate distinct subscribers."""
    return reports.app_reach_approx(common.usage_events(spark, tables_dir, keep=()))


def daily_active_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day: distinct subscribers, lines and duration."""
    return reports.daily_active(common.usage_events(spark, tables_dir, keep=()))


def daily_active_subscribers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day: lines and sketch-estimated subscribers, plus the all-days estimate."""
    return reports.daily_active_approx(common.usage_events(spark, tables_dir, keep=()))


def app_duration_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: line count and approximate median, 90th and 99th percentile duration."""
    return reports.app_duration_quantiles(common.usage_events(spark, tables_dir, keep=()))


def top_apps_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 apps with the most total usage time."""
    return reports.top_apps(common.usage_events(spark, tables_dir, keep=()), 20)


def heavy_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 subscribers with the most usage lines."""
    return reports.heavy_subscribers(common.usage_events(spark, tables_dir, keep=()), 100)


def duplicate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts delivered more than once."""
    return reports.duplicate_lines(tables.usage_lines(spark, tables_dir, "line_id", "source_file", "line"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: lines, valid lines, lines arriving 24 hours or more after their event."""
    lines = tables.usage_lines(spark, tables_dir, "line_id", "arrived_at")
    valid = common.usage_events(spark, tables_dir, keep=("line_id", "arrived_at"))
    return reports.late_arrivals(lines, valid)


def quarantine_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected usage lines per source file and reason."""
    rejected = validate_usage_log(tables.usage_lines(spark, tables_dir, "line_id", "source_file", "line"))
    return reports.rejected_by_file(rejected)


def subscriber_id_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber ids that are not plain 11-digit numbers, with their line counts."""
    return reports.id_anomalies(common.usage_events(spark, tables_dir, keep=()))


def known_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day: share of usage time on apps with current weights."""
    return reports.known_share_by_day(
        common.usage_events(spark, tables_dir, keep=()), common.weights(spark, tables_dir)
    )


def unknown_app_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App ids in the log without current weights, with their usage."""
    return reports.unknown_apps(common.usage_events(spark, tables_dir, keep=()), common.weights(spark, tables_dir))


def subscriber_known_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber: share of usage time on apps with current weights."""
    return reports.subscriber_known_share(common.usage_summary(spark, tables_dir), common.weights(spark, tables_dir))


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiled subscribers per dominant gender and dominant age band."""
    segments = dominant_segments(loadable_profiles(common.profiles(spark, tables_dir)))
    return segments.groupBy("gender_segment", "age_band").agg(F.count(F.lit(1)).alias("subscribers"))


def app_audience_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogued app: profiled users and the plain mean of their rounded profile scores."""
    joined = common.matched_summary(spark, tables_dir)
    profiles = loadable_profiles(build_profiles(joined))
    pairs = joined.select("mdn", "app_id").join(profiles.select("mdn", *SCORES), "mdn", "inner")
    # (mdn, app_id) pairs are unique after the summary, so a plain count counts users.
    return pairs.groupBy("app_id").agg(F.count(F.lit(1)).alias("profiled_users"), *[F.avg(c).alias(c) for c in SCORES])


def day_app_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day and app: on-time lines and duration, and lines after the 48-hour close."""
    events = common.usage_events(spark, tables_dir, keep=("arrived_at",))
    return reports.day_app_totals(reports.day_app_lateness(events))


def profile_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines, valid lines, empty-id lines, subscribers, profiled, unprofiled, known apps."""
    lines = tables.usage_lines(spark, tables_dir, "line_id")
    events = common.usage_events(spark, tables_dir, keep=())
    weights = common.weights(spark, tables_dir)
    profiled = loadable_profiles(build_profiles(common.matched_summary(spark, tables_dir)))
    parts = [
        lines.agg(F.lit("lines").alias("metric"), F.count(F.lit(1)).alias("value")),
        profiled.agg(F.lit("profiled").alias("metric"), F.count(F.lit(1)).alias("value")),
        weights.agg(F.lit("known_apps").alias("metric"), F.count(F.lit(1)).alias("value")),
    ]
    # The three event figures come from a single aggregation over the events.
    event_figures = events.agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count(F.when(F.length("mdn") == 0, F.lit(1))).alias("empty_mdn_lines"),
        F.count_distinct(F.when(F.length("mdn") > 0, F.col("mdn"))).alias("subscribers"),
    )
    figures = F.array(
        *[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in ("valid_lines", "empty_mdn_lines", "subscribers")]
    )
    long = event_figures.select(F.explode(figures).alias("m")).select("m.metric", "m.value")
    for p in parts:
        long = long.unionByName(p.select("metric", "value"))

    def pick(name):
        return F.max(F.when(F.col("metric") == name, F.col("value")))

    names = ("lines", "valid_lines", "empty_mdn_lines", "subscribers", "profiled", "known_apps")
    row = long.agg(*[pick(n).alias(n) for n in names])
    return row.select(
        "lines", "valid_lines", "empty_mdn_lines", "subscribers", "profiled",
        (F.col("subscribers") - F.col("profiled")).alias("unprofiled"), "known_apps",
    )
