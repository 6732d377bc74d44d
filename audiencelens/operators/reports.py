"""Operational reports over usage events, the summary and the weight catalogue.

All are grouped aggregations with map-side partial aggregation; distinct
counts are planned by Spark as a two-level aggregate, so a subscriber or app
holding a large share of the log is pre-combined before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelens.functions.time import MS_PER_DAY, epoch_day_number, epoch_ms_to_day, timestamp_to_day
from audiencelens.operators.sizing import broadcast_if_small
from audiencelens.operators.summary import checked_sum, line_digest
from audiencelens.sources.workspace import saved

# Relative standard deviation of the approximate distinct counts (HyperLogLog++).
APPROX_DISTINCT_RSD = 0.01
# Rank accuracy of approximate percentiles: rank error at most lines / ACCURACY.
PERCENTILE_ACCURACY = 1000


def _day(col: str = "event_ms"):
    return epoch_ms_to_day(F.col(col))


def _distinct_nonempty(col: str):
    return F.count_distinct(F.when(F.length(col) > 0, F.col(col)))


def with_catalog_flag(df: DataFrame, weights: DataFrame, flag: str = "in_catalog") -> DataFrame:
    """Adds boolean ``flag``: the row's non-empty ``app_id`` has current weights."""
    ids = broadcast_if_small(weights.select(F.col("app_id").alias("_known_app")).distinct())
    joined = df.join(ids, df["app_id"] == ids["_known_app"], "left")
    return joined.withColumn(flag, F.col("_known_app").isNotNull() & (F.length("app_id") > 0)).drop("_known_app")


def app_reach(events: DataFrame, weights: DataFrame) -> DataFrame:
    """Per non-empty app: lines, distinct non-empty subscribers, total duration, catalogued."""
    per_app = events.where(F.length("app_id") > 0).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("events"),
        _distinct_nonempty("mdn").alias("subscribers"),
        checked_sum("duration").alias("total_duration"),
    )
    return with_catalog_flag(per_app, weights).select("app_id", "events", "subscribers", "total_duration", "in_catalog")


def app_reach_approx(events: DataFrame) -> DataFrame:
    """Per non-empty app: exact lines and duration, HyperLogLog estimate of subscribers."""
    return events.where(F.length("app_id") > 0).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("events"),
        checked_sum("duration").alias("total_duration"),
        F.approx_count_distinct(F.when(F.length("mdn") > 0, F.col("mdn")), APPROX_DISTINCT_RSD).alias(
            "subscribers_est"
        ),
    )


def daily_active(events: DataFrame) -> DataFrame:
    """Per UTC event day: distinct non-empty subscribers, lines and duration."""
    return events.groupBy(_day().alias("day")).agg(
        _distinct_nonempty("mdn").alias("subscribers"),
        F.count(F.lit(1)).alias("events"),
        checked_sum("duration").alias("total_duration"),
    )


def daily_active_approx(events: DataFrame) -> DataFrame:
    """Per UTC event day: lines and an estimate of subscribers; plus the estimate over all days.

    Both estimates come from one scan, and neither depends on the order of lines.
    """
    nonempty = F.when(F.length("mdn") > 0, F.col("mdn"))
    days = events.select(_day().alias("day"), nonempty.alias("mdn")).rollup("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("mdn", APPROX_DISTINCT_RSD).alias("subscribers_est"),
        F.grouping("day").alias("all_days"),
    )
    # One row per day and one for all of them: only these few meet in the window.
    month = F.max(F.when(F.col("all_days") == 1, F.col("subscribers_est"))).over(Window.partitionBy())
    days = days.withColumn("month_est", month).where(F.col("all_days") == 0)
    return days.select("day", "events", "subscribers_est", "month_est")


def app_duration_quantiles(events: DataFrame) -> DataFrame:
    """Per non-empty app: exact line count and approximate 50th, 90th, 99th duration percentiles."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = events.where(F.length("app_id") > 0).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("q")
    )
    return agg.select("app_id", "lines", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def top_apps(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` non-empty apps with the largest total duration (ties by ``app_id``), ranked."""
    per_app = events.where(F.length("app_id") > 0).groupBy("app_id").agg(
        checked_sum("duration").alias("total_duration"),
        _distinct_nonempty("mdn").alias("subscribers"),
    )
    order = [F.col("total_duration").desc(), F.col("app_id").asc()]
    top = per_app.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "app_id", "total_duration", "subscribers")


def heavy_subscribers(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` non-empty subscribers with the most lines (ties by ``mdn``), ranked."""
    per_mdn = events.where(F.length("mdn") > 0).groupBy("mdn").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("app_id").alias("apps"),
        checked_sum("duration").alias("total_duration"),
    )
    order = [F.col("events").desc(), F.col("mdn").asc()]
    top = per_mdn.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "mdn", "events", "apps", "total_duration")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts delivered more than once: copies, first and last line id, distinct files.

    Lines are grouped by digest; only the texts of repeated ones are read again.
    """
    digests = lines.select(line_digest().alias("digest"), "line_id", "source_file")
    repeated = saved(
        digests.groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.col("copies") >= 2)
        .drop("digest")
    )
    texts = lines.select(F.col("line_id").alias("first_line_id"), "line")
    return texts.join(broadcast_if_small(repeated), "first_line_id").select("line", *repeated.columns)


def late_arrivals(lines: DataFrame, valid: DataFrame, late_after_ms: int = MS_PER_DAY) -> DataFrame:
    """Per UTC arrival day: all lines, valid lines, late valid lines and the largest delay.

    ``lines`` has ``line_id, arrived_at``; ``valid`` has ``line_id, arrived_at, event_ms``
    for the valid lines.
    """
    all_days = lines.groupBy(timestamp_to_day(F.col("arrived_at")).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    delay = F.unix_millis("arrived_at") - F.col("event_ms")
    valid_days = valid.groupBy(timestamp_to_day(F.col("arrived_at")).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count(F.when(delay >= late_after_ms, F.lit(1))).alias("late_lines"),
        F.max(delay).alias("max_delay_ms"),
    )
    joined = all_days.join(valid_days, "arrival_day", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "arrival_day",
        "lines",
        F.coalesce("valid_lines", zero).alias("valid_lines"),
        F.coalesce("late_lines", zero).alias("late_lines"),
        "max_delay_ms",
    )


def rejected_by_file(rejected: DataFrame) -> DataFrame:
    """Per source file and reason: rejected lines and the first rejected line id."""
    return rejected.groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id")
    )


def id_anomalies(events: DataFrame) -> DataFrame:
    """Distinct ``mdn`` values that are not exactly 11 ASCII digits, with line counts and a kind."""
    per_mdn = events.groupBy("mdn").agg(F.count(F.lit(1)).alias("events"))
    kind = (
        F.when(F.length("mdn") == 0, F.lit("empty"))
        .when(F.col("mdn").rlike(r"[\s\p{IsWhite_Space}]"), F.lit("whitespace"))
        .when(F.col("mdn").rlike(r"[^0-9]"), F.lit("non_digit"))
        .otherwise(F.lit("length"))
    )
    return per_mdn.where(~F.col("mdn").rlike(r"^[0-9]{11}\z")).select("mdn", "events", kind.alias("kind"))


def known_share_by_day(events: DataFrame, weights: DataFrame) -> DataFrame:
    """Per UTC event day: total duration, duration on catalogued apps, empty-app lines, share."""
    # Per app first, so that only a few rows meet the catalogue.
    per_app = events.groupBy(_day().alias("day"), "app_id").agg(checked_sum("duration").alias("duration"), F.count("*").alias("lines"))
    agg = with_catalog_flag(per_app, weights, "known").groupBy("day").agg(
        checked_sum("duration").alias("total_duration"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("duration"))), F.lit(0).cast("long")).alias(
            "known_duration"
        ),
        F.coalesce(F.sum(F.when(F.length("app_id") == 0, F.col("lines"))), F.lit(0).cast("long")).alias("empty_app_lines"),
    )
    share = F.when(F.col("total_duration") != 0, F.col("known_duration") / F.col("total_duration"))
    return agg.withColumn("known_share", share.cast("double"))


def unknown_apps(events: DataFrame, weights: DataFrame) -> DataFrame:
    """Non-empty app ids without current weights: lines, distinct subscribers (empty counts), duration."""
    ids = broadcast_if_small(weights.select("app_id").distinct())
    unknown = events.where(F.length("app_id") > 0).join(ids, "app_id", "left_anti")
    return unknown.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("mdn").alias("subscribers"),
        checked_sum("duration").alias("total_duration"),
    )


def subscriber_known_share(summary: DataFrame, weights: DataFrame) -> DataFrame:
    """Per ``mdn`` of the summary: total duration, duration on catalogued apps and their share."""
    flagged = with_catalog_flag(summary, weights, "known")
    agg = flagged.groupBy("mdn").agg(
        checked_sum("total_duration").alias("total_duration"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("total_duration"))), F.lit(0).cast("long")).alias(
            "known_duration"
        ),
    )
    share = F.when(F.col("total_duration") != 0, F.col("known_duration") / F.col("total_duration"))
    return agg.withColumn("known_share", share.cast("double"))


def day_app_lateness(events: DataFrame, grace_ms: int = 2 * MS_PER_DAY) -> DataFrame:
    """Adds ``day`` (UTC of ``event_ms``) and ``on_time``: arrived before the day's end plus ``grace_ms``."""
    day_number = epoch_day_number(F.col("event_ms"))
    close_ms = (day_number + 1) * F.lit(MS_PER_DAY) + F.lit(grace_ms)
    return events.withColumn("day", _day()).withColumn("on_time", F.unix_millis("arrived_at") < close_ms)


def day_app_totals(flagged: DataFrame) -> DataFrame:
    """Per (day, app_id): on-time lines and duration, and late lines."""
    zero = F.lit(0).cast("long")
    return flagged.groupBy("day", "app_id").agg(
        F.count(F.when(F.col("on_time"), F.lit(1))).alias("events"),
        F.coalesce(F.sum(F.when(F.col("on_time"), F.col("duration"))), zero).alias("total_duration"),
        F.count(F.when(~F.col("on_time"), F.lit(1))).alias("late_lines"),
    )
