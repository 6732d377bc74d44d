"""Recompute only the profiles that late lines or new app weights touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.time import epoch_ms_to_day, timestamp_to_day
from audiencelens.operators.profiles import build_profiles, dominant_segments
from audiencelens.operators.sizing import broadcast_if_small
from audiencelens.operators.summary import checked_sum
from audiencelens.operators.weights import attach_weights
from audiencelens.schemas import SCORES

ADDED = "added"
CHANGED = "changed"


def daily_totals_by_lateness(events: DataFrame) -> DataFrame:
    """Per event ``day``, ``mdn`` and ``app_id``: totals of all lines, of those in time, and the late lines.

    ``events`` have ``arrived_at``.  A line is late if it arrived on a later UTC
    date than that of its event.
    """
    day = epoch_ms_to_day(F.col("event_ms"))
    # Days that have no date (see epoch_ms_to_day) are never late.
    late = (day != "") & (timestamp_to_day(F.col("arrived_at")) > day)
    flagged = events.select(day.alias("day"), "mdn", "app_id", "duration", F.coalesce(late, F.lit(False)).alias("late"))
    flagged = flagged.withColumn("timely_duration", F.when(~F.col("late"), F.col("duration")).otherwise(F.lit(0)))
    return flagged.groupBy("day", "mdn", "app_id").agg(
        F.count("*").alias("use_count"),
        checked_sum("duration").alias("total_duration"),
        checked_sum("timely_duration").alias("timely_duration"),
        F.count_if("late").alias("late_lines"),
    )


def daily_editions(totals: DataFrame, weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily profiles from the lines in time, and the corrections that all lines make to them.

    The first edition has ``day, mdn`` and seven scores.  Corrections also have
    ``status`` (``added`` or ``changed``) and the ``late_lines`` of that day and
    subscriber; profiles that stay as they are give none.  Only subscribers and
    days with late lines are profiled again.
    """
    keys = ("event_day", "mdn")

    def profiles(summary: DataFrame) -> DataFrame:
        return build_profiles(attach_weights(summary.withColumn("event_day", F.col("day")), weights, with_name=False), keys)

    timely = totals.where(F.col("use_count") > F.col("late_lines")).withColumn("total_duration", F.col("timely_duration"))
    touched = totals.groupBy("day", "mdn").agg(F.sum("late_lines").alias("late_lines")).where(F.col("late_lines") > 0)
    before = profiles(timely.join(touched.select("day", "mdn"), ["day", "mdn"], "left_semi"))
    after = profiles(totals.join(touched.select("day", "mdn"), ["day", "mdn"], "left_semi"))
    old = before.select("day", "mdn", F.struct(*SCORES).alias("old"))
    found = after.drop("event_day").join(old, ["day", "mdn"], "left").where(~F.struct(*SCORES).eqNullSafe(F.col("old")))
    status = F.when(F.col("old").isNull(), F.lit(ADDED)).otherwise(F.lit(CHANGED))
    corrections = found.join(touched, ["day", "mdn"]).select("day", "mdn", status.alias("status"), "late_lines", *SCORES)
    return profiles(timely).drop("event_day"), corrections


def corrected(first: DataFrame, corrections: DataFrame) -> DataFrame:
    """The first edition with ``corrections`` put in place."""
    kept = first.join(corrections.select("day", "mdn"), ["day", "mdn"], "left_anti")
    return kept.unionByName(corrections.select(*kept.columns))


def previous_weights(parsed: DataFrame) -> DataFrame:
    """Updated apps with their weights before the last line: ``app_id``, seven old and seven ``new_`` weights.

    ``parsed`` has every well-formed weight line.  Apps whose last two lines
    have equal weights are not updated.
    """
    # An app has a few lines at most.
    lines = F.sort_array(F.collect_list(F.struct("line_no", F.struct(*SCORES).alias("w"))), asc=False)
    last = parsed.groupBy("app_id").agg(F.slice(lines, 1, 2).alias("last")).where(F.size("last") == 2)
    new, old = F.col("last")[0]["w"], F.col("last")[1]["w"]
    return last.where(new != old).select("app_id", *(old[c].alias(c) for c in SCORES), *(new[c].alias("new_" + c) for c in SCORES))


def reprofile(summary: DataFrame, current: DataFrame, updated: DataFrame) -> DataFrame:
    """Profiles of the subscribers with an updated app, and their segments before and after.

    ``current`` has the current weights, ``updated`` comes from
    :func:`previous_weights`.  All other subscribers' profiles stay as they are.
    """
    apps = broadcast_if_small(updated.select("app_id"))
    touched = summary.join(apps, "app_id").groupBy("mdn").agg(F.count("*").alias("updated_apps"))
    own = summary.join(touched, "mdn", "left_semi")
    unchanged = current.join(apps, "app_id", "left_anti").select("app_id", *SCORES)
    before = unchanged.unionByName(updated.select("app_id", *SCORES))

    def profiles(weights: DataFrame) -> DataFrame:
        return dominant_segments(build_profiles(attach_weights(own, weights, with_name=False)))

    old = profiles(before).select("mdn", F.col("gender_segment").alias("gender_before"), F.col("age_band").alias("band_before"))
    new = profiles(current).withColumnsRenamed({"gender_segment": "gender_after", "age_band": "band_after"})
    return touched.join(new, "mdn").join(old, "mdn").select(
        "mdn", "updated_apps", "gender_before", "gender_after", "band_before", "band_after", *SCORES
    )
