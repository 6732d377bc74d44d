"""Profile jobs: seeds, folds, rounded profiles and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.operators.favourites import favourite_apps
from audiencelens.operators.persons import ids_of_persons, resolve_persons, summary_of_persons
from audiencelens.operators.profiles import (
    ORDER_DURATION,
    build_profiles,
    profile_seeds,
    unrounded_profiles,
)
from audiencelens.operators.summary import summarize_usage, summarize_usage_by_day
from audiencelens.operators.weights import attach_weights
from audiencelens.plans import common
from audiencelens.schemas import AGE, GENDER, SCORES
from audiencelens.sources import tables
from audiencelens.sources.usage_log import project_usage_fields
from audiencelens.sources.workspace import new_run_folder, saved

LOCAL_ZONE = "Asia/Shanghai"


def subscriber_favourite_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three apps per subscriber that take much of their time and are used by few others."""
    return favourite_apps(saved(common.matched_summary(spark, tables_dir, with_name=True)))


def resolved_subscriber_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of persons: usage under all ids that share a SIM counts as one subscriber's.

    Also writes which ``mdn`` belongs to which person.
    """
    # Valid lines have many more than two fields.
    sim = F.substring_index(F.substring_index("line", "|", 2), "|", -1)
    lines = tables.usage_lines(spark, tables_dir, "line").withColumn("imsi", sim)
    summary = saved(summarize_usage(project_usage_fields(lines, keep=("imsi",)), keys=("mdn", "imsi", "app_id")))
    persons = saved(resolve_persons(summary))
    folder = new_run_folder(spark, "persons")
    persons.where(F.length("mdn") > 0).select("mdn", "person").distinct().write.parquet(folder)
    joined = attach_weights(summary_of_persons(summary, persons), common.weights(spark, tables_dir), with_name=False)
    return ids_of_persons(persons).join(build_profiles(joined), "mdn").select("mdn", "ids", "moved_lines", *SCORES)


def profile_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscriber's first matched app in ``app_id`` order and its weight shares."""
    return profile_seeds(common.matched_summary(spark, tables_dir))


def gender_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded folded gender scores per subscriber."""
    return unrounded_profiles(common.matched_summary(spark, tables_dir)).select("mdn", *GENDER)


def age_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded folded age-band scores per subscriber."""
    return unrounded_profiles(common.matched_summary(spark, tables_dir)).select("mdn", *AGE)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile result: seed day and seven rounded scores per subscriber."""
    return common.profiles(spark, tables_dir)


def user_profiles_local_time(spark: SparkSession, tables_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Profiles whose days are rendered in ``zone`` instead of UTC."""
    return common.profiles(spark, tables_dir, tz=zone)


def user_profiles_duration_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles folding apps from least to most used (ties by ``app_id``)."""
    return common.profiles(spark, tables_dir, order=ORDER_DURATION)


def daily_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per subscriber and UTC event day from that day's usage only."""
    by_day = summarize_usage_by_day(common.usage_events(spark, tables_dir, keep=()))
    joined = attach_weights(by_day, common.weights(spark, tables_dir), with_name=False)
    built = build_profiles(joined.withColumn("event_day", F.col("day")), keys=("event_day", "mdn"))
    return built.drop("event_day")
