"""Jobs over the app weight file: parsing, current weights, shares and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.operators.propagation import estimate_unknown_weights
from audiencelens.operators.weights import age_shares, attach_weights, gender_shares, rounded_shares
from audiencelens.plans import common
from audiencelens.schemas import SCORES
from audiencelens.sources import tables
from audiencelens.sources.app_weights import (
    STATUS_SUPERSEDED,
    classify_weight_lines,
)
from audiencelens.sources.app_weights import scan_app_weights as _scan


def scan_app_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per well-formed weight line."""
    return _scan(tables.app_weight_lines(spark, tables_dir))


def dedupe_app_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current weights: the last well-formed line of each app."""
    return common.weights(spark, tables_dir)


def join_app_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage summary rows with their app's name and seven raw weights."""
    return attach_weights(common.usage_summary(spark, tables_dir), common.weights(spark, tables_dir), True)


def normalize_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app's gender weights as shares of their 32-bit sum."""
    return gender_shares(common.weights(spark, tables_dir))


def normalize_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app's age-band weights as shares of their 32-bit sum."""
    return age_shares(common.weights(spark, tables_dir))


def round_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app's seven shares rounded to 3 decimals by the exact half-up rule."""
    return rounded_shares(common.weights(spark, tables_dir))


def weights_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight lines that do not supply current weights, with why: malformed or superseded."""
    classified = classify_weight_lines(tables.app_weight_lines(spark, tables_dir))
    winners = common.weights(spark, tables_dir).select(F.col("line_no").alias("win_line_no"))
    status = F.coalesce(F.col("problem"), F.lit(STATUS_SUPERSEDED))
    losers = classified.join(winners, classified["line_no"] == winners["win_line_no"], "left_anti")
    return losers.select("line_no", F.coalesce("app_id", F.lit("")).alias("app_id"), status.alias("status"))


def weights_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apps with several well-formed weight lines, and whether weights or name changed."""
    parsed = _scan(tables.app_weight_lines(spark, tables_dir))
    weights_key = F.struct(*SCORES)
    agg = parsed.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("current_line_no"),
        (F.count_distinct(weights_key) > 1).alias("weights_changed"),
        (F.count_distinct("app_name") > 1).alias("name_changed"),
    )
    return agg.where(F.col("versions") >= 2)


def unknown_app_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated weight shares of used apps that the catalogue lacks, from the subscribers who use them."""
    return estimate_unknown_weights(common.usage_summary(spark, tables_dir), common.weights(spark, tables_dir))
