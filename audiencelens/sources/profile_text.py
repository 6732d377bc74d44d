"""Reading profile and usage-summary text lines back into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.functions import text
from audiencelens.schemas import SCORES

PROFILE_FIELDS = 9


def is_loadable(sep: text.Separator = "|") -> Column:
    """True for a profile ``line`` with enough fields."""
    if text.is_single_character(sep):
        return F.coalesce(F.col("line").rlike(text.min_fields_pattern(PROFILE_FIELDS, sep)), F.lit(False))
    return text.kept_field_count(F.col("line"), text.split_fields("line", sep), sep) >= PROFILE_FIELDS


def classify_profile_lines(lines: DataFrame, sep: text.Separator = "|") -> DataFrame:
    """``line_id, day, mdn``, seven verbatim score texts and ``loadable`` (enough fields)."""
    fields = text.split_fields("line", sep)
    staged = lines.select("line_id", "line", fields.alias("fields"), is_loadable(sep).alias("loadable"))
    return staged.select(
        "line_id",
        text.field(F.col("fields"), 0).alias("day"),
        text.field(F.col("fields"), 1).alias("mdn"),
        *[text.field(F.col("fields"), 2 + i).alias(c) for i, c in enumerate(SCORES)],
        "loadable",
    )


def scan_profiles(lines: DataFrame, sep: text.Separator = "|") -> DataFrame:
    """Profile lines split into day, mdn and seven verbatim score texts; short lines dropped."""
    return classify_profile_lines(lines, sep).where("loadable").drop("loadable")


def parse_usage_summary_lines(lines: DataFrame, sep: str = "|") -> DataFrame:
    """Summary text lines ``day|mdn|app_id|use_count|total_duration`` as typed rows."""
    fields = text.split_fields("value", sep)
    return lines.select(fields.alias("f")).select(
        F.get("f", 0).alias("day"),
        F.get("f", 1).alias("mdn"),
        F.get("f", 2).alias("app_id"),
        F.get("f", 3).cast("bigint").alias("use_count"),
        F.get("f", 4).cast("bigint").alias("total_duration"),
    )
