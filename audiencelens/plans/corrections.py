"""Jobs that republish only the profiles that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencelens.operators.corrections import daily_editions, daily_totals_by_lateness, previous_weights, reprofile
from audiencelens.plans import common
from audiencelens.sources import tables
from audiencelens.sources.app_weights import dedupe_app_weights, scan_app_weights
from audiencelens.sources.workspace import new_run_folder, saved


def late_profile_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily profiles from the lines in time, then only those that late lines add or change; return the latter."""
    folder = new_run_folder(spark, "daily_profile_editions")
    totals = saved(daily_totals_by_lateness(common.usage_events(spark, tables_dir, keep=("arrived_at",))))
    first, corrections = daily_editions(totals, common.weights(spark, tables_dir))
    first.write.parquet(f"{folder}/first")
    corrections.write.parquet(f"{folder}/corrections")
    return spark.read.parquet(f"{folder}/corrections")


def weights_update_reprofile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and write the profiles that the latest weight changes touch, with segments before and after."""
    folder = new_run_folder(spark, "reprofiled")
    parsed = saved(scan_app_weights(tables.app_weight_lines(spark, tables_dir)))
    summary = saved(common.usage_summary(spark, tables_dir))
    reprofile(summary, dedupe_app_weights(parsed), previous_weights(parsed)).write.parquet(folder)
    return spark.read.parquet(folder)
