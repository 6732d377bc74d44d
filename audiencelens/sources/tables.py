"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Only the columns a job needs are selected, so the scan reads just those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, optionally projecting ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def usage_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Raw gateway log lines: ``line_id, source_file, arrived_at, line``."""
    return read_table(spark, tables_dir, "usage_lines", *columns)


def app_weight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the app weight file: ``line_no, line``."""
    return read_table(spark, tables_dir, "app_weight_lines", "line_no", "line")


def profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profile text lines waiting to be loaded: ``line_id, line``."""
    return read_table(spark, tables_dir, "profile_lines", "line_id", "line")


def profile_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current keyed profile store: ``mdn``, seven score texts, ``written_at``."""
    return read_table(spark, tables_dir, "profile_store")


def panel_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surveyed answers: ``mdn, gender, age_band, source, recorded_at``."""
    return read_table(spark, tables_dir, "panel_labels")
