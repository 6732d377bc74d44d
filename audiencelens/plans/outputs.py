"""Text outputs of the profiling job, written and read back.

Each job writes into a fresh folder under the session's shared work folder and
returns the lines read back from it, so what is returned is what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencelens.plans import common
from audiencelens.sources.profile_text import parse_usage_summary_lines
from audiencelens.sources.snapshots import VersionedTable
from audiencelens.sources.text_output import (
    ordered_by_key,
    profile_text,
    read_text_files_with_positions,
    read_text_output,
    usage_summary_text,
    write_text_output,
)
from audiencelens.sources.workspace import new_run_folder

# Upper bound on lines per sorted file.
SORTED_FILE_LINES = 1_000_000


def sink_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the usage summary as ``day|mdn|app_id|use_count|total_duration`` lines; return them."""
    folder = new_run_folder(spark, "usage_summary_text")
    write_text_output(spark, usage_summary_text(common.usage_summary(spark, tables_dir)), folder)
    return read_text_output(spark, folder)


def sink_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the profiles as ``day|mdn|scores...|`` lines with a trailing pipe; return them."""
    folder = new_run_folder(spark, "profile_text")
    write_text_output(spark, profile_text(common.profiles(spark, tables_dir)), folder)
    return read_text_output(spark, folder)


def scan_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the summary text, then read it back into typed rows (a round trip)."""
    folder = new_run_folder(spark, "usage_summary_text")
    write_text_output(spark, usage_summary_text(common.usage_summary(spark, tables_dir)), folder)
    return parse_usage_summary_lines(read_text_output(spark, folder).withColumnRenamed("line", "value"))


def sink_key_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write summary text with each file in byte order of ``mdn || app_id``; return ``file, position, line``."""
    folder = new_run_folder(spark, "usage_summary_sorted")
    summary = ordered_by_key(common.usage_summary(spark, tables_dir))
    # Each file is sorted and holds at most SORTED_FILE_LINES lines, so reading one back whole stays small.
    path = write_text_output(spark, usage_summary_text(summary), folder, max_records_per_file=SORTED_FILE_LINES)
    return read_text_files_with_positions(spark, path)


def write_sorted_profiles(spark: SparkSession, profiles: DataFrame, folder: str, lines_per_file: int = SORTED_FILE_LINES) -> str:
    """Write profile text with all files, in the order of their names, sorted by the bytes of ``mdn``.

    Subscribers are dealt to files by range, so each file holds a range of its
    own and no task sees more than one.  Returns the folder of this version,
    which readers of ``folder`` then see instead of earlier ones.
    """
    return write_text_output(spark, profile_text(profiles.orderBy("mdn")), folder, max_records_per_file=lines_per_file)


def sink_profile_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write profile text sorted by subscriber across all files; return ``file, position, line``."""
    folder = new_run_folder(spark, "profile_text_sorted")
    return read_text_files_with_positions(spark, write_sorted_profiles(spark, common.profiles(spark, tables_dir), folder))


def publish_text_outputs(
    spark: SparkSession,
    usage_lines: DataFrame,
    weight_lines: DataFrame,
    summary_output: VersionedTable,
    profile_output: VersionedTable,
    tz: str = "UTC",
) -> None:
    """Write the summary text and the profile text of ``usage_lines``, in place of what the outputs held.

    Readers see the old lines until the new ones are complete.  Files that the
    same outputs wrote before are then deleted.
    """
    from audiencelens.operators.profiles import build_profiles
    from audiencelens.operators.summary import summarize_usage
    from audiencelens.operators.weights import attach_weights
    from audiencelens.sources.app_weights import current_weights
    from audiencelens.sources.usage_log import project_usage_fields

    summary = summarize_usage(project_usage_fields(usage_lines, keep=()), tz)
    summary_output.write(usage_summary_text(summary))
    written = parse_usage_summary_lines(read_text_output(spark, summary_output.root).withColumnRenamed("line", "value"))
    profiles = build_profiles(attach_weights(written, current_weights(weight_lines), with_name=False))
    profile_output.write(profile_text(profiles))
    summary_output.drop_replaced()
    profile_output.drop_replaced()
