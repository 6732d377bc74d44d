"""Pipe-separated text outputs: usage summary lines and profile lines.

Summary lines are ``day|mdn|app_id|use_count|total_duration``.  Profile lines
are ``day|mdn|male|female|age1|age2|age3|age4|age5|`` with a trailing pipe and
scores written as their shortest decimal text (``0.5``, ``1.0``, ``0.063``).
Outputs are :class:`~audiencelens.sources.snapshots.VersionedTable` folders in
text format, so a rerun replaces what readers see without deleting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.functions.scores import score_text
from audiencelens.schemas import SCORES
from audiencelens.sources.snapshots import VersionedTable


def usage_summary_text(summary: DataFrame, sep: str = "|") -> DataFrame:
    """One ``value`` text line per summary row; integers in plain decimal."""
    return summary.select(
        F.concat_ws(
            sep,
            "day",
            "mdn",
            "app_id",
            F.col("use_count").cast("string"),
            F.col("total_duration").cast("string"),
        ).alias("value")
    )


def profile_text(profiles: DataFrame, sep: str = "|") -> DataFrame:
    """One ``value`` text line per profile, nine fields and a trailing separator."""
    return profiles.select(
        F.concat_ws(sep, "day", "mdn", *[score_text(c) for c in SCORES], F.lit("")).alias("value")
    )


def ordered_by_key(summary: DataFrame) -> DataFrame:
    """Sort each partition by the UTF-8 bytes of ``mdn`` followed by ``app_id`` (no extra shuffle)."""
    return summary.sortWithinPartitions(F.concat("mdn", "app_id"))


def write_text_output(
    spark: SparkSession,
    lines: DataFrame,
    folder: str,
    tag: str | None = None,
    max_records_per_file: int | None = None,
) -> str:
    """Publish ``lines`` (one ``value`` column) as a new version of the text output at ``folder``."""
    options = {"maxRecordsPerFile": str(max_records_per_file)} if max_records_per_file else None
    return VersionedTable(spark, folder, fmt="text").write(lines, tag, options)


def read_text_output(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the current version of the text output at ``folder`` (column ``line``)."""
    current = VersionedTable(spark, folder, fmt="text").latest()
    if current is None:
        raise FileNotFoundError(f"no committed text output under {folder}")
    return spark.read.text(current["path"], lineSep="\n").withColumnRenamed("value", "line")


def read_text_files_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """``file, position, line`` for every line of every text file under ``path``.

    Each file is read whole by one task, which is fine for the part files Spark
    writes (one per partition).
    """
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file"), F.col("value").alias("text")
    )
    body = F.regexp_replace("text", "\n\\z", "")
    exploded = files.where(F.length("text") > 0).select(
        "file", F.posexplode(F.split(body, "\n", -1)).alias("position", "line")
    )
    return exploded.select("file", F.col("position").cast("long").alias("position"), "line")
