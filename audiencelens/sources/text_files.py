"""Reading raw text files and folders, with the order of lines where it matters.

Only a line feed ends a line; a carriage return belongs to its line.  Large files
are read in blocks by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``source_file, line_id, line`` for every line of a file or of all files in a folder.

    ``line_id`` tells the lines of one reading apart and says nothing about their order.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("source_file"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``source_file, line_no, line``; ``line_no`` counts the lines of each file from 1.

    Every task numbers the lines of its own blocks.  The lines before each block
    come from a count per block, which is small enough to be broadcast.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_name").alias("source_file"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("_path", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("_path").orderBy("_block")) - F.col("_lines")
    blocks = blocks.select("_path", "_block", "_first", before.alias("_before"))
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return lines.join(F.broadcast(blocks), ["_path", "_block"]).select("source_file", number.alias("line_no"), "line")
