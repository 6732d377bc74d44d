"""Persons behind subscriber ids: ids that share a SIM belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.operators.components import connected_components
from audiencelens.operators.summary import checked_sum
from audiencelens.sources.workspace import saved


def resolve_persons(summary: DataFrame) -> DataFrame:
    """``mdn, imsi, lines, person`` for each pair of ids in ``summary``, which has a ``use_count``.

    Pairs belong to one person if they share a non-empty ``mdn`` or ``imsi``,
    directly or over other pairs.  ``person`` is the non-empty ``mdn`` with the
    most lines, the smallest of equals, and NULL for persons that have none.
    """
    pairs = saved(summary.groupBy("mdn", "imsi").agg(F.sum("use_count").alias("lines")))
    # A letter in front keeps equal texts of the two kinds apart.
    number = F.when(F.length("mdn") > 0, F.concat(F.lit("m"), "mdn"))
    sim = F.when(F.length("imsi") > 0, F.concat(F.lit("s"), "imsi"))
    pairs = pairs.select("*", number.alias("number"), sim.alias("sim")).withColumn("node", F.coalesce("number", "sim"))
    groups = connected_components(pairs, "number", "sim")
    grouped = saved(pairs.join(groups, "node", "left").select("mdn", "imsi", "lines", F.coalesce("component", "node").alias("group")))
    numbers = grouped.where(F.length("mdn") > 0).groupBy("group", "mdn").agg(F.sum("lines").alias("lines"))
    names = numbers.groupBy("group").agg(F.min(F.struct(-F.col("lines"), F.col("mdn").alias("person")))["person"].alias("person"))
    return grouped.join(names, "group", "left").select("mdn", "imsi", "lines", "person")


def summary_of_persons(summary: DataFrame, persons: DataFrame) -> DataFrame:
    """The usage summary with each person's ``mdn`` in place of the ids it was recorded under."""
    known = persons.where(F.col("person").isNotNull()).select("mdn", "imsi", "person")
    rows = summary.join(known, ["mdn", "imsi"]).groupBy(F.col("person").alias("mdn"), "app_id")
    return rows.agg(
        F.max("day").alias("day"), F.sum("use_count").alias("use_count"), checked_sum("total_duration").alias("total_duration")
    )


def ids_of_persons(persons: DataFrame) -> DataFrame:
    """``mdn, ids, moved_lines`` per person: distinct non-empty ids, and lines recorded under other ids than ``mdn``."""
    ids = persons.where(F.col("person").isNotNull()).groupBy("person", "mdn").agg(F.sum("lines").alias("lines"))
    moved = F.sum(F.when(F.col("mdn") != F.col("person"), F.col("lines")).otherwise(0))
    return ids.groupBy("person").agg(F.count_if(F.length("mdn") > 0).alias("ids"), moved.alias("moved_lines")).withColumnRenamed(
        "person", "mdn"
    )
