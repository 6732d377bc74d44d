"""Exact duplicates by content sort.

Texts are range-partitioned at sampled splitters and sorted by their bytes,
which puts equal texts side by side; runs of equal neighbours are found by
comparing whole texts.  Splitters hold only the first bytes of a text and a
hash of the rest, so that sampling them stays cheap for long texts and a
beginning that many texts share does not fill one partition.

A text with more copies than one task should hold is first dealt over several
parts, each a run of its own.  There can be at most ``MAX_SPREAD_TEXTS`` such
texts, since each holds more than that share of all bytes, so whatever is
needed to put their runs together again has a bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelens.llm.components import saved

# A text is spread over parts when its copies hold more than one part in this many of all bytes.
MAX_SPREAD_TEXTS = 10_000
# Copies with fewer bytes than this in all are never spread.
LEAST_SPREAD_BYTES = 1 << 20
# What a row costs besides its text, so that copies of empty and short texts are spread too.
ROW_BYTES = 64
SPLITTER_CHARS = 16


def _best_first(keep: str) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id")


def _spread_texts(rows: DataFrame) -> DataFrame:
    """``hash, parts`` of each text whose copies are too many for one task; at most ``MAX_SPREAD_TEXTS`` rows."""
    groups = rows.groupBy("hash").agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES).alias("bytes"))
    groups = saved(groups)
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    part = max(total // MAX_SPREAD_TEXTS, LEAST_SPREAD_BYTES)
    return groups.where(F.col("bytes") > part).select("hash", F.ceil(F.col("bytes") / part).alias("parts"))


def _sorted_runs(rows: DataFrame, keep: str) -> DataFrame:
    """``rows`` (``id, text`` and any others) with each row's ``place`` in its run of equal texts.

    ``run_keep`` and ``run_size`` describe the run, and ``spread`` tells whether
    the same text has other runs.
    """
    best = _best_first(keep)
    rows = rows.withColumn("hash", F.xxhash64("text"))
    rows = rows.join(F.broadcast(_spread_texts(rows.select("hash", "text"))), "hash", "left")
    rows = rows.withColumn("part", F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(0)))
    rows = rows.withColumn("start", F.substring("text", 1, SPLITTER_CHARS))
    ordered = Window.partitionBy("start", "hash", "part", "text").orderBy(best)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        rows.withColumn("spread", F.col("parts").isNotNull())
        .drop("parts")
        .repartitionByRange("start", "hash", "part")
        .withColumns(
            {
                "place": F.row_number().over(ordered),
                "run_keep": F.first("id").over(whole),
                "run_size": F.count(F.lit(1)).over(whole),
            }
        )
        .drop("start", "hash", "part")
    )


def exact_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row ``id, keep_id, group_size, kept, text_sha256`` per row of ``df``.

    Rows with identical text form a group; a null text counts as empty.
    ``keep_id`` is the group's ``smallest`` or ``largest`` id, as ``keep`` says,
    and exactly one row of a group is ``kept``, also when rows repeat an id.
    Every row counts in ``group_size``.  A row without an id is kept only when
    no row of its group has one.
    """
    rows = df.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    runs = _sorted_runs(rows, keep)
    runs = saved(runs.select("id", "spread", "place", "run_keep", "run_size", F.sha2("text", 256).alias("text_sha256")))
    pick = F.min if keep == "smallest" else F.max
    spread = (
        runs.where(F.col("spread") & (F.col("place") == 1))
        .groupBy("text_sha256")
        .agg(pick("run_keep").alias("keep_id"), F.sum("run_size").alias("group_size"))
    )
    runs = runs.join(F.broadcast(spread), "text_sha256", "left")
    keep_id = F.when(F.col("spread"), F.col("keep_id")).otherwise(F.col("run_keep"))
    return runs.select(
        F.col("id").alias(id),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``df`` that ``exact_duplicates`` keeps, with all their columns."""
    rows = df.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.struct("*").alias("row"))
    firsts = _sorted_runs(rows, keep).where(F.col("place") == 1)
    # One row is left of each run; those of spread texts, one per part, meet in a last comparison.
    again = Window.partitionBy("text").orderBy(_best_first(keep))
    spread = firsts.where("spread").withColumn("place", F.row_number().over(again)).where(F.col("place") == 1)
    return firsts.where(~F.col("spread")).unionByName(spread).select("row.*")
