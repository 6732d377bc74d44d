"""The keyed profile store: one row per subscriber, seven score texts.

Profiles enter the store as text cells (their score text), replacing any
previous cells for the same subscriber; old values are never blended.  The
upsert is one full outer join on ``mdn``, so the store and the updates are
each shuffled once and no side is assumed to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.scores import score_text
from audiencelens.functions.text import is_score_text
from audiencelens.operators.summary import drop_empty
from audiencelens.schemas import SCORES, STORE_FAMILY, STORE_QUALIFIERS

STATUS_INSERTED = "inserted"
STATUS_UPDATED = "updated"
STATUS_UNCHANGED = "unchanged"
STATUS_KEPT = "kept"


def loadable_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with a non-empty ``mdn``; only these are written to the store."""
    return drop_empty(profiles, "mdn")


def profile_store_rows(profiles: DataFrame, keys: Sequence[str] = ("mdn",)) -> DataFrame:
    """Store rows for numeric profiles: ``keys`` and the score text of each score."""
    return loadable_profiles(profiles).select(*keys, *[score_text(c).alias(c) for c in SCORES])


def store_cells(rows: DataFrame, family: str = STORE_FAMILY) -> DataFrame:
    """Long form of store rows: ``row_key, family, qualifier, value``, eight cells per row."""
    wide = rows.select(F.col("mdn").alias("row_key"), *[F.col(q).alias("c_" + q) for q in STORE_QUALIFIERS])
    cells = wide.unpivot(
        "row_key", ["c_" + q for q in STORE_QUALIFIERS], "qualifier", "value"
    )
    return cells.select(
        "row_key",
        F.lit(family).alias("family"),
        F.regexp_replace("qualifier", "^c_", "").alias("qualifier"),
        "value",
    )


def upsert_store(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Store after upserting ``updates`` (``mdn`` + seven texts, unique ``mdn``) by exact ``mdn``.

    Matched rows take all seven new cells, new ``mdn`` values are inserted and
    other rows stay verbatim.  Applying the same updates twice changes nothing.
    """
    old = store.select("mdn", *SCORES)
    new = updates.select(F.col("mdn").alias("n_mdn"), *[F.col(c).alias("n_" + c) for c in SCORES])
    joined = old.join(new, old["mdn"] == new["n_mdn"], "full_outer")
    has_new = F.col("n_mdn").isNotNull()
    return joined.select(
        F.when(has_new, F.col("n_mdn")).otherwise(F.col("mdn")).alias("mdn"),
        *[F.when(has_new, F.col("n_" + c)).otherwise(F.col(c)).alias(c) for c in SCORES],
    )


def latest_rows(initial_store: DataFrame, batches: DataFrame) -> DataFrame:
    """The store after all ``batches`` of store rows: for each ``mdn`` its row of the last batch, else its initial one."""
    first = initial_store.select("mdn", *SCORES, F.lit("").alias("batch"))
    rows = first.unionByName(batches.select("mdn", *SCORES, "batch"))
    return rows.groupBy("mdn").agg(F.max_by(F.struct(*SCORES), "batch").alias("row")).select("mdn", "row.*")


def store_changes(store: DataFrame, updates: DataFrame) -> DataFrame:
    """``mdn, status`` for every subscriber in the store or the updates.

    ``inserted``: only in the updates; ``unchanged``: updated with identical
    texts; ``updated``: some text differs; ``kept``: no update.
    """
    old = store.select("mdn", *SCORES)
    new = updates.select(F.col("mdn").alias("n_mdn"), *[F.col(c).alias("n_" + c) for c in SCORES])
    joined = old.join(new, old["mdn"] == new["n_mdn"], "full_outer")
    same = F.lit(True)
    for c in SCORES:
        same = same & F.col(c).eqNullSafe(F.col("n_" + c))
    status = (
        F.when(F.col("mdn").isNull(), F.lit(STATUS_INSERTED))
        .when(F.col("n_mdn").isNull(), F.lit(STATUS_KEPT))
        .when(same, F.lit(STATUS_UNCHANGED))
        .otherwise(F.lit(STATUS_UPDATED))
    )
    return joined.select(F.coalesce("mdn", "n_mdn").alias("mdn"), status.alias("status"))


def unreadable_cells(store: DataFrame) -> DataFrame:
    """``mdn, bad_cells``: rows with score cells that are not plain decimal numbers."""
    bad = F.filter(
        F.array(*[F.when(~is_score_text(F.col(c)), F.lit(c)) for c in SCORES]), lambda x: x.isNotNull()
    )
    return store.select("mdn", bad.alias("bad_cells")).where(F.size("bad_cells") > 0)


def latest_profile_per_mdn(rows: DataFrame) -> DataFrame:
    """One text profile per ``mdn``: greatest day, then greatest score texts in column order."""
    best = F.max(F.struct("day", *SCORES)).alias("p")
    return rows.groupBy("mdn").agg(best).select("mdn", *[F.col("p." + c).alias(c) for c in SCORES])


def profile_drift(store: DataFrame, updates: DataFrame) -> DataFrame:
    """For subscribers in both: how many of the seven cell texts change and the largest numeric change.

    ``max_abs_change`` compares cells as numbers, skipping stored cells that do
    not read as numbers; it is NULL when no stored cell is readable.
    """
    old = store.select("mdn", *[F.col(c).alias("o_" + c) for c in SCORES])
    joined = old.join(updates.select("mdn", *SCORES), "mdn", "inner")
    changed = sum((F.col("o_" + c) != F.col(c)).cast("int") for c in SCORES)
    deltas = [
        F.when(is_score_text(F.col("o_" + c)), F.abs(F.col(c).cast("double") - F.col("o_" + c).cast("double")))
        for c in SCORES
    ]
    return joined.select(
        "mdn", changed.cast("int").alias("changed_cells"), F.greatest(*deltas).alias("max_abs_change")
    )
