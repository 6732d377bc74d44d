"""Mix sources to target weights by repeating some documents and leaving out others.

Targets come from capped water-filling: each source gets its weight's share of
all words, no source more than ``max_epochs`` times what it has, and what a
capped source cannot take is shared by the others in proportion to their
weights until none is above its cap.

A source that has to give ``2.4`` times its words gives every document twice
and a further 0.4 of its words from documents picked by a seeded hash of their
id, so runs agree and each source's total comes within about half a document
of its target, or one part in ``2 * SLOTS`` for very large sources.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelens.llm.components import saved

SLOTS = 1 << 16
ADDED = ("size", "source_size", "target", "repetitions", "taken")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(*weights: float) -> Callable[[Sequence[str | None]], list[float]]:
    """Weights given to the sources in order, starting again after the last."""
    return lambda sources: list(itertools.islice(itertools.cycle(weights), len(sources)))


def fill_to_caps(sizes: Sequence[float], weights: Sequence[float], total: float, max_epochs: float) -> list[float]:
    """Share ``total`` by ``weights`` with no share above ``max_epochs`` times its size."""
    targets = [0.0] * len(sizes)
    left, weight_left = float(total), float(sum(weights))
    # The source that reaches its cap first comes first, so each later one sees the final water level.
    weighted = [i for i, w in enumerate(weights) if w > 0]
    for i in sorted(weighted, key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(float(max_epochs * sizes[i]), left * weights[i] / weight_left)
        left -= targets[i]
        weight_left -= weights[i]
        if weight_left <= 0:
            break
    return targets


def mix_sources(
    df: DataFrame,
    weights: Callable[[Sequence[str | None]], Sequence[float]],
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_epochs: float = 3,
    seed: int = 0,
    max_sources: int = 100_000,
) -> DataFrame:
    """``df`` with how often the mix takes each row.

    ``weights`` gets the source names, in code point order with null last, and
    returns a weight for each.  Added columns, which replace any of the same
    name: ``size`` (words in ``text``; 0 for null), ``source_size``, ``target``
    (its source's, in words), ``repetitions`` and ``taken`` (words taken).  The
    mix as a whole has as many words as ``df``.  A null source is a source of
    its own.  Rows that repeat an id, or have none, are taken alike.  Only one
    row per source reaches Spark's driver; more than ``max_sources`` is an
    error.
    """
    slot = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id)), 64 - (SLOTS - 1).bit_length()).cast("int")
    sizes = df.select(F.col(source).alias("name"), slot.alias("slot"), word_count(F.col(text)).alias("size"))
    slots = saved(sizes.groupBy("name", "slot").agg(F.sum("size").alias("size")))
    found = slots.groupBy("name").agg(F.sum("size").alias("size")).limit(max_sources + 1).collect()
    if len(found) > max_sources:
        raise ValueError(f"more than {max_sources} sources")
    found.sort(key=lambda r: (r.name is None, r.name or ""))
    amounts = [r["size"] for r in found]
    targets = fill_to_caps(amounts, weights([r.name for r in found]), sum(amounts), max_epochs)
    plan = [
        (r.name, size, target, int(target // size) if size else 0, target % size if size else 0.0)
        for r, size, target in zip(found, amounts, targets)
    ]
    spark = df.sparkSession
    plan = spark.createDataFrame(plan, "source_name string, source_size long, target double, whole int, rest double")
    so_far = F.sum("size").over(Window.partitionBy("name").orderBy("slot"))
    picked = slots.withColumn("middle", so_far - F.col("size") / 2).join(
        F.broadcast(plan), F.col("name").eqNullSafe(F.col("source_name"))
    )
    last = picked.groupBy("source_name", "source_size", "target", "whole").agg(
        F.max(F.when((F.col("rest") > 0) & (F.col("middle") <= F.col("rest")), F.col("slot"))).alias("last_slot")
    )
    rows = df.select(F.struct("*").alias("row"), F.col(source).alias("name"), slot.alias("slot"), word_count(F.col(text)).alias("size"))
    rows = rows.join(F.broadcast(last), F.col("name").eqNullSafe(F.col("source_name")))
    extra = F.coalesce(F.col("slot") <= F.col("last_slot"), F.lit(False)).cast("int")
    rows = rows.withColumn("repetitions", F.col("whole") + extra).withColumn("taken", F.col("size") * F.col("repetitions"))
    return rows.select(*(F.col("row")[c].alias(c) for c in df.columns if c not in ADDED), *ADDED)


def repeated(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix_sources`` as often as the mix takes them."""
    return mixed.select("*", F.explode(F.array_repeat(F.lit(0), F.col("repetitions"))).alias("copy")).drop("copy")
