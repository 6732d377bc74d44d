"""Weights for apps that the catalogue lacks, estimated from the subscribers who use them.

Subscribers and apps form a graph, linked by use.  Catalogued apps keep their
weight shares.  In each round every subscriber takes the weighted mean of its
apps' shares, then every unknown app that of its subscribers.  What catalogued
apps give to a subscriber never changes, so it is summed once; the rounds touch
only the links of unknown apps, a small part of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.scores import float32_shares
from audiencelens.operators.sizing import broadcast_if_small
from audiencelens.schemas import AGE, GENDER, SCORES
from audiencelens.sources.workspace import saved

GROUPS = {"gender": GENDER, "age": AGE}


def known_shares(weights: DataFrame) -> DataFrame:
    """``app_id`` and seven weight shares; a group with a negative weight or only zeros gives NULLs."""
    columns = []
    for group in GROUPS.values():
        usable = F.least(*group) >= 0
        usable = usable & (F.greatest(*group) > 0)
        columns += [F.when(usable, share).alias(c) for c, share in zip(group, float32_shares(group))]
    return weights.select("app_id", *columns)


def _sums(weight: Column) -> list[Column]:
    """Sums from which :func:`_means` makes weighted means over the rows that have a group's scores."""
    sums = [F.sum(weight * F.col(c)).alias(c) for c in SCORES]
    return sums + [F.sum(F.when(F.col(group[0]).isNotNull(), weight)).alias(name) for name, group in GROUPS.items()]


def _means() -> list[Column]:
    return [(F.col(c) / F.col(name)).alias(c) for name, group in GROUPS.items() for c in group]


def estimate_unknown_weights(summary: DataFrame, weights: DataFrame, rounds: int = 10) -> DataFrame:
    """``app_id, subscribers`` and seven estimated shares for every used app without current weights.

    ``summary`` has one row per subscriber and app; each link weighs its
    ``use_count``, and empty ids link nothing.  Gender and age shares are worked
    out separately and are NULL where none reach the app within ``rounds``.
    """
    links = summary.where((F.length("mdn") > 0) & (F.length("app_id") > 0)).select("mdn", "app_id", "use_count")
    catalogue = broadcast_if_small(known_shares(weights).withColumn("known", F.lit(True)))
    links = saved(links.join(catalogue, "app_id", "left"))
    unknown = saved(links.where(F.col("known").isNull()).select("mdn", "app_id", "use_count"))
    weight = F.col("use_count").cast("double")
    given = links.where("known").groupBy("mdn").agg(*_sums(weight))
    given = saved(given.join(unknown.select("mdn").distinct(), "mdn", "left_semi"))

    apps = None
    for _ in range(rounds):
        sums = given
        if apps is not None:
            learned = unknown.join(broadcast_if_small(apps), "app_id").groupBy("mdn").agg(*_sums(weight))
            total = [F.sum(c).alias(c) for c in (*SCORES, *GROUPS)]
            sums = given.unionByName(learned).groupBy("mdn").agg(*total)
        subscribers = sums.select("mdn", *_means())
        apps = saved(unknown.join(subscribers, "mdn").groupBy("app_id").agg(*_sums(weight)).select("app_id", *_means()))
    used = unknown.groupBy("app_id").agg(F.count("*").alias("subscribers"))
    return used.join(apps, "app_id", "left").select("app_id", "subscribers", *SCORES)
