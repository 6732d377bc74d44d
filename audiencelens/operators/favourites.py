"""The apps that set a subscriber apart from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelens.operators.sizing import broadcast_if_small


def favourite_apps(joined: DataFrame, most: int = 3) -> DataFrame:
    """``mdn, rank, app_id, app_name, score``: up to ``most`` apps per subscriber, best first.

    ``joined`` is the usage summary with the apps' names.  An app scores its
    share of the subscriber's time, times the logarithm of how few subscribers
    use it, so apps that everyone uses never count.  Rows without a subscriber
    or without time are left out; ties go to the smaller ``app_id``.
    """
    used = joined.where((F.length("mdn") > 0) & (F.col("total_duration") > 0))
    used = used.select("mdn", "app_id", "app_name", "total_duration")
    # The summary has one row per subscriber and app, so rows are subscribers.
    users = broadcast_if_small(used.groupBy("app_id").agg(F.count("*").alias("users")))
    everyone = used.select(F.count_distinct("mdn")).first()[0]
    time = F.sum(F.col("total_duration").cast("double")).over(Window.partitionBy("mdn"))
    share = used.withColumn("share", F.col("total_duration") / time)
    scored = share.join(users, "app_id").withColumn("score", F.col("share") * F.log(F.lit(float(everyone)) / F.col("users")))
    best = F.row_number().over(Window.partitionBy("mdn").orderBy(F.desc("score"), "app_id"))
    ranked = scored.where(F.col("score") > 0).withColumn("rank", best).where(F.col("rank") <= most)
    return ranked.select("mdn", "rank", "app_id", "app_name", "score")
