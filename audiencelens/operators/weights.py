"""Attaching app weights to the usage summary and normalising them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.scores import float32_shares, round_half_up_3
from audiencelens.operators.sizing import broadcast_if_small
from audiencelens.operators.summary import drop_empty
from audiencelens.schemas import AGE, GENDER, SCORES


def attach_weights(
    summary: DataFrame, weights: DataFrame, with_name: bool = True, broadcast: bool | None = None
) -> DataFrame:
    """Inner join of non-empty-app summary rows with the current weights on exact ``app_id``.

    The weight catalogue is broadcast when measured small, so the large summary
    side is never shuffled for this join.  ``broadcast`` skips the measurement
    when the caller already knows the answer (for instance in a batch loop).
    """
    lookup_cols = ["app_id"] + (["app_name"] if with_name else []) + list(SCORES)
    lookup = weights.select(*lookup_cols)
    if broadcast is None:
        lookup = broadcast_if_small(lookup)
    elif broadcast:
        lookup = F.broadcast(lookup)
    return drop_empty(summary, "app_id").join(lookup, "app_id", "inner").select(
        *summary.columns, *lookup_cols[1:]
    )


def gender_shares(weights: DataFrame) -> DataFrame:
    """``app_id, male_share, female_share``: gender weights over their 32-bit sum."""
    shares = float32_shares(GENDER)
    return weights.select("app_id", *[s.alias(c + "_share") for s, c in zip(shares, GENDER)])


def age_shares(weights: DataFrame) -> DataFrame:
    """``app_id, age1_share .. age5_share``: age weights over their 32-bit sum."""
    shares = float32_shares(AGE)
    return weights.select("app_id", *[s.alias(c + "_share") for s, c in zip(shares, AGE)])


def rounded_shares(weights: DataFrame) -> DataFrame:
    """Each app's seven shares rounded to 3 decimals by the exact half-up rule."""
    shares = float32_shares(GENDER) + float32_shares(AGE)
    staged = weights.select("app_id", *[s.alias(c) for s, c in zip(shares, SCORES)])
    return staged.select("app_id", *[round_half_up_3(c).alias(c) for c in SCORES])
