"""Per-subscriber gender and age-band profiles.

Each subscriber's matched apps (usage summary joined to current weights) are
collected into one array, sorted inside the array, and folded with the
built-in ``aggregate`` (see :mod:`audiencelens.functions.scores`).  The fold has
no merge step, so it must see one subscriber's apps in order; after the
summary there is at most one element per catalogued app, so the array is
bounded by the catalogue size, not by how many events a subscriber produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.scores import float32_shares, fold_profile, round_half_up_3
from audiencelens.schemas import AGE, GENDER, SCORES

ORDER_APP_ID = "app_id"
ORDER_DURATION = "duration"


def _sort_fields(order: str) -> tuple[str, ...]:
    if order == ORDER_APP_ID:
        return ("app_id",)
    if order == ORDER_DURATION:
        return ("total_duration", "app_id")
    raise ValueError(f"unknown fold order {order!r}; use 'app_id' or 'duration'")


def collect_apps(joined: DataFrame, keys: Sequence[str] = ("mdn",), order: str = ORDER_APP_ID) -> DataFrame:
    """``keys`` plus ``apps``: each group's matched apps as an array sorted by ``order``.

    ``app_id`` order compares ids as binary strings (``'10'`` before ``'9'``);
    ``duration`` order sorts by total duration ascending, ties by ``app_id``.
    """
    lead = _sort_fields(order)
    rest = [c for c in ("app_id", "day", "total_duration") if c not in lead]
    item = F.struct(*lead, *rest, *SCORES)
    return joined.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias("apps"))


def fold_apps(apps: DataFrame, keys: Sequence[str] = ("mdn",)) -> DataFrame:
    """``keys``, the seed's ``day``, and the struct ``scores`` of seven unrounded doubles."""
    return apps.select(
        *keys,
        F.col("apps")[0]["day"].alias("day"),
        fold_profile("apps", "total_duration").alias("scores"),
    )


def unrounded_profiles(joined: DataFrame, keys: Sequence[str] = ("mdn",), order: str = ORDER_APP_ID) -> DataFrame:
    """``day``, ``keys`` and seven unrounded scores per group with a matched app."""
    folded = fold_apps(collect_apps(joined, keys, order), keys)
    return folded.select("day", *keys, *[F.col("scores." + c).alias(c) for c in SCORES])


def build_profiles(joined: DataFrame, keys: Sequence[str] = ("mdn",), order: str = ORDER_APP_ID) -> DataFrame:
    """Profiles: ``day``, ``keys`` and seven scores rounded to 3 decimals (half-up, exact)."""
    folded = fold_apps(collect_apps(joined, keys, order), keys)
    return folded.select(
        "day", *keys, *[round_half_up_3("scores." + c).alias(c) for c in SCORES]
    )


def profile_seeds(joined: DataFrame, keys: Sequence[str] = ("mdn",)) -> DataFrame:
    """Each group's first matched app in ``app_id`` order and its normalised weight shares."""
    first = F.min_by(F.struct("app_id", "day", *SCORES), F.col("app_id")).alias("s")
    seeds = joined.groupBy(*keys).agg(first)
    shares = float32_shares(["s." + c for c in GENDER]) + float32_shares(["s." + c for c in AGE])
    return seeds.select(
        F.col("s.day").alias("day"),
        *keys,
        F.col("s.app_id").alias("seed_app_id"),
        *[s.alias(c) for s, c in zip(shares, SCORES)],
    )


def dominant_segments(profiles: DataFrame) -> DataFrame:
    """Adds ``gender_segment`` (male/female/tie) and ``age_band`` (1-5, 0 when all zero)."""
    gender = (
        F.when(F.col("male") > F.col("female"), F.lit("male"))
        .when(F.col("female") > F.col("male"), F.lit("female"))
        .otherwise(F.lit("tie"))
    )
    top = F.greatest(*[F.col(c) for c in AGE])
    all_zero = F.lit(True)
    for c in AGE:
        all_zero = all_zero & (F.col(c) == 0)
    band = F.when(all_zero, F.lit(0))
    for i, c in enumerate(AGE, start=1):
        band = band.when(F.col(c) == top, F.lit(i))
    return profiles.withColumn("gender_segment", gender).withColumn("age_band", band.otherwise(F.lit(0)))
