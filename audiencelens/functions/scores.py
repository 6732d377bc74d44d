"""Score arithmetic: weight shares, the ordered profile fold and exact rounding.

The profile is not a weighted mean.  It starts from the first app's weight
shares (computed in 32-bit float) and then, for each later app with raw
weights ``w`` and usage time ``t``, renormalises in 64-bit float::

    z = sum(p) + sum(w) * t
    p = (p + w * t) / z          when z != 0, else p is kept

Gender (two scores) and age band (five scores) are folded independently.  The
order of apps therefore matters; callers sort each subscriber's apps inside an
array and fold it with the built-in higher-order ``aggregate``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from audiencelens.schemas import AGE, GENDER, SCORES

# The expressions below are written as Spark SQL text: one parse per
# expression instead of one call per node, and cached per column name, so
# building a plan stays cheap however often a job is assembled.


def _float_sum_sql(cols: Sequence[str]) -> str:
    total = f"CAST({cols[0]} AS FLOAT)"
    for c in cols[1:]:
        total = f"({total} + CAST({c} AS FLOAT))"
    return total


def float32_shares_sql(cols: Sequence[str]) -> list[str]:
    """SQL for each weight divided by the group's 32-bit sum, rounded to float, widened to double.

    All shares are 0.0 when the sum is 0.  Negative weights are used as they are.
    """
    total = _float_sum_sql(cols)
    return [
        f"CASE WHEN {total} != 0 THEN CAST(CAST(CAST({c} AS FLOAT) / {total} AS FLOAT) AS DOUBLE) ELSE 0.0D END"
        for c in cols
    ]


def float32_shares(cols: Sequence[str]) -> list[Column]:
    """Columns of :func:`float32_shares_sql` for SQL column expressions ``cols``."""
    return list(_float32_share_columns(tuple(cols)))


@lru_cache(maxsize=None)
def _float32_share_columns(cols: tuple[str, ...]) -> tuple[Column, ...]:
    return tuple(F.expr(e) for e in float32_shares_sql(cols))


def _fold_step_sql(names: Sequence[str], duration: str) -> list[str]:
    t = f"CAST(x.{duration} AS DOUBLE)"
    old = _left_sum([f"acc.{n}" for n in names])
    raw = _left_sum([f"CAST(x.{n} AS DOUBLE)" for n in names])
    z = f"({old} + {raw} * {t})"
    return [f"'{n}', CASE WHEN {z} != 0 THEN (acc.{n} + CAST(x.{n} AS DOUBLE) * {t}) / {z} ELSE acc.{n} END" for n in names]


def _left_sum(terms: Sequence[str]) -> str:
    total = terms[0]
    for term in terms[1:]:
        total = f"({total} + {term})"
    return total


@lru_cache(maxsize=None)
def fold_profile_sql(apps: str = "apps", duration: str = "total_duration") -> str:
    """SQL folding an ordered array of apps into a struct of seven double scores.

    Each element must carry the raw FLOAT weights ``male .. age5`` and the usage
    time field ``duration``.  Element 1 seeds the scores (its time is unused);
    the rest are folded in array order.
    """
    first = f"{apps}[0]"
    seed = float32_shares_sql([f"{first}.{n}" for n in GENDER]) + float32_shares_sql([f"{first}.{n}" for n in AGE])
    init = "named_struct(" + ", ".join(f"'{n}', {e}" for n, e in zip(SCORES, seed)) + ")"
    step = "named_struct(" + ", ".join(_fold_step_sql(GENDER, duration) + _fold_step_sql(AGE, duration)) + ")"
    return f"aggregate(slice({apps}, 2, size({apps})), {init}, (acc, x) -> {step})"


@lru_cache(maxsize=None)
def fold_profile(apps: str = "apps", duration: str = "total_duration") -> Column:
    """Column of :func:`fold_profile_sql`."""
    return F.expr(fold_profile_sql(apps, duration))


@lru_cache(maxsize=None)
def round_half_up_3_sql(x: str) -> str:
    """SQL rounding double ``x`` to 3 decimals, half away from zero, on its exact binary value.

    ``0.1235`` is stored just below the tie and gives ``0.123``; ``0.0625`` gives
    ``0.063``.  With ``k = floor(1000|x|)`` the test ``2000|x| >= 2k + 1`` is
    evaluated as ``(2048a - (2k+1)) - 32a >= 16a``, whose steps are exact near a
    tie (power-of-two scaling and Sterbenz subtractions).  The result is the
    double nearest ``k/1000`` or ``(k+1)/1000`` with the sign restored; zero is
    always ``0.0``.
    """
    a = f"abs({x})"
    k = f"CAST(floor({a} * 1000.0D) AS DOUBLE)"
    up = f"((({a} * 2048.0D - ({k} * 2.0D + 1.0D)) - {a} * 32.0D) >= {a} * 16.0D)"
    r = f"(({k} + CASE WHEN {up} THEN 1.0D ELSE 0.0D END) / 1000.0D)"
    return f"CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {x} < 0 AND {r} != 0 THEN -{r} ELSE {r} END"


@lru_cache(maxsize=None)
def round_half_up_3(x: str) -> Column:
    """Column of :func:`round_half_up_3_sql` for the SQL expression ``x``."""
    return F.expr(round_half_up_3_sql(x))


@lru_cache(maxsize=None)
def score_text_sql(x: str) -> str:
    """SQL text of a score already rounded to 3 decimals: ``0.5``, ``1.0``, ``0.063``, ``-0.25``.

    Shortest plain decimal that reads back as the same double, at least one
    digit after the point, no exponent.  Built from the integer thousandths.
    """
    k = f"CAST(round(abs({x}) * 1000.0D) AS BIGINT)"
    frac = f"TRIM(TRAILING '0' FROM lpad(CAST(pmod({k}, 1000) AS STRING), 3, '0'))"
    return (
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) ELSE concat("
        f"CASE WHEN {x} < 0 AND {k} != 0 THEN '-' ELSE '' END, "
        f"CAST({k} div 1000 AS STRING), '.', "
        f"CASE WHEN {frac} = '' THEN '0' ELSE {frac} END) END"
    )


@lru_cache(maxsize=None)
def score_text(x: str) -> Column:
    """Column of :func:`score_text_sql` for the SQL expression ``x``."""
    return F.expr(score_text_sql(x))
