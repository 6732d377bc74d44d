"""Score arithmetic: exact half-up rounding, score text and float32 shares."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from audiencelens.functions.scores import float32_shares, round_half_up_3, score_text


def expected_round(x: float) -> float:
    """Half-up to 3 places on the exact binary value of ``x``."""
    r = float(Decimal(x).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))
    return 0.0 if r == 0 else r


def expected_text(x: float) -> str:
    text = repr(x)
    assert "e" not in text
    return text


def _check(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    out = df.select("x", round_half_up_3("x").alias("r")).select("x", "r", score_text("r").alias("t"))
    for row in out.collect():
        want = expected_round(row.x)
        assert row.r == want, (row.x, row.r, want)
        assert str(row.r) != "-0.0"
        assert row.t == expected_text(want), (row.x, row.t)


def test_decimal_ties_and_neighbours(spark):
    values = []
    for k in range(0, 2001):
        tie = (k + 0.5) / 1000
        values += [tie, np.nextafter(tie, 0), np.nextafter(tie, 1)]
    values += [0.1235, 0.0625, 0.9995, 0.9375, 0.5005, 0.0, -0.0, -0.0625, -0.0004, 0.0004999]
    _check(spark, values)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-50, max_value=50, allow_nan=False), min_size=1, max_size=200))
def test_random_values(spark, values):
    _check(spark, values)


def test_shares_are_float32_ratios(spark):
    rows = [(3.0, 1.0), (0.1, 0.7), (0.0, 0.0), (-1.0, 2.0), (1.0, 15.0)]
    df = spark.createDataFrame(rows, "m float, f float")
    got = df.select(*[c.alias(n) for c, n in zip(float32_shares(["m", "f"]), ("m", "f"))]).collect()
    for (m, f), row in zip(rows, got):
        s = np.float32(m) + np.float32(f)
        want = (0.0, 0.0) if s == 0 else (float(np.float32(m) / s), float(np.float32(f) / s))
        assert (row.m, row.f) == want
