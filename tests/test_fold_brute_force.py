"""The Spark profile fold against a plain-Python fold on random inputs (all values made up).

The Python version follows the rules directly: the first app in binary app-id
order seeds the scores with float32 shares, later apps update them in float64,
gender and age independently, then each score is rounded half-up on its exact
binary value.
"""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from audiencelens.operators.profiles import build_profiles
from audiencelens.schemas import SCORES

WEIGHT_SCHEMA = (
    "day string, mdn string, app_id string, use_count bigint, total_duration bigint, "
    + ", ".join(f"{c} float" for c in SCORES)
)


def _seed(ws):
    w = [np.float32(x) for x in ws]
    s = np.float32(0)
    for x in w:
        s = np.float32(s + x)
    return [float(np.float32(x / s)) if s != 0 else 0.0 for x in w]


def _step(p, ws, t):
    z = sum(p) + sum(float(np.float32(x)) for x in ws) * float(t)
    if z == 0:
        return p
    return [(pi + float(np.float32(x)) * float(t)) / z for pi, x in zip(p, ws)]


def _round(x):
    r = float(Decimal(x).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))
    return 0.0 if r == 0 else r


def python_profiles(rows):
    by_mdn = {}
    for r in rows:
        by_mdn.setdefault(r[1], []).append(r)
    out = {}
    for mdn, apps in by_mdn.items():
        apps.sort(key=lambda r: r[2].encode("utf-8"))
        g, a = _seed(apps[0][5:7]), _seed(apps[0][7:12])
        for r in apps[1:]:
            g, a = _step(g, r[5:7], r[4]), _step(a, r[7:12], r[4])
        out[mdn] = (apps[0][0],) + tuple(_round(x) for x in g + a)
    return out


weight = st.one_of(st.just(0.0), st.floats(min_value=-2, max_value=20, allow_nan=False, width=32))
app_row = st.tuples(
    st.sampled_from(["m1", "m2", "m3"]),
    st.sampled_from(["1", "10", "9", "95", "a7", "100"]),
    st.integers(min_value=-5, max_value=500),
    st.lists(weight, min_size=7, max_size=7),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(app_row, min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1])))
def test_fold_matches_python(spark, rows):
    data = [(f"2024030{i % 9 + 1}", m, app, 1, t, *[float(np.float32(x)) for x in w]) for i, (m, app, t, w) in enumerate(rows)]
    got = {r.mdn: (r.day,) + tuple(r[c] for c in SCORES) for r in build_profiles(spark.createDataFrame(data, WEIGHT_SCHEMA)).collect()}
    assert got == python_profiles(data)
