"""Estimated weights of unknown apps against plain Python over the same links."""

import random

import pytest

from audiencelens.operators.propagation import estimate_unknown_weights
from audiencelens.schemas import AGE, GENDER, SCORES


def plain(links, weights, rounds):
    """Vectors of unknown apps by repeated averaging in loops."""
    found = {}
    for group in (GENDER, AGE):
        at = [SCORES.index(c) for c in group]
        fixed = {}
        for app, w in weights.items():
            own = [w[i] for i in at]
            fixed[app] = [x / sum(own) for x in own] if min(own) >= 0 and sum(own) else None

        def mean(pairs):
            pairs = [(n, v) for n, v in pairs if v]
            total = sum(n for n, _ in pairs)
            return [sum(n * v[k] for n, v in pairs) / total for k in range(len(at))] if pairs else None

        vectors = dict(fixed)
        unknown = {a for _, a in links} - set(weights)
        for _ in range(rounds):
            people = {m: mean([(n, vectors.get(a)) for (x, a), n in links.items() if x == m]) for m, _ in links}
            vectors |= {a: mean([(n, people[m]) for (m, x), n in links.items() if x == a]) for a in unknown}
        for a in unknown:
            found.setdefault(a, []).extend(vectors[a] or [None] * len(at))
    return found


@pytest.mark.parametrize("rounds", [1, 10])
def test_equals_plain_python(spark, rounds):
    draw = random.Random(4)
    # Binary fractions, so that 32-bit shares are exact.  Some groups are negative or all zero.
    weights = {f"k{i}": draw.choice([[1, 3, 0, 1, 1, 2, 0], [0, 2, 4, 0, 0, 0, 0], [-1, 2, 1, 0, 0, 0, 1], [0, 0, 0, 0, 0, 0, 0]]) for i in range(12)}
    links = {(f"m{draw.randint(0, 30)}", draw.choice([*weights, *(f"u{i}" for i in range(15))])): draw.randint(1, 9) for _ in range(130)}
    # A chain that shares reach one link a round, subscribers who use only unknown apps, and an island without any.
    links |= {("a", "k0"): 1, ("a", "x1"): 2, ("b", "x1"): 1, ("b", "x2"): 1, ("c", "x2"): 5, ("c", "x3"): 1, ("d", "alone"): 1}
    weights["k0"] = [1, 3, 0, 1, 1, 2, 0]
    rows = [("20240301", m, a, n, 1) for (m, a), n in links.items()] + [("20240301", "", "u1", 3, 1), ("20240301", "m1", "", 3, 1)]
    summary = spark.createDataFrame(rows, "day string, mdn string, app_id string, use_count long, total_duration long")
    table = spark.createDataFrame([(a, *map(float, w)) for a, w in weights.items()], "app_id string, " + ", ".join(f"{c} float" for c in SCORES))
    found = {r.app_id: r for r in estimate_unknown_weights(summary, table, rounds).collect()}
    want = plain(links, weights, rounds)
    assert found.keys() == want.keys()
    for app, vector in want.items():
        assert found[app].subscribers == len({m for m, a in links if a == app})
        assert [x is None for x in found[app][2:]] == [x is None for x in vector]
        assert [x or 0.0 for x in found[app][2:]] == pytest.approx([x or 0.0 for x in vector], rel=1e-12)
    assert found["alone"].male is None and (found["x3"].male is None) == (rounds == 1)
    assert estimate_unknown_weights(summary.limit(0), table).count() == 0
