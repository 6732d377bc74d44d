"""Vector codes against plain Python integers."""

import numpy as np

from audiencelens.llm import codes


def plain(vectors, first, parts, rounds):
    """Codes, errors and codebooks of integer vectors by loops over Python integers."""
    size = len(vectors[0]) // parts
    books = [[v[p * size : (p + 1) * size] for v in first] for p in range(parts)]

    def assign():
        found = []
        for v in vectors:
            distances = [[sum((a - b) ** 2 for a, b in zip(v[p * size :], e)) for e in books[p]] for p in range(parts)]
            found.append(([d.index(min(d)) for d in distances], sum(map(min, distances))))
        return found

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p * size : (p + 1) * size] for v, (code, _) in zip(vectors, found) if code[p] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), books


def test_codes_equal_plain_integers(spark):
    draw = np.random.default_rng(5)
    vectors = np.round(draw.standard_normal((160, 8)), 2)
    vectors[40:60] = vectors[3]  # copies, and so ties between entries
    vectors[100] *= 20_000  # needs several limbs
    odd = [None, [], [1.0] * 7, [None] * 8, [float("nan")] + [0.0] * 7, [float("inf")] * 8, [1e300] * 8]
    rows = [(1000 - i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(i, v, "clash") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(4)
    books = codes.train(df, parts=2, entries=12, rounds=3, scale=64)
    whole = [[int(np.floor(64 * x)) for x in v] for v in vectors]
    # The seven-component vector is among the first ones, and unusable.
    want, entries = plain(whole, whole[::-1][:11], 2, 3)
    assert books.entries.tolist() == entries
    coded = codes.encode(df, books)
    assert coded.columns == ["vec_id", "embedding", "code", "error"]
    found = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    assert [found[1000 - i] for i in range(len(whole))] == want
    assert all(found[i] == (None, None) for i in range(len(odd)))
    back = {r.vec_id: r.embedding for r in codes.decode(coded, books).collect()}
    assert back[0] is None and np.abs(np.array(back[1000]) - vectors[0]).max() < 4


def test_products_are_exact():
    draw = np.random.default_rng(1)
    for top in (10, 2**24, 2**28):
        a, b = draw.integers(-top, top, (20, 16)), draw.integers(-top, top, (7, 16))
        a[0], b[0] = top, -top
        assert codes.exact_products(a, b).tolist() == (a.astype(object) @ b.T.astype(object)).tolist()


def test_tables_without_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    books = codes.train(none)
    assert codes.encode(none, books).count() == 0
    nulls = spark.createDataFrame([(1, None), (1, None), (None, [])], "vec_id long, embedding array<float>")
    assert [tuple(r)[2:] for r in codes.encode(nulls, codes.train(nulls)).collect()] == [(None, None)] * 3
