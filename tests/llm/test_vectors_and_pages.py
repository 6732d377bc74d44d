"""Near-duplicate vectors against brute force, and URL judgements through links."""

import numpy as np

from audiencelens.llm.components import connected_components
from audiencelens.llm.embeddings import near_duplicate_vectors
from audiencelens.llm.urls import ALLOW, BLOCK, Rule, judge_pages


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((300, 16))
    clouds = [base, base[:200] + 0.12 * draw.standard_normal((200, 16)), np.repeat(base[:1], 50, 0), base[5] + 0.1 * draw.standard_normal((2500, 16))]
    vectors = np.concatenate(clouds)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    lowest = np.arange(len(vectors))
    while ((lower := np.minimum(lowest, np.where(linked, lowest[None, :], len(vectors)).min(axis=1))) != lowest).any():
        lowest = lower
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(10_000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= linked.sum(axis=1)).all() and got.sum() >= 0.999 * linked.sum()
    assert [found[i].component_id for i in range(len(vectors))] == lowest.tolist()
    assert all(tuple(found[10_000 + i]) == (10_000 + i, 0, 10_000 + i, True) for i in range(len(odd)))
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_rows_that_share_or_lack_an_id_keep_their_own_links(spark):
    east, north, up = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(1, east), (1, north), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.1]), (4, [0.1, 1.0, 0.0]), (None, up), (None, [0.0, 0.1, 1.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    # Rows 1 (two of them), 2, 3, 4, then the two without an id.
    assert sorted((r.vec_id or 9, r.n_links, r.component_id or 9, r.kept) for r in found) == [
        (1, 1, 1, True), (1, 2, 1, True), (2, 1, 1, False), (3, 2, 1, False), (4, 2, 1, False), (9, 1, 9, False), (9, 1, 9, False)
    ]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(100, 200)] + [(7, 7), (500, 501), (501, 500), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in [1000, *range(100, 200)]}, 500: 500, 501: 500}


def test_blocks_reach_aliases_and_allows_come_first(spark):
    rules = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "com", "/de/")]
    pages = [  # invented pages
        (1, "http://a.net/x", '<link rel="canonical" href="https://www.Example.com/de/1">'),
        (2, "http://b.net/y?q=1&z=2#k", "<link href='//a.net/x' rel='canonical'>"),
        (3, "http://c.net/p/q", '<META http-equiv="refresh" content="0; URL=/z">'),
        (4, "http://c.net/z", '<link rel="canonical" href="http://k.org/1">'),
        (5, None, None),
        (6, "no scheme", ""),
        (7, "http://example.org/es/1", None),
        (8, "http://sub.EXAMPLE.org", None),
        (9, "http://notexample.org/es/", '<link rel="canonical" href="http://a.com/de/">'),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(df, rules).collect()}
    assert found == {
        1: ("a.net", "/x", None, BLOCK),
        2: ("b.net", "/y", None, BLOCK),
        3: ("c.net", "/p/q", None, ALLOW),
        4: ("c.net", "/z", None, ALLOW),
        5: ("", "", None, ALLOW),
        6: ("", "", None, ALLOW),
        7: ("example.org", "/es/1", "example.org/es/", BLOCK),
        8: ("sub.example.org", "", None, ALLOW),
        9: ("notexample.org", "/es/", "org/", ALLOW),
    }
    assert judge_pages(df.limit(0), rules).count() == 0
