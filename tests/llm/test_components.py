from __future__ import annotations

import random

from quotepanel.llm.components import connected_components


def expected(edges):
    root = {}
    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x
    for u, v in edges:
        if u is not None and v is not None and u != v:
            a, b = find(u), find(v)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    path = [(i, i + 1) for i in range(1000, 1060)]
    star = [(5000, 5000 - i) for i in range(1, 300)]
    loose = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]
    edges = [*path, *star, *loose, *loose[:20], (7, 7), (None, 3), (9, None), (9999, 9999)]
    got = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == expected(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "u string, v string")).count() == 0
