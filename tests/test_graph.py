"""Connected components: long chains, hubs, odd links, compared with a plain union-find."""

from __future__ import annotations

import random

from voltwatch.operators.graph import component_labels, connected_components


def union_find(links):
    parent: dict = {}

    def top(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        x, y = sorted((top(a), top(b)))
        parent[y] = x
    return {x: top(x) for x in parent}


def test_components_of_chain_hub_and_random_links(spark):
    rng = random.Random(7)
    order = list(range(400))
    rng.shuffle(order)
    links = list(zip(order, order[1:]))  # one chain of 400 nodes in random order
    links += [(1000, 1000 + i) for i in range(1, 60)]  # a hub
    links += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    want = union_find([x for x in links if x[0] != x[1]])
    rows = [*links, (5, None), (None, 7), (9999, 9999), links[0]]
    got = connected_components(spark.createDataFrame(rows, "a long, b long"), "a", "b").collect()
    assert len(got) == len(want)
    assert {r.node: r.component for r in got} == want


def test_no_links_give_no_rows(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_sets_sharing_municipalities(spark):
    edges = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3")]
    got = component_labels(spark.createDataFrame(edges, "set_id string, municipality_code string")).collect()
    assert {r.set_id: r.component for r in got} == {"a": "a", "b": "a", "c": "a", "d": "d"}
