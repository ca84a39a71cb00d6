"""Analysis operators against brute-force versions on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from voltwatch.operators.graph import overlapping_components


def test_components_match_union_find(spark):
    rng = random.Random(4)
    edges = [(f"s{rng.randint(0, 40):02d}", f"m{rng.randint(0, 60):02d}") for _ in range(70)]
    cw = spark.createDataFrame([(s, m, None, "SP") for s, m in edges], "set_id string, municipality_code string, municipality_name string, state string")
    parent: dict[str, str] = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    for s, m in edges:
        parent[find(s)] = find("M" + m)
    groups: dict[str, list[str]] = {}
    for s, _ in edges:
        groups.setdefault(find(s), []).append(s)
    expected = {s: min(g) for g in groups.values() for s in g}
    got = {r.set_id: r.component for r in overlapping_components(cw).collect()}
    assert got == expected
