"""Clusters by Orchard's search, against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from voltwatch.llm import orchard_clusters
from voltwatch.llm.orchard_clusters import Centroids


def test_the_nearest_centroid_and_ties():
    rng = np.random.default_rng(2)
    for k, size, reach in ((1, 3, 5), (2, 1, 2), (16, 2, 4), (40, 3, 3), (16, 64, 30)):
        points = rng.integers(-reach, reach + 1, (k, size))
        points[k // 2] = points[0]  # equal centroids: the smaller number counts
        vectors = np.concatenate([rng.integers(-reach, reach + 1, (500, size)), points])
        far = ((vectors[:, None] - points) ** 2).sum(2)
        best, near = Centroids.of(points).nearest(vectors)
        assert best.tolist() == far.argmin(1).tolist()
        assert near.tolist() == far.min(1).tolist()


def plain_clusters(rows, size, scale, k, rounds):
    kept = [(key, [math.floor(scale * x) for x in v]) for key, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[v for _, v in kept if nearest(v)[1] == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    placed = [(key, *nearest(v)[::-1]) for key, v in kept]
    inertia = {i: sum(d for _, j, d in placed if i == j) for i in range(len(centroids))}
    return sorted(((*p, inertia[p[1]], sum(inertia.values())) for p in placed), key=str), centroids


@pytest.mark.parametrize("n", [0, 3, 300])
def test_clusters(spark, n):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.normal(0, 1, 4).round(2)]) for i in range(n)]
    # Made-up odd rows: no vector, missing or endless components, other lengths, no key, repeated rows.
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [math.nan] * 4), (903, [math.inf, 0.0, 0.0, 0.0]), (904, [1.0]), (905, [])]
    rows += odd + ([(None, [0.5, 0.5, 0.5, 0.5]), rows[0], rows[0]] if n else [])
    table = spark.createDataFrame([(*r, "clash") for r in rows], "id long, v array<double>, cluster string").repartition(4)
    got, centroids = orchard_clusters.cluster(table, "id", "v", size=4, scale=8, clusters=6, rounds=3)
    want, points = plain_clusters(rows, 4, 8, 6, 3)
    assert sorted((tuple(r) for r in got.collect()), key=str) == want
    assert centroids.tolist() == points


def test_huge_components_are_cut(spark):
    table = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0])], "id long, v array<double>")
    got, _ = orchard_clusters.cluster(table, "id", "v", size=2, scale=1, clusters=1, rounds=1)
    assert {r.distance for r in got.collect()} == {2 * (1 << 26) ** 2}
