"""Cluster vectors around centroids, found by Orchard's search.

Every centroid keeps a list of all others, nearest first. A vector starts at some centroid
and walks down its list. As soon as it meets a centroid that is closer, it goes on with that
one's list; centroids it has met before are skipped. It stops at the first one that lies
strictly more than twice as far from the current centroid as the vector does: by the
triangle inequality, neither that centroid nor any later one can be as close.

Components are whole numbers, so that sums, means and distances are exact and do not depend
on how the rows are dealt out. Tasks add up their own vectors per cluster; only these sums,
a few per task, are shuffled, however many vectors a cluster has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwatch.worktables import WorkTable

#: Components beyond this size are cut to it, so that squared distances fit into 64 bits.
LARGEST = 1 << 27


@dataclass(frozen=True)
class Centroids:
    """Centroids with, for each, all others by distance and then number, and these squared distances."""

    points: np.ndarray
    others: np.ndarray
    apart: np.ndarray

    @staticmethod
    def of(points: np.ndarray) -> Centroids:
        far = np.stack([((points - p) ** 2).sum(1) for p in points]) if len(points) else np.empty((0, 0), np.int64)
        order = np.argsort(far, axis=1, kind="stable")
        others = np.array([row[row != i] for i, row in enumerate(order)], np.int64).reshape(len(points), -1)
        return Centroids(points, others, np.take_along_axis(far, others, 1))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid and the squared distance to it; the smaller number if two are as near."""
        n, k = len(vectors), len(self.points)
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        near = ((vectors - self.points[0]) ** 2).sum(1)
        met = np.zeros((n, k), bool)
        met[:, 0] = True
        walking = np.arange(n)
        while len(walking := walking[place[walking] < k - 1]):
            at = (best[walking], place[walking])
            within = self.apart[at] <= 4 * near[walking]
            walking, other = walking[within], self.others[at][within]
            place[walking] += 1
            new = ~met[walking, other]
            rows, other = walking[new], other[new]
            met[rows, other] = True
            away = ((vectors[rows] - self.points[other]) ** 2).sum(1)
            closer = (away < near[rows]) | ((away == near[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], near[rows], place[rows] = other[closer], away[closer], 0
        return best, near


def whole_vectors(rows: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``key`` and ``vector`` as ``floor(scale * x)`` of every component ``x``.

    Rows stay out whose vector is null, has another number of components than ``size``, or has
    one that is null or not finite.
    """
    x = F.col(vector)
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.greatest(F.lit(float(-LARGEST)), F.least(F.lit(float(LARGEST)), F.floor(v.cast("double") * scale).cast("double"))).cast("long"))
    return rows.where((F.size(x) == size) & fine).select(F.col(key).cast("long").alias(key), whole.alias(vector))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def assign(vectors: DataFrame, key: str, vector: str, centroids: np.ndarray) -> DataFrame:
    """``key, cluster, distance`` of every whole-number vector."""
    shared = vectors.sparkSession.sparkContext.broadcast(Centroids.of(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = shared.value.nearest(_matrix(batch.column(1), shared.value.points.shape[1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], [key, "cluster", "distance"])

    return vectors.select(key, vector).mapInArrow(run, f"{key} long, cluster int, distance long")


def moved(vectors: DataFrame, vector: str, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the mean of the vectors nearest to it, rounded down."""
    shared = vectors.sparkSession.sparkContext.broadcast(Centroids.of(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = shared.value.points.shape
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            own = _matrix(batch.column(0), size)
            cluster, _ = shared.value.nearest(own)
            np.add.at(sums, cluster, own)
            counts += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(counts)
        cluster, place = np.repeat(used, size), np.tile(np.arange(size), len(used))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], size))],
            ["cluster", "place", "total", "n"],
        )

    parts = vectors.select(vector).mapInArrow(run, "cluster int, place int, total long, n long")
    out = centroids.copy()
    # A sum in 38 digits cannot overflow; one row per component of a centroid comes back.
    for r in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        out[r.cluster, r.place] = int(r.total) // r.n
    return out


def cluster(rows: DataFrame, key: str, vector: str, size: int, scale: int, clusters: int, rounds: int, seed: str = "1") -> tuple[DataFrame, np.ndarray]:
    """Cluster all usable vectors (see ``whole_vectors``), and return the final centroids too.

    The first centroids are the vectors whose SHA-256 of ``seed:key`` is smallest; among equal
    keys the smaller vector comes first, and a null key counts as an empty one. With fewer
    vectors than ``clusters`` there are as many centroids as vectors. After ``rounds`` rounds
    every row is assigned once more.

    Returns ``key, cluster, distance`` (squared), the distance summed over the cluster
    (``cluster_inertia``) and over all rows (``inertia``), one row per usable row: repeated rows
    stay. Without any usable vector the table is empty. Other columns are ignored.
    """
    vectors = whole_vectors(rows, key, vector, size, scale)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(rank, vector).limit(clusters).collect()
    centroids = np.array([r[vector] for r in first], np.int64).reshape(len(first), size)
    if not first:
        empty = vectors.select(key, F.lit(0).alias("cluster"), *(F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")))
        return empty, centroids
    for _ in range(rounds):
        centroids = moved(vectors, vector, centroids)
    placed = WorkTable.write(assign(vectors, key, vector, centroids), "assigned vectors").df
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # one row per cluster
    own = F.create_map(*(F.lit(x) for r in inertia for x in (r.cluster, r.cluster_inertia)))
    total = F.lit(sum(r.cluster_inertia for r in inertia)).cast("long")
    return placed.withColumns({"cluster_inertia": F.element_at(own, F.col("cluster")).cast("long"), "inertia": total}), centroids
