"""Exact k-means on integer vectors that compares most vectors with a single centroid per round.

Every vector keeps a lower bound on its distance to all centroids but its own. When centroids move, the bound is loosened,
and a vector whose own centroid is still nearer than the bound stays where it is. All others are compared with every centroid.

How far the bound is loosened follows from the cluster's geometry, not only from the length of the moves. The members of a cluster
lie in a sphere around its centroid. For a centroid that moves from ``p`` to ``q`` with midpoint ``m``, the distance of a point
``x`` shrinks by ``|x - p| - |x - q| <= |p - q| * cos(angle between x - m and q - p)``. In the plane through the sphere's centre, ``p``
and ``q``, the sphere covers the angles within ``asin(radius / |centre - m|)`` of its centre's, so the least of these gives the bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import discard, stored

#: Widens every comparison of rounded distances, so that rounding never hides a nearer centroid.
SLACK = 1e-9
#: Vectors compared with all centroids at a time.
BLOCK_ROWS = 4096


def integer_vector(vector: Column, dimensions: int, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for a vector of another length or with a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when((F.size(vector) == dimensions) & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row to each centroid."""
    peak = max(int(np.abs(x).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * peak * peak * x.shape[1] >= 1 << 63:
        raise OverflowError("a squared distance would not fit into 64 bits")
    # Doubles hold every sum exactly as long as it stays below 2^53.
    kind = np.float64 if 4 * peak * peak * x.shape[1] < 1 << 53 else np.int64
    x, centroids = x.astype(kind), centroids.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(1)).astype(np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to any of its members."""
    old, new = old.astype(float), new.astype(float)
    move = np.sqrt(((new - old) ** 2).sum(1))
    toward = (new - old) / np.maximum(move, 1e-300)[:, None]
    away = old[:, None, :] - ((old + new) / 2)[None, :, :]
    reach = np.sqrt((away**2).sum(2))
    angle = np.arccos(np.clip((away * toward).sum(2) / np.maximum(reach, 1e-300), -1, 1))
    seen = np.where(radius[:, None] < reach, np.arcsin(np.minimum(1, radius[:, None] / np.maximum(reach, 1e-300))), np.pi)
    nearer = move * np.maximum(0, np.cos(np.clip(angle - seen - 1e-7, 0, np.pi)))
    np.fill_diagonal(nearer, 0)
    return nearer.max(1, initial=0) * (1 + SLACK)


def _nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (of equals, the first), squared distance to it, and a lower bound on the distance to the others."""
    cluster, distance, bound = np.zeros(len(x), np.int32), np.zeros(len(x), np.int64), np.full(len(x), np.inf)
    for a in range(0, len(x), BLOCK_ROWS):
        d = squared_distances(x[a : a + BLOCK_ROWS], centroids)
        rows, best = np.arange(len(d)), d.argmin(1)
        cluster[a : a + len(d)], distance[a : a + len(d)] = best, d[rows, best]
        if len(centroids) > 1:
            d[rows, best] = np.iinfo(np.int64).max
            bound[a : a + len(d)] = np.sqrt(d.min(1).astype(float)) * (1 - SLACK)
    return cluster, distance, bound


def _assign(state: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None) -> DataFrame:
    """Move every vector to its nearest centroid. Without ``loosened`` there are no bounds yet."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.asarray(batch.column("vector").flatten()).reshape(batch.num_rows, -1)
            if loosened is None:
                cluster, distance, bound = _nearest(x, centroids)
            else:
                cluster, bound = (batch.column(c).to_numpy().copy() for c in ("cluster", "bound"))
                bound = bound - loosened[cluster]
                distance = ((x - centroids[cluster]) ** 2).sum(1)
                unsure = np.flatnonzero(~(np.sqrt(distance.astype(float)) * (1 + SLACK) < bound))
                cluster[unsure], distance[unsure], bound[unsure] = _nearest(x[unsure], centroids)
            yield pa.record_batch([batch.column("id"), batch.column("vector"), pa.array(cluster), pa.array(distance), pa.array(bound)], ["id", "vector", "cluster", "distance", "bound"])

    return state.mapInArrow(run, "id long, vector array<long>, cluster int, distance long, bound double")


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of each cluster, rounded down, and the radius around its old centroid; empty clusters stay where they are."""
    sums = [F.sum(F.col("vector")[k]).alias(f"s{k}") for k in range(centroids.shape[1])]
    new, radius = centroids.copy(), np.zeros(len(centroids))
    for row in state.groupBy("cluster").agg(F.count("*").alias("members"), F.max("distance").alias("farthest"), *sums).collect():
        new[row.cluster] = [row[f"s{k}"] // row.members for k in range(centroids.shape[1])]
        radius[row.cluster] = row.farthest**0.5 * (1 + SLACK)
    return new, radius


def first_centroids(vectors: DataFrame, k: int, seed: int = 2) -> np.ndarray:
    """The ``k`` vectors whose ids, behind the seed and a colon, have the smallest SHA-256 digests."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.select(order.alias("digest"), "vector").orderBy(F.asc_nulls_last("digest"), "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, id_col: str = "vec_id", vector_col: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """Assign every integer vector to one of ``k`` clusters: rows ``(id, cluster, distance)`` and the final centroids.

    Each round assigns all vectors to the nearest centroid and moves the centroids to the means of their clusters, rounded down;
    the vectors are then assigned once more. ``distance`` is squared. All arithmetic that decides is exact. Vectors must have one length;
    rows with a null vector are left out. Repeated rows count as often as given, a row with a null id never starts a cluster
    unless there are too few others, fewer than ``k`` vectors give fewer clusters, and an empty table gives no rows. Centroids and their
    sums are held by the driver: ``k`` vectors, whatever the number of rows.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector")).where("vector is not null")
    centroids = first_centroids(given, k, seed)
    if not len(centroids):
        return given.selectExpr("id", "0 as cluster", "0L as distance"), centroids
    state = stored(_assign(given, centroids, None), "clusters")
    for _ in range(rounds):
        moved, radius = _moved(state, centroids)
        following = stored(_assign(state, moved, loosening(centroids, moved, radius)), "clusters")
        discard(state)
        state, centroids = following, moved
    return state.select("id", "cluster", "distance"), centroids
