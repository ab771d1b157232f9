import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewatch.llm.centroid_clustering import cluster, integer_vector, loosening


def _expected(ids, x, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:k]].copy()
    nearest = lambda: ((x[:, None] - centroids[None]) ** 2).sum(2)
    for _ in range(rounds):
        own = nearest().argmin(1)
        for c in set(own.tolist()):
            centroids[c] = np.floor_divide(x[own == c].sum(0), int((own == c).sum()))
    d = nearest()
    return {i: (int(r.argmin()), int(r.min())) for i, r in zip(ids, d, strict=True)}, centroids


@pytest.mark.parametrize(("spread", "k"), [(3, 7), (400, 12), (20, 1)])
def test_equals_comparing_with_every_centroid(spark, spread, k):
    rng = np.random.default_rng(k)
    x = rng.integers(-3, 4, (12, 5))[rng.integers(0, 12, 900)] * spread + rng.integers(-2, 3, (900, 5))  # many ties
    rows = [(i, v, "own") for i, v in enumerate(x.tolist())]
    table = spark.createDataFrame([*rows, (5000, None, "own")], "vec_id long, vector array<long>, cluster string").repartition(4)
    found, centroids = cluster(table, k=k, rounds=4)
    expected, last = _expected(range(900), x, k, 4)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert (centroids == last).all()


def test_bounds_hold_for_every_point_of_a_cluster():
    rng = np.random.default_rng(3)
    saved = 0
    for _ in range(200):
        old = rng.integers(-50, 50, (6, 4))
        new, radius = old + rng.integers(-9, 10, (6, 4)), rng.uniform(1, 60, 6)
        bound = loosening(old, new, radius)
        way = rng.normal(size=(6, 300, 4))
        points = old[:, None] + way / np.linalg.norm(way, axis=2)[..., None] * radius[:, None, None] * rng.uniform(0, 1, (6, 300, 1)) ** 0.25
        nearer = np.linalg.norm(points[:, :, None] - old, axis=3) - np.linalg.norm(points[:, :, None] - new, axis=3)
        for a in range(6):
            assert np.delete(nearer[a], a, 1).max() <= bound[a] + 1e-9
        full = np.linalg.norm(new - old, axis=1)
        saved += sum(bound[a] < np.delete(full, a).max() - 1e-6 for a in range(6))
    assert saved > 300


def test_usable_vectors(spark):
    rows = [([0.5, -0.001],), ([1.0],), (None,), ([1.0, None],), ([float("nan"), 0.0],), ([float("inf"), 0.0],)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(integer_vector(F.col("v"), 2, 256)).collect()] == [[128, -1], None, None, None, None, None]


def test_few_repeated_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1, 1]), (1, [1, 1]), (None, [9, 9])], "vec_id long, vector array<long>")
    assert sorted((r.id or 0, r.distance) for r in cluster(table)[0].collect()) == [(0, 0), (1, 0), (1, 0)]
    assert cluster(table.limit(0))[0].collect() == []
