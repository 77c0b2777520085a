"""Centroid clustering against a version with plain Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from tablekit.llm.centroids import clustered, nearest, transformed

SCHEMA = "vec_id long, embedding array<float>, vector string, distance string, id string"


def plain(rows: list[tuple], k: int = 16, rounds: int = 3) -> dict:
    """Cluster, distance, inertia of the cluster and of all, and centroid, by vector id."""
    grid = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(grid, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    for turn in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in grid]
        if turn < rounds:
            for n in range(len(centroids)):
                members = [v for (_, v), (_, m) in zip(grid, found) if m == n]
                if members:
                    centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    sums = {n: sum(d for d, m in found if m == n) for n in range(len(centroids))}
    return sorted((i, n, d, sums[n], sum(sums.values()), centroids[n]) for (i, _), (d, n) in zip(grid, found))


def test_search_returns_the_nearest_and_the_smaller_of_equals():
    rng = np.random.default_rng(3)
    vectors, centroids = rng.integers(-40, 40, (300, 64)), rng.integers(-40, 40, (20, 64))
    centroids[7] = centroids[12]
    vectors[:20] = centroids
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    names, found = nearest(vectors, centroids)
    assert (names == distances.argmin(axis=1)).all() and (found == distances.min(axis=1)).all()
    assert ((transformed(vectors) ** 2).sum(axis=1) == 64 * (vectors**2).sum(axis=1)).all()


@pytest.mark.parametrize("n", [0, 3, 150])
def test_clusters_equal_a_plain_version(spark, n):
    rng = random.Random(n)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    rows = [(2**60 + i, [float(np.float32(x + rng.gauss(0, 0.3))) for x in rng.choice(centres)]) for i in range(n)]
    if n == 150:
        rows += rows[:5]
        usable = list(rows)
        rows += [(1, None), (2, []), (3, [0.5] * 63), (4, [0.5] * 63 + [None]), (5, [float("nan")] * 64), (6, [float("-inf")] + [0.0] * 63)]
    else:
        usable = rows
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    found = clustered(table).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], r["centroid"]) for r in found) == plain(usable)


def test_a_vector_without_an_id_keeps_its_row(spark):
    rows = [(None, [0.25] * 64), (2**60 + 1, [0.5] * 64)]
    found = clustered(spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA), k=1).collect()
    assert {r["vec_id"] for r in found} == {None, 2**60 + 1}
