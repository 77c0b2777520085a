"""Clustering without a table of distances, against the operators on such a table and plain NumPy versions."""

import numpy as np
import pytest

from tablekit.operators import points
from tablekit.operators.cluster import _finish_tree, assign_to_medoids, kmedoids, pairwise_distance, silhouette


def table_of(spark, x):
    return spark.createDataFrame([(i * 3 + 1, *map(float, row)) for i, row in enumerate(x)], "id long, x double, y double, z double")


def plain_tree(x, metric):
    """Merges the closest two clusters, equals by name, until one is left."""
    away = np.abs(x[:, None] - x[None])
    sums = away.sum(axis=2) if metric == "manhattan" else np.sqrt((away**2).sum(axis=2))
    np.fill_diagonal(sums, np.inf)
    n, found = np.ones(len(x)), []
    near = np.round(sums, 9)
    while len(found) < len(x) - 1:
        a, b = divmod(int(near.argmin()), len(x))
        n[a] += n[b]
        found.append((a * 3 + 1, b * 3 + 1, near[a, b], int(n[a])))
        sums[a] += sums[b]
        sums[:, a] = sums[a]
        sums[b] = sums[:, b] = sums[a, a] = near[b] = near[:, b] = np.inf
        near[a] = near[:, a] = np.round(sums[a] / (n[a] * n), 9)
    return found


@pytest.mark.parametrize("metric", ["manhattan", "euclidean"])
def test_regions_give_the_whole_tree(spark, monkeypatch, metric):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(1300, 3)) * [9, 5, 1], 1)
    x[1200:] = x[rng.integers(0, 40, 100)]
    monkeypatch.setattr(points, "FEW", 60)
    monkeypatch.setattr(points, "REGION_CLUSTERS", 300)
    merges, left = points.linkage_start(table_of(spark, x), "id", ["x", "y", "z"], metric)
    assert len(merges) > 3
    found = [tuple(r)[1:] for r in _finish_tree(merges, left).orderBy("step").collect()]
    expected = plain_tree(x, metric)
    assert [(a, b, n) for a, b, _, n in found] == [(a, b, n) for a, b, _, n in expected]
    assert np.allclose([r[2] for r in found], [r[2] for r in expected], rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("metric", ["manhattan", "euclidean"])
def test_medoids_and_silhouettes_without_a_table(spark, monkeypatch, metric):
    x = np.round(np.random.default_rng(6).normal(size=(150, 3)), 1)
    x[100:120] = x[:20]
    df, features = table_of(spark, x), ["x", "y", "z"]
    monkeypatch.setattr(points, "BLOCK", 40)
    table = pairwise_distance(df, "id", features, metric, both_directions=True, include_self=True).cache()
    dist = points.PointDistances(df, "id", features, metric)
    medoids, total = kmedoids(dist, 3)
    expected = kmedoids(table, 3)
    assert medoids == expected[0] and total == pytest.approx(expected[1])
    labels = assign_to_medoids(dist, medoids)
    assert sorted(map(tuple, labels.collect())) == sorted(map(tuple, assign_to_medoids(table, medoids).collect()))
    widths, plain = ({r["id"]: r["silhouette"] for r in silhouette(d, labels.select("id", "cluster")).collect()} for d in (dist, table))
    assert widths == pytest.approx(plain)
    assert kmedoids(points.PointDistances(df.limit(2), "id", features, metric), 3)[1] == 0
    assert kmedoids(points.PointDistances(df.limit(0), "id", features, metric), 3) == ([], 0.0)
