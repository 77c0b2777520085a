"""Clustering operators against small known cases and brute-force NumPy versions."""

import math

import numpy as np
import pytest

from tablekit.operators.cluster import (
    agglomerate,
    assign_to_medoids,
    cut_tree,
    kmedoids,
    leaf_order,
    pairwise_distance,
    silhouette,
)
from tablekit.plans import cars as C


def _points(spark, xs):
    return spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "id long, x double")


def test_average_linkage_small(spark):
    df = _points(spark, [0, 1, 10, 12, 30])
    merges = agglomerate(pairwise_distance(df, "id", ["x"]))
    rows = merges.orderBy("step").collect()
    assert [r["height"] for r in rows] == [1.0, 2.0, 10.5, 24.25]
    assert [(r["left_id"], r["right_id"], r["size"]) for r in rows] == [(0, 1, 2), (2, 3, 2), (0, 2, 4), (0, 4, 5)]
    labels = {r["id"]: r["cluster"] for r in cut_tree(merges, df.select("id"), 3).collect()}
    assert [labels[i] for i in range(5)] == [1, 1, 2, 2, 3]


def test_pam_and_silhouette_small(spark):
    df = _points(spark, [0, 1, 2, 10, 11, 12])
    dist = pairwise_distance(df, "id", ["x"], both_directions=True, include_self=True)
    medoids, total = kmedoids(dist, 2)
    assert medoids == [1, 4] and total == 4.0
    pts = _points(spark, [0, 1, 10, 12, 30])
    d5 = pairwise_distance(pts, "id", ["x"], both_directions=True, include_self=True)
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 2), (3, 2), (4, 3)], "id long, cluster int")
    got = {r["id"]: r["silhouette"] for r in silhouette(d5, labels).collect()}
    assert [round(got[i], 4) for i in range(5)] == [0.9091, 0.9, 0.7895, 0.8261, 0.0]


# -- brute-force versions in NumPy --------------------------------------------

def _features(spark, folder):
    rows = C.kept_cars(spark, folder).orderBy("car_id").collect()
    ids = [r["car_id"] for r in rows]
    X = np.array([[r[f] for f in C.FEATURES] for r in rows], dtype=float)
    return ids, X


def _avg_linkage(ids, D):
    clusters = {i: [k] for k, i in enumerate(ids)}
    out = []
    while len(clusters) > 1:
        best = None
        names = sorted(clusters)
        for a_i, a in enumerate(names):
            for b in names[a_i + 1:]:
                d = D[np.ix_(clusters[a], clusters[b])].mean()
                key = (d, a, b)
                if best is None or key < best:
                    best = key
        d, a, b = best
        clusters[a] = clusters[a] + clusters.pop(b)
        out.append((a, b, d, len(clusters[a])))
    return out


def _pam(D, k):
    n = len(D)
    med = [int(np.argmin(D.sum(axis=0)))]
    while len(med) < k:
        near = D[:, med].min(axis=1)
        gains = [(-np.maximum(near - D[:, c], 0).sum(), c) for c in range(n) if c not in med]
        med.append(min(gains)[1])
    while True:
        cur = D[:, med].min(axis=1).sum()
        best = None
        for mi, m in enumerate(med):
            for h in range(n):
                if h in med:
                    continue
                trial = med[:mi] + [h] + med[mi + 1:]
                t = D[:, trial].min(axis=1).sum()
                key = (t, h, m)
                if best is None or key < best:
                    best = (t, h, m, trial)
        if best is None or not best[0] < cur - 1e-9 * max(1, cur):
            return sorted(med)
        med = best[3]


@pytest.fixture(scope="module")
def cars_mid(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ids, X = _features(spark, folder)
    return folder, ids, X


def test_linkage_matches_sequential(spark, cars_mid):
    folder, ids, X = cars_mid
    D = np.abs(X[:, None, :] - X[None, :, :]).sum(axis=2)
    exp = _avg_linkage(ids, D)
    got = C.car_average_linkage(spark, folder).orderBy("step").collect()
    assert len(got) == len(ids) - 1
    for r, (a, b, d, size) in zip(got, exp):
        assert (r["left_id"], r["right_id"], r["size"]) == (a, b, size)
        assert math.isclose(r["height"], d, rel_tol=1e-9)
    groups = {r["car_id"]: r["cluster"] for r in C.car_hclust_groups(spark, folder).collect()}
    # replay the first m - 3 merges
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _d, _s in exp[: len(ids) - 3]:
        parent[b] = a
    roots = sorted({root(i) for i in ids})
    assert all(groups[i] == roots.index(root(i)) + 1 for i in ids)
    profile = C.car_cluster_profile(spark, folder).collect()
    assert sum(r["n"] for r in profile) == len(ids)
    table = C.car_cluster_country_table(spark, folder).collect()
    assert sum(r["n"] for r in table) == len(ids)


def test_kmedoids_and_silhouette_match_numpy(spark, cars_mid):
    folder, ids, X = cars_mid
    Z = (X - X.mean(axis=0)) / X.std(axis=0, ddof=1)
    DZ = np.sqrt(((Z[:, None, :] - Z[None, :, :]) ** 2).sum(axis=2))
    med = _pam(DZ, 3)
    got = C.car_kmedoids(spark, folder).collect()
    assert sorted(r["car_id"] for r in got if r["is_medoid"]) == [ids[m] for m in med]
    DM = np.abs(X[:, None, :] - X[None, :, :]).sum(axis=2)
    med2 = _pam(DM, 3)
    lab = np.array([med2[int(np.argmin([DM[i, m] for m in med2]))] for i in range(len(ids))])
    cl = np.array([sorted(med2).index(m) + 1 for m in lab])
    sil = {r["car_id"]: (r["cluster"], r["silhouette"]) for r in C.car_silhouette(spark, folder).collect()}
    for i, cid in enumerate(ids):
        own = [j for j in range(len(ids)) if cl[j] == cl[i] and j != i]
        if not own:
            s = 0.0
        else:
            a = DM[i, own].mean()
            b = min(DM[i, [j for j in range(len(ids)) if cl[j] == c]].mean() for c in set(cl) if c != cl[i])
            s = (b - a) / max(a, b)
        assert sil[cid][0] == cl[i]
        assert math.isclose(sil[cid][1], s, rel_tol=1e-9, abs_tol=1e-12)
    agreement = C.car_cluster_agreement(spark, folder).collect()
    assert sum(r["n"] for r in agreement) == len(ids)


def test_kmeans_fixed_point(spark, cars_mid):
    folder, ids, X = cars_mid
    lab = {r["car_id"]: r["cluster"] for r in C.car_kmeans(spark, folder).collect()}
    cl = np.array([lab[i] for i in ids])
    assert set(cl) == {1, 2, 3}
    means = {c: X[cl == c].mean(axis=0) for c in (1, 2, 3)}
    for i in range(len(ids)):
        own = np.linalg.norm(X[i] - means[cl[i]])
        assert all(own <= np.linalg.norm(X[i] - means[c]) + 1e-9 for c in (1, 2, 3))


def test_pca_and_standardize_laws(spark, cars_mid):
    folder, ids, X = cars_mid
    z = C.car_standardize(spark, folder).collect()
    Z = np.array([[r[n] for n in C.Z_NAMES] for r in sorted(z, key=lambda r: r["car_id"])])
    assert np.allclose(Z.mean(axis=0), 0, atol=1e-9) and np.allclose(Z.std(axis=0, ddof=1), 1)
    pcs = sorted(C.car_pca_2d(spark, folder).collect(), key=lambda r: r["car_id"])
    P = np.array([[r["pc1"], r["pc2"]] for r in pcs])
    vals = np.sort(np.linalg.eigvalsh(np.corrcoef(X.T)))[::-1]
    assert abs(np.corrcoef(P.T)[0, 1]) < 1e-6
    assert math.isclose(P[:, 0].var(ddof=1), vals[0], rel_tol=1e-6)


def test_heatmap_clusters_are_contiguous(spark, cars_mid):
    folder, ids, X = cars_mid
    cells = C.car_heatmap_cells(spark, folder).collect()
    assert len(cells) == 6 * len(ids)
    order = {r["car_id"]: r["row_order"] for r in cells}
    assert sorted(order.values()) == list(range(1, len(ids) + 1))
    Z = (X - X.mean(axis=0)) / X.std(axis=0, ddof=1)
    DZ = np.sqrt(((Z[:, None, :] - Z[None, :, :]) ** 2).sum(axis=2))
    members = {i: [i] for i in ids}
    for a, b, _d, _s in _avg_linkage(ids, DZ):
        members[a] = members[a] + members.pop(b)
        pos = sorted(order[i] for i in members[a])
        assert pos[-1] - pos[0] == len(pos) - 1


def test_kmedoid_labels_pca_and_profile_match_numpy(spark, cars_mid):
    folder, ids, X = cars_mid
    Z = (X - X.mean(axis=0)) / X.std(axis=0, ddof=1)
    DZ = np.sqrt(((Z[:, None, :] - Z[None, :, :]) ** 2).sum(axis=2))
    med = sorted(_pam(DZ, 3))
    exp = {}
    for i, cid in enumerate(ids):
        best = min(med, key=lambda m: (DZ[i, m], ids[m]))
        exp[cid] = med.index(best) + 1
    got = {r["car_id"]: r["cluster"] for r in C.car_kmedoids(spark, folder).collect()}
    assert got == exp
    vals, vecs = np.linalg.eigh(np.corrcoef(X.T))
    order = np.argsort(vals)[::-1]
    vecs = vecs[:, order]
    for j in range(2):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    P = Z @ vecs[:, :2]
    pcs = {r["car_id"]: (r["pc1"], r["pc2"]) for r in C.car_pca_2d(spark, folder).collect()}
    for i, cid in enumerate(ids):
        assert np.allclose(pcs[cid], P[i], atol=1e-8)
    groups = {r["car_id"]: r["cluster"] for r in C.car_hclust_groups(spark, folder).collect()}
    profile = {r["cluster"]: r for r in C.car_cluster_profile(spark, folder).collect()}
    for c, row in profile.items():
        members = [i for i, cid in enumerate(ids) if groups[cid] == c]
        assert row["n"] == len(members)
        for f, name in zip(range(6), C.MEDIAN_NAMES):
            assert math.isclose(row[name], float(np.median(X[members, f])), rel_tol=1e-9)
