"""Clustering of many points without a table of their distances.

The distances of all pairs take the square of the number of points.  They are
computed here in blocks inside the tasks and summed up at once, so what is written
and moved grows with the points.  Average linkage needs most of them only near
the top of its tree: further down, clusters merge within regions of space, as long as
nothing outside a region can be closer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.session import materialize

#: Distances and their sums are compared at this many decimals, so that rounding noise breaks no ties.
DECIMALS = 9
#: Points in a block, and blocks on either side of a task.
BLOCK = 2000
BLOCKS_PER_TASK = 8
#: Clusters that are few enough for a table of all their pairs.
FEW = 1000
#: Clusters and points that a region holds on average.
REGION_CLUSTERS, REGION_POINTS = 2000, 20000
#: Clusters that are looked at to place the borders of regions.
BORDER_SAMPLE = 10000


def distances(a: np.ndarray, b: np.ndarray, metric: str) -> np.ndarray:
    """Distance of each row of ``a`` to each row of ``b``."""
    total, one = np.zeros((len(a), len(b))), np.empty((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        np.subtract(x[:, None], y, out=one)
        total += np.abs(one, out=one) if metric == "manhattan" else np.square(one, out=one)
    return total if metric == "manhattan" else np.sqrt(total, out=total)


def _slices(a: np.ndarray, b: np.ndarray) -> Iterator[slice]:
    """Runs of rows of ``a`` whose distances to ``b`` fit a processor's cache."""
    step = max(1, 50_000 // max(len(b), 1))
    return (slice(i, i + step) for i in range(0, len(a), step))


def pack(rows: DataFrame) -> DataFrame:
    """Blocks of points ``(id, cluster, weight, v)`` in the order of their clusters."""
    parts = max(1, -(-rows.count() // BLOCK))

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), BLOCK):
                f = frame.iloc[i : i + BLOCK]
                arrays = f["id"].to_numpy("int64"), f["cluster"].to_numpy("int64"), f["weight"].to_numpy("float64"), np.array(f["v"].tolist(), "float64")
                yield pd.DataFrame([[arrays[0][0], *(a.tobytes() for a in arrays)]], columns=["block", "ids", "clusters", "weights", "v"])

    dealt = rows.repartitionByRange(parts, "cluster", "id").sortWithinPartitions("cluster", "id")
    return materialize(dealt.mapInPandas(blocks, "block long, ids binary, clusters binary, weights binary, v binary"), "points")


def _unpack(row, suffix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids, clusters = (np.frombuffer(getattr(row, c + suffix), "int64") for c in ("ids", "clusters"))
    weights, v = (np.frombuffer(getattr(row, c + suffix), "float64") for c in ("weights", "v"))
    return ids, clusters, weights, v.reshape(len(ids), -1)


def _meet(blocks: DataFrame) -> DataFrame:
    """Every block beside every other and itself, a bounded number of them in a task."""
    n = blocks.count()
    parts = max(1, -(-n // BLOCKS_PER_TASK), min(n, BLOCKS_PER_TASK))
    others = blocks.withColumnsRenamed({c: f"{c}_2" for c in blocks.columns})
    return blocks.repartition(parts).crossJoin(others.repartition(parts).hint("shuffle_replicate_nl"))


def _summed(blocks: DataFrame, sums, width: int) -> DataFrame:
    """For each block the sums over all blocks of ``sums(v, other block)``, an array of ``width`` values per point."""

    def part(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, ids, first = {}, {}, None
        for frame in frames:
            for row in frame.itertuples():
                found[row.block] = found.get(row.block, 0.0) + sums(_unpack(row)[3], _unpack(row, "_2"))
                ids[row.block] = row.ids
                first = row.block_2 if first is None else min(first, row.block_2)
        yield pd.DataFrame([(b, first, ids[b], t.tobytes()) for b, t in found.items()], columns=["block", "part", "ids", "t"])

    def whole(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("part")
        total = np.sum([np.frombuffer(t, "float64") for t in frame["t"]], axis=0).reshape(-1, width)
        return pd.DataFrame({"id": np.frombuffer(frame["ids"].iloc[0], "int64"), "t": list(total)})

    parts = _meet(blocks).mapInPandas(part, "block long, part long, ids binary, t binary")
    return parts.groupBy("block").applyInPandas(whole, "id long, t array<double>")


class PointDistances:
    """The distances between all rows of a table, computed whenever they are needed.

    Takes the place of a distance table in ``kmedoids``, ``assign_to_medoids`` and
    ``silhouette``.  A missing value, as of a feature without variance, adds nothing.
    """

    def __init__(self, df: DataFrame, id_col: str, features: Sequence[str], metric: str = "manhattan"):
        v = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features])
        self.metric = metric
        self.rows = materialize(df.select(F.col(id_col).cast("long").alias("id"), v.alias("v")), "vectors")

    def to(self, ids: Sequence[int]) -> DataFrame:
        """The distances ``(id_a, id_b, distance)`` of all rows to a few."""
        from tablekit.operators.cluster import distance_expr

        few = self.rows.where(F.col("id").isin(list(ids))).select(F.col("id").alias("id_b"), F.col("v").alias("w"))
        return self.rows.crossJoin(F.broadcast(few)).select(F.col("id").alias("id_a"), "id_b", distance_expr(F.col("v"), F.col("w"), self.metric).alias("distance"))

    def medoids(self, k: int) -> tuple[list[int], float]:
        """PAM as ``kmedoids`` describes it; each step is one pass over all pairs."""
        metric, blocks = self.metric, pack(self.rows.select("id", F.lit(0).cast("long").alias("cluster"), F.lit(1.0).alias("weight"), "v"))
        n, chosen, total = self.rows.count(), [], 0.0

        def best(swap: bool):
            """The row that is best to add, or to put in the place of a medoid, with the total distance then."""
            at = {r["id"]: r["v"] for r in self.rows.where(F.col("id").isin(chosen)).collect()} if chosen else {}
            medoids = np.array([at[m] for m in chosen])

            def sums(v, other):
                x = other[3]
                if not chosen:
                    bounds = [np.full(len(x), np.inf)]
                elif swap:
                    near = distances(x, medoids, metric)
                    bounds = [np.delete(near, i, axis=1).min(axis=1, initial=np.inf) for i in range(len(chosen))]
                else:
                    bounds = [distances(x, medoids, metric).min(axis=1)]
                out = np.empty((len(v), len(bounds)))
                for s in _slices(v, x):
                    d = distances(v[s], x, metric)
                    for i, bound in enumerate(bounds):
                        out[s, i] = np.minimum(d, bound).sum(axis=1)
                return out

            totals = _summed(blocks, sums, len(chosen) if swap else 1).where(~F.col("id").isin(chosen)) if chosen else _summed(blocks, sums, 1)
            each = totals.select("id", F.posexplode("t").alias("i", "t")).withColumn("t", F.round("t", DECIMALS))
            if swap:
                each = each.withColumn("i", F.element_at(F.array(*[F.lit(m) for m in chosen]), F.col("i") + 1))
            return each.orderBy("t", "id", "i").first()

        while len(chosen) < min(k, n):
            found = best(False)
            chosen, total = [*chosen, found["id"]], found["t"]
        while chosen and (found := best(True)) and found["t"] < total - 1e-9 * max(1.0, total):
            chosen, total = [found["id"] if m == found["i"] else m for m in chosen], found["t"]
        return sorted(chosen), float(total)

    def means(self, labels: DataFrame) -> DataFrame:
        """Mean distance ``(id_a, cb, md)`` of each row to the other rows of each cluster of ``labels (id, cluster)``."""
        metric = self.metric
        sizes = {r["cluster"]: r["count"] for r in labels.groupBy("cluster").count().orderBy("cluster").collect()}
        names = np.array(list(sizes))
        blocks = pack(self.rows.join(labels, "id").select("id", F.col("cluster").cast("long").alias("cluster"), F.lit(1.0).alias("weight"), "v"))

        def sums(v, other):
            _, clusters, _, x = other
            starts = np.flatnonzero(np.r_[True, clusters[1:] != clusters[:-1]])
            out = np.zeros((len(v), len(names)))
            for s in _slices(v, x):
                out[s, np.searchsorted(names, clusters[starts])] = np.add.reduceat(distances(v[s], x, metric), starts, axis=1)
            return out

        each = _summed(blocks, sums, len(names)).select("id", F.inline(F.arrays_zip(F.array(*[F.lit(int(c)) for c in names]).alias("cb"), F.array(*[F.lit(n) for n in sizes.values()]).alias("n"), F.col("t").alias("t"))))
        each = each.toDF("id_a", "cb", "n", "t").join(labels.select(F.col("id").alias("id_a"), F.col("cluster").alias("own")), "id_a")
        others = F.col("n") - F.when(F.col("own") == F.col("cb"), 1).otherwise(0)
        return each.where(others > 0).select("id_a", "cb", (F.col("t") / others).alias("md"))


# -- average linkage -------------------------------------------------------------

def _cluster_sums(a: tuple, b: tuple, metric: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the clusters on both sides, and the summed distances between their points.

    Either side is ``(clusters, weights, v)`` in the order of the clusters.
    """
    (ca, wa, va), (cb, wb, vb) = a, b
    names_a, at = np.unique(ca, return_inverse=True)
    names_b, starts = np.unique(cb, return_index=True)
    out = np.zeros((len(names_a), len(names_b)))
    for s in _slices(va, vb):
        d = np.add.reduceat(distances(va[s], vb, metric) * wb, starts, axis=1) * wa[s, None]
        first = np.flatnonzero(np.r_[True, at[s][1:] != at[s][:-1]])
        out[at[s][first]] += np.add.reduceat(d, first, axis=0)
    return names_a, names_b, out


def merge_within(names: np.ndarray, sizes: np.ndarray, sums: np.ndarray, margin: np.ndarray) -> list[tuple]:
    """Merges ``(left, right, height, size)`` between clusters that are nearest to each other, here and anywhere.

    ``margin`` is the least distance of each cluster to all that is not among these.
    A cluster without a neighbour closer than that has to wait, and so has any
    that is nearest to it.  Follows each cluster to its nearest until two are mutual.
    """
    sizes, margin, merges = sizes.astype(float), margin.copy(), []
    np.fill_diagonal(sums, np.inf)
    gone, waits, todo = np.zeros(len(names), bool), np.zeros(len(names), bool), list(range(len(names)))
    while todo:
        path = [todo.pop()]
        while path and not gone[path[0]] and not waits[path[0]]:
            a = path[-1]
            near = np.round(sums[a] / (sizes[a] * sizes), DECIMALS)
            b = int(near.argmin())
            if waits[b] or not near[b] < margin[a] - 1e-8:
                waits[a] = True
                path.pop()
            elif len(path) > 1 and b == path[-2]:
                del path[-2:]
                height, size = float(near[b]), sizes[a] + sizes[b]
                a, b = min(a, b), max(a, b)
                merges.append((int(names[a]), int(names[b]), height, int(size)))
                margin[a] = (sizes[a] * margin[a] + sizes[b] * margin[b]) / size
                sums[a] += sums[b]
                sums[:, a] = sums[a]
                sums[b] = sums[:, b] = sums[a, a] = np.inf
                sizes[a], gone[b] = size, True
                todo.append(a)
            else:
                path.append(b)
    return merges


def _regions(centres: np.ndarray, weights: np.ndarray, n: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper borders of ``n`` boxes that fill the space and hold about equal weights."""
    width = centres.shape[1]
    boxes, todo = [], [(n, np.arange(len(centres)), np.full(width, -np.inf), np.full(width, np.inf))]
    while todo:
        n, rows, low, high = todo.pop()
        spread = np.ptp(centres[rows], axis=0) if len(rows) else np.zeros(width)
        if n < 2 or not spread.max() > 0:
            boxes.append((low, high))
            continue
        axis = int((centres[rows].std(axis=0) * rng.uniform(0.6, 1, width)).argmax())
        x = np.sort(centres[rows, axis])
        share = np.cumsum(weights[rows][np.argsort(centres[rows, axis])])
        at = min(int(np.searchsorted(share, share[-1] * rng.uniform(0.35, 0.65))), len(x) - 2)
        at = at if x[at] < x[-1] else int(np.searchsorted(x, x[-1])) - 1
        cut = (x[at] + x[np.searchsorted(x, x[at], "right")]) / 2
        below, above = high.copy(), low.copy()
        below[axis] = above[axis] = cut
        left = centres[rows, axis] <= cut
        todo += [(n // 2, rows[left], low, below), (n - n // 2, rows[~left], above, high)]
    return np.array([b[0] for b in boxes]), np.array([b[1] for b in boxes])


def _merge_in_regions(points: DataFrame, clusters: DataFrame, n_clusters: int, n_points: int, metric: str, turn: int) -> DataFrame:
    """One turn: points with their clusters after it (kind ``p``), and the merges made (kind ``m``)."""
    sample = clusters.sample(min(1.0, BORDER_SAMPLE / n_clusters), seed=turn).toPandas()
    weights = 1 / n_clusters + sample["size"].to_numpy(float) / n_points
    n = max(2, -(-n_clusters // REGION_CLUSTERS), -(-n_points // REGION_POINTS))
    low, high = _regions(np.array(sample["centre"].tolist()), weights, n, np.random.default_rng(turn))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            c = np.array(frame["centre"].tolist(), "float64").reshape(len(frame), -1)
            region = np.zeros(len(c), int)
            for i, (a, b) in enumerate(zip(low, high)):
                region[((a < c) & (c <= b)).all(axis=1)] = i
            yield pd.DataFrame({"id": frame["cluster"], "cluster": region, "weight": 1.0, "v": frame["centre"]})

    def nearest_outside(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {}
        for frame in frames:
            for row in frame.itertuples():
                (ids, regions, _, v), (_, others, _, w) = _unpack(row), _unpack(row, "_2")
                least = np.concatenate([np.where(regions[s, None] == others, np.inf, distances(v[s], w, metric)).min(axis=1) for s in _slices(v, w)])
                found[row.block] = ids, regions, np.minimum(least, found[row.block][2]) if row.block in found else least
        for ids, regions, least in found.values():
            yield pd.DataFrame({"cluster": ids, "region": regions, "margin": least})

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["cluster", "id"])
        names, first = np.unique(frame["cluster"], return_index=True)
        side = frame["cluster"].to_numpy(), frame["weight"].to_numpy(float), np.array(frame["v"].tolist(), "float64")
        sums = _cluster_sums(side, side, metric)[2]
        merges = merge_within(names, np.add.reduceat(side[1], first), sums, frame["margin"].to_numpy()[first])
        now = {}
        for left, right, _, _ in reversed(merges):
            now[right] = now.get(left, left)
        frame = frame.assign(kind="p", cluster=[now.get(c, c) for c in side[0]], height=0.0)
        made = pd.DataFrame(merges, columns=["cluster", "id", "height", "weight"]).assign(kind="m", v=None)
        columns = ["kind", "id", "cluster", "weight", "v", "height"]
        return pd.concat([frame[columns], made[columns]]) if merges else frame[columns]

    centres = pack(clusters.mapInPandas(place, "id long, cluster long, weight double, v array<double>"))
    placed = _meet(centres).mapInPandas(nearest_outside, "cluster long, region long, margin double").groupBy("cluster", "region").agg(F.min("margin").alias("margin"))
    return points.join(placed, "cluster").groupBy("region").applyInPandas(merge, "kind string, id long, cluster long, weight double, v array<double>, height double")


def linkage_start(df: DataFrame, id_col: str, features: Sequence[str], metric: str) -> tuple[list[DataFrame], DataFrame]:
    """The lower part of the average-linkage tree, and the summed distances between the clusters left.

    Returns tables of merges ``(left_id, right_id, height, size)`` and one of pairs ``(a, b, s, na, nb)``.

    A region holds the clusters whose centres lie in it.  The mean distance of two
    clusters is at least that of their centres, so the nearest centre outside the region
    gives a lower bound for everything there, however it merges.  Below it, mutually
    nearest clusters of a region merge in the whole tree too.  Borders move from turn to turn.
    """
    width = len(features)
    v = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features])
    rows = df.select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
    equal = Window.partitionBy("v").orderBy("id")
    ranked = materialize(rows.select("id", "v", F.first("id").over(equal).alias("first"), F.row_number().over(equal).cast("long").alias("size")), "equal-points")
    merges = [ranked.where("size > 1").select(F.col("first").alias("left_id"), F.col("id").alias("right_id"), F.lit(0.0).alias("height"), "size")]
    weights = ranked.groupBy("first").agg(F.max("size").cast("double").alias("weight"))
    points = ranked.where("size = 1").join(weights, "first").select("id", F.col("id").alias("cluster"), "weight", "v")
    points, turn = materialize(points, "points"), 0
    n_points = left = points.count()
    while True:
        centre = F.array(*[(F.sum(F.col("v")[i] * F.col("weight")) / F.sum("weight")) for i in range(width)])
        clusters = materialize(points.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("weight").cast("long").alias("n"), centre.alias("centre")), "clusters")
        before, left = left, clusters.count()
        if left <= FEW or turn and left > 0.98 * before:
            break
        turn += 1
        done = materialize(_merge_in_regions(points, clusters, left, n_points, metric, turn), "regions")
        points = done.where("kind = 'p'").select("id", "cluster", "weight", "v")
        merges.append(done.where("kind = 'm'").select(F.col("cluster").alias("left_id"), F.col("id").alias("right_id"), "height", F.col("weight").cast("long").alias("size")))

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                a, b, s = _cluster_sums(_unpack(row)[1:], _unpack(row, "_2")[1:], metric)
                i, j = np.nonzero(a[:, None] < b if row.block == row.block_2 else a[:, None] != b)
                yield pd.DataFrame({"a": np.minimum(a[i], b[j]), "b": np.maximum(a[i], b[j]), "s": s[i, j]})

    met = _meet(pack(points)).where("block <= block_2").mapInPandas(pairs, "a long, b long, s double")
    sizes = clusters.select("cluster", "n")
    summed = met.groupBy("a", "b").agg(F.sum("s").alias("s"))
    return merges, summed.join(sizes.toDF("a", "na"), "a").join(sizes.toDF("b", "nb"), "b").select("a", "b", "s", "na", "nb")
