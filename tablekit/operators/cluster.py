"""Clustering on Spark: standardising, pairwise distances, average-linkage
trees, tree cuts and leaf orders, k-means, k-medoids (PAM), silhouettes and
principal components.

Rows stay distributed; only model-sized values (means, a 6x6 correlation
matrix, k medoid ids, loop counters) reach the driver.  Iterative
operators checkpoint their working tables every round into the session's
checkpoint folder, so lineage stays short and a lost executor only costs
the current round.

All-pairs work (distances, PAM, silhouettes, linkage) is quadratic in the
number of rows by definition.  A table of distances is made by an equi-join on
pairs of hash blocks, so every task gets a bounded slice of the pair space.
PAM, silhouettes and linkage also work without such a table; see ``points``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.operators.points import DECIMALS, FEW, PointDistances, linkage_start
from tablekit.operators.windows import with_position
from tablekit.session import materialize


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a working table under the shared checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint`` but gives the planner
    true file sizes: a checkpointed plan keeps the size estimates of the plan
    it replaced, and those estimates multiply round after round.
    """
    return materialize(df, "round")


# -- standardising -------------------------------------------------------------

def standardize(df: DataFrame, features: Sequence[str], names: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """z-scores: (x - mean) / sample sd; null where the sd is 0.

    Means and deviations are one aggregated row, broadcast to the rows.
    """
    names = list(names) if names else [f"z_{f}" for f in features]
    stats = df.agg(
        *[F.avg(f).alias(f"__m{i}") for i, f in enumerate(features)],
        *[F.stddev_samp(f).alias(f"__s{i}") for i, f in enumerate(features)],
    )
    joined = df.crossJoin(F.broadcast(stats))
    zs = [
        F.when(F.col(f"__s{i}") > 0, (F.col(f) - F.col(f"__m{i}")) / F.col(f"__s{i}")).alias(n)
        for i, (f, n) in enumerate(zip(features, names))
    ]
    return joined.select(*keep, *zs)


# -- pairwise distances ----------------------------------------------------------

def vector(features: Sequence[str]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def distance_expr(a: Column, b: Column, metric: str = "manhattan") -> Column:
    """Distance between two equal-length double arrays."""
    if metric == "manhattan":
        return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0), lambda acc, x: acc + x)
    if metric == "euclidean":
        return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x))
    raise ValueError(f"unknown metric {metric!r}")


#: Rows that one block of a distance table holds on average, so that a task compares about its square.
ROWS_PER_BLOCK = 250


def pairwise_distance(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    metric: str = "manhattan",
    blocks: int | None = None,
    both_directions: bool = False,
    include_self: bool = False,
) -> DataFrame:
    """Distance for each unordered pair ``(id_a < id_b)``, or for both orders and self pairs on request.

    Rows are hashed into ``blocks`` blocks; each row is replicated once per
    block pair it takes part in and the pairs are produced by an equi-join
    on the block-pair key, which spreads the quadratic work over
    ``blocks * (blocks + 1) / 2`` keys.  Unless given, the number of blocks
    grows with the number of rows, so that the work behind a key stays the same.
    """
    nb = blocks or max(1, -(-df.count() // ROWS_PER_BLOCK))
    base = df.select(F.col(id_col).alias("__id"), vector(features).alias("__v")).withColumn(
        "__b", F.pmod(F.xxhash64("__id"), F.lit(nb)).cast("int")
    )
    # left rows take block pairs (b, j) for j >= b; right rows take (i, b) for i <= b
    left = base.select(
        F.col("__id").alias("id_a"),
        F.col("__v").alias("va"),
        F.col("__b").alias("bl"),
        F.explode(F.sequence(F.col("__b"), F.lit(nb - 1))).alias("br"),
    )
    right = base.select(
        F.col("__id").alias("id_b"),
        F.col("__v").alias("vb"),
        F.col("__b").alias("br"),
        F.explode(F.sequence(F.lit(0), F.col("__b"))).alias("bl"),
    )
    joined = left.join(right, ["bl", "br"])
    same = F.col("bl") == F.col("br")
    keep = (~same) | (F.col("id_a") < F.col("id_b"))
    pairs = joined.where(keep).select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        distance_expr(F.col("va"), F.col("vb"), metric).alias("distance"),
    )
    if both_directions:
        flipped = pairs.select(F.col("id_b").alias("id_a"), F.col("id_a").alias("id_b"), "distance")
        pairs = pairs.unionByName(flipped)
        if include_self:
            pairs = pairs.unionByName(base.select(F.col("__id").alias("id_a"), F.col("__id").alias("id_b"), F.lit(0.0).alias("distance")))
    return pairs


# -- average linkage -------------------------------------------------------------

def agglomerate(pairs: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Average-linkage merge table from a distance table ``(id_a, id_b, distance)`` with ``id_a < id_b``.

    Average linkage is reducible, so all mutually nearest cluster pairs can
    merge in the same round and the tree equals the one-merge-at-a-time
    tree.  A cluster is named by its smallest member id; nearest-neighbour
    ties go to the smaller name, which makes the globally closest pair
    (ties to the lexicographically smallest names) always mutual.  Each
    round: nearest neighbour per cluster (one aggregation), mutual pairs,
    rename the absorbed clusters and re-aggregate the distance sums.

    Returns ``(step, left_id, right_id, height, size)`` in merge order:
    increasing height, then names.
    """
    singles = pairs.select(
        F.col("id_a").alias("a"), F.col("id_b").alias("b"), F.col("distance").cast("double").alias("s"),
        F.lit(1).cast("long").alias("na"), F.lit(1).cast("long").alias("nb"),
    )
    return _finish_tree([], singles, max_rounds)


def average_linkage(df: DataFrame, id_col: str, features: Sequence[str], metric: str = "manhattan") -> DataFrame:
    """The merge table of ``agglomerate`` for the distances between all rows, also for very many of them.

    More than ``FEW`` rows first merge within regions, without a table of all distances.
    """
    if df.count() <= FEW:
        return agglomerate(pairwise_distance(df, id_col, features, metric))
    return _finish_tree(*linkage_start(df, id_col, features, metric))


def _finish_tree(merges: list[DataFrame], pairs: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Merge all clusters of a pair table ``(a, b, s, na, nb)`` and number these and earlier merges."""
    spark = pairs.sparkSession
    state = _checkpoint(pairs)
    rnd = 0
    remaining = state.count()
    while remaining > 0:
        rnd += 1
        if max_rounds is not None and rnd > max_rounds:
            raise RuntimeError("average linkage did not finish within the round limit")
        d = state.withColumn("d", F.round(F.col("s") / (F.col("na") * F.col("nb")), DECIMALS))
        both = d.select(F.col("a").alias("x"), F.col("na").alias("nx"), F.col("b").alias("y"), F.col("nb").alias("ny"), "d").unionByName(
            d.select(F.col("b").alias("x"), F.col("nb").alias("nx"), F.col("a").alias("y"), F.col("na").alias("ny"), "d")
        )
        nn = both.groupBy("x", "nx").agg(F.min(F.struct("d", "y", "ny")).alias("m")).select(
            "x", "nx", F.col("m.y").alias("y"), F.col("m.ny").alias("ny"), F.col("m.d").alias("d")
        )
        back = nn.select(F.col("x").alias("y"), F.col("y").alias("x"))
        step_merges = (
            nn.join(back, ["x", "y"], "left_semi")
            .where(F.col("x") < F.col("y"))
            .select(
                F.col("x").alias("left_id"),
                F.col("y").alias("right_id"),
                F.col("d").alias("height"),
                (F.col("nx") + F.col("ny")).alias("size"),
            )
        )
        rename = step_merges.select(F.col("right_id").alias("old"), F.col("left_id").alias("new"), F.col("size").alias("new_size"))
        grow = step_merges.select(F.col("left_id").alias("old"), F.col("size").alias("new_size"))
        ra = rename.select(F.col("old").alias("a"), F.col("new").alias("a2"), F.col("new_size").alias("na2"))
        rb = rename.select(F.col("old").alias("b"), F.col("new").alias("b2"), F.col("new_size").alias("nb2"))
        ga = grow.select(F.col("old").alias("a"), F.col("new_size").alias("ga"))
        gb = grow.select(F.col("old").alias("b"), F.col("new_size").alias("gb"))
        moved = (
            state.join(ra, "a", "left").join(rb, "b", "left").join(ga, "a", "left").join(gb, "b", "left")
            .select(
                F.coalesce("a2", "a").alias("a"),
                F.coalesce("b2", "b").alias("b"),
                "s",
                F.coalesce("na2", "ga", "na").alias("na"),
                F.coalesce("nb2", "gb", "nb").alias("nb"),
            )
            .where(F.col("a") != F.col("b"))
        )
        next_pairs = (
            moved.select(
                F.least("a", "b").alias("a"),
                F.greatest("a", "b").alias("b"),
                "s",
                F.when(F.col("a") < F.col("b"), F.col("na")).otherwise(F.col("nb")).alias("na"),
                F.when(F.col("a") < F.col("b"), F.col("nb")).otherwise(F.col("na")).alias("nb"),
            )
            .groupBy("a", "b")
            .agg(F.sum("s").alias("s"), F.first("na").alias("na"), F.first("nb").alias("nb"))
        )
        # one written table per round holds both the merges ("m") and the next pair table ("p")
        written = _checkpoint(
            next_pairs.select(F.lit("p").alias("kind"), "a", "b", "s", "na", "nb").unionByName(
                step_merges.select(
                    F.lit("m").alias("kind"),
                    F.col("left_id").alias("a"),
                    F.col("right_id").alias("b"),
                    F.col("height").alias("s"),
                    F.col("size").alias("na"),
                    F.lit(rnd).cast("long").alias("nb"),
                )
            )
        )
        counts = {r["kind"]: r["n"] for r in written.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not counts.get("m"):
            raise RuntimeError("average linkage found no mutual nearest pair; the distance table is not complete")
        remaining = counts.get("p", 0)
        state = written.where(F.col("kind") == "p").drop("kind")
        merges.append(
            written.where(F.col("kind") == "m").select(
                F.col("a").alias("left_id"), F.col("b").alias("right_id"), F.col("s").alias("height"), F.col("na").alias("size")
            )
        )
    if not merges:
        return spark.createDataFrame([], "step int, left_id bigint, right_id bigint, height double, size bigint")
    table = merges[0]
    for m in merges[1:]:
        table = table.unionByName(m)
    # merge order: increasing height, then names; numbered by value ranges, not in one task
    numbered = with_position(table, ["height", "left_id", "right_id"], base=1, name="step")
    return numbered.select(
        F.col("step").cast("int").alias("step"),
        F.col("left_id").cast("long").alias("left_id"),
        F.col("right_id").cast("long").alias("right_id"),
        "height",
        F.col("size").cast("long").alias("size"),
    )


def _pointer_jump(links: DataFrame) -> DataFrame:
    """Roots of a forest given ``(node, parent, w)`` links (roots point to themselves with w = 0).

    Repeated squaring of the parent pointer: ``log2(depth)`` rounds, each
    one join; ``w`` accumulates the sum of weights on the path to the root.
    """
    cur = _checkpoint(links.select("node", "parent", F.col("w").cast("double").alias("w")))
    while True:
        step = cur.alias("c").join(
            cur.select(F.col("node").alias("p"), F.col("parent").alias("pp"), F.col("w").alias("pw")),
            F.col("c.parent") == F.col("p"),
        )
        nxt = _checkpoint(
            step.select(
                F.col("c.node").alias("node"),
                F.col("pp").alias("parent"),
                (F.col("c.w") + F.when(F.col("c.parent") != F.col("c.node"), F.col("pw")).otherwise(F.lit(0.0))).alias("w"),
                (F.col("pp") != F.col("c.parent")).alias("__moved"),
            )
        )
        cur = nxt.drop("__moved")
        if nxt.where(F.col("__moved")).limit(1).count() == 0:
            return cur


def cut_tree(merges: DataFrame, ids: DataFrame, k: int, id_col: str = "id") -> DataFrame:
    """Cluster numbers 1..k for every id: undo the last ``k - 1`` merges.

    Each kept merge points the absorbed cluster at the surviving one; the
    roots are found by pointer jumping and numbered by their smallest id.
    With fewer ids than ``k`` every id is its own cluster.
    """
    n_merges = merges.count()
    keep = merges.where(F.col("step") <= F.lit(n_merges + 1 - k))
    nodes = ids.select(F.col(id_col).cast("long").alias("node"))
    links = (
        nodes.join(keep.select(F.col("right_id").alias("node"), F.col("left_id").alias("parent")), "node", "left")
        .select("node", F.coalesce("parent", "node").alias("parent"), F.lit(0.0).alias("w"))
    )
    roots = _pointer_jump(links)
    numbered = roots.select("parent").distinct().withColumn(
        "cluster", F.row_number().over(Window.orderBy("parent")).cast("int")
    )
    return roots.join(numbered, "parent").select(F.col("node").alias(id_col), "cluster")


def leaf_order(merges: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Position 1..m of every id in a left-to-right leaf order of the tree, so each cluster is contiguous.

    Tree nodes are leaves (ids) and merge steps.  The left child of step s is
    the previous merge with the same left name (or the leaf), the right child
    the last merge whose left name is s's right name (or the leaf).  A right
    child is offset by its left sibling's size; a leaf's position is the sum
    of offsets on its path to the root (pointer jumping).
    """
    m = merges.select("step", "left_id", "right_id", "size")
    by_left = Window.partitionBy("left_id").orderBy("step")
    m = m.withColumn("prev_left", F.lag("step").over(by_left))
    last_as_left = m.groupBy("left_id").agg(F.max("step").alias("last_step"), F.max("size").alias("last_size"))
    m = m.join(
        last_as_left.select(F.col("left_id").alias("right_id"), F.col("last_step").alias("right_step"), F.col("last_size").alias("right_size")),
        "right_id",
        "left",
    ).withColumn("right_size", F.coalesce("right_size", F.lit(1)))
    m = m.withColumn("left_size", F.col("size") - F.col("right_size"))
    # node keys: leaves are ("L", id) -> encoded as -(id + 1); steps are positive step numbers
    def leaf_key(c: str):
        return -(F.col(c) + 1)

    left_child = F.when(F.col("prev_left").isNotNull(), F.col("prev_left")).otherwise(leaf_key("left_id"))
    right_child = F.when(F.col("right_step").isNotNull(), F.col("right_step")).otherwise(leaf_key("right_id"))
    edges = m.select(left_child.alias("node"), F.col("step").alias("parent"), F.lit(0.0).alias("w")).unionByName(
        m.select(right_child.alias("node"), F.col("step").alias("parent"), F.col("left_size").cast("double").alias("w"))
    )
    leaves = ids.select((-(F.col(id_col).cast("long") + 1)).alias("node"))
    all_nodes = leaves.unionByName(m.select(F.col("step").cast("long").alias("node")))
    links = all_nodes.join(edges, "node", "left").select(
        "node", F.coalesce("parent", "node").alias("parent"), F.coalesce("w", F.lit(0.0)).alias("w")
    )
    paths = _pointer_jump(links)
    return paths.where(F.col("node") < 0).select(
        (-(F.col("node")) - 1).alias(id_col), (F.col("w") + 1).cast("int").alias("row_order")
    )


# -- k-means -----------------------------------------------------------------------

def kmeans(df: DataFrame, id_col: str, features: Sequence[str], k: int = 3, seed: int = 1) -> DataFrame:
    """k-means labels 1..k (Euclidean): MLlib's k-means|| start, then Lloyd steps to a fixed point.

    The refinement repeats "assign to the nearest mean, recompute means" until
    no row changes cluster, so every row is at least as close to its own
    cluster's mean as to any other.  Clusters are numbered by smallest id.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=list(features), outputCol="__fv").transform(df.select(id_col, *features))
    model = KMeans(k=k, seed=seed, featuresCol="__fv", predictionCol="__c", maxIter=100, tol=0.0).fit(assembled)
    labels = _checkpoint(model.transform(assembled).select(id_col, *features, F.col("__c").cast("int").alias("__c")))
    vec = vector(features)
    while True:
        centers = labels.groupBy("__c").agg(*[F.avg(f).alias(f"__m{i}") for i, f in enumerate(features)])
        centers = centers.select("__c", F.array(*[F.col(f"__m{i}") for i in range(len(features))]).alias("__cv"))
        near = (
            labels.crossJoin(F.broadcast(centers.withColumnRenamed("__c", "__cand")))
            .withColumn("__d", F.round(distance_expr(vec, F.col("__cv"), "euclidean"), DECIMALS))
            .groupBy(id_col, *features, "__c")
            .agg(F.min(F.struct("__d", "__cand")).alias("__best"))
        )
        nxt = _checkpoint(near.select(id_col, *features, F.col("__c").alias("__old"), F.col("__best.__cand").alias("__c")))
        changed = nxt.where(F.col("__old") != F.col("__c")).limit(1).count()
        labels = nxt.drop("__old")
        if changed == 0:
            break
    firsts = labels.groupBy("__c").agg(F.min(id_col).alias("__first"))
    numbered = firsts.withColumn("cluster", F.row_number().over(Window.orderBy("__first")).cast("int"))
    return labels.join(numbered, "__c").select(id_col, "cluster")


# -- k-medoids (PAM) -----------------------------------------------------------------

def _nearest(dist: DataFrame, medoids: list[int]) -> DataFrame:
    """Per row i: nearest medoid distance and id, and the second-nearest distance."""
    d = dist.where(F.col("id_b").isin(medoids))
    w = Window.partitionBy("id_a").orderBy("distance", "id_b")
    ranked = d.withColumn("__r", F.row_number().over(w))
    return ranked.groupBy("id_a").agg(
        F.min(F.when(F.col("__r") == 1, F.col("distance"))).alias("d1"),
        F.min(F.when(F.col("__r") == 1, F.col("id_b"))).alias("m1"),
        F.min(F.when(F.col("__r") == 2, F.col("distance"))).alias("d2"),
    )


def kmedoids(dist: DataFrame | PointDistances, k: int = 3) -> tuple[list[int], float]:
    """PAM (BUILD then SWAP) over a full distance table ``(id_a, id_b, distance)`` with both orders and self pairs.

    BUILD takes the row with the least distance sum, then repeatedly the row
    lowering the total distance to the nearest medoid most.  SWAP repeatedly
    applies the medoid/non-medoid exchange that lowers the total most, until
    none does.  Ties go to the lowest id.  Each step is one aggregation over
    the distance table (times k for SWAP); only k ids and a total reach the
    driver.  Returns ``(medoids, total)``.
    """
    if isinstance(dist, PointDistances):
        return dist.medoids(k)
    dist = _checkpoint(dist)
    first = dist.groupBy("id_b").agg(F.round(F.sum("distance"), DECIMALS).alias("t")).orderBy("t", "id_b").first()
    if first is None:
        return [], 0.0
    medoids = [int(first["id_b"])]
    n_ids = dist.select("id_a").distinct().count()
    while len(medoids) < min(k, n_ids):
        near = _nearest(dist, medoids).select("id_a", "d1")
        gains = (
            dist.where(~F.col("id_b").isin(medoids))
            .join(near, "id_a")
            .groupBy("id_b")
            .agg(F.round(F.sum(F.greatest(F.col("d1") - F.col("distance"), F.lit(0.0))), DECIMALS).alias("g"))
            .orderBy(F.col("g").desc(), F.col("id_b").asc())
            .first()
        )
        medoids.append(int(gains["id_b"]))
    spark = dist.sparkSession
    while True:
        near = _checkpoint(_nearest(dist, medoids))
        total = near.agg(F.sum("d1")).first()[0] or 0.0
        cand = spark.createDataFrame([(int(m),) for m in medoids], "mo long")
        contrib = (
            dist.where(~F.col("id_b").isin(medoids))
            .join(near, "id_a")
            .crossJoin(F.broadcast(cand))
            .withColumn("__e", F.when(F.col("m1") == F.col("mo"), F.coalesce("d2", F.lit(float("inf")))).otherwise(F.col("d1")))
            .groupBy("mo", "id_b")
            .agg(F.round(F.sum(F.least(F.col("distance"), F.col("__e"))), DECIMALS).alias("t"))
            .orderBy("t", "id_b", "mo")
            .first()
        )
        if contrib is None or not contrib["t"] < total - 1e-9 * max(1.0, abs(total)):
            break
        medoids = [int(contrib["id_b"]) if m == contrib["mo"] else m for m in medoids]
    near = _nearest(dist, medoids)
    total = near.agg(F.sum("d1")).first()[0] or 0.0
    return sorted(medoids), float(total)


def assign_to_medoids(dist: DataFrame | PointDistances, medoids: Sequence[int]) -> DataFrame:
    """Each row's nearest medoid (ties to the lowest medoid id); clusters 1..k by increasing medoid id."""
    order = {m: i + 1 for i, m in enumerate(sorted(medoids))}
    near = _nearest(dist.to(medoids) if isinstance(dist, PointDistances) else dist, list(medoids))
    mapping = near.sparkSession.createDataFrame([(int(m), c) for m, c in order.items()], "m1 long, cluster int")
    return near.join(F.broadcast(mapping), "m1").select(
        F.col("id_a").alias("id"), "cluster", F.col("m1").alias("medoid"), (F.col("id_a") == F.col("m1")).alias("is_medoid")
    )


def silhouette(dist: DataFrame | PointDistances, labels: DataFrame) -> DataFrame:
    """Silhouette ``(b - a) / max(a, b)`` per row, 0 for a row alone in its cluster (Rousseeuw 1987).

    ``dist`` holds both orders (self pairs are ignored); ``labels`` is ``(id, cluster)``.
    Mean distances to every cluster come from one aggregation of the pair table.
    """
    lab_b = labels.select(F.col("id").alias("id_b"), F.col("cluster").alias("cb"))
    lab_a = labels.select(F.col("id").alias("id_a"), F.col("cluster").alias("ca"))
    if isinstance(dist, PointDistances):
        means = dist.means(labels)
    else:
        means = dist.where(F.col("id_a") != F.col("id_b")).join(lab_b, "id_b").groupBy("id_a", "cb").agg(F.avg("distance").alias("md"))
    per = means.join(lab_a, "id_a").groupBy("id_a", "ca").agg(
        F.max(F.when(F.col("cb") == F.col("ca"), F.col("md"))).alias("a"),
        F.min(F.when(F.col("cb") != F.col("ca"), F.col("md"))).alias("b"),
    )
    s = F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit(0.0)).otherwise(
        F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b"))
    )
    out = lab_a.join(per, ["id_a", "ca"], "left").select(
        F.col("id_a").alias("id"), F.col("ca").alias("cluster"), F.coalesce(s, F.lit(0.0)).alias("silhouette")
    )
    return out


# -- principal components ----------------------------------------------------------

def principal_axes(df: DataFrame, zcols: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors of the correlation matrix of z-score columns.

    One aggregation yields the p x p cross-products; the eigen-decomposition
    of that small matrix runs on the driver.  Each axis is signed so its
    largest-magnitude entry is positive.
    """
    p = len(zcols)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(F.col(zcols[i]) * F.col(zcols[j])).alias(f"c{i}_{j}"))
    r = df.agg(*aggs).first()
    n = r["n"]
    c = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            c[i, j] = c[j, i] = (r[f"c{i}_{j}"] or 0.0) / max(n - 1, 1)
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(p):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def project(df: DataFrame, zcols: Sequence[str], axes: np.ndarray, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Dot products of each row's z-vector with the given axes (columns of ``axes``)."""
    outs = []
    for j, name in enumerate(names):
        expr = None
        for i, zc in enumerate(zcols):
            term = F.col(zc) * F.lit(float(axes[i, j]))
            expr = term if expr is None else expr + term
        outs.append(expr.alias(name))
    return df.select(*keep, *outs)


def project_2d(df: DataFrame, id_col: str, features: Sequence[str]) -> tuple[DataFrame, np.ndarray]:
    """First two principal components of the standardised features per row, and the variance shares.

    Returns ``(rows (id, pc1, pc2), shares of total variance of the two components)``.
    """
    zcols = [f"__z{i}" for i in range(len(features))]
    z = standardize(df, features, zcols, keep=[id_col])
    vals, vecs = principal_axes(z, zcols)
    shares = vals[:2] / vals.sum() if vals.sum() else np.full(2, np.nan)
    return project(z, zcols, vecs[:, :2], ["pc1", "pc2"], keep=[id_col]), shares


def heatmap_cells(df: DataFrame, id_col: str, features: Sequence[str], metric: str = "euclidean") -> DataFrame:
    """``(id, feature, z, row_order)``: z-scores with rows in the leaf order of an average-linkage tree on them."""
    zcols = [f"__z{i}" for i in range(len(features))]
    z = standardize(df, features, zcols, keep=[id_col])
    merges = average_linkage(z, id_col, zcols, metric)
    order = leaf_order(merges, z.select(id_col), id_col=id_col)
    cells = z.select(
        id_col,
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(zc).alias("z")) for f, zc in zip(features, zcols)])),
    )
    return cells.join(order, id_col).select(id_col, "feature", "z", "row_order")
