"""Clustering of integer vectors around centroids by progressive Walsh-Hadamard search.

The Walsh-Hadamard transform of an integer vector is exact, and squared distances
between transformed vectors are those of the vectors times their length.  Its
coefficients run from coarse (few sign changes) to fine, and the coarse ones mostly
tell far centroids from near ones.  So differences are added up from coarse to fine,
and a centroid leaves the search as soon as its partial sum exceeds the whole
distance of the centroid that led after the coarsest step.  What remains is compared
by all coefficients.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Components of a vector, and the factor that turns them into integers.
SIZE, SCALE = 64, 64

#: Largest integer component, so that sums of 64-fold squared distances fit 64 bits.
LARGEST = 2**24

#: Coefficients that are known after each step of the search.
STEPS = (4, 8, 16, 32, SIZE)


def _butterflies(vectors: np.ndarray) -> np.ndarray:
    out, width = vectors.astype(np.int64), 1
    while width < SIZE:
        halves = out.reshape(len(vectors), SIZE // (2 * width), 2, width)
        out = np.concatenate((halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]), axis=-1)
        width *= 2
    return out.reshape(len(vectors), SIZE)


_COARSE_FIRST = np.argsort((np.diff(_butterflies(np.eye(SIZE)), axis=0) != 0).sum(axis=0))


def transformed(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, those with few sign changes first."""
    return _butterflies(vectors)[:, _COARSE_FIRST]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest row of ``centroids`` (the smaller of equals) and its squared distance, for each vector."""
    ours, theirs = transformed(vectors), transformed(centroids)
    row, name = (x.ravel() for x in np.indices((len(ours), len(theirs))))
    sums, known, limit = np.zeros(len(row), np.int64), 0, None
    for step in STEPS:
        sums += ((ours[row, known:step] - theirs[name, known:step]) ** 2).sum(axis=1)
        known = step
        if limit is None:
            leader = sums.reshape(len(ours), len(theirs)).argmin(axis=1)
            limit = ((ours - theirs[leader]) ** 2).sum(axis=1)
        near = sums <= limit[row]
        row, name, sums = row[near], name[near], sums[near]
    best = np.minimum.reduceat(sums, np.flatnonzero(np.diff(row, prepend=-1)))
    hit = np.flatnonzero(sums == best[row])
    return name[hit[np.flatnonzero(np.diff(row[hit], prepend=-1))]], best // SIZE


def _assigned(grid: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The vectors with ``cluster`` and ``distance``."""
    block = max(1, 2**17 // len(centroids))

    @F.arrow_udf("cluster int, distance long")
    def place(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy().reshape(-1, SIZE)
        found = [nearest(rows[at : at + block], centroids) for at in range(0, len(rows), block)] or [(np.empty(0), np.empty(0))]
        clusters, distances = (np.concatenate(part) for part in zip(*found))
        return pa.StructArray.from_arrays([pa.array(clusters, pa.int32()), pa.array(distances, pa.int64())], ["cluster", "distance"])

    return grid.withColumn("place", place("vector")).select("id", "vector", "place.cluster", "place.distance")


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Every usable vector as ``id`` and ``vector``, each component x as the integer ``floor(64 x)``."""
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * SCALE)
    usable = (F.size(vector_col) == SIZE) & F.forall("scaled", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    return vectors.withColumn("scaled", scaled).where(usable).select(F.col(id_col).alias("id"), F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))


def clustered(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 16, rounds: int = 3) -> DataFrame:
    """Cluster of every vector after ``rounds`` of moving ``k`` centroids to their vectors' means.

    Returns ``id_col``, ``cluster``, ``distance`` (squared, to the centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all vectors) and ``centroid``, the centroid's integer components.

    Vectors count if they have 64 components, none of them null, infinite, not a
    number or beyond 2**18; the others have no row.  The first centroids are the
    vectors whose ids have the smallest hashes (rows without an id come last, equal
    ids in the order of their vectors).  With fewer than ``k`` vectors each starts
    a cluster; an empty table gives an empty result.  A centroid that is nearest to
    no vector stays where it is.  Rows that share an id are separate vectors.

    Each round is one pass over the vectors that returns one row per cluster.
    """
    grid = integer_vectors(vectors.select(id_col, vector_col), id_col, vector_col)
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    starts = grid.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([row["vector"] for row in starts], np.int64).reshape(-1, SIZE)
    if not len(centroids):
        return grid.select(F.col("id").alias(id_col), *(F.lit(None).cast(kind).alias(name) for name, kind in _RESULT.items()))
    for _ in range(rounds):
        sums = _assigned(grid, centroids).groupBy("cluster").agg(F.count("*").alias("n"), *(F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(SIZE)))
        for row in sums.collect():
            centroids[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(SIZE)]
    last = _assigned(grid, centroids)
    inertia = {row["cluster"]: row["inertia"] for row in last.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = F.array(*(F.struct(F.lit(inertia.get(i, 0)).cast("long").alias("inertia"), F.lit([int(x) for x in c]).cast("array<int>").alias("centroid")) for i, c in enumerate(centroids)))
    return last.withColumn("about", about[F.col("cluster")]).select(
        F.col("id").alias(id_col), "cluster", "distance",
        F.col("about.inertia").alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("long").alias("inertia"), "about.centroid",
    )


_RESULT = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid": "array<int>"}


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding, with a digest of its centroid."""
    found = clustered(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
