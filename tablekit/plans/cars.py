"""Clustering reports over car specifications.

The six numeric features, in order: MPG, Weight, Drive_Ratio, Horsepower,
Displacement, Cylinders.  Cars missing any feature are left out.  The
hierarchical reports use average linkage on Manhattan distances between
raw features; k-medoids uses Euclidean distances between z-scores; the
silhouette report re-clusters on raw Manhattan distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.aggregate import crosstab
from tablekit.operators.cluster import (
    assign_to_medoids,
    average_linkage,
    cut_tree,
    heatmap_cells,
    kmeans,
    kmedoids,
    pairwise_distance,
    principal_axes,
    project,
    silhouette,
    standardize,
)
from tablekit.operators.points import PointDistances
from tablekit.sources.files import table

CAR_SCHEMA = (
    "car_id bigint, Country string, Car string, MPG double, Weight double, Drive_Ratio double, "
    "Horsepower double, Displacement double, Cylinders double"
)
FEATURES = ["MPG", "Weight", "Drive_Ratio", "Horsepower", "Displacement", "Cylinders"]
Z_NAMES = ["z_mpg", "z_weight", "z_drive_ratio", "z_horsepower", "z_displacement", "z_cylinders"]
MEDIAN_NAMES = ["med_mpg", "med_weight", "med_drive_ratio", "med_horsepower", "med_displacement", "med_cylinders"]
K = 3


def kept_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Cars with all six features present (``car_id`` is unique in the table)."""
    return table(spark, folder, "cars", CAR_SCHEMA).na.drop(subset=FEATURES)


def car_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores of the six features (sample standard deviation; null when it is 0)."""
    return standardize(kept_cars(spark, folder), FEATURES, Z_NAMES, keep=["car_id"])


_KEPT_SQL = "k AS (SELECT * FROM cars WHERE MPG IS NOT NULL AND Weight IS NOT NULL AND Drive_Ratio IS NOT NULL AND Horsepower IS NOT NULL AND Displacement IS NOT NULL AND Cylinders IS NOT NULL)"

CAR_STANDARDIZE_SQL = f"WITH {_KEPT_SQL} SELECT car_id, " + ", ".join(
    f"CASE WHEN stddev_samp({f}) OVER () > 0 THEN ({f} - avg({f}) OVER ()) / stddev_samp({f}) OVER () END AS {z}"
    for f, z in zip(FEATURES, Z_NAMES)
) + " FROM k"


def car_manhattan_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Manhattan distance between the raw feature vectors of every pair of cars (``id_a < id_b``)."""
    return pairwise_distance(kept_cars(spark, folder), "car_id", FEATURES, "manhattan")


CAR_MANHATTAN_DISTANCES_SQL = f"WITH {_KEPT_SQL} SELECT a.car_id AS id_a, b.car_id AS id_b, " + " + ".join(
    f"abs(a.{f} - b.{f})" for f in FEATURES
) + " AS distance FROM k a JOIN k b ON a.car_id < b.car_id"


def car_average_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Average-linkage merge table on Manhattan distances of raw features."""
    return average_linkage(kept_cars(spark, folder), "car_id", FEATURES, "manhattan")


def car_hclust_groups(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Clusters 1..k from cutting the average-linkage tree, numbered by smallest car id."""
    cars = kept_cars(spark, folder)
    merges = average_linkage(cars, "car_id", FEATURES, "manhattan")
    return cut_tree(merges, cars.select("car_id"), k, id_col="car_id")


def car_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size and per-feature median of each hierarchical cluster."""
    cars = kept_cars(spark, folder)
    groups = car_hclust_groups(spark, folder)
    joined = cars.join(groups, "car_id")
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.median(f).cast("double").alias(name) for f, name in zip(FEATURES, MEDIAN_NAMES)],
    )


def car_cluster_country_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per (hierarchical cluster, country), zero cells included."""
    cars = kept_cars(spark, folder).select("car_id", F.col("Country").alias("country"))
    joined = cars.join(car_hclust_groups(spark, folder), "car_id")
    return crosstab(joined, "cluster", "country").select("cluster", "country", "n")


def _kmedoid_labels(cars: DataFrame, standardized: bool, metric: str) -> tuple[DataFrame, PointDistances, list[int]]:
    if standardized:
        pts = standardize(cars, FEATURES, Z_NAMES, keep=["car_id"])
        feats = Z_NAMES
    else:
        pts = cars.select("car_id", *FEATURES)
        feats = FEATURES
    dist = PointDistances(pts, "car_id", feats, metric)
    medoids, _total = kmedoids(dist, K)
    labels = assign_to_medoids(dist, medoids)
    return labels, dist, medoids


def car_kmedoids(spark: SparkSession, folder: str) -> DataFrame:
    """PAM with k = 3 on Euclidean distances between z-scores; each car's cluster and whether it is the medoid."""
    labels, _dist, _m = _kmedoid_labels(kept_cars(spark, folder), standardized=True, metric="euclidean")
    return labels.select(F.col("id").alias("car_id"), "cluster", "is_medoid")


def car_kmedoid_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each k-medoids cluster's medoid car id and name."""
    cars = kept_cars(spark, folder)
    labels = car_kmedoids(spark, folder).where("is_medoid")
    return labels.join(cars.select("car_id", "Car"), "car_id").select("cluster", "car_id", "Car").orderBy("cluster")


def car_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette width of every car within PAM (k = 3) clusters on raw Manhattan distances."""
    labels, dist, _m = _kmedoid_labels(kept_cars(spark, folder), standardized=False, metric="manhattan")
    sil = silhouette(dist, labels.select("id", "cluster"))
    return sil.select(F.col("id").alias("car_id"), "cluster", "silhouette")


def silhouette_summary(sil: DataFrame) -> DataFrame:
    """Mean silhouette per cluster and overall (cluster null)."""
    per = sil.groupBy("cluster").agg(F.avg("silhouette").alias("mean_silhouette"), F.count(F.lit(1)).alias("n"))
    overall = sil.agg(F.avg("silhouette").alias("mean_silhouette"), F.count(F.lit(1)).alias("n")).select(
        F.lit(None).cast("int").alias("cluster"), "mean_silhouette", "n"
    )
    return per.unionByName(overall)


def car_silhouette_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette width per k-medoids cluster and over all cars (cluster null)."""
    return silhouette_summary(car_silhouette(spark, folder))


def car_cluster_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per (hierarchical cluster, k-medoids cluster), zero cells included."""
    h = car_hclust_groups(spark, folder).withColumnRenamed("cluster", "hclust_cluster")
    m = car_kmedoids(spark, folder).select("car_id", F.col("cluster").alias("kmedoids_cluster"))
    joined = h.join(m, "car_id")
    return crosstab(joined, "hclust_cluster", "kmedoids_cluster").select("hclust_cluster", "kmedoids_cluster", "n")


def car_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Three k-means clusters on raw features (Euclidean), at a fixed point of nearest-mean assignment."""
    return kmeans(kept_cars(spark, folder), "car_id", FEATURES, k=K)


def _pca(spark: SparkSession, folder: str):
    z = standardize(kept_cars(spark, folder), FEATURES, Z_NAMES, keep=["car_id"])
    vals, vecs = principal_axes(z, Z_NAMES)
    return z, vals, vecs


def car_pca_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Each car projected on the first two principal axes of its standardised features."""
    z, _vals, vecs = _pca(spark, folder)
    return project(z, Z_NAMES, vecs[:, :2], ["pc1", "pc2"], keep=["car_id"])


def car_pca_variance_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of total variance carried by each of the first two components."""
    _z, vals, _vecs = _pca(spark, folder)
    total = float(vals.sum())
    rows = [(f"pc{i + 1}", float(vals[i]), float(vals[i] / total) if total else None) for i in range(2)]
    return spark.createDataFrame(rows, "component string, variance double, share double")


def car_heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised feature cells with rows in the leaf order of an average-linkage tree on z-scores."""
    return heatmap_cells(kept_cars(spark, folder), "car_id", FEATURES, "euclidean")
