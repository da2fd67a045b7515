"""K-means jobs on ``pyspark.ml.clustering.KMeans``.

Costs are computed exactly from the fitted centres (sum of squared
distances to the nearest centre) by a distributed aggregation, and
cluster sizes by grouping the assigned rows.  Sweeps fit their candidates
concurrently on one persisted input, as Spark's own tuning does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableml.models.store import kept_name, latest_model_path, save_model, table_location
from tableml.models.sweep import DEFAULT_PARALLELISM, sweep
from tableml.operators.centers import assign_to_centers, collect_centers, cost_at_centers
from tableml.operators.partitioning import spread
from tableml.plans.connections import connection_label_histogram
from tableml.sources.folders import write_version
from tableml.sources.tables import (
    CONNECTION_FEATURES,
    WHOLESALE_VALUES,
    read_connections,
    read_labeled_vectors,
    read_wholesale_vectors,
)

SEED = 42
PRODUCTS = WHOLESALE_VALUES[2:]  # without channel and region
INIT_MODES = {"parallel": "k-means||", "random": "random"}


def whole(points: DataFrame) -> DataFrame:
    """``points`` with ``features`` typed as an array without nulls, the form in
    which k-means takes arrays.  Readers let no null through."""
    return points.withColumn("features", F.transform("features", lambda x: F.coalesce(x, F.lit(float("nan")))))


def fit_kmeans(points: DataFrame, k: int, iterations: int, init: str = "parallel",
               seed: int = SEED) -> KMeansModel:
    """Euclidean k-means on an array column ``features`` (unscaled) as made by
    ``whole``.

    ``points`` go in as they are, for Spark keeps a second copy of an input that is
    not persisted itself.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return KMeans(k=k, maxIter=iterations, initMode=INIT_MODES[init], seed=seed,
                  featuresCol="features", predictionCol="cluster").fit(points)


def centers_of(model: KMeansModel) -> list[list[float]]:
    return [list(map(float, c)) for c in model.clusterCenters()]


def centers_long(centers: DataFrame) -> DataFrame:
    """A (cluster, center) table as one row per coordinate: cluster, dim
    (from 0) and value."""
    return centers.select("cluster", F.posexplode("center").alias("dim", "value"))


@dataclass
class ClusterRun:
    clusters: DataFrame
    cost: float
    centers: list[list[float]]


def cluster_report(spark: SparkSession, points: DataFrame,
                   centers: list[list[float]]) -> ClusterRun:
    """One row per centre (cluster, center, n) and the total cost.

    Rows go to their nearest centre, ties to the lower index; centres with
    no rows report n = 0.
    """
    assigned = assign_to_centers(points, centers).persist()
    try:
        sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
        cost = assigned.agg(F.sum("d2")).first()[0]
        table = spark.createDataFrame(
            [(i, c) for i, c in enumerate(centers)], "cluster int, center array<double>")
        clusters = (table.join(sizes, "cluster", "left").fillna(0, subset=["n"])
                    .select("cluster", "center", F.col("n").cast("bigint").alias("n"))
                    .orderBy("cluster"))
        clusters = spark.createDataFrame(clusters.collect(), clusters.schema)
    finally:
        assigned.unpersist()
    return ClusterRun(clusters, float(cost or 0.0), centers)


def dense_kmeans(spark: SparkSession, base: str, k: int, iterations: int = 10,
                 init: str = "parallel", seed: int = SEED) -> ClusterRun:
    """K-means over the accepted labelled vectors, labels ignored."""
    points = spread(whole(read_labeled_vectors(spark, base).accepted.select("features"))).persist()
    try:
        model = fit_kmeans(points, k, iterations, init, seed)
        return cluster_report(spark, points, centers_of(model))
    finally:
        points.unpersist()


def dense_kmeans_job(spark: SparkSession, base: str, k: int = 2, iterations: int = 10,
                     init: str = "parallel") -> DataFrame:
    """Centres and sizes of a k-means clustering of the labelled vectors.

    ``k`` defaults to 2, the number of label values of these points.
    """
    return dense_kmeans(spark, base, k, iterations, init).clusters


def connection_points(spark: SparkSession, base: str) -> DataFrame:
    rows = read_connections(spark, base).accepted
    return rows.select(F.array(*[F.col(c) for c in CONNECTION_FEATURES]).alias("features"))


def connection_centers(spark: SparkSession, base: str, points: DataFrame, k: int, iterations: int,
                       seed: int) -> list[list[float]]:
    """Centres of the connection k-means: those kept from an earlier fit on the
    same table with the same settings, or fitted on ``points`` and kept."""
    name = kept_name("connection_kmeans", k, iterations, seed)
    path = latest_model_path(spark, name, base, ("connections",))
    if path:
        return centers_of(KMeansModel.load(path))
    model = fit_kmeans(points, k, iterations, "parallel", seed)
    save_model(spark, model, name, base, ("connections",))
    return centers_of(model)


@dataclass
class ConnectionClusters:
    label_histogram: DataFrame
    clusters: DataFrame
    cost: float


def connection_kmeans(spark: SparkSession, base: str, k: int = 12,
                      iterations: int = 50, seed: int = SEED) -> ConnectionClusters:
    """Label histogram, then k-means on the 38 numeric features (labels
    unused): centres in feature order, sizes and the total cost."""
    hist = connection_label_histogram(spark, base)
    points = spread(whole(connection_points(spark, base))).persist()
    try:
        run = cluster_report(spark, points, connection_centers(spark, base, points, k, iterations, seed))
    finally:
        points.unpersist()
    return ConnectionClusters(hist, run.clusters, run.cost)


def connection_cluster_labels(spark: SparkSession, base: str, k: int = 12,
                              iterations: int = 50, seed: int = SEED) -> DataFrame:
    """How the labels spread over the clusters of the connection k-means:
    rows per (cluster, label), the labels joined back only after fitting."""
    rows = read_connections(spark, base).accepted
    points = spread(whole(rows.select(F.array(*[F.col(c) for c in CONNECTION_FEATURES])
                                .alias("features"), "label"))).persist()
    try:
        assigned = assign_to_centers(points, connection_centers(spark, base, points, k, iterations, seed))
        table = assigned.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
        return spark.createDataFrame(table.collect(), table.schema)
    finally:
        points.unpersist()


def connection_kmeans_job(spark: SparkSession, base: str, k: int = 12,
                          iterations: int = 50) -> DataFrame:
    return connection_kmeans(spark, base, k, iterations).clusters


# --------------------------------------------------------------------------
# wholesale segments


def k_sweep(spark: SparkSession, points: DataFrame, ks: list[int], iterations: int = 30,
            seed: int = SEED, parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """One k-means fit per k on the persisted ``points``; one row per k with
    the exact cost of its centres.  Fits run concurrently as separate
    Spark jobs."""
    def run(k: int) -> tuple[int, float]:
        model = fit_kmeans(points, k, iterations, "parallel", seed)
        cost = cost_at_centers(points, centers_of(model)).first()["cost"]
        return k, float(cost)

    rows = sweep(run, ks, parallelism)
    return spark.createDataFrame(rows, "k int, cost double").orderBy("k")


def wholesale_training_points(spark: SparkSession, base: str) -> DataFrame:
    vectors = read_wholesale_vectors(spark, base).accepted
    return vectors.where(F.col("dataset") == "train").select("features")


def wholesale_k_sweep(spark: SparkSession, base: str, ks: tuple[int, ...] = tuple(range(3, 21)),
                      iterations: int = 30) -> DataFrame:
    """Elbow curve: k-means cost for each k from 3 to 20 on training
    customers.  The job does not choose k."""
    points = spread(whole(wholesale_training_points(spark, base))).persist()
    try:
        table = k_sweep(spark, points, list(ks), iterations)
        return spark.createDataFrame(table.collect(), table.schema)
    finally:
        points.unpersist()


@dataclass
class SegmentRun:
    assignments: DataFrame
    centers: DataFrame
    elbow: DataFrame
    quarantine: DataFrame


def wholesale_segments(spark: SparkSession, base: str, k: int = 8, iterations: int = 30,
                       seed: int = SEED, with_elbow: bool = True) -> SegmentRun:
    """Fit k = 8 centres on training customers and assign each test
    customer to its nearest centre; also the elbow table, the centres and
    the customers quarantined for a missing value."""
    checked = read_wholesale_vectors(spark, base)
    train = spread(whole(checked.accepted.where(F.col("dataset") == "train").select("features"))).persist()
    try:
        model = fit_kmeans(train, k, iterations, "parallel", seed)
        elbow = (k_sweep(spark, train, list(range(3, 21)), iterations, seed)
                 if with_elbow else None)
        if elbow is not None:
            elbow = spark.createDataFrame(elbow.collect(), elbow.schema)
    finally:
        train.unpersist()
    centers = centers_of(model)
    test = checked.accepted.where(F.col("dataset") == "test")
    assigned = assign_to_centers(test, centers).select("customer_id", "cluster")
    center_table = spark.createDataFrame([(i, c) for i, c in enumerate(centers)],
                                         "cluster int, center array<double>")
    return SegmentRun(assigned, center_table, elbow, checked.rejected)


def wholesale_segment_job(spark: SparkSession, base: str) -> DataFrame:
    """Test customers with the index of their nearest fitted segment."""
    return wholesale_segments(spark, base, with_elbow=False).assignments


def segment_profile(assigned: DataFrame) -> DataFrame:
    """What the customers of each segment spend on each product group, against all
    customers: mean, share of the whole spend, and lift of the mean.

    Totals over all customers are added up from those of the segments.
    """
    spends = assigned.select("cluster", F.explode(F.arrays_zip(
        F.array(*map(F.lit, PRODUCTS)).alias("product"),
        F.slice("features", 3, len(PRODUCTS)).alias("spend"))).alias("s"))
    sums = spends.groupBy("cluster", "s.product").agg(F.count("*").alias("n"), F.sum("s.spend").alias("spend"))
    everyone = Window.partitionBy("product")
    mean = F.col("spend") / F.col("n")
    return sums.select("cluster", "product", "n", mean.alias("mean_spend"),
                       F.try_divide("spend", F.sum("spend").over(everyone)).alias("spend_share"),
                       F.try_divide(mean, F.sum("spend").over(everyone) / F.sum("n").over(everyone)).alias("lift"))


def wholesale_segment_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the fitted segments over training and test customers alike; each
    customer's segment is written to a table."""
    centers, _ = collect_centers(wholesale_segments(spark, base, with_elbow=False).centers, "center", ["cluster"])
    assigned = assign_to_centers(read_wholesale_vectors(spark, base).accepted, centers).drop("d2")
    return segment_profile(spark.read.parquet(write_version(assigned, table_location(spark, "wholesale_segments", base))))
