"""Connections unlike normal traffic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.models.cluster import SEED, centers_of, fit_kmeans, whole
from tableml.models.store import table_location
from tableml.operators.centers import assign_to_centers
from tableml.operators.partitioning import spread
from tableml.sources.folders import write_version
from tableml.sources.tables import CONNECTION_FEATURES, read_connections

NORMAL = "normal."
ACCURACY = 100_000  # of the threshold: it is off by one rank in so many at most


@dataclass
class AnomalyRun:
    report: DataFrame
    flagged: DataFrame
    threshold: float


def standardised(rows: DataFrame, columns: list[str]) -> Column | None:
    """An array of ``columns``, each by its mean and standard deviation over all
    ``rows``.  Columns with one value only are left out; none if all are."""
    facts = rows.agg(Summarizer.metrics("mean", "std", "min", "max").summary(array_to_vector(F.array(*columns))).alias("s")).first()["s"]
    scaled = [(F.col(c) - mean) / sd for c, mean, sd, least, most
              in zip(columns, *(map(float, facts[m]) for m in ("mean", "std", "min", "max"))) if least != most]
    return F.array(*scaled) if scaled else None


def connection_anomalies(spark: SparkSession, base: str, k: int = 12, iterations: int = 50, share: float = 0.99,
                         seed: int = SEED) -> AnomalyRun:
    """Centres of normal traffic, and the connections farther from all of them than
    ``share`` of normal ones.

    Flagged connections are written to a table with their distance.  Without
    normal or without varied connections there is nothing to learn from, and no
    connection is flagged.
    """
    rows = read_connections(spark, base).accepted
    features = standardised(rows, CONNECTION_FEATURES)
    is_normal = F.col("label") == NORMAL
    points = spread(rows if features is None else whole(rows.withColumn("features", features))).persist()
    try:
        if features is not None and points.where(is_normal).take(1):
            normal = points.where(is_normal).select("features").persist()
            centers = centers_of(fit_kmeans(normal, k, iterations, "parallel", seed))
            normal.unpersist()
            measured = assign_to_centers(points, centers).withColumn("distance", F.sqrt("d2")).drop("cluster", "d2")
            threshold = measured.where(is_normal).agg(F.percentile_approx("distance", share, ACCURACY)).first()[0]
        else:
            measured, threshold = points.withColumn("distance", F.lit(0.0)), 0.0
        flagged = F.col("distance") > threshold
        path = write_version(measured.where(flagged).drop("features"), table_location(spark, "connection_anomalies", base))
        report = measured.groupBy("label").agg(F.count("*").alias("n"), F.count_if(flagged).alias("n_flagged"),
                                               F.avg("distance").alias("mean_distance"))
        report = spark.createDataFrame(report.collect(), report.schema)  # a row for each label
    finally:
        points.unpersist()
    return AnomalyRun(report, spark.read.parquet(path), threshold)


def connection_anomaly_report(spark: SparkSession, base: str) -> DataFrame:
    """Per label: connections, how many are flagged, and their mean distance."""
    return connection_anomalies(spark, base).report
