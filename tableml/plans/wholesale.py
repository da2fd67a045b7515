"""Wholesale customer questions: spend totals, priors and fixed segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.operators.centers import assign_to_centers, collect_centers, cost_at_centers
from tableml.operators.metrics import class_priors, guess_accuracy
from tableml.sources.tables import WHOLESALE_VALUES, load, read_wholesale_vectors

_SPENDS = ["Fresh", "Milk", "Grocery", "Frozen", "Detergents_Paper", "Delicassen"]

WHOLESALE_SPEND_BY_CHANNEL_REGION_SQL = """
SELECT Channel, Region, count(*) AS n, sum(Fresh) AS fresh, sum(Milk) AS milk,
       sum(Grocery) AS grocery, sum(Frozen) AS frozen,
       sum(Detergents_Paper) AS detergents_paper, sum(Delicassen) AS delicassen
FROM wholesale GROUP BY Channel, Region"""


def wholesale_spend_by_channel_region(spark: SparkSession, base: str) -> DataFrame:
    """Customers and total spend per product group for each channel and region."""
    w = load(spark, base, "wholesale")
    return w.groupBy("Channel", "Region").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(c.lower()) for c in _SPENDS])


WHOLESALE_CHANNEL_GUESS_ACCURACY_SQL = """
WITH t AS (SELECT Channel, count(*) / sum(count(*)) OVER () AS p
           FROM wholesale WHERE dataset = 'train' GROUP BY Channel),
s AS (SELECT Channel, count(*) / sum(count(*)) OVER () AS p
      FROM wholesale WHERE dataset = 'test' GROUP BY Channel)
SELECT coalesce(sum(t.p * s.p), 0.0) AS guess_accuracy FROM t JOIN s ON t.Channel = s.Channel"""


def wholesale_channel_guess_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of guessing a test customer's channel from training priors."""
    w = load(spark, base, "wholesale").select("dataset", "Channel")
    train = class_priors(w.where(F.col("dataset") == "train"), "Channel")
    test = class_priors(w.where(F.col("dataset") == "test"), "Channel")
    return guess_accuracy(train, test)


READ_WHOLESALE_VECTORS_SQL = """
SELECT customer_id, dataset,
       [Channel, Region, Fresh, Milk, Grocery, Frozen, Detergents_Paper, Delicassen] AS features
FROM wholesale
WHERE Channel IS NOT NULL AND Region IS NOT NULL AND Fresh IS NOT NULL AND Milk IS NOT NULL
  AND Grocery IS NOT NULL AND Frozen IS NOT NULL AND Detergents_Paper IS NOT NULL
  AND Delicassen IS NOT NULL"""


def read_wholesale_vectors_query(spark: SparkSession, base: str) -> DataFrame:
    """Complete customers as eight-wide vectors, with their dataset mark."""
    return read_wholesale_vectors(spark, base).accepted


WHOLESALE_INCOMPLETE_CUSTOMERS_SQL = """
SELECT *, 'missing_value' AS reason FROM wholesale
WHERE Channel IS NULL OR Region IS NULL OR Fresh IS NULL OR Milk IS NULL OR Grocery IS NULL
   OR Frozen IS NULL OR Detergents_Paper IS NULL OR Delicassen IS NULL"""


def wholesale_incomplete_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers quarantined by the vector reader for a missing value."""
    return read_wholesale_vectors(spark, base).rejected


def group_mean_centers(spark: SparkSession, base: str) -> tuple[list[list[float]], list]:
    """Per (Channel, Region) mean vector of complete training customers,
    ordered by Channel then Region.  One row per group reaches the driver."""
    vectors = read_wholesale_vectors(spark, base).accepted
    train = vectors.where(F.col("dataset") == "train")
    width = len(WHOLESALE_VALUES)
    means = (train.groupBy(F.col("features")[0].alias("Channel"),
                           F.col("features")[1].alias("Region"))
             .agg(F.array(*[F.avg(F.col("features")[i]) for i in range(width)])
                  .alias("center")))
    return collect_centers(means, "center", ["Channel", "Region"])


_GROUP_CENTERS_CTE = """
c AS (SELECT * FROM wholesale WHERE Channel IS NOT NULL AND Region IS NOT NULL
      AND Fresh IS NOT NULL AND Milk IS NOT NULL AND Grocery IS NOT NULL
      AND Frozen IS NOT NULL AND Detergents_Paper IS NOT NULL AND Delicassen IS NOT NULL),
cent AS (SELECT Channel AS cc, Region AS cr, avg(Channel) AS m1, avg(Region) AS m2,
                avg(Fresh) AS m3, avg(Milk) AS m4, avg(Grocery) AS m5, avg(Frozen) AS m6,
                avg(Detergents_Paper) AS m7, avg(Delicassen) AS m8
         FROM c WHERE dataset = 'train' GROUP BY Channel, Region),
d AS (SELECT customer_id, dataset, cc, cr,
             (Channel - m1) ^ 2 + (Region - m2) ^ 2 + (Fresh - m3) ^ 2 + (Milk - m4) ^ 2
             + (Grocery - m5) ^ 2 + (Frozen - m6) ^ 2 + (Detergents_Paper - m7) ^ 2
             + (Delicassen - m8) ^ 2 AS d2
      FROM c, cent),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                                      ORDER BY d2, cc, cr) AS rn FROM d)
         WHERE rn = 1)"""

WHOLESALE_COST_AT_GROUP_MEANS_SQL = f"""
WITH {_GROUP_CENTERS_CTE}
SELECT CAST((SELECT count(*) FROM cent) AS INTEGER) AS n_centres, count(*) AS n,
       sum(d2) AS cost FROM best"""


def wholesale_cost_at_group_means(spark: SparkSession, base: str) -> DataFrame:
    """K-means cost of every complete customer against the per-group means."""
    centers, _ = group_mean_centers(spark, base)
    vectors = read_wholesale_vectors(spark, base).accepted
    return cost_at_centers(vectors, centers).select(
        F.lit(len(centers)).cast("int").alias("n_centres"), "n", "cost")


WHOLESALE_ASSIGN_TO_GROUP_MEANS_SQL = f"""
WITH {_GROUP_CENTERS_CTE}
SELECT customer_id, cc AS channel, cr AS region, sqrt(d2) AS distance
FROM best WHERE dataset = 'test'"""


def wholesale_assign_to_group_means(spark: SparkSession, base: str) -> DataFrame:
    """Nearest per-group mean for each complete test customer."""
    centers, rows = group_mean_centers(spark, base)
    vectors = read_wholesale_vectors(spark, base).accepted
    test = vectors.where(F.col("dataset") == "test")
    return assign_to_customer_groups(test, centers, rows)


def assign_to_customer_groups(vectors: DataFrame, centers: list[list[float]],
                              rows: list) -> DataFrame:
    """customer_id with the channel, region and distance of its nearest
    group centre."""
    channels = F.array(*[F.lit(float(r["Channel"])) for r in rows])
    regions = F.array(*[F.lit(float(r["Region"])) for r in rows])
    assigned = assign_to_centers(vectors, centers)
    return assigned.select(
        "customer_id",
        F.element_at(channels, F.col("cluster") + 1).alias("channel"),
        F.element_at(regions, F.col("cluster") + 1).alias("region"),
        F.sqrt("d2").alias("distance"))
