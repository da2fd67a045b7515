"""Land-cover questions: class shares and the majority-per-area baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableml.operators.metrics import (
    class_metrics,
    class_priors,
)
from tableml.sources.tables import LAND_FEATURES, load, read_land_cells

AREAS = ["wilderness_area1", "wilderness_area2", "wilderness_area3", "wilderness_area4"]

_BASELINE_CTE = """
v AS (SELECT wilderness_area1 AS a1, wilderness_area2 AS a2, wilderness_area3 AS a3,
             wilderness_area4 AS a4, CAST(cover_type - 1 AS DOUBLE) AS label
      FROM land_cells WHERE cover_type BETWEEN 1 AND 7),
c AS (SELECT a1, a2, a3, a4, label, count(*) AS n FROM v GROUP BY ALL),
m AS (SELECT a1, a2, a3, a4, label AS prediction FROM (
        SELECT *, row_number() OVER (PARTITION BY a1, a2, a3, a4 ORDER BY n DESC, label) AS rn
        FROM c) WHERE rn = 1),
p AS (SELECT v.label, m.prediction FROM v JOIN m
      ON v.a1 = m.a1 AND v.a2 = m.a2 AND v.a3 = m.a3 AND v.a4 = m.a4),
conf AS (SELECT label, prediction, count(*) AS n FROM p GROUP BY ALL)"""


def area_baseline(land_cells: DataFrame) -> DataFrame:
    """``label, prediction, n``: counts of the rows with cover_type in 1..7,
    where the prediction is the most frequent class of the row's wilderness
    area (ties to the smaller class).

    The rows are counted per area and class first; only those counts are
    shuffled.
    """
    rows = (land_cells.where(F.col("cover_type").between(1, 7))
            .select(*AREAS, (F.col("cover_type") - 1).cast("double").alias("label")))
    counts = rows.groupBy(*AREAS, "label").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy(*AREAS).orderBy(F.desc("n"), F.asc("label"))
    majority = counts.withColumn("prediction", F.first("label").over(
        first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return majority.groupBy("label", "prediction").agg(F.sum("n").alias("n"))


LAND_COVER_BASELINE_CONFUSION_SQL = f"WITH {_BASELINE_CTE} SELECT * FROM conf"


def land_cover_baseline_confusion(spark: SparkSession, base: str) -> DataFrame:
    return area_baseline(load(spark, base, "land_cells"))


LAND_COVER_BASELINE_CLASS_METRICS_SQL = f"""
WITH {_BASELINE_CTE},
cls AS (SELECT label AS k FROM conf UNION SELECT prediction FROM conf),
tp AS (SELECT label AS k, sum(n) AS n FROM conf WHERE label = prediction GROUP BY 1),
pp AS (SELECT prediction AS k, sum(n) AS n FROM conf GROUP BY 1),
aa AS (SELECT label AS k, sum(n) AS n FROM conf GROUP BY 1)
SELECT cls.k AS label,
       CASE WHEN coalesce(pp.n, 0) = 0 THEN 0.0 ELSE coalesce(tp.n, 0) / pp.n END AS precision,
       CASE WHEN coalesce(aa.n, 0) = 0 THEN 0.0 ELSE coalesce(tp.n, 0) / aa.n END AS recall
FROM cls LEFT JOIN tp ON cls.k = tp.k LEFT JOIN pp ON cls.k = pp.k
LEFT JOIN aa ON cls.k = aa.k"""


def land_cover_baseline_class_metrics(spark: SparkSession, base: str) -> DataFrame:
    return class_metrics(area_baseline(load(spark, base, "land_cells")))


LAND_COVER_BASELINE_ACCURACY_SQL = f"""
WITH {_BASELINE_CTE}
SELECT count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN label <> prediction THEN 1.0 ELSE 0.0 END) AS error
FROM p"""


def land_cover_baseline_accuracy(spark: SparkSession, base: str) -> DataFrame:
    right = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0))
    return (area_baseline(load(spark, base, "land_cells"))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), (right / F.sum("n")).alias("accuracy"))
            .withColumn("error", 1 - F.col("accuracy")))


LAND_COVER_CLASS_PRIORS_SQL = """
SELECT CAST(cover_type - 1 AS DOUBLE) AS label,
       count(*) / sum(count(*)) OVER () AS p
FROM land_cells WHERE cover_type BETWEEN 1 AND 7 GROUP BY cover_type ORDER BY label"""


def land_cover_class_priors(spark: SparkSession, base: str) -> DataFrame:
    """Share of each cover class (label = cover_type - 1), in class order."""
    return class_priors(read_land_cells(spark, base).accepted.select("label"))


def read_land_cells_query(spark: SparkSession, base: str) -> DataFrame:
    """Zero-based cover label and the 54-wide feature array."""
    return read_land_cells(spark, base).accepted


READ_LAND_CELLS_SQL = (
    "SELECT CAST(cover_type - 1 AS DOUBLE) AS label, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in LAND_FEATURES)
    + "] AS features FROM land_cells WHERE cover_type BETWEEN 1 AND 7")


LAND_CELL_REJECTS_SQL = """
SELECT *, 'cover_type' AS reason FROM land_cells
WHERE cover_type IS NULL OR cover_type NOT BETWEEN 1 AND 7"""


def land_cell_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Land cells quarantined for a cover type outside 1..7."""
    return read_land_cells(spark, base).rejected
