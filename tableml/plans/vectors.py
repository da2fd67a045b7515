"""Labelled points and four-measurement specimens as model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableml.sources.tables import read_labeled_vectors, read_measurements

READ_LABELED_VECTORS_SQL = """
WITH w AS (SELECT len(features) AS w FROM vectors GROUP BY 1
           ORDER BY count(*) DESC, w LIMIT 1)
SELECT vec_id, label, features FROM vectors, w
WHERE label IN (0.0, 1.0) AND len(features) = w.w
  AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x)))"""


def read_labeled_vectors_query(spark: SparkSession, base: str) -> DataFrame:
    """Points with a 0/1 label and exactly the common width of finite values."""
    return read_labeled_vectors(spark, base).accepted


def labeled_vector_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Refused points with the first failing reason: label, width or value."""
    return read_labeled_vectors(spark, base).rejected


READ_MEASUREMENTS_SQL = """
SELECT CAST(f0 AS DOUBLE) AS f0, CAST(f1 AS DOUBLE) AS f1, CAST(f2 AS DOUBLE) AS f2,
       CAST(f3 AS DOUBLE) AS f3, CAST(label AS DOUBLE) AS label FROM measurements"""


def read_measurements_query(spark: SparkSession, base: str) -> DataFrame:
    """Every specimen, repeats kept, as five doubles."""
    return read_measurements(spark, base)


LABELED_VECTOR_REJECTS_SQL = """
WITH w AS (SELECT len(features) AS w FROM vectors GROUP BY 1
           ORDER BY count(*) DESC, w LIMIT 1),
r AS (SELECT vec_id, label, features,
             CASE WHEN label IS NULL OR label NOT IN (0.0, 1.0) THEN 'label'
                  WHEN features IS NULL OR len(features) <> w.w THEN 'width'
                  WHEN list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x)))
                  THEN 'value' END AS reason
      FROM vectors, w)
SELECT * FROM r WHERE reason IS NOT NULL"""
