"""Questions over network connection records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableml.sources.tables import CONNECTION_FEATURES, load, read_connections

CONNECTION_LABEL_HISTOGRAM_SQL = """
SELECT label, count(*) AS n FROM connections GROUP BY label ORDER BY n DESC, label"""


def connection_label_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Rows per exact label, largest first."""
    conns = load(spark, base, "connections").select("label")
    return (conns.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("label")))


CONNECTION_LABEL_INDEX_SQL = """
SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS INTEGER) AS idx
FROM connections GROUP BY label"""


def label_index(df: DataFrame, label: str = "label") -> DataFrame:
    """0 for the most frequent label, then 1, ...; equal counts by label.

    The window runs over the grouped labels (one row per class).
    """
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.asc("label"))
    return counts.select("label", (F.row_number().over(order) - 1).cast("int").alias("idx"))


def connection_label_index(spark: SparkSession, base: str) -> DataFrame:
    return label_index(load(spark, base, "connections").select("label"))


CONNECTION_DUPLICATE_RECORDS_SQL = """
WITH g AS (SELECT *, count(*) AS c FROM connections GROUP BY ALL)
SELECT label, sum(c) AS n_rows, count(*) AS n_distinct, sum(c) - count(*) AS n_repeats
FROM g GROUP BY label"""


def connection_duplicate_records(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct records and verbatim repeats per label.

    Records are grouped on all 42 fields (NULLs equal), with partial
    aggregation before the shuffle, so flood traffic that repeats one
    record collapses in the map tasks.
    """
    conns = load(spark, base, "connections")
    per_record = conns.groupBy(*conns.columns).agg(F.count(F.lit(1)).alias("c"))
    return per_record.groupBy("label").agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("c") - F.count(F.lit(1))).alias("n_repeats"))


CONNECTION_FEATURE_PROFILE_SQL = """
SELECT label, count(*) AS n, avg(duration) AS mean_duration,
       avg(src_bytes) AS mean_src_bytes, avg(dst_bytes) AS mean_dst_bytes,
       max("count") AS max_count,
       avg(CASE WHEN serror_rate IS NULL THEN NULL
                WHEN serror_rate > 0.5 THEN 1.0 ELSE 0.0 END) AS syn_error_share
FROM connections GROUP BY label"""


def connection_feature_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per label: rows, mean duration and bytes, largest count, and the share
    of rows with a SYN error rate above one half."""
    conns = load(spark, base, "connections")
    syn = (F.when(F.col("serror_rate").isNull(), F.lit(None).cast("double"))
           .when(F.col("serror_rate") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))
    return conns.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("duration").alias("mean_duration"),
        F.avg("src_bytes").alias("mean_src_bytes"),
        F.avg("dst_bytes").alias("mean_dst_bytes"),
        F.max("count").alias("max_count"),
        F.avg(syn).alias("syn_error_share"))


def read_connections_query(spark: SparkSession, base: str) -> DataFrame:
    """Connection records as 38 numeric features and the label."""
    return read_connections(spark, base).accepted


READ_CONNECTIONS_SQL = (
    "SELECT " + ", ".join(f'"{c}"' for c in CONNECTION_FEATURES) + ", label FROM connections "
    "WHERE " + " AND ".join(f'"{c}" IS NOT NULL' for c in CONNECTION_FEATURES))


CONNECTION_REJECTS_SQL = (
    "SELECT protocol_type, service, flag, "
    + ", ".join(f'"{c}"' for c in CONNECTION_FEATURES)
    + ", label, 'null_feature' AS reason FROM connections WHERE "
    + " OR ".join(f'"{c}" IS NULL' for c in CONNECTION_FEATURES))


def connection_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Connection records quarantined for a NULL numeric field."""
    return read_connections(spark, base).rejected
