"""Partition counts: of inputs that iterative fits read many times, and of shuffles
that grow faster than their input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_PART = 1 << 18  # rows that a task of a fit reads at a time


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` dealt evenly over ``partitions``.  By default they are as many as the
    session runs tasks at once, or more for a large table, so that no task reads many
    rows; an input that has so many parts keeps them and is not shuffled."""
    if partitions is None:
        partitions = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_PART))
        if df.rdd.getNumPartitions() >= partitions:
            return df
    return df.repartition(partitions)


@contextmanager
def shuffle_parts(spark: SparkSession, least: int) -> Iterator[None]:
    """For what runs inside, shuffles of the session have ``least`` parts or more."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(int(before), least)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
