"""Database tables through JDBC: whole tables, pushed-down queries and
appends.

Reads of large tables should name a numeric ``partition_column`` with its
bounds, so Spark opens ``num_partitions`` connections that each read one
range; without it a table is read through a single connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def read_table(spark: SparkSession, url: str, table: str,
               properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A whole table with the schema the database reports."""
    reader = _reader(spark, url, properties).option("dbtable", table)
    if partition_column:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("partition_column needs lower, upper and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_query(spark: SparkSession, url: str, sql: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    """The result of ``sql`` computed inside the database (for example an
    aggregate), so only its rows travel."""
    return _reader(spark, url, properties).option("query", sql).load()


def count_in_source(spark: SparkSession, url: str, table: str, column: str,
                    alias: str = "n", properties: dict[str, str] | None = None,
                    quote: str = '"') -> DataFrame:
    """One row: the number of non-NULL values of ``column``, counted by the
    database.  The value is the aggregate itself, not a count of rows.

    ``quote`` delimits identifiers (a backtick for MySQL without ANSI
    quotes); Spark creates tables with quoted column names, so they keep
    their case.
    """
    col, out = f"{quote}{column}{quote}", f"{quote}{alias}{quote}"
    return read_query(spark, url, f"SELECT COUNT({col}) AS {out} FROM {table}", properties)


def append(df: DataFrame, url: str, table: str,
           properties: dict[str, str] | None = None) -> None:
    """Append the rows of ``df`` to ``table`` (created if missing); existing
    rows are never updated."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
