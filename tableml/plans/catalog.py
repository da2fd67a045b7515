"""The movie catalogue as a clean, named table for later jobs and SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableml.models.store import table_location
from tableml.sources.folders import write_version
from tableml.sources.tables import read_movies

CATALOG_VIEW = "movies"

MOVIE_CATALOG_JOB_SQL = "SELECT movieId, title, genres FROM movies"


def write_catalog(spark: SparkSession, base: str, table_dir: str,
                  view: str = CATALOG_VIEW) -> DataFrame:
    """Validate the catalogue (a NULL movieId fails the job), write it as a
    new version of the Parquet table in ``table_dir`` (readers see the
    newest complete version), and register the written table under
    ``view`` for SQL.

    Rows are carried exactly as given: repeated ids and rows stay, titles
    are never split.  The table is sorted by id within its files, so
    lookups by id skip row groups through Parquet statistics.
    """
    movies = read_movies(spark, base)
    path = write_version(movies.sortWithinPartitions("movieId"), table_dir)
    table = spark.read.parquet(path)
    table.createOrReplaceTempView(view)
    return table


def movie_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    """The written catalogue, read back from its table."""
    return write_catalog(spark, base, table_location(spark, "movie_catalog", base))


def lookup_in_catalog(spark: SparkSession, movie_id: int, view: str = CATALOG_VIEW) -> DataFrame:
    """Catalogue rows with the given id, through SQL over the registered view."""
    return spark.sql(f"SELECT movieId, title, genres FROM {view} WHERE movieId = :id",
                     args={"id": movie_id})
