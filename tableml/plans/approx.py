"""Approximate summaries that stay cheap over the whole history.

Each is a single grouped aggregation with mergeable partial states
(HyperLogLog++ sketches, quantile summaries, partial counts), so map
tasks reduce their rows before the shuffle and a hot key costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableml.operators.latest import latest_ratings
from tableml.plans.botnet import normalized_reports
from tableml.plans.ratings import movie_genres
from tableml.sources.tables import load, read_valid_ratings

# Relative standard error targets of the distinct-count sketches.
USERS_PER_MOVIE_RSD = 0.02
IPS_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_per_movie(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++ sketch per movie)."""
    valid = read_valid_ratings(spark, base)
    return valid.groupBy("movieId").agg(
        F.approx_count_distinct("userId", USERS_PER_MOVIE_RSD).cast("bigint").alias("est_users"))


def approx_rating_median_per_genre(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th-percentile current rating per genre.

    Ratings are first reduced to counts per (movie, star value), a table
    no larger than movies times rating values, which is what meets the
    genre table; each genre's percentiles are then read off its cumulative
    histogram, so the returned values are exact occurring ratings.
    """
    latest = latest_ratings(read_valid_ratings(spark, base))
    per_value = latest.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("c"))
    genres = movie_genres(load(spark, base, "movies"))
    hist = (per_value.join(genres, "movieId")
            .groupBy("genre", "rating").agg(F.sum("c").alias("c")))
    by_genre = Window.partitionBy("genre")
    upto = by_genre.orderBy("rating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (hist.withColumn("cum", F.sum("c").over(upto))
           .withColumn("n", F.sum("c").over(by_genre)))

    def first_reaching(q: float) -> F.Column:
        return F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * q), F.col("rating")))

    return cum.groupBy("genre").agg(first_reaching(0.5).alias("p50"),
                                    first_reaching(0.9).alias("p90"))


def approx_top_movies(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most-rated movies with their rating counts.

    Counts come from one partially aggregated grouping and are exact, which
    meets any error bound; the top-k is a per-partition take-ordered.
    """
    valid = read_valid_ratings(spark, base)
    counts = valid.groupBy("movieId").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.desc("est_count"), F.asc("movieId")).limit(k)


def approx_distinct_ips(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct normalised addresses per feed, plus a row with a
    NULL feed for all feeds together (a rollup over one sketch per feed)."""
    reports = normalized_reports(spark, base)
    return reports.rollup("feed").agg(
        F.approx_count_distinct("ip", IPS_RSD).cast("bigint").alias("est_ips"))


def approx_src_bytes_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of bytes sent per label."""
    conns = load(spark, base, "connections").where(F.col("src_bytes").isNotNull())
    q = F.percentile_approx("src_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return conns.groupBy("label").agg(q.alias("q")).select(
        "label", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))
