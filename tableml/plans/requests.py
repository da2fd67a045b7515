"""Coverage of recommendation requests by the rating data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.sources.tables import load, read_requests, read_valid_ratings

REQUEST_COVERAGE_SQL = """
WITH v AS (SELECT userId, movieId FROM ratings WHERE rating BETWEEN 0.5 AND 5.0),
u AS (SELECT DISTINCT userId FROM v),
m AS (SELECT movieId FROM v UNION SELECT movieId FROM movies),
r AS (SELECT *, CASE WHEN movieId IS NOT NULL THEN 'pair'
                     WHEN n IS NOT NULL THEN 'topn' ELSE 'invalid' END AS kind
      FROM rec_requests)
SELECT kind, count(*) AS requests,
       count(*) FILTER (WHERE userId NOT IN (SELECT userId FROM u)) AS unknown_user,
       count(*) FILTER (WHERE kind = 'pair' AND movieId NOT IN (SELECT movieId FROM m))
         AS unknown_movie,
       count(*) FILTER (WHERE kind = 'topn' AND n <= 0) AS bad_n
FROM r GROUP BY kind"""


def request_kind(movie_id: str = "movieId", n: str = "n") -> F.Column:
    """'pair' when a movie is named, else 'topn' when n is given, else
    'invalid'."""
    return (F.when(F.col(movie_id).isNotNull(), F.lit("pair"))
            .when(F.col(n).isNotNull(), F.lit("topn"))
            .otherwise(F.lit("invalid")))


def request_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Requests per kind, and how many name an unknown user or movie or a
    non-positive n.

    Known users and movies are reduced to distinct ids (with partial
    aggregation) before being matched to requests by left joins.
    """
    valid = read_valid_ratings(spark, base)
    users = valid.select("userId").distinct().withColumn("_user_known", F.lit(True))
    movies = (valid.select("movieId")
              .unionByName(load(spark, base, "movies").select("movieId"))
              .distinct().withColumn("_movie_known", F.lit(True)))
    reqs = read_requests(spark, base).withColumn("kind", request_kind())
    # Requests that name no movie stay out of the join by movie, where they would
    # all share the null key.
    by_user = reqs.join(users, "userId", "left")
    flagged = (by_user.where("movieId is not null").join(movies, "movieId", "left")
               .unionByName(by_user.where("movieId is null").withColumn("_movie_known", F.lit(None).cast("boolean"))))
    user_unknown = F.col("_user_known").isNull()
    movie_unknown = (F.col("kind") == "pair") & F.col("_movie_known").isNull()
    bad_n = (F.col("kind") == "topn") & (F.col("n") <= 0)
    return flagged.groupBy("kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(user_unknown.cast("long")).alias("unknown_user"),
        F.sum(movie_unknown.cast("long")).alias("unknown_movie"),
        F.sum(bad_n.cast("long")).alias("bad_n"))
