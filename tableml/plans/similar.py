"""Movies liked by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableml.models.store import table_location
from tableml.operators.latest import latest_ratings
from tableml.operators.partitioning import shuffle_parts
from tableml.sources.folders import write_version
from tableml.sources.tables import read_valid_ratings

LIKED_ABOVE = 2.5
CHUNK = 256  # movies of one user that are paired with as many at a time
PAIRS_PER_PART = 1 << 23  # pairs of one user's movies that one task makes, or counts

SIMILAR_MOVIES_SQL = """
WITH latest AS (
  SELECT userId, movieId, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
    FROM ratings WHERE rating BETWEEN 0.5 AND 5.0) WHERE rn = 1),
liked AS (SELECT userId, movieId FROM latest WHERE rating > 2.5),
n AS (SELECT movieId, count(*) AS n FROM liked GROUP BY movieId),
pairs AS (SELECT a.movieId, b.movieId AS other, count(*) AS n_common
          FROM liked a JOIN liked b ON a.userId = b.userId AND a.movieId <> b.movieId
          GROUP BY ALL HAVING count(*) >= 5),
scored AS (SELECT p.movieId, other, n_common, n_common / (l.n + r.n - n_common) AS similarity
           FROM pairs p JOIN n l ON l.movieId = p.movieId JOIN n r ON r.movieId = other)
SELECT * FROM (
  SELECT movieId, CAST(row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, n_common DESC, other) AS INTEGER) AS rank,
         other AS similar_movieId, n_common, similarity FROM scored) WHERE rank <= 10"""


def pair_parts(ratings: DataFrame) -> int:
    """Parts that keep the pairs of movies liked by one user within a task's memory."""
    n = F.count("*").cast("double")
    sizes = ratings.where(F.col("rating") > LIKED_ABOVE).groupBy("userId").agg((n * (n - 1) / 2).alias("pairs"))
    return int((sizes.agg(F.sum("pairs")).first()[0] or 0) // PAIRS_PER_PART) + 1


def common_users(liked: DataFrame, chunk: int = CHUNK, parts: int = 1) -> DataFrame:
    """``a, b, n_common`` with a < b: users who like both movies.

    A user's movies are cut into chunks, and pairs of chunks are dealt out anew.
    So the many pairs of a very active user are made by many tasks, and those of
    popular movies are counted before the shuffle by pair.  Blocks of pairs are small
    on disk, so if they need several ``parts``, these are named by number, and adaptive
    execution does not merge them.
    """
    width = int(liked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = liked.groupBy("userId").agg(F.sort_array(F.collect_list("movieId")).alias("movies")).where(F.size("movies") > 1)
    last = F.floor((F.size("movies") - 1) / chunk).cast("int")
    firsts = lists.select("userId", "movies", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
    blocks = firsts.select("userId", "i", F.explode(F.sequence("i", "last")).alias("j"),
                           F.slice("movies", F.col("i") * chunk + 1, chunk).alias("left"), "movies")
    blocks = (blocks.select("userId", "i", "j", "left", F.slice("movies", F.col("j") * chunk + 1, chunk).alias("right"))
              .repartition(*([max(parts, width)] if parts > 1 else []), "userId", "i", "j"))
    return (blocks.select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b")).where("a < b")
            .groupBy("a", "b").agg(F.count("*").alias("n_common")))


def similar_movies(ratings: DataFrame, k: int = 10, min_common: int = 5, parts: int = 1) -> DataFrame:
    """The ``k`` movies most similar to each one by the users who like both, as a
    share of those who like at least one; exact for every pair with at least
    ``min_common`` common users.  Pairs are made in ``parts`` parts at least."""
    liked = latest_ratings(ratings).where(F.col("rating") > LIKED_ABOVE).select("userId", "movieId")
    n = liked.groupBy("movieId").agg(F.count("*").alias("n"))
    often = liked.join(n.where(F.col("n") >= min_common).select("movieId"), "movieId", "left_semi")
    pairs = (common_users(often, parts=parts).where(F.col("n_common") >= min_common)
             .join(n.select(F.col("movieId").alias("a"), F.col("n").alias("n_a")), "a")
             .join(n.select(F.col("movieId").alias("b"), F.col("n").alias("n_b")), "b")
             .select("a", "b", "n_common", (F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common"))).alias("similarity")))
    both = F.explode(F.array(F.struct(F.col("a").alias("movieId"), F.col("b").alias("similar_movieId")),
                             F.struct(F.col("b").alias("movieId"), F.col("a").alias("similar_movieId"))))
    order = Window.partitionBy("movieId").orderBy(F.desc("similarity"), F.desc("n_common"), "similar_movieId")
    return (pairs.select(both.alias("p"), "n_common", "similarity").select("p.*", "n_common", "similarity")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("movieId", "rank", "similar_movieId", "n_common", "similarity"))


def similar_movies_table(spark: SparkSession, base: str, k: int = 10, min_common: int = 5) -> DataFrame:
    """Lists for 'others also liked', written as the next version of their table."""
    ratings = read_valid_ratings(spark, base)
    parts = pair_parts(ratings)
    lists = similar_movies(ratings, k, min_common, parts)
    with shuffle_parts(spark, parts):
        path = write_version(lists, table_location(spark, "similar_movies", base))
    return spark.read.parquet(path)
