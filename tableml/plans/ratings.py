"""Relational questions over the ratings table and the movie catalogue.

Every query starts from validated ratings (ids present, rating in
[0.5, 5.0]); the validation predicates reach the Parquet scan as pushed
filters.  Aggregations are written so Spark can combine partially before
each shuffle: distinct counts per group are done as two grouped steps (by
group and value, then by group) instead of ``countDistinct`` inside a
grouping, and per-movie statistics that would otherwise need a join back
to every row are derived from per-movie sums.  One movie holds a tenth of
all rows, so nothing here shuffles raw rows by movie; the one raw-row
shuffle, for the current rating of each pair, is keyed by (user, movie).

The ``*_SQL`` constants state each exact result in DuckDB SQL over views
named after the tables; the test suite compares the queries with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableml.functions.columns import (
    clamp,
    preference_target,
    rating_confidence,
    utc_day,
)
from tableml.operators.latest import latest_ratings
from tableml.operators.sampling import bernoulli_sample, split_column
from tableml.sources.tables import (
    RATING_COLUMNS,
    load,
    read_ratings,
    read_valid_ratings,
)

_VALID = "rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0"
_LATEST_CTE = f"""latest AS (
  SELECT userId, movieId, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId
                                 ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
    FROM ratings WHERE {_VALID}) WHERE rn = 1)"""


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movieId, genre) pairs from the '|'-joined genre strings of
    every catalogue row."""
    return (movies.where(F.col("genres").isNotNull())
            .select("movieId", F.explode(F.split("genres", r"\|", -1)).alias("genre"))
            .distinct())


# --------------------------------------------------------------------------

RATINGS_LATEST_PER_PAIR_SQL = f"WITH {_LATEST_CTE} SELECT * FROM latest"


def ratings_latest_per_pair(spark: SparkSession, base: str) -> DataFrame:
    """Current rating of every (user, movie) pair, as an upsert leaves it."""
    return latest_ratings(read_valid_ratings(spark, base))


TOP_RATED_MOVIES_SQL = f"""
WITH {_LATEST_CTE},
per AS (SELECT movieId, count(*) AS n_ratings, avg(rating) AS avg_rating
        FROM latest GROUP BY movieId HAVING count(*) >= 50),
titles AS (SELECT movieId, min(title) AS title FROM movies GROUP BY movieId),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC,
                                               per.movieId) AS INTEGER) AS rank,
                  per.movieId, titles.title, n_ratings, avg_rating
           FROM per LEFT JOIN titles ON per.movieId = titles.movieId)
SELECT * FROM ranked WHERE rank <= 10"""


def top_rated_movies(spark: SparkSession, base: str, min_count: int = 50,
                     k: int = 10) -> DataFrame:
    """The ``k`` best-rated movies with at least ``min_count`` current
    ratings, with their catalogue title.

    Ranking happens before the title lookup, so the join touches only
    ``k`` rows; the top-k itself is a per-partition take-ordered.
    """
    latest = latest_ratings(read_valid_ratings(spark, base))
    per_movie = (latest.groupBy("movieId")
                 .agg(F.count(F.lit(1)).alias("n_ratings"),
                      F.avg("rating").alias("avg_rating"))
                 .where(F.col("n_ratings") >= min_count))
    top = per_movie.orderBy(F.desc("avg_rating"), F.desc("n_ratings"),
                            F.asc("movieId")).limit(k)
    titles = (load(spark, base, "movies").groupBy("movieId")
              .agg(F.min("title").alias("title")))
    order = Window.orderBy(F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movieId"))
    return (top.join(titles, "movieId", "left")
            .select(F.row_number().over(order).cast("int").alias("rank"),
                    "movieId", "title", "n_ratings", "avg_rating"))


GENRE_RATING_STATS_SQL = f"""
WITH {_LATEST_CTE},
g AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre
      FROM movies WHERE genres IS NOT NULL)
SELECT genre, count(DISTINCT latest.movieId) AS n_movies, count(*) AS n_ratings,
       avg(rating) AS avg_rating
FROM latest JOIN g ON latest.movieId = g.movieId GROUP BY genre"""


def genre_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Rating volume and mean per genre.

    Current ratings are reduced to one row per movie before meeting the
    genre table, so the join carries movies, not ratings.
    """
    latest = latest_ratings(read_valid_ratings(spark, base))
    per_movie = latest.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    genres = movie_genres(load(spark, base, "movies"))
    return (per_movie.join(genres, "movieId")
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.sum("n").alias("n_ratings"),
                 (F.sum("s") / F.sum("n")).alias("avg_rating")))


USER_ACTIVITY_PROFILE_SQL = f"""
SELECT userId, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies,
       avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE {_VALID} GROUP BY userId"""


def user_activity_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per user: ratings, distinct movies, mean rating, first and last time."""
    valid = read_valid_ratings(spark, base)
    per_pair = valid.groupBy("userId", "movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
        F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    return per_pair.groupBy("userId").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"))


RATINGS_PER_DAY_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_ratings,
       count(DISTINCT userId) AS n_users, avg(rating) AS avg_rating
FROM ratings WHERE {_VALID} AND ts IS NOT NULL GROUP BY 1"""


def ratings_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Ratings per UTC calendar day of the event time; late rows count in
    the day they happened."""
    valid = read_valid_ratings(spark, base).where(F.col("ts").isNotNull())
    per_user_day = (valid.groupBy(utc_day("ts").alias("day"), "userId")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    return per_user_day.groupBy("day").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"))


MOVIE_RATING_HISTOGRAM_SQL = f"""
SELECT movieId, rating, count(*) AS n FROM ratings WHERE {_VALID} GROUP BY 1, 2"""


def movie_rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Rows per (movie, star value) that occurs."""
    return (read_valid_ratings(spark, base).groupBy("movieId", "rating")
            .agg(F.count(F.lit(1)).alias("n")))


RATING_CONFIDENCES_SQL = f"""
SELECT userId, movieId, rating - 2.5 AS confidence,
       CASE WHEN rating - 2.5 > 0 THEN 1.0 ELSE 0.0 END AS target
FROM ratings WHERE {_VALID}"""


def rating_confidences(spark: SparkSession, base: str) -> DataFrame:
    """Implicit-feedback confidence and 0/1 preference target per rating."""
    conf = rating_confidence("rating")
    return read_valid_ratings(spark, base).select(
        "userId", "movieId", conf.alias("confidence"),
        preference_target(conf).alias("target"))


MOVIE_MEAN_BASELINE_RMSE_SQL = f"""
WITH v AS (SELECT movieId, rating FROM ratings WHERE {_VALID}),
m AS (SELECT movieId, avg(rating) AS mu FROM v GROUP BY movieId)
SELECT count(*) AS n, avg((rating - mu) * (rating - mu)) AS mse,
       sqrt(avg((rating - mu) * (rating - mu))) AS rmse
FROM v JOIN m ON v.movieId = m.movieId"""


def movie_mean_baseline_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Error of predicting each rating by its movie's mean rating.

    The squared error around a movie's own mean is that movie's count times
    its population variance, so one grouped pass with a numerically stable
    variance gives the total: no join of per-movie means back to each row.
    """
    per_movie = read_valid_ratings(spark, base).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("rating").alias("v"))
    return (per_movie.agg(F.sum("n").alias("n"),
                          (F.sum(F.col("n") * F.col("v")) / F.sum("n")).alias("mse"))
            .withColumn("rmse", F.sqrt("mse")))


IMPLICIT_BASELINE_RMSE_SQL = f"""
WITH v AS (SELECT movieId, rating - 2.5 AS c,
                  CASE WHEN rating - 2.5 > 0 THEN 1.0 ELSE 0.0 END AS t
           FROM ratings WHERE {_VALID}),
m AS (SELECT movieId, greatest(least(avg(c), 1.0), 0.0) AS p FROM v GROUP BY movieId)
SELECT count(*) AS n, sqrt(avg((p - t) * (p - t))) AS rmse
FROM v JOIN m ON v.movieId = m.movieId"""


def implicit_baseline_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted RMSE of a clamped per-movie mean confidence against 0/1
    targets.

    With p a movie's clamped score and t in {0, 1}, the movie's squared
    error is n*p^2 - 2*p*T + T (T = sum of targets), so per-movie sums
    suffice and no row is joined back.
    """
    conf = rating_confidence("rating")
    per_movie = read_valid_ratings(spark, base).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(conf).alias("raw"),
        F.sum(preference_target(conf)).alias("t"))
    p = clamp("raw", 0.0, 1.0)
    err = F.col("n") * p * p - F.lit(2.0) * p * F.col("t") + F.col("t")
    return (per_movie.agg(F.sum("n").alias("n"), F.sum(err).alias("sse"))
            .select("n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse")))


RATINGS_SUMMARY_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT userId) AS n_users,
       count(DISTINCT movieId) AS n_movies
FROM ratings WHERE {_VALID}"""


def ratings_summary(spark: SparkSession, base: str) -> DataFrame:
    """Ratings, distinct users and distinct movies, in one aggregation."""
    return read_valid_ratings(spark, base).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("userId").alias("n_users"),
        F.countDistinct("movieId").alias("n_movies"))


READ_RATINGS_SQL = f"SELECT userId, movieId, rating, ts FROM ratings WHERE {_VALID}"


def read_ratings_query(spark: SparkSession, base: str) -> DataFrame:
    """Accepted rating rows, values unchanged."""
    return read_ratings(spark, base).accepted


RATINGS_REJECTS_SQL = """
SELECT userId, movieId, rating, ts,
       CASE WHEN rating IS NULL THEN 'null_rating' ELSE 'out_of_range' END AS reason
FROM ratings WHERE rating IS NULL OR NOT (rating BETWEEN 0.5 AND 5.0)"""


def ratings_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Refused rating rows with the reason, for a quarantine table."""
    return read_ratings(spark, base).rejected


def ratings_split(spark: SparkSession, base: str,
                  weights: tuple[float, ...] = (0.8, 0.2), seed: int = 42) -> DataFrame:
    """Every valid rating with its part, 'train' or 'test'.

    The part comes from a seeded hash of the row, so it is the same for any
    partitioning, row order or retry.
    """
    valid = read_valid_ratings(spark, base).select(*RATING_COLUMNS)
    names = ["train", "test"] if len(weights) == 2 else [f"part{i}" for i in range(len(weights))]
    return valid.withColumn("part", split_column(valid, weights, names, seed))


def rating_sample(spark: SparkSession, base: str, fraction: float = 0.9,
                  seed: int = 42) -> DataFrame:
    """Bernoulli sample of valid ratings, each row kept independently."""
    return bernoulli_sample(read_valid_ratings(spark, base), fraction, seed)


# --------------------------------------------------------------------------
# catalogue

MOVIE_LOOKUP_BY_ID_SQL = "SELECT movieId, title, genres FROM movies WHERE movieId = 500"


def movie_lookup_by_id(spark: SparkSession, base: str, movie_id: int = 500) -> DataFrame:
    """Every catalogue row with the given id (the filter reaches the scan)."""
    movies = load(spark, base, "movies").select("movieId", "title", "genres")
    return movies.where(F.col("movieId") == F.lit(movie_id))


MOVIE_COUNT_BY_ID_SQL = "SELECT movieId, count(*) AS n FROM movies GROUP BY movieId"


def movie_count_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows per movie id; repeats show as n > 1."""
    movies = load(spark, base, "movies").select("movieId")
    return movies.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"))


def movie_preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """A first look at ``n`` catalogue rows; which rows is not specified."""
    return load(spark, base, "movies").select("movieId", "title", "genres").limit(n)


# --------------------------------------------------------------------------
# release years

MOVIE_YEAR_RATING_STATS_SQL = f"""
WITH {_LATEST_CTE},
y AS (SELECT movieId, min(CAST(regexp_extract_all(title, '\\((\\d{{4}})\\)', 1)[-1] AS INTEGER))
                 AS year
      FROM movies WHERE len(regexp_extract_all(title, '\\((\\d{{4}})\\)', 1)) > 0
      GROUP BY movieId)
SELECT year, count(DISTINCT latest.movieId) AS n_movies, count(*) AS n_ratings,
       avg(rating) AS avg_rating
FROM latest JOIN y ON latest.movieId = y.movieId GROUP BY year"""


def release_years(movies: DataFrame) -> DataFrame:
    """movieId and release year: the last four-digit number in parentheses
    of the title ('Name, The (1994)'), the smallest over a movie's
    catalogue rows; movies whose titles carry none are left out."""
    years = F.regexp_extract_all("title", F.lit(r"\((\d{4})\)"), 1)
    return (movies.select("movieId", F.try_element_at(years, F.lit(-1)).cast("int").alias("year"))
            .where(F.col("year").isNotNull())
            .groupBy("movieId").agg(F.min("year").alias("year")))


def movie_year_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Rated movies, current ratings and mean rating per release year.

    Ratings are reduced to one row per movie before meeting the catalogue.
    """
    latest = latest_ratings(read_valid_ratings(spark, base))
    per_movie = latest.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    years = release_years(load(spark, base, "movies"))
    return (per_movie.join(years, "movieId").groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("n").alias("n_ratings"),
                 (F.sum("s") / F.sum("n")).alias("avg_rating")))
