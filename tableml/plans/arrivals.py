"""Daily rating figures, as published when a day closed and as they stand now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.functions.columns import is_valid_rating, utc_day
from tableml.models.store import table_location
from tableml.sources.folders import write_version
from tableml.sources.tables import load

LATENESS_DAYS = 2  # after its end a day stays open for so long
_DAY = 86_400_000_000  # microseconds

DAILY_RESTATEMENT_SQL = """
WITH counted AS (
  SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM rating_arrivals
  WHERE ts IS NOT NULL AND rating BETWEEN 0.5 AND 5.0),
timed AS (SELECT *, arrived_at AT TIME ZONE 'UTC' < day + INTERVAL 3 DAY AS in_time FROM counted),
published AS (SELECT day, count(*) AS n, avg(rating) AS mean,
                     count(*) - count(DISTINCT (userId, movieId, rating, ts)) AS n_repeats
              FROM timed WHERE in_time GROUP BY day),
once AS (SELECT day, rating, bool_or(in_time) AS in_time FROM timed GROUP BY day, userId, movieId, rating, ts),
final AS (SELECT day, count(*) FILTER (NOT in_time) AS n_late, count(*) AS n, avg(rating) AS mean FROM once GROUP BY day)
SELECT day, coalesce(p.n, 0) AS n_published, p.mean AS avg_published, coalesce(n_repeats, 0) AS n_repeats,
       n_late, f.n AS n_final, f.mean AS avg_final
FROM final f LEFT JOIN published p USING (day)
WHERE day + INTERVAL 3 DAY <= (SELECT max(arrived_at AT TIME ZONE 'UTC') FROM counted)"""


def daily_restatement(arrivals: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """For every closed UTC day: what was published when it closed, how many
    repeated deliveries that held, what came too late, and the right figures.

    A day closes ``lateness_days`` after its end; it is closed if a delivery came
    at that moment or later.  Deliveries with equal user, movie, rating and time
    are one rating.  They are brought together first, so a busy day reaches its
    row as partial sums.
    """
    counted = arrivals.where(F.col("ts").isNotNull() & is_valid_rating("rating"))
    closing = (F.unix_date(utc_day("ts")) + 1 + lateness_days) * F.lit(_DAY)
    once = (counted.groupBy("userId", "movieId", "rating", "ts")
            .agg(F.count_if(F.unix_micros("arrived_at") < closing).alias("n_in_time")))
    n_published = F.sum("n_in_time")
    days = once.groupBy(utc_day("ts").alias("day")).agg(
        n_published.alias("n_published"),
        F.try_divide(F.sum(F.col("rating") * F.col("n_in_time")), n_published).alias("avg_published"),
        (n_published - F.count_if(F.col("n_in_time") > 0)).alias("n_repeats"),
        F.count_if(F.col("n_in_time") == 0).alias("n_late"),
        F.count("*").alias("n_final"), F.avg("rating").alias("avg_final"))
    latest = counted.agg(F.unix_micros(F.max("arrived_at")).alias("latest"))  # one row
    return (days.crossJoin(latest).where((F.unix_date("day") + 1 + lateness_days) * F.lit(_DAY) <= F.col("latest"))
            .drop("latest"))


def daily_restatement_table(spark: SparkSession, base: str) -> DataFrame:
    """The restated days, written as the next version of their table."""
    days = daily_restatement(load(spark, base, "rating_arrivals"))
    return spark.read.parquet(write_version(days, table_location(spark, "daily_ratings_restated", base)))
