"""Questions over the botnet address feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableml.functions.columns import normalize_ip
from tableml.operators.quantiles import grouped_median
from tableml.sources.tables import load, read_botnet

_NORMALIZED_CTE = r"""
t AS (SELECT *, regexp_replace(ip, '^\s+|\s+$', '', 'g') AS s FROM kb_botnet),
a AS (SELECT feed, reported_at,
             CASE WHEN regexp_matches(s, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
                  THEN array_to_string(list_transform(string_split(s, '.'),
                         lambda g: coalesce(nullif(ltrim(g, '0'), ''), '0')), '.')
                  WHEN strpos(s, ':') > 0 THEN lower(s) END AS ip
      FROM t)"""

BOTNET_DISTINCT_IPS_SQL = f"""
WITH {_NORMALIZED_CTE}
SELECT ip, count(*) AS n_reports, count(DISTINCT feed) AS n_feeds,
       min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM a WHERE ip IS NOT NULL GROUP BY ip"""


def normalized_reports(spark: SparkSession, base: str) -> DataFrame:
    """Reports with a usable address, the address in canonical text."""
    reports = read_botnet(spark, base)
    return (reports.select(normalize_ip("ip").alias("ip"), "feed", "reported_at")
            .where(F.col("ip").isNotNull()))


def botnet_distinct_ips(spark: SparkSession, base: str) -> DataFrame:
    """Per normalised address: reports, distinct feeds, first and last report."""
    per_feed = (normalized_reports(spark, base).groupBy("ip", "feed")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min("reported_at").alias("lo"), F.max("reported_at").alias("hi")))
    return per_feed.groupBy("ip").agg(
        F.sum("n").alias("n_reports"),
        F.count(F.lit(1)).alias("n_feeds"),
        F.min("lo").alias("first_reported"),
        F.max("hi").alias("last_reported"))


BOTNET_FEED_VALUE_SQL = f"""
WITH {_NORMALIZED_CTE},
f AS (SELECT feed, ip, min(reported_at) AS seen_at FROM a WHERE ip IS NOT NULL GROUP BY feed, ip),
g AS (SELECT feed, count(*) OVER (PARTITION BY ip) AS n_feeds,
             (epoch_us(seen_at) - epoch_us(min(seen_at) OVER (PARTITION BY ip))) / 3.6e9 AS hours
      FROM f)
SELECT feed, count(*) AS n_ips, count(*) FILTER (n_feeds = 1) AS n_only,
       count(*) FILTER (n_feeds > 1 AND hours = 0) AS n_first,
       median(hours) FILTER (n_feeds > 1) AS median_lag_hours
FROM g GROUP BY feed"""


def botnet_feed_value(spark: SparkSession, base: str) -> DataFrame:
    """What each feed adds: its addresses, those that no other feed has, shared ones
    that none reported earlier, and the median hours by which it reports shared
    ones after the first feed.

    Reports are reduced to a feed's first one of each address before feeds are
    compared, so an address brings at most one row for each feed together.
    """
    first = normalized_reports(spark, base).groupBy("ip", "feed").agg(F.min(F.unix_micros("reported_at")).alias("at"))
    address = Window.partitionBy("ip")
    seen = first.select("feed", (F.count("*").over(address) > 1).alias("shared"),
                        ((F.col("at") - F.min("at").over(address)) / 3.6e9).alias("hours"))
    counts = seen.groupBy("feed").agg(F.count("*").alias("n_ips"), F.count_if(~F.col("shared")).alias("n_only"),
                                      F.count_if(F.col("shared") & (F.col("hours") == 0)).alias("n_first"))
    return (counts.join(grouped_median(seen.where("shared"), ["feed"], "hours"), "feed", "left")
            .withColumnRenamed("median", "median_lag_hours"))


BOTNET_IP_COUNT_JOB_SQL = "SELECT count(ip) AS n_ip FROM kb_botnet"


def botnet_ip_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Entries that carry an address (ip not NULL), as the aggregate's value.

    Only the ``ip`` column is read; for a database source the same count is
    pushed into the source query (see ``sources.jdbc.read_query``).
    """
    return load(spark, base, "kb_botnet").agg(F.count("ip").alias("n_ip"))
