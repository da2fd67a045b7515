"""Physical plans of the relational queries: no Python evaluation, filters
pushed into the Parquet scan, only the needed columns read, and no join of
per-movie statistics back to every rating."""

from __future__ import annotations

import pytest

from tableml.plans import approx, botnet, config, connections, land, ratings, requests
from tableml.plans import wholesale

QUERIES = [
    ratings.ratings_latest_per_pair, ratings.top_rated_movies, ratings.genre_rating_stats,
    ratings.user_activity_profile, ratings.ratings_per_day, ratings.movie_rating_histogram,
    ratings.movie_mean_baseline_rmse, ratings.implicit_baseline_rmse, ratings.ratings_summary,
    ratings.ratings_split, ratings.movie_lookup_by_id,
    
    connections.connection_duplicate_records, connections.connection_feature_profile,
    land.land_cover_baseline_confusion, wholesale.wholesale_assign_to_group_means,
    config.config_latest_by_id, botnet.botnet_distinct_ips, requests.request_coverage,
    approx.approx_rating_median_per_genre, approx.approx_src_bytes_quantiles,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rating_validation_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = plan_of(ratings.ratings_summary(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(userId), IsNotNull(movieId), IsNotNull(rating), " \
           "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)]" in plan
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double>" in plan


def test_point_lookup_is_pushed(spark, sf001):
    plan = plan_of(ratings.movie_lookup_by_id(spark, sf001, 42))
    assert "EqualTo(movieId,42)" in plan


def test_per_movie_errors_need_no_join(spark, sf001):
    for query in (ratings.movie_mean_baseline_rmse, ratings.implicit_baseline_rmse):
        plan = plan_of(query(spark, sf001))
        assert "Join" not in plan


def test_current_ratings_use_hash_aggregation_without_sort(spark, sf001):
    plan = plan_of(ratings.ratings_latest_per_pair(spark, sf001))
    assert "SortAggregate" not in plan and "Sort " not in plan
    assert plan.count("Exchange") == 1


def test_top_k_ranks_before_joining_titles(spark, sf001):
    plan = plan_of(ratings.top_rated_movies(spark, sf001))
    assert "TakeOrderedAndProject(limit=10" in plan
