"""Relational queries against their DuckDB statements, on the regular tables
and on the small tables with nulls, repeats and dirty values."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, duck
from tableml.plans import (
    botnet,
    catalog,
    config,
    connections,
    land,
    ratings,
    requests,
    vectors,
    wholesale,
)

CASES = [
    (ratings.ratings_latest_per_pair, ratings.RATINGS_LATEST_PER_PAIR_SQL),
    (ratings.top_rated_movies, ratings.TOP_RATED_MOVIES_SQL),
    (ratings.genre_rating_stats, ratings.GENRE_RATING_STATS_SQL),
    (ratings.user_activity_profile, ratings.USER_ACTIVITY_PROFILE_SQL),
    (ratings.ratings_per_day, ratings.RATINGS_PER_DAY_SQL),
    (ratings.movie_rating_histogram, ratings.MOVIE_RATING_HISTOGRAM_SQL),
    (ratings.rating_confidences, ratings.RATING_CONFIDENCES_SQL),
    (ratings.movie_mean_baseline_rmse, ratings.MOVIE_MEAN_BASELINE_RMSE_SQL),
    (ratings.implicit_baseline_rmse, ratings.IMPLICIT_BASELINE_RMSE_SQL),
    (ratings.ratings_summary, ratings.RATINGS_SUMMARY_SQL),
    (ratings.read_ratings_query, ratings.READ_RATINGS_SQL),
    (ratings.ratings_rejects, ratings.RATINGS_REJECTS_SQL),
    (ratings.movie_lookup_by_id, ratings.MOVIE_LOOKUP_BY_ID_SQL),
    (ratings.movie_count_by_id, ratings.MOVIE_COUNT_BY_ID_SQL),
    (connections.connection_label_histogram, connections.CONNECTION_LABEL_HISTOGRAM_SQL),
    (connections.connection_label_index, connections.CONNECTION_LABEL_INDEX_SQL),
    (connections.connection_duplicate_records, connections.CONNECTION_DUPLICATE_RECORDS_SQL),
    (connections.connection_feature_profile, connections.CONNECTION_FEATURE_PROFILE_SQL),
    (land.land_cover_baseline_confusion, land.LAND_COVER_BASELINE_CONFUSION_SQL),
    (land.land_cover_baseline_class_metrics, land.LAND_COVER_BASELINE_CLASS_METRICS_SQL),
    (land.land_cover_baseline_accuracy, land.LAND_COVER_BASELINE_ACCURACY_SQL),
    (land.land_cover_class_priors, land.LAND_COVER_CLASS_PRIORS_SQL),
    (wholesale.wholesale_spend_by_channel_region,
     wholesale.WHOLESALE_SPEND_BY_CHANNEL_REGION_SQL),
    (wholesale.wholesale_channel_guess_accuracy,
     wholesale.WHOLESALE_CHANNEL_GUESS_ACCURACY_SQL),
    (wholesale.wholesale_cost_at_group_means, wholesale.WHOLESALE_COST_AT_GROUP_MEANS_SQL),
    (wholesale.wholesale_assign_to_group_means,
     wholesale.WHOLESALE_ASSIGN_TO_GROUP_MEANS_SQL),
    (config.config_latest_by_id, config.CONFIG_LATEST_BY_ID_SQL),
    (config.config_upsert, config.CONFIG_UPSERT_SQL),
    (botnet.botnet_distinct_ips, botnet.BOTNET_DISTINCT_IPS_SQL),
    (botnet.botnet_feed_value, botnet.BOTNET_FEED_VALUE_SQL),
    (botnet.botnet_ip_count_job, botnet.BOTNET_IP_COUNT_JOB_SQL),
    (requests.request_coverage, requests.REQUEST_COVERAGE_SQL),
    (connections.read_connections_query, connections.READ_CONNECTIONS_SQL),
    (land.read_land_cells_query, land.READ_LAND_CELLS_SQL),
    (wholesale.read_wholesale_vectors_query, wholesale.READ_WHOLESALE_VECTORS_SQL),
    (vectors.read_labeled_vectors_query, vectors.READ_LABELED_VECTORS_SQL),
    (vectors.read_measurements_query, vectors.READ_MEASUREMENTS_SQL),
    (catalog.movie_catalog_job, catalog.MOVIE_CATALOG_JOB_SQL),
    (vectors.labeled_vector_rejects, vectors.LABELED_VECTOR_REJECTS_SQL),
    (ratings.movie_year_rating_stats, ratings.MOVIE_YEAR_RATING_STATS_SQL),
    (connections.connection_rejects, connections.CONNECTION_REJECTS_SQL),
    (land.land_cell_rejects, land.LAND_CELL_REJECTS_SQL),
    (wholesale.wholesale_incomplete_customers, wholesale.WHOLESALE_INCOMPLETE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(query(spark, base), duck(base), sql)
