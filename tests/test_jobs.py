"""Table-writing jobs and the laws of splits, samples and merges."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from comparing import rows_of_spark
from tableml.models.classify import measurement_forest
from tableml.plans import catalog, config, ratings
from tableml.sources.tables import read_config, read_ratings


def test_catalog_job_writes_registers_and_fails_on_null_id(spark, odd, sf001):
    table = catalog.movie_catalog_job(spark, sf001)
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    assert Counter(rows_of_spark(table)) == Counter(rows_of_spark(movies))
    some_id = movies.first().movieId
    via_sql = catalog.lookup_in_catalog(spark, some_id)
    assert Counter(rows_of_spark(via_sql)) == Counter(
        rows_of_spark(movies.where(F.col("movieId") == some_id)))
    # A made-up catalogue with a NULL id.
    bad = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([(1, "A (1990)", "Drama"), (None, "B", "Comedy")],
                          "movieId bigint, title string, genres string") \
        .write.parquet(os.path.join(bad, "movies.parquet"))
    with pytest.raises(Exception):
        catalog.write_catalog(spark, bad, os.path.join(bad, "out"))


def test_append_batch_is_idempotent(spark, odd):
    table = tempfile.mkdtemp(prefix="cfg-")
    existing = read_config(spark, odd)
    config.append_batch(spark, table, existing, "initial")
    # Made-up configuration rows for the test.
    batch = spark.createDataFrame([(6, 1, 1, 1, 4), (7, 2, 2, 2, 5)],
                                  "modifytime int, modifyuser bigint, isopenalert int, "
                                  "isopenevent int, id bigint")
    once = Counter(rows_of_spark(config.append_batch(spark, table, batch, "b1")))
    twice = Counter(rows_of_spark(config.append_batch(spark, table, batch, "b1")))
    assert once == twice
    assert sum(once.values()) == existing.count() + 2
    assert sorted(config.applied_batches(spark, table)) == ["b1", "initial"]


def test_upsert_merge_is_idempotent_and_equals_newest(spark, odd):
    log = read_config(spark, odd)
    cut = config.UPSERT_CUTOFF
    merged = config.config_upsert(spark, odd)
    again = config.merge_newest(merged, log.where(F.col("modifytime") >= cut))
    assert rows_of_spark(merged) == rows_of_spark(again)
    assert rows_of_spark(merged) == rows_of_spark(config.config_latest_by_id(spark, odd))


def test_ratings_split_laws(spark, sf001):
    parts = ratings.ratings_split(spark, sf001)
    valid = read_ratings(spark, sf001).accepted
    assert Counter(rows_of_spark(parts.drop("part"))) == Counter(rows_of_spark(valid))
    n = parts.count()
    share = parts.where("part = 'train'").count() / n
    assert abs(share - 0.8) < 0.01
    again = ratings.ratings_split(spark, sf001).repartition(7)
    assert Counter(rows_of_spark(parts)) == Counter(rows_of_spark(again))


def test_rating_sample_bound(spark, sf001):
    n = read_ratings(spark, sf001).accepted.count()
    got = ratings.rating_sample(spark, sf001, 0.9, seed=11)
    assert abs(got.count() - 0.9 * n) <= 4 * math.sqrt(n * 0.9 * 0.1) + 1
    assert rows_of_spark(got) == rows_of_spark(ratings.rating_sample(spark, sf001, 0.9, seed=11))


def test_forest_rules_describe_every_tree(spark, sf001):
    run = measurement_forest(spark, sf001)
    rules = run.rules.collect()
    forest = run.model.stages[2]
    assert len(rules) == sum(t.numNodes for t in forest.trees)
    for r in rules:
        if r.is_leaf:
            assert r.feature is None and r.left is None
        else:
            assert r.feature in ("f0", "f1", "f2", "f3") and r.threshold is not None


@pytest.mark.parametrize("job", ["ratings_ingest", "posts_ingest", "measurement_forest",
                                 "dense_kmeans", "als_holdout", "land_cover_tree"])
def test_batch_jobs_write_every_report(spark, sf0001, job):
    from tableml import jobs
    out = tempfile.mkdtemp(prefix="reports-")
    paths = jobs.run(spark, job, sf0001, out)
    assert paths
    for path in paths.values():
        assert os.path.exists(os.path.join(path, "_SUCCESS"))
        spark.read.parquet(path).count()


def test_movie_preview_is_a_sub_multiset(spark, odd):
    movies = spark.read.parquet(f"{odd}/movies.parquet")
    got = Counter(rows_of_spark(ratings.movie_preview(spark, odd, 10)))
    assert sum(got.values()) == min(10, movies.count())
    everything = Counter(rows_of_spark(movies))
    assert all(everything[row] >= n for row, n in got.items())


def test_kept_model_is_keyed_by_its_input(spark, sf0001):
    import shutil

    from tableml.models.store import model_path

    copy = tempfile.mkdtemp(prefix="input-")
    shutil.copyfile(f"{sf0001}/ratings.parquet", f"{copy}/ratings.parquet")
    before = model_path(spark, "als_tuned", copy, ("ratings",))
    assert model_path(spark, "als_tuned", copy, ("ratings",)) == before
    # A changed input (here: another file in the table's place) gets a new key.
    shutil.copyfile(f"{sf0001}/movies.parquet", f"{copy}/ratings.parquet")
    assert model_path(spark, "als_tuned", copy, ("ratings",)) != before
