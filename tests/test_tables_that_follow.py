"""Stored tables that follow their source, samples and lists of own length."""

import shutil
import tempfile
from collections import Counter

import pytest
from comparing import assert_same_rows, duck, rows_of_spark
from pyspark.sql import functions as F

from tableml.models.anomalies import connection_anomalies
from tableml.models.store import table_location
from tableml.operators.partitioning import shuffle_parts
from tableml.plans import similar
from tableml.plans.config import CONFIG_HISTORY_SQL, append_to_config, config_history, config_latest_by_id, config_upsert, upsert
from tableml.plans.ingest import SOURCES, ingested, training_sources_ingest
from tableml.plans.ratings import rating_sample
from tableml.plans.similar import SIMILAR_MOVIES_SQL, common_users, similar_movies_table
from tableml.sources.folders import list_children
from tableml.sources.tables import load, read_config, read_valid_ratings


def test_sample_does_not_depend_on_splits_or_values(spark, sf001):
    folder = tempfile.mkdtemp(prefix="sample-")
    ratings = load(spark, sf001, "ratings").where("rating between 0.5 and 5").limit(3000)
    ratings.unionByName(ratings).coalesce(1).write.option("parquet.block.size", 4096).parquet(f"{folder}/ratings.parquet")
    whole = rows_of_spark(rating_sample(spark, folder))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        assert rating_sample(spark, folder).rdd.getNumPartitions() > 1
        assert rows_of_spark(rating_sample(spark, folder)) == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert 1 in Counter(whole).values()  # one of two exact repeats is kept


def test_append_follows_its_source(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="config-")
    shutil.copyfile(f"{sf0001}/behavior_config.parquet", f"{folder}/behavior_config.parquet")
    log = read_config(spark, folder)
    batch, n = log.limit(2), log.count()
    assert [append_to_config(spark, folder, batch, "b1").count() for _ in range(2)] == [n + 2, n + 2]
    log.unionByName(log.limit(5)).coalesce(1).write.parquet(f"{folder}/more")
    part = next(f for f in list_children(spark, f"{folder}/more") if f.endswith(".parquet"))
    shutil.copyfile(f"{folder}/more/{part}", f"{folder}/behavior_config.parquet")
    assert append_to_config(spark, folder, batch, "b1").count() == n + 7


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_is_stored_once(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    merged = rows_of_spark(config_upsert(spark, base))
    assert merged == rows_of_spark(config_latest_by_id(spark, base))
    table = table_location(spark, "config_current", base, ("behavior_config",))
    versions = list_children(spark, table)
    assert len(versions) == 2
    assert rows_of_spark(upsert(spark, table, read_config(spark, base))) == merged and list_children(spark, table) == versions


def test_pairs_of_chunks_are_all_pairs(spark):
    liked = spark.createDataFrame([(u, m) for u in range(4) for m in range(u, 23, u + 1)], "userId long, movieId long")
    rows = liked.collect()
    want = Counter((a.movieId, b.movieId) for a in rows for b in rows if a.userId == b.userId and a.movieId < b.movieId)
    for chunk in (1, 5, 100):
        assert {(r.a, r.b): r.n_common for r in common_users(liked, chunk).collect()} == want


def test_many_pairs_of_movies_are_made_in_more_parts(spark, sf0001, monkeypatch):
    whole, width = rows_of_spark(similar_movies_table(spark, sf0001)), spark.conf.get("spark.sql.shuffle.partitions")
    ratings = read_valid_ratings(spark, sf0001)
    n = Counter(r.userId for r in ratings.where("rating > 2.5").collect())
    monkeypatch.setattr(similar, "PAIRS_PER_PART", 500)
    parts = similar.pair_parts(ratings)
    assert parts == sum(x * (x - 1) // 2 for x in n.values()) // 500 + 1 > int(width)
    with shuffle_parts(spark, parts):
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(parts)
    assert rows_of_spark(similar_movies_table(spark, sf0001)) == whole
    assert spark.conf.get("spark.sql.shuffle.partitions") == width


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sources_are_stored_once(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    report = rows_of_spark(training_sources_ingest(spark, base))
    assert len(report) == 10 and rows_of_spark(training_sources_ingest(spark, base)) == report
    for source in SOURCES:
        rows, stored = load(spark, base, source), ingested(spark, base, source)
        assert rows.count() == sum(n for s, _, n in report if s == source) == stored.accepted.count() + stored.rejected.count()
        assert stored.rejected.drop("reason").exceptAll(rows).count() == 0
        for part in ("accepted", "rejected"):
            assert len(list_children(spark, table_location(spark, f"{source}_{part}", base, (source,)))) == 1


def test_anomalies_are_mostly_attacks(spark, data_root):
    run = connection_anomalies(spark, f"{data_root}/sf0.1")
    report = {r.label: r for r in run.report.collect()}
    normal = report["normal."]
    assert normal.n_flagged <= 0.012 * normal.n
    shares = [r.n_flagged / r.n for label, r in report.items() if label != "normal." and r.n >= 100]
    assert sum(shares) / len(shares) >= 0.7
    assert run.flagged.count() == sum(r.n_flagged for r in report.values())
    assert run.flagged.agg(F.min("distance")).first()[0] > run.threshold
