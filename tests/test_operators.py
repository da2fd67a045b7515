"""Operators and column expressions on small hand-made tables."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableml.functions.columns import clamp, normalize_ip, utc_day
from tableml.functions.text import tag_label, tokenize
from tableml.models import anomalies
from tableml.operators import latest
from tableml.operators.latest import latest_config, latest_ratings
from tableml.operators.metrics import (
    area_under_roc,
    balanced_hit_rate,
    class_metrics,
    class_priors,
    confusion_counts,
    guess_accuracy,
    squared_error_table,
)
from tableml.operators.partitioning import spread
from tableml.operators.sampling import bernoulli_sample, hash_split, split_column
from tableml.plans import approx, ratings

T1 = datetime(2024, 1, 1, tzinfo=timezone.utc)
T2 = datetime(2024, 1, 2, tzinfo=timezone.utc)
RATING_SCHEMA = "userId bigint, movieId bigint, rating double, ts timestamp"


def test_latest_rating_rules(spark):
    # Made-up ratings: re-ratings, a NULL time, equal times and a repeat.
    rows = [(1, 1, 3.0, T1), (1, 1, 4.0, T2), (1, 1, 5.0, None),
            (2, 1, 2.0, T1), (2, 1, 4.5, T1), (2, 1, 4.5, T1),
            (3, 1, 1.0, None), (3, 1, 2.0, None)]
    want = {(1, 1): (4.0, T2), (2, 1): (4.5, T1), (3, 1): (2.0, None)}
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, RATING_SCHEMA).repartition(3)
        got = {(r.userId, r.movieId): (r.rating, r.ts) for r in latest_ratings(df).collect()}
        assert {k: (v[0], v[1] and v[1].replace(tzinfo=timezone.utc)) for k, v in got.items()} \
            == want


def test_latest_config_tie_rules(spark):
    # Made-up configuration versions of one id with tied times and NULL flags.
    rows = [(10, 1, None, 1, 7), (10, 2, 0, 1, 7), (10, 1, 0, 1, 7), (9, 9, 1, 1, 7),
            (5, None, 1, 0, 8), (5, 3, 1, 0, 8), (5, 3, 1, 0, 8)]
    df = spark.createDataFrame(rows, "modifytime int, modifyuser bigint, isopenalert int, "
                                     "isopenevent int, id bigint")
    got = {r.id: tuple(r) for r in latest_config(df).collect()}
    assert got[7] == (10, 2, 0, 1, 7)
    assert got[8] == (5, 3, 1, 0, 8)


def test_hash_split_is_stable_disjoint_and_complete(spark):
    df = spark.range(20_000).select(F.col("id"), (F.col("id") % 7).alias("g"))
    a = hash_split(df, [0.8, 0.2], seed=3, names=["train", "test"])
    b = hash_split(df.repartition(11), [0.8, 0.2], seed=3, names=["train", "test"])
    ids_a = [set(r.id for r in p.collect()) for p in a]
    ids_b = [set(r.id for r in p.collect()) for p in b]
    assert ids_a == ids_b
    assert not ids_a[0] & ids_a[1] and len(ids_a[0] | ids_a[1]) == 20_000
    assert abs(len(ids_a[0]) / 20_000 - 0.8) < 0.01
    parts = df.select(split_column(df, [0.8, 0.1, 0.1], ["a", "b", "c"], 1).alias("p"))
    counts = Counter(r.p for r in parts.collect())
    assert abs(counts["b"] / 20_000 - 0.1) < 0.01


def test_bernoulli_sample_bound(spark):
    n, p = 50_000, 0.9
    kept = bernoulli_sample(spark.range(n), p, seed=5, place=["id"]).count()
    assert abs(kept - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_clamp_keeps_null_and_nan_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (1.5,), (-0.2,), (0.4,)], "v double")
    assert [r.c for r in df.select(clamp("v").alias("c")).collect()] == [None, None, 1.0, 0.0, 0.4]


def test_normalize_ip(spark):
    # Made-up address texts for the test.
    cases = [("010.001.002.003", "10.1.2.3"), (" 192.0.2.7\t", "192.0.2.7"),
             ("2001:DB8::1", "2001:db8::1"), ("unknown", None), ("", None), (None, None),
             ("UNKNOWN", None), ("0.0.0.0", "0.0.0.0"), ("host.example", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "ip string")
    got = [r.n for r in df.select(normalize_ip("ip").alias("n")).collect()]
    assert got == [w for _, w in cases]


def test_tag_label_and_tokens(spark):
    df = spark.createDataFrame([("<javascript>",), ("<java><maven>",), ("<JAVA>",), ("",)],
                               "t string")
    loose = [r.l for r in df.select(tag_label("t").alias("l")).collect()]
    exact = [r.l for r in df.select(tag_label("t", exact=True).alias("l")).collect()]
    assert loose == [1.0, 1.0, 0.0, 0.0] and exact == [0.0, 1.0, 0.0, 0.0]
    texts = spark.createDataFrame([(" A  b\t",), (" ",), ("x",)], "s string")
    toks = [r.w for r in texts.select(tokenize("s").alias("w")).collect()]
    assert toks == [["", "a", "", "b"], [], ["x"]]


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(datetime(2024, 1, 1, 2, tzinfo=timezone.utc),)],
                                   "ts timestamp")
        assert df.select(utc_day("ts").alias("d")).first().d.isoformat() == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_metrics_on_known_cases(spark):
    # Hard predictions with TP 3, FN 2, FP 1, TN 3.
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] * 2 + [(0.0, 1.0)] + [(0.0, 0.0)] * 3
    df = spark.createDataFrame(rows, "label double, prediction double")
    assert balanced_hit_rate(df).first().auc_hard == pytest.approx(0.675)
    assert area_under_roc(df, "prediction", "label") == pytest.approx(0.675)
    conf = confusion_counts(df)
    m = {r.label: (r.precision, r.recall) for r in class_metrics(conf).collect()}
    assert m[1.0] == pytest.approx((0.75, 0.6)) and m[0.0] == pytest.approx((0.6, 0.75))
    err = squared_error_table(spark.createDataFrame([(4.0, 1.0), (2.0, 3.0)],
                                                    "rating double, prediction double")).first()
    assert (err.mse, err.rmse) == (pytest.approx(5.0), pytest.approx(math.sqrt(5.0)))


def test_guess_accuracy_matches_classes_by_value(spark):
    train = spark.createDataFrame([(0.0,)] * 5 + [(1.0,)] * 3 + [(2.0,)] * 2, "label double")
    test = spark.createDataFrame([(0.0,)] * 5 + [(2.0,)] * 5, "label double")
    got = guess_accuracy(class_priors(train), class_priors(test)).first().guess_accuracy
    assert got == pytest.approx(0.35)


def test_measures_agree_with_spark_evaluators(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

    from tableml.operators.metrics import accuracy_table

    rng = random.Random(3)
    rows = [(float(rng.randrange(3)), float(rng.randrange(3))) for _ in range(500)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df)
    assert accuracy_table(df).first().accuracy == pytest.approx(acc)
    reg = spark.createDataFrame([(rng.uniform(0, 5), rng.uniform(0, 5)) for _ in range(500)],
                                "rating double, prediction double")
    rmse = RegressionEvaluator(labelCol="rating", metricName="rmse").evaluate(reg)
    assert squared_error_table(reg).first().rmse == pytest.approx(rmse)


def test_spread_follows_its_parameter(spark):
    from tableml.operators.partitioning import spread

    one = spark.range(40_000).coalesce(1)
    assert spread(one, 5).rdd.getNumPartitions() == 5
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_spread_cuts_large_parts(spark, monkeypatch):
    monkeypatch.setattr("tableml.operators.partitioning.ROWS_PER_PART", 1000)
    rows = spark.range(0, 40_000, 1, 10)
    assert spread(rows).rdd.getNumPartitions() == 40
    assert spread(rows.repartition(50)).rdd.getNumPartitions() == 50


def test_anomalies_are_measured_in_small_parts(spark, sf0001, monkeypatch):
    measure, parts = anomalies.assign_to_centers, []
    monkeypatch.setattr("tableml.operators.partitioning.ROWS_PER_PART", 20)
    monkeypatch.setattr(anomalies, "assign_to_centers", lambda points, centers: (
        parts.append(points.rdd.getNumPartitions()) or measure(points, centers)))
    report = anomalies.connection_anomalies(spark, sf0001, k=2, iterations=1).report
    assert parts == [-(-sum(r.n for r in report.collect()) // 20)]


def test_more_than_4096_centres(spark):
    from tableml.operators.centers import assign_to_centers

    points = spark.createDataFrame([([4500.2],), ([0.0],)], "features array<double>")
    got = assign_to_centers(points, [[float(i)] for i in range(5000)]).collect()
    assert [r.cluster for r in got] == [4500, 0]


def test_confidence_and_target(spark):
    from tableml.functions.columns import preference_target, rating_confidence

    df = spark.createDataFrame([(2.5,), (3.0,), (1.0,)], "rating double")
    conf = rating_confidence("rating")
    got = [(r.c, r.t) for r in df.select(conf.alias("c"), preference_target(conf).alias("t"))
           .collect()]
    assert got == [(0.0, 0.0), (0.5, 1.0), (-1.5, 0.0)]


def test_perfect_classifier_has_no_error_in_label_space(spark):
    from tableml.operators.metrics import accuracy_table

    # Made-up labels where 1.0 is the more frequent class.
    df = spark.createDataFrame([(1.0, 1.0)] * 7 + [(0.0, 0.0)] * 3, "label double, prediction double")
    row = accuracy_table(df).first()
    assert (row.error, row.accuracy) == (0.0, 1.0)


def test_nearest_center_scan_matches_arithmetic(spark):
    from tableml.operators import centers as C

    rng = random.Random(9)
    cents = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(100)]
    cents.append(list(cents[3]))  # a repeated centre: ties go to the lower index
    pts = spark.createDataFrame([([rng.uniform(-1, 1) for _ in range(8)],) for _ in range(300)]
                                + [(cents[3],)], "features array<double>")
    scan = pts.select(C._nearest_by_scan("features", cents).alias("s")).collect()
    inline = pts.select(C.F.least(*[C.F.struct(C.squared_distance("features", c).alias("d2"),
                                               C.F.lit(i).alias("cluster"))
                                    for i, c in enumerate(cents)]).alias("s")).collect()
    for a, b in zip(scan, inline):
        assert a.s.cluster == b.s.cluster and a.s.d2 == pytest.approx(b.s.d2)
    assert scan[-1].s.cluster == 3


def test_large_rating_tables_are_cut_into_more_parts(spark, monkeypatch):
    monkeypatch.setattr(latest, "ROWS_PER_PART", 10)
    df = spark.range(300).select((F.col("id") % 90).alias("userId"), (F.col("id") % 3).alias("movieId"),
                                 F.lit(3.0).alias("rating"), F.timestamp_seconds("id").alias("ts"))
    current = latest_ratings(df)
    assert current.rdd.getNumPartitions() == 30
    assert current.count() == 90


@pytest.mark.parametrize("query", [ratings.genre_rating_stats, ratings.movie_year_rating_stats, ratings.top_rated_movies,
                                   approx.approx_rating_median_per_genre])
def test_parts_of_current_ratings_are_not_merged(spark, sf0001, monkeypatch, query):
    monkeypatch.setattr(latest, "ROWS_PER_PART", 2000)
    result = query(spark, sf0001)
    result.collect()
    assert "REPARTITION_BY_NUM" in result._jdf.queryExecution().executedPlan().toString()
