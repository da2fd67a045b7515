"""Invariants of the model jobs: sizes, laws of the fitted models and the
quality floors the planted labels make reachable."""

from __future__ import annotations

import gc
import math
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableml.models import classify, cluster
from tableml.sources.tables import (
    read_labeled_vectors,
    read_measurements,
    read_posts,
    read_wholesale_vectors,
)


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_post_classifier_quality(spark, sf01):
    report = classify.post_tag_classifier_job(spark, sf01).first()
    parsed = read_posts(spark, sf01).accepted.count()
    assert report.n_train + report.n_test == parsed
    assert report.auc_score >= 0.75
    assert report.auc_hard <= report.auc_score + 0.05
    scored = classify.score_new_posts(spark, sf01)
    assert scored.count() == parsed
    bad = scored.where(F.abs(F.col("probability") - 1 / (1 + F.exp(-F.col("score")))) > 1e-9)
    assert bad.count() == 0


def test_measurement_forest(spark, sf01):
    run = classify.measurement_forest(spark, sf01)
    preds = run.predictions.collect()
    labels = {r.label for r in read_measurements(spark, sf01).collect()}
    assert all(r.predicted_label in labels for r in preds)
    total = read_measurements(spark, sf01).count()
    assert abs(len(preds) / total - 0.2) < 0.05
    assert np.mean([r.predicted_label == r.label for r in preds]) >= 0.85
    err = run.error.first()
    assert err.error == pytest.approx(1 - np.mean([r.predicted_label == r.label for r in preds]))
    rules = run.rules.collect()
    assert {r.tree for r in rules} == set(range(5))
    assert all((r.feature is None) == r.is_leaf for r in rules)


def test_connection_forest(spark, sf01):
    run = classify.connection_forest(spark, sf01)
    acc = run.error.first().accuracy
    assert acc >= 0.8
    train_labels = {r.label for r in run.predictions.select("label").distinct().collect()}
    predicted = {r.predicted_label for r in run.predictions.select("predicted_label")
                 .distinct().collect()}
    assert predicted <= train_labels | set(run.model.stages[0].labels)


def test_land_cover_tree(spark, sf01):
    run = classify.land_cover_tree(spark, sf01)
    metrics = run.class_metrics.collect()
    assert [r.label for r in metrics] == [float(c) for c in range(7)]
    assert all(0 <= r.precision <= 1 and 0 <= r.recall <= 1 for r in metrics)
    conf = run.confusion.collect()
    n = sum(r.n for r in conf)
    acc = sum(r.n for r in conf if r.label == r.prediction) / n
    assert acc >= 0.45
    assert acc > run.guess_accuracy.first().guess_accuracy
    grid = run.grid.collect()
    assert len(grid) == 8
    accs = [r.accuracy for r in grid]
    assert accs == sorted(accs, reverse=True)


def test_svm_training_error(spark, sf01):
    row = classify.svm_training_error_job(spark, sf01).first()
    assert row.n == read_labeled_vectors(spark, sf01).accepted.count()
    assert 0 <= row.training_error <= 0.2


def _mean_cost(points):
    x = np.array(points)
    return float(((x - x.mean(axis=0)) ** 2).sum())


def test_dense_kmeans_laws(spark, sf01):
    run = cluster.dense_kmeans(spark, sf01, k=3)
    rows = run.clusters.collect()
    pts = [r.features for r in read_labeled_vectors(spark, sf01).accepted.collect()]
    assert [r.cluster for r in rows] == [0, 1, 2]
    assert sum(r.n for r in rows) == len(pts)
    centers = np.array([r.center for r in rows])
    d2 = ((np.array(pts)[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assert run.cost == pytest.approx(d2.min(axis=1).sum(), rel=1e-9)
    assert run.cost <= _mean_cost(pts)
    sizes = np.bincount(d2.argmin(axis=1), minlength=3)
    assert list(sizes) == [r.n for r in rows]


def test_wholesale_sweep_and_segments(spark, sf01):
    sweep = cluster.wholesale_k_sweep(spark, sf01, ks=(3, 5, 8), iterations=10).collect()
    train = [r.features for r in read_wholesale_vectors(spark, sf01).accepted
             .where("dataset = 'train'").collect()]
    assert [r.k for r in sweep] == [3, 5, 8]
    assert all(0 < r.cost <= _mean_cost(train) for r in sweep)
    run = cluster.wholesale_segments(spark, sf01, with_elbow=False)
    centers = np.array([r.center for r in run.centers.orderBy("cluster").collect()])
    test = {r.customer_id: r.features for r in read_wholesale_vectors(spark, sf01).accepted
            .where("dataset = 'test'").collect()}
    got = run.assignments.collect()
    assert {r.customer_id for r in got} == set(test)
    for r in got:
        d2 = ((centers - np.array(test[r.customer_id])) ** 2).sum(axis=1)
        assert d2[r.cluster] <= d2.min() * (1 + 1e-12)


def test_connection_kmeans_laws(spark, sf01):
    run = cluster.connection_kmeans(spark, sf01, k=4, iterations=10)
    rows = run.clusters.collect()
    assert len(rows) == 4 and all(len(r.center) == 38 for r in rows)
    pts = [r.features for r in cluster.connection_points(spark, sf01).collect()]
    assert sum(r.n for r in rows) == len(pts)
    assert run.cost <= _mean_cost(pts)


def test_centers_long(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0])],
                                  "cluster int, center array<double>")
    rows = sorted(tuple(r) for r in cluster.centers_long(table).collect())
    assert rows == [(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 1, 4.0)]
