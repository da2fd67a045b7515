"""Quality scores by their accuracy on documents that were not learnt from."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tableml.llm.quality import FEATURES, RIDGE, STATISTICS, document_quality, fit_quality, isotonic, score_quality, text_statistics


def test_statistics():
    got = text_statistics(pa.array(["Ab  c1.\n", None, "", " ", "a | a | a | a |", "é" * 10]))
    assert got.shape == (6, len(STATISTICS)) and not got[1:4].any()
    row = dict(zip(STATISTICS, got[0]))
    assert row["upper"] == 1 / 8 and row["white space"] == 3 / 8 and row["word length"] == 2.5
    bars = dict(zip(STATISTICS, got[4]))
    assert bars["words without letters"] == 0.5 and bars["distinct words"] == 2 / 8 and bars["distinct word triples"] == 2 / 6


def test_isotonic():
    values, means = isotonic(np.arange(5.0), np.array([0, 1, 0, 1, 1]), np.ones(5))
    assert np.allclose(means, [0, 0.5, 1]) and np.allclose(values, [0, 1.5, 3.5])


def test_without_labels_and_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 3), (1, None, 4), (None, "", 5)], "doc_id long, text string, Score int")
    labels = spark.createDataFrame([(9, 1), (1, None), (None, 0)], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()] == [0.5] * 3
    model = fit_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert all(0 <= r.score <= 1 for r in score_quality(docs, model).collect())
    assert score_quality(docs.limit(0), model).count() == 0


def test_weights_equal_a_direct_solution(spark):
    """Sums of partitions against least squares over all rows at once; labels other than 0 and 1 don't count."""
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(["a", "Bc,", "def", "1 |", "ghij."], rng.integers(0, 30)))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    label = {i: float(i % 3 == 0) for i, _ in rows}
    marks = [(i, 5.0 if i % 10 == 7 else None if i % 10 == 8 else y) for i, y in label.items()]
    model = fit_quality(docs, spark.createDataFrame(marks, "doc_id long, quality double"))
    learnt = [r for r in docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(4)) != 0).collect() if r.doc_id % 10 not in (7, 8)]
    z = model.fourier(text_statistics(pa.array([r.text for r in learnt])))
    # The penalty as rows of its own; the constant has none.
    penalty = np.sqrt(RIDGE * len(z)) * np.eye(FEATURES + 1)[:-1]
    y = np.concatenate([[label[r.doc_id] for r in learnt], np.zeros(FEATURES)])
    assert np.allclose(model.weights, np.linalg.lstsq(np.vstack([z, penalty]), y, rcond=None)[0], atol=1e-6)


@pytest.mark.parametrize("folder,least", [("sf0.1", 0.93), ("odd", 0.85)])
def test_held_out_accuracy(spark, data_root, folder, least):
    path = f"{data_root}/{folder}"
    out = document_quality(spark, path)
    assert out.count() == spark.read.parquet(f"{path}/documents.parquet").count()
    rows = out.where("held_out").join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").collect()
    good, bad = (np.array([r.score for r in rows if r.quality == q]) for q in (1, 0))
    area = np.mean([(good > b).mean() + (good == b).mean() / 2 for b in bad])
    right = np.mean([r.predicted == r.quality for r in rows])
    print(len(rows), "area", area, "accuracy", right, "good kept", (good >= 0.5).mean(), "bad dropped", (bad < 0.5).mean())
    assert right >= least
