"""Classifier jobs: text logistic regression, random forests, decision trees
and a linear SVM, all on ``pyspark.ml``.

Splits come from seeded row hashes (``operators.sampling``), so they are
reproducible across partitionings and retries.  Inputs that a fit reads
repeatedly are persisted for the fit and released afterwards.  Metrics
are aggregations over the scored rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, Tokenizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.functions.text import NUM_TERM_BUCKETS, tag_label
from tableml.models.store import kept_name, latest_model_path, save_model
from tableml.models.sweep import DEFAULT_PARALLELISM, sweep
from tableml.operators.metrics import (
    accuracy_table,
    area_under_roc,
    balanced_hit_rate,
    class_metrics,
    class_priors,
    confusion_counts,
    guess_accuracy,
)
from tableml.operators.partitioning import spread
from tableml.operators.sampling import hash_split, split_column, stratified_key_draw
from tableml.session import work_dir
from tableml.sources.tables import (
    CONNECTION_FEATURES,
    read_connections,
    read_labeled_vectors,
    read_land_cells,
    read_measurements,
    read_posts,
)

SEED = 42


# --------------------------------------------------------------------------
# text classifier


def text_pipeline(max_iter: int = 30, reg: float = 0.02,
                  num_features: int = NUM_TERM_BUCKETS) -> Pipeline:
    """Lower-case words, raw hashed term counts (no weighting), then binary
    logistic regression on ``Label``."""
    return Pipeline(stages=[
        Tokenizer(inputCol="Text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        LogisticRegression(featuresCol="features", labelCol="Label",
                           maxIter=max_iter, regParam=reg),
    ])


def score_posts(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Id, score (margin for label 1), probability and 0/1 prediction."""
    scored = model.transform(posts)
    margin = vector_to_array("rawPrediction")[1]
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    keep = [c for c in ("Id", "Label") if c in posts.columns]
    return scored.select(*keep, margin.alias("score"), prob.alias("probability"),
                         F.when(prob > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
                         .alias("prediction"))


@dataclass
class TextClassifierRun:
    model: PipelineModel
    report: DataFrame


def post_tag_classifier(spark: SparkSession, base: str, fraction: float = 0.9,
                        seed: int = SEED, max_iter: int = 30,
                        reg: float = 0.02) -> TextClassifierRun:
    """Parse the dump, label posts by the 'java' substring, hold out a
    stratified tenth by id, train, and measure the area under ROC.

    The fitted model is saved so later scoring reuses it.
    """
    posts = read_posts(spark, base).accepted
    labelled = posts.withColumn("Label", tag_label("Tags"))
    drawn = stratified_key_draw("Id", "Label", fraction, seed)
    parted = labelled.withColumn("train", drawn).persist()
    try:
        train = parted.where("train")
        test = parted.where("NOT train")
        model = text_pipeline(max_iter, reg).fit(train)
        save_model(spark, model, kept_name("post_tag_classifier", fraction, seed, max_iter, reg), base, ("post_lines",))
        scored = score_posts(model, test).persist()
        try:
            counts = parted.agg(F.sum(F.col("train").cast("long")).alias("n_train"),
                                F.sum((~F.col("train")).cast("long")).alias("n_test")).first()
            auc = area_under_roc(scored, "score", "Label")
            hard = balanced_hit_rate(scored, "Label", "prediction").first()["auc_hard"]
        finally:
            scored.unpersist()
    finally:
        parted.unpersist()
    report = spark.createDataFrame(
        [(int(counts["n_train"] or 0), int(counts["n_test"] or 0), auc, hard)],
        "n_train bigint, n_test bigint, auc_score double, auc_hard double")
    return TextClassifierRun(model, report)


def post_tag_classifier_job(spark: SparkSession, base: str) -> DataFrame:
    """One row: training and test sizes and the two ROC areas."""
    return post_tag_classifier(spark, base).report


def load_or_fit_post_classifier(spark: SparkSession, base: str) -> PipelineModel:
    path = latest_model_path(spark, kept_name("post_tag_classifier", 0.9, SEED, 30, 0.02), base, ("post_lines",))
    if path:
        return PipelineModel.load(path)
    return post_tag_classifier(spark, base).model


def score_new_posts(spark: SparkSession, base: str,
                    model: PipelineModel | None = None) -> DataFrame:
    """Score every parsed post with the kept java-tag classifier; posts get
    the same cleaning as the training posts."""
    model = model or load_or_fit_post_classifier(spark, base)
    return score_posts(model, read_posts(spark, base).accepted)


# --------------------------------------------------------------------------
# random forests


@dataclass
class ForestRun:
    predictions: DataFrame
    error: DataFrame
    rules: DataFrame
    model: PipelineModel


def _forest_pipeline(features: list[str], label: str, all_rows: DataFrame,
                     trees: int, seed: int) -> tuple[Pipeline, StringIndexer]:
    indexer = StringIndexer(inputCol=label, outputCol="indexedLabel",
                            stringOrderType="frequencyDesc").fit(all_rows)
    return Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=features, outputCol="features"),
        RandomForestClassifier(labelCol="indexedLabel", featuresCol="features",
                               numTrees=trees, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predictedLabelText",
                      labels=indexer.labels),
    ]), indexer


def forest_rules_table(spark: SparkSession, forest: RandomForestClassificationModel,
                       feature_names: list[str], path: str,
                       labels: list[str] | None = None) -> DataFrame:
    """Every node of every tree as a row: tree, node, children, split
    feature and threshold, prediction, impurity, gain and row count.

    The model is saved and its node table read back as Parquet, so the
    rules stay a distributed table instead of printed text.
    """
    forest.write().save(path)
    nodes = spark.read.parquet(os.path.join(path, "data"))
    names = F.array(*[F.lit(n) for n in feature_names])
    is_leaf = F.col("nodeData.leftChild") < 0
    feature = F.when(is_leaf, F.lit(None).cast("string")).otherwise(
        F.element_at(names, F.col("nodeData.split.featureIndex") + 1))
    threshold = F.when(is_leaf | (F.col("nodeData.split.numCategories") >= 0),
                       F.lit(None).cast("double")).otherwise(
        F.element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), 1))
    pred = F.col("nodeData.prediction")
    if labels:
        pred_label = F.element_at(F.array(*[F.lit(x) for x in labels]),
                                  pred.cast("int") + 1)
    else:
        pred_label = pred.cast("string")
    return nodes.select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        is_leaf.alias("is_leaf"),
        F.when(is_leaf, None).otherwise(F.col("nodeData.leftChild")).alias("left"),
        F.when(is_leaf, None).otherwise(F.col("nodeData.rightChild")).alias("right"),
        feature.alias("feature"),
        threshold.alias("threshold"),
        pred_label.alias("predicted_label"),
        F.col("nodeData.impurity").alias("impurity"),
        F.when(is_leaf, None).otherwise(F.col("nodeData.gain")).alias("gain"),
        F.col("nodeData.rawCount").alias("n_rows"))


def _run_forest(spark: SparkSession, rows: DataFrame, features: list[str], label: str,
                name: str, trees: int = 5, seed: int = SEED,
                weights: tuple[float, float] = (0.8, 0.2)) -> tuple[DataFrame, PipelineModel,
                                                                     list[str], DataFrame]:
    pipeline, indexer = _forest_pipeline(features, label, rows, trees, seed)
    train, test = hash_split(rows, list(weights), seed, ["train", "test"])
    train = spread(train).persist()
    try:
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    predicted = model.transform(test)
    rules = forest_rules_table(spark, model.stages[2], features,
                               os.path.join(work_dir(spark, name), "forest"),
                               list(indexer.labels))
    return predicted, model, list(indexer.labels), rules


def measurement_forest(spark: SparkSession, base: str, trees: int = 5,
                       seed: int = SEED) -> ForestRun:
    """Five-tree forest on f0..f3 over an 80/20 split; each test row with
    its predicted class, the test error and the forest's rules."""
    rows = read_measurements(spark, base)
    features = ["f0", "f1", "f2", "f3"]
    rows = rows.withColumn("labelText", F.col("label").cast("string"))
    predicted, model, labels, rules = _run_forest(
        spark, rows, features, "labelText", "measurement_forest", trees, seed)
    out = predicted.select(*features, "label",
                           F.col("predictedLabelText").cast("double").alias("predicted_label"))
    return ForestRun(out, accuracy_table(out, "label", "predicted_label"), rules, model)


def measurement_forest_job(spark: SparkSession, base: str) -> DataFrame:
    return measurement_forest(spark, base).predictions


def connection_forest(spark: SparkSession, base: str, trees: int = 5,
                      seed: int = SEED) -> ForestRun:
    """Five-tree forest on the 38 numeric connection features; labels are
    compared as strings, in one label space."""
    rows = read_connections(spark, base).accepted
    predicted, model, labels, rules = _run_forest(
        spark, rows, CONNECTION_FEATURES, "label", "connection_forest", trees, seed)
    out = predicted.select("duration", "src_bytes", "dst_bytes", "land", "wrong_fragment",
                           "label", F.col("predictedLabelText").alias("predicted_label"))
    return ForestRun(out, accuracy_table(out, "label", "predicted_label"), rules, model)


def connection_forest_job(spark: SparkSession, base: str) -> DataFrame:
    return connection_forest(spark, base).predictions


def forest_test_error(spark: SparkSession, base: str) -> DataFrame:
    """Test rows and test error of both forests, one row per forest."""
    m = measurement_forest(spark, base).error.select(F.lit("measurements").alias("forest"),
                                                      "n", "error")
    c = connection_forest(spark, base).error.select(F.lit("connections").alias("forest"),
                                                     "n", "error")
    return m.unionByName(c)


def forest_rules(spark: SparkSession, base: str) -> DataFrame:
    """Split rules of both fitted forests (measurements and connections),
    one row per tree node, marked with the forest's name."""
    m = measurement_forest(spark, base).rules.withColumn("forest", F.lit("measurements"))
    c = connection_forest(spark, base).rules.withColumn("forest", F.lit("connections"))
    return m.unionByName(c).select("forest", *[x for x in m.columns if x != "forest"])


# --------------------------------------------------------------------------
# decision trees on land cells

TREE_GRID = [(imp, depth, bins) for imp in ("gini", "entropy")
             for depth in (1, 20) for bins in (10, 300)]
COVER_CLASSES = [float(c) for c in range(7)]


def land_splits(spark: SparkSession, base: str, seed: int = SEED) -> list[DataFrame]:
    """Train, validation and test parts (80/10/10) of the land cells, with
    features as vectors."""
    cells = read_land_cells(spark, base).accepted
    cells = cells.select("label", array_to_vector("features").alias("features"))
    part = split_column(cells, [0.8, 0.1, 0.1], ["train", "valid", "test"], seed,
                        ["label", vector_to_array("features")])
    tagged = cells.withColumn("part", part)
    return [tagged.where(F.col("part") == p).drop("part") for p in ("train", "valid", "test")]


def _per_class_metrics(spark: SparkSession, predicted: DataFrame) -> DataFrame:
    """Precision and recall of every cover class 0..6 (0.0 for a class
    that is neither actual nor predicted)."""
    metrics = class_metrics(confusion_counts(predicted))
    classes = spark.createDataFrame([(c,) for c in COVER_CLASSES], "label double")
    return (classes.join(metrics, "label", "left")
            .fillna(0.0, subset=["precision", "recall"]).orderBy("label"))


@dataclass
class TreeRun:
    class_metrics: DataFrame
    confusion: DataFrame
    guess_accuracy: DataFrame
    grid: DataFrame
    test_accuracy: DataFrame


def _tree(impurity: str, depth: int, bins: int, seed: int = SEED) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol="label", featuresCol="features",
                                  impurity=impurity, maxDepth=depth, maxBins=bins, seed=seed)


def tree_grid(spark: SparkSession, train: DataFrame, valid: DataFrame,
              grid: list[tuple[str, int, int]] = TREE_GRID,
              parallelism: int = DEFAULT_PARALLELISM) -> tuple[DataFrame, list]:
    """Fit each (impurity, depth, bins) candidate on ``train`` and rank by
    validation accuracy, ties in grid order.  Returns the table and the
    fitted models in grid order."""
    def fit(candidate: tuple[int, tuple[str, int, int]]):
        i, (imp, depth, bins) = candidate
        model = _tree(imp, depth, bins).fit(train)
        acc = accuracy_table(model.transform(valid)).first()["accuracy"]
        return (imp, depth, bins, float(acc) if acc is not None else None, i), model

    fitted = sweep(fit, list(enumerate(grid)), parallelism)
    rows = [r for r, _ in fitted]
    models = [m for _, m in fitted]
    table = (spark.createDataFrame(rows, "impurity string, depth int, bins int, "
                                         "accuracy double, grid_index int")
             .orderBy(F.desc_nulls_last("accuracy"), F.asc("grid_index")))
    return table, models


def land_cover_tree(spark: SparkSession, base: str, seed: int = SEED,
                    grid: list[tuple[str, int, int]] = TREE_GRID) -> TreeRun:
    """Depth-4 gini tree with 100 bins: per-class validation precision and
    recall, confusion counts, the priors-guessing baseline, the candidate
    grid and the best candidate's test accuracy."""
    train, valid, test = land_splits(spark, base, seed)
    train, valid = spread(train).persist(), spread(valid).persist()
    try:
        model = _tree("gini", 4, 100, seed).fit(train)
        predicted = model.transform(valid).select("label", "prediction").persist()
        metrics = _per_class_metrics(spark, predicted)
        conf = confusion_counts(predicted)
        guess = guess_accuracy(class_priors(train), class_priors(valid))
        table, models = tree_grid(spark, train, valid, grid)
        best_index = table.first()["grid_index"]
        test_acc = accuracy_table(models[best_index].transform(test))
        # Materialise the small results before the cached inputs go.
        metrics, conf, guess = [spark.createDataFrame(d.collect(), d.schema)
                                for d in (metrics, conf, guess)]
        test_acc = spark.createDataFrame(test_acc.collect(), test_acc.schema)
        predicted.unpersist()
    finally:
        train.unpersist()
        valid.unpersist()
    return TreeRun(metrics, conf, guess, table.drop("grid_index"), test_acc)


def land_cover_tree_job(spark: SparkSession, base: str) -> DataFrame:
    """Per-class validation precision and recall of the depth-4 tree."""
    train, valid, _ = land_splits(spark, base)
    train = spread(train).persist()
    try:
        model = _tree("gini", 4, 100).fit(train)
    finally:
        train.unpersist()
    return _per_class_metrics(spark, model.transform(valid).select("label", "prediction"))


def land_cover_tree_grid(spark: SparkSession, base: str) -> DataFrame:
    """The eight tree settings ranked by validation accuracy."""
    train, valid, _ = land_splits(spark, base)
    train, valid = spread(train).persist(), spread(valid).persist()
    try:
        table, _ = tree_grid(spark, train, valid)
        table = spark.createDataFrame(table.collect(), table.schema)
    finally:
        train.unpersist()
        valid.unpersist()
    return table.orderBy(F.desc_nulls_last("accuracy"), F.asc("grid_index")).drop("grid_index")


# --------------------------------------------------------------------------
# linear SVM


def svm_training_error_job(spark: SparkSession, base: str, iterations: int = 20,
                           reg: float = 0.01) -> DataFrame:
    """Linear SVM (hinge loss, L2 0.01, no intercept, no scaling) trained on
    every accepted vector; one row with n and the error on those rows."""
    rows = read_labeled_vectors(spark, base).accepted
    data = spread(rows.select("label", array_to_vector("features").alias("features"))).persist()
    try:
        model = LinearSVC(maxIter=iterations, regParam=reg, fitIntercept=False,
                          standardization=False).fit(data)
        report = accuracy_table(model.transform(data))
        report = spark.createDataFrame(report.collect(), report.schema)
    finally:
        data.unpersist()
    return report.select("n", F.col("error").alias("training_error"))
