"""How few features a classifier needs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.models.classify import SEED, connection_forest
from tableml.models.sweep import sweep
from tableml.operators.partitioning import spread
from tableml.operators.sampling import split_column
from tableml.sources.tables import CONNECTION_FEATURES, read_connections

SIZES = (1, 2, 4, 8, 16, 38)


def connection_feature_selection(spark: SparkSession, base: str, sizes: tuple[int, ...] = SIZES, trees: int = 5,
                                 seed: int = SEED) -> DataFrame:
    """Test error of the connection forest on its most important features only.

    Features are ranked by their importance in the forest that has them all, ties
    in reading order.  Every forest has the same settings, training rows and test
    rows; labels are numbered and features assembled once for all.
    """
    model = connection_forest(spark, base, trees, seed).model
    importance = model.stages[2].featureImportances.toArray()
    ranked = sorted(range(len(importance)), key=lambda i: -importance[i])
    rows = read_connections(spark, base).accepted
    prepared = PipelineModel(model.stages[:2]).transform(rows.withColumn("part", split_column(rows, [0.8, 0.2], ["train", "test"], seed)))
    prepared = spread(prepared.select("part", "indexedLabel", "features")).persist()

    def test_error(n: int) -> float | None:
        some = VectorSlicer(inputCol="features", outputCol="chosen", indices=ranked[:n])
        forest = RandomForestClassifier(labelCol="indexedLabel", featuresCol="chosen", numTrees=trees, seed=seed)
        fitted = forest.fit(some.transform(prepared.where("part = 'train'")))
        tested = fitted.transform(some.transform(prepared.where("part = 'test'")))
        return tested.agg(F.avg((F.col("prediction") != F.col("indexedLabel")).cast("double"))).first()[0]

    try:
        errors = sweep(test_error, sizes)
    finally:
        prepared.unpersist()
    return spark.createDataFrame([(n, [CONNECTION_FEATURES[i] for i in ranked[:n]], e) for n, e in zip(sizes, errors)],
                                 "n_features int, features array<string>, test_error double")
