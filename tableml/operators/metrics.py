"""Evaluation measures over tables of labels and predictions.

Every measure is an aggregation over the scored table, so it runs where
the rows are; only the measure's own (one-row or per-class) result comes
back.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (actual, predicted) pair that occurs."""
    return (df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def class_metrics(confusion: DataFrame) -> DataFrame:
    """Precision and recall per class from confusion counts.

    A class is listed when it occurs as an actual or a predicted class; a
    zero denominator gives 0.0.
    """
    tp = (confusion.where(F.col("label") == F.col("prediction"))
          .select(F.col("label").alias("cls"), F.col("n").alias("tp")))
    actual = confusion.groupBy(F.col("label").alias("cls")).agg(F.sum("n").alias("n_actual"))
    predicted = (confusion.groupBy(F.col("prediction").alias("cls"))
                 .agg(F.sum("n").alias("n_pred")))
    joined = (actual.join(predicted, "cls", "full").join(tp, "cls", "left")
              .fillna(0, subset=["tp", "n_actual", "n_pred"]))

    def ratio(num, den):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))

    return joined.select(F.col("cls").alias("label"),
                         ratio("tp", "n_pred").alias("precision"),
                         ratio("tp", "n_actual").alias("recall"))


def accuracy_table(df: DataFrame, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """One row: n, accuracy and error (mismatches over rows)."""
    miss = (F.col(label) != F.col(prediction)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(miss).alias("error")).select(
        "n", (F.lit(1.0) - F.col("error")).alias("accuracy"), "error")


def class_priors(df: DataFrame, label: str = "label") -> DataFrame:
    """Each class's share of the rows, in class order.

    The window runs over the grouped result, one row per class.
    """
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", (F.col("n") / total).alias("p")).orderBy("label")


def guess_accuracy(train_priors: DataFrame, test_priors: DataFrame) -> DataFrame:
    """Accuracy of guessing by priors: the sum over classes of p_train * p_test.

    Classes are matched by value; a class on one side only adds 0.
    """
    joined = (train_priors.select("label", F.col("p").alias("pa"))
              .join(test_priors.select("label", F.col("p").alias("pb")), "label"))
    return joined.agg(F.coalesce(F.sum(F.col("pa") * F.col("pb")), F.lit(0.0))
                      .alias("guess_accuracy"))


def squared_error_table(df: DataFrame, label: str = "rating",
                        prediction: str = "prediction") -> DataFrame:
    """One row: n, mean squared error and its root, under their own names."""
    se = F.pow(F.col(prediction) - F.col(label), 2)
    return (df.agg(F.count(F.lit(1)).alias("n"), F.avg(se).alias("mse"))
            .withColumn("rmse", F.sqrt("mse")))


def area_under_roc(df: DataFrame, score: str, label: str = "label") -> float | None:
    """Trapezoidal area under the ROC curve of ``score`` against a 0/1 label.

    Equal scores form one ROC point, so ties count one half.  Spark's
    evaluator sorts the distinct scores across the cluster with no binning
    (``numBins=0``), so the area is exact.  NULL when a class is empty.
    """
    counts = df.agg(F.sum((F.col(label) == 1).cast("long")).alias("pos"),
                    F.sum((F.col(label) != 1).cast("long")).alias("neg")).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    scored = df.select(F.col(score).cast("double").alias(score),
                       F.col(label).cast("double").alias(label))
    return float(evaluator.evaluate(scored))


def auc_table(spark: SparkSession, df: DataFrame, score: str,
              label: str = "label") -> DataFrame:
    """One row: n_pos, n_neg and the exact area under ROC.

    The (score, label) pairs are persisted while the counts and the
    evaluator's passes read them, so the scored input is computed once.
    """
    pairs = df.select(score, label).persist()
    try:
        counts = pairs.agg(F.sum((F.col(label) == 1).cast("long")).alias("n_pos"),
                           F.sum((F.col(label) != 1).cast("long")).alias("n_neg")).first()
        n_pos, n_neg = int(counts["n_pos"] or 0), int(counts["n_neg"] or 0)
        auc = area_under_roc(pairs, score, label) if n_pos and n_neg else None
    finally:
        pairs.unpersist()
    return spark.createDataFrame([(n_pos, n_neg, auc)],
                                 "n_pos bigint, n_neg bigint, auc double")


def balanced_hit_rate(df: DataFrame, label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """One row: (TPR + TNR) / 2 of 0/1 predictions, the ROC area of a hard
    classifier; NULL when a class is empty."""
    pos = F.col(label) == 1
    agg = df.agg(
        F.sum(pos.cast("long")).alias("p"),
        F.sum((~pos).cast("long")).alias("q"),
        F.sum((pos & (F.col(prediction) == 1)).cast("long")).alias("tp"),
        F.sum((~pos & (F.col(prediction) != 1)).cast("long")).alias("tn"))
    tpr = F.try_divide(F.col("tp"), F.col("p"))
    tnr = F.try_divide(F.col("tn"), F.col("q"))
    return agg.select(((tpr + tnr) / 2).alias("auc_hard"))
