"""End-to-end batch jobs: from the table folder to every report a job
produces, written as Parquet tables.

Run one from the command line::

    python -m tableml.jobs als_tuning --tables /data/tables --out /data/reports

or call :func:`run` from Python.  Each report is written to
``<out>/<job>/<report>`` as a new version folder (earlier runs stay; the
newest complete version is current); scalar results (a cost, an RMSE) are
written as one-row tables.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tableml.models import anomalies, backtest, classify, cluster, recommend, tags
from tableml.plans import arrivals, catalog, ingest, similar
from tableml.session import build_session
from tableml.sources.folders import write_version
from tableml.sources.tables import read_posts, read_ratings


def _one_row(spark: SparkSession, **values) -> DataFrame:
    names = list(values)
    row = tuple(None if v is None else float(v) if isinstance(v, float) else v
                for v in values.values())
    return spark.createDataFrame([row], names)


def movie_catalog(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {"catalog": catalog.movie_catalog_job(spark, tables)}


def ratings_ingest(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    checked = read_ratings(spark, tables)
    return {"ratings": checked.accepted, "quarantine": checked.rejected}


def posts_ingest(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    checked = read_posts(spark, tables)
    return {"posts": checked.accepted, "quarantine": checked.rejected}


def post_tag_classifier(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    run = classify.post_tag_classifier(spark, tables)
    return {"report": run.report}


def measurement_forest(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    run = classify.measurement_forest(spark, tables)
    return {"predictions": run.predictions, "test_error": run.error, "rules": run.rules}


def connection_forest(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    run = classify.connection_forest(spark, tables)
    return {"predictions": run.predictions, "test_error": run.error, "rules": run.rules}


def land_cover_tree(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    run = classify.land_cover_tree(spark, tables)
    return {"class_metrics": run.class_metrics, "confusion": run.confusion,
            "guess_accuracy": run.guess_accuracy, "grid": run.grid,
            "best_test_accuracy": run.test_accuracy}


def svm_training_error(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {"report": classify.svm_training_error_job(spark, tables)}


def dense_kmeans(spark: SparkSession, tables: str, k: int = 2) -> dict[str, DataFrame]:
    run = cluster.dense_kmeans(spark, tables, k)
    return {"clusters": run.clusters, "cost": _one_row(spark, cost=run.cost)}


def wholesale_segments(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    run = cluster.wholesale_segments(spark, tables)
    return {"assignments": run.assignments, "centers": run.centers, "elbow": run.elbow,
            "quarantine": run.quarantine}


def connection_kmeans(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    run = cluster.connection_kmeans(spark, tables)
    return {"label_histogram": run.label_histogram, "clusters": run.clusters,
            "cost": _one_row(spark, cost=run.cost)}


def als_holdout(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    run = recommend.als_holdout(spark, tables)
    return {"predictions": run.predictions,
            "report": run.report}


def als_tuning(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    run = recommend.als_tuning(spark, tables)
    return {"grid": run.grid, "summary": run.summary,
            "best_test_rmse": run.test_rmse}


def als_explicit_implicit(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {"implicit": recommend.als_explicit_implicit_job(spark, tables, implicit=True),
            "explicit": recommend.als_explicit_implicit_job(spark, tables, implicit=False)}


def training_sources(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {"report": ingest.training_sources_ingest(spark, tables)}


def similar_movies(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {"lists": similar.similar_movies_table(spark, tables)}


def recommendation_backtest(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {"report": backtest.recommendation_backtest(spark, tables)}


def connection_anomalies(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    run = anomalies.connection_anomalies(spark, tables)
    return {"report": run.report, "flagged": run.flagged}


def tag_suggestions(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    run = tags.tag_suggestions(spark, tables)
    return {"suggestions": run.suggestions, "shares": run.shares}


def daily_restatement(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {"days": arrivals.daily_restatement_table(spark, tables)}


JOBS: dict[str, Callable[[SparkSession, str], dict[str, DataFrame]]] = {
    "movie_catalog": movie_catalog,
    "ratings_ingest": ratings_ingest,
    "posts_ingest": posts_ingest,
    "post_tag_classifier": post_tag_classifier,
    "measurement_forest": measurement_forest,
    "connection_forest": connection_forest,
    "land_cover_tree": land_cover_tree,
    "svm_training_error": svm_training_error,
    "dense_kmeans": dense_kmeans,
    "wholesale_segments": wholesale_segments,
    "connection_kmeans": connection_kmeans,
    "als_holdout": als_holdout,
    "als_tuning": als_tuning,
    "als_explicit_implicit": als_explicit_implicit,
    "training_sources": training_sources,
    "similar_movies": similar_movies,
    "recommendation_backtest": recommendation_backtest,
    "connection_anomalies": connection_anomalies,
    "tag_suggestions": tag_suggestions,
    "daily_restatement": daily_restatement,
}


def run(spark: SparkSession, job: str, tables: str, out: str) -> dict[str, str]:
    """Run ``job`` over the table folder and write each report as a new
    version below ``out/job/<report>``; returns the written paths."""
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; choose from {sorted(JOBS)}")
    paths = {}
    for name, df in JOBS[job](spark, tables).items():
        paths[name] = write_version(df, os.path.join(out, job, name))
    return paths


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder with one Parquet table per name")
    parser.add_argument("--out", required=True, help="folder for the report tables")
    args = parser.parse_args(argv)
    spark = build_session()
    for name, path in run(spark, args.job, args.tables, args.out).items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
