"""Streaming jobs run over a table folder until every present file is
processed, returning the resulting table.

Each run gets its own output and checkpoint folder below the session's
checkpoint root; calling a job again with the same ``run_dir`` resumes
from its checkpoint instead of starting over.  ``files_per_trigger``
bounds how many arriving files one micro-batch takes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tableml.models.classify import load_or_fit_post_classifier
from tableml.plans.wholesale import group_mean_centers
from tableml.session import work_dir
from tableml.streaming.sinks import read_batches, read_keyed_updates

# Files taken per micro-batch: large enough that a big table does not turn
# into one micro-batch per file, small enough to bound a batch's size.
FILES_PER_TRIGGER = 1000


def _dirs(spark: SparkSession, name: str, run_dir: str | None) -> tuple[str, str]:
    root = run_dir or work_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")
