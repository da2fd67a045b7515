"""Session settings and storage locations shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for calendar days and timestamps, and
# adaptive execution so shuffle partition counts and skewed joins are
# re-planned from runtime statistics.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tableml",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults.

    On a cluster, leave ``master`` unset so the launcher decides, and pass
    ``spark.checkpoint.dir`` pointing at shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet table per name."""
    return os.path.join(base, f"{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and result tables, kept models and stream
    checkpoints below it, and ``DataFrame.checkpoint`` cuts lineage into
    it.  When the setting is absent, a session running in local mode uses a
    fresh temporary folder, and a cluster session uses a folder below its
    warehouse directory, which clusters keep on shared storage.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.getCheckpointDir():
        if sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableml-checkpoints-"))
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            sc.setCheckpointDir(warehouse.rstrip("/") + "/_tableml_checkpoints")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one job run below the checkpoint root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "tableml", job, run_id)
