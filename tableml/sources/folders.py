"""Table folders that are only ever added to.

A table that a job replaces on every run is a folder of versions; a table
that a stream or a batch job appends to is a folder of batches.  Every
version and every batch attempt goes to a new sub-folder and counts once
Spark's commit marker (``_SUCCESS``) is in it, so an interrupted write is
invisible to readers, a replayed batch is read once, and no version or batch
is ever deleted or overwritten.  Folders are listed through Hadoop's file system
API, so they may live on HDFS or an object store.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch"
MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if missing)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, MARKER))


def mark_committed(spark: SparkSession, path: str) -> None:
    """Write the commit marker into ``path`` (for writers, such as model
    savers, that leave none of their own)."""
    hpath, fs = _fs(spark, os.path.join(path, MARKER))
    fs.create(hpath, False).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate data that the calling run itself has made."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


# --------------------------------------------------------------------------
# versions


def new_version_path(table_dir: str) -> str:
    """A fresh version folder; names sort by creation time."""
    return os.path.join(table_dir, f"version={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}")


def write_version(df: DataFrame, table_dir: str) -> str:
    path = new_version_path(table_dir)
    df.write.mode("errorifexists").parquet(path)
    return path


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version folder, or None."""
    for name in reversed(list_children(spark, table_dir)):
        path = os.path.join(table_dir, name)
        if name.startswith("version=") and committed(spark, path):
            return path
    return None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version in {table_dir}")
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# batches


def _batch_name(batch_id: int | str) -> str:
    return f"batch={batch_id:012d}" if isinstance(batch_id, int) else f"batch={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int | str) -> None:
    """Add one batch's rows, tagged with ``_batch``, as a new attempt folder.

    If an attempt of the same batch is already committed (a replay after a
    failure), the rows are computed but not written again; computing them
    lets a streaming query's state for the batch be committed.
    """
    batch_dir = os.path.join(table_dir, _batch_name(batch_id))
    spark = df.sparkSession
    if any(committed(spark, os.path.join(batch_dir, a)) for a in list_children(spark, batch_dir)):
        df.write.format("noop").mode("overwrite").save()
        return
    path = os.path.join(batch_dir, f"attempt={uuid.uuid4().hex}")
    df.withColumn(BATCH_COL, F.lit(batch_id)).write.mode("errorifexists").parquet(path)


def batch_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """One committed attempt folder per batch, in batch order."""
    paths = []
    for name in list_children(spark, table_dir):
        if not name.startswith("batch="):
            continue
        batch_dir = os.path.join(table_dir, name)
        done = [a for a in list_children(spark, batch_dir)
                if committed(spark, os.path.join(batch_dir, a))]
        if done:
            paths.append(os.path.join(batch_dir, done[0]))
    return paths


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None,
                 keep_batch: bool = False) -> DataFrame:
    """Every committed batch of a table, each once."""
    paths = batch_paths(spark, table_dir)
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed batch in {table_dir}")
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(*paths)
    return df if keep_batch else df.drop(BATCH_COL)
