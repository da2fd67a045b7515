"""Where fitted models and result tables live.

Fitted models are saved below the session's checkpoint root, keyed by a
name and a digest of the input they were fitted on (the folder, and the
names, sizes and modification times of the files of the tables used), so
a later query over the same input (answering requests, scoring new posts)
reuses the model a job kept instead of fitting again, and a changed input
gets a new fit.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from tableml.session import checkpoint_root, table_path
from tableml.sources.folders import (
    current_version,
    is_directory,
    list_children,
    mark_committed,
    new_version_path,
    path_exists,
)

__all__ = ["is_directory", "kept_name", "latest_model_path", "list_children", "model_path", "path_exists",
           "save_model", "table_location"]


def _digest(source: str) -> str:
    return hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:16]


def _input_digest(spark: SparkSession, source: str, tables: tuple[str, ...]) -> str:
    h = hashlib.sha1(os.path.abspath(source).encode("utf-8"))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(source, table))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        files = []
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            files.append((str(st.getPath()), int(st.getLen()), int(st.getModificationTime())))
        for entry in sorted(files):
            h.update(repr(entry).encode("utf-8"))
    return h.hexdigest()[:16]


def kept_name(name: str, *settings) -> str:
    """Name of a kept model with the settings it was fitted under."""
    return f"{name}-{hashlib.sha1(repr(settings).encode('utf-8')).hexdigest()[:12]}"


def model_path(spark: SparkSession, name: str, source: str,
               tables: tuple[str, ...] = ()) -> str:
    """Folder of the kept model ``name`` fitted on ``tables`` of ``source``."""
    digest = _input_digest(spark, source, tables)
    return os.path.join(checkpoint_root(spark), "tableml", "models", f"{name}-{digest}")


def table_location(spark: SparkSession, name: str, source: str, tables: tuple[str, ...] = ()) -> str:
    """Folder of a result table made from ``source``.  If it names ``tables``, the
    folder is a new one as soon as any of their files changes."""
    digest = _input_digest(spark, source, tables) if tables else _digest(source)
    return os.path.join(checkpoint_root(spark), "tableml", "tables", f"{name}-{digest}")


def latest_model_path(spark: SparkSession, name: str, source: str,
                      tables: tuple[str, ...] = ()) -> str | None:
    """The newest completely saved version of a kept model, or None."""
    return current_version(spark, model_path(spark, name, source, tables))


def save_model(spark: SparkSession, model, name: str, source: str,
               tables: tuple[str, ...] = (), extras: dict | None = None) -> str:
    """Save ``model`` as a new version of the kept model, with any ``extras``
    tables (written as Parquet beside it), then mark the version complete;
    earlier versions stay."""
    path = new_version_path(model_path(spark, name, source, tables))
    model.write().save(path)
    for extra, df in (extras or {}).items():
        df.write.mode("errorifexists").parquet(os.path.join(path, extra))
    mark_committed(spark, path)
    return path
