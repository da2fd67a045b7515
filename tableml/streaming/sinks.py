"""Exactly-once table writes for micro-batches.

A micro-batch that is replayed after a failure carries the same batch id
and the same input rows.  Each batch goes to its own folder, as a new
attempt; readers take one committed attempt per batch, so a replayed
batch is counted once and an interrupted attempt not at all (see
``sources.folders``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.operators.latest import newest_per_key
from tableml.sources.folders import (
    BATCH_COL,
    batch_paths,
    committed,
    list_children,
    read_batches,
    write_batch,
)

__all__ = ["compact_keyed_updates", "read_batches", "read_keyed_updates", "write_batch"]


def _batch_id(path: str) -> int:
    return int(path.rstrip("/").split("/")[-2].split("=", 1)[1])


def _latest_snapshot(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    for name in reversed(list_children(spark, table_dir)):
        path = os.path.join(table_dir, name)
        if name.startswith("snapshot=") and committed(spark, path):
            return int(name.split("=", 1)[1].split("-", 1)[0]), path
    return None


def read_keyed_updates(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """Current value per key of a log of update batches: the row from the
    latest batch that touched the key.

    When the log has been compacted, reading starts from the newest
    snapshot and only the batches after it.
    """
    snapshot = _latest_snapshot(spark, table_dir)
    paths = batch_paths(spark, table_dir)
    if snapshot is not None:
        paths = [p for p in paths if _batch_id(p) > snapshot[0]]
        parts = [spark.read.parquet(snapshot[1])]
        if paths:
            parts.append(spark.read.parquet(*paths))
        log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    else:
        log = read_batches(spark, table_dir, keep_batch=True)
    cols = [c for c in log.columns if c != BATCH_COL]
    latest = newest_per_key(log, keys, [F.col(BATCH_COL)])
    return latest.select(*cols)


def compact_keyed_updates(spark: SparkSession, table_dir: str, keys: list[str]) -> str | None:
    """Write the current value of every key as a snapshot, so later reads
    skip the batches it covers.  Batches are kept; returns the snapshot
    folder, or None when the log is empty."""
    paths = batch_paths(spark, table_dir)
    if not paths:
        return None
    last = max(_batch_id(p) for p in paths)
    current = read_keyed_updates(spark, table_dir, keys)
    snap = os.path.join(table_dir, f"snapshot={last:012d}-{uuid.uuid4().hex[:8]}")
    current.withColumn(BATCH_COL, F.lit(last)).write.mode("errorifexists").parquet(snap)
    return snap
