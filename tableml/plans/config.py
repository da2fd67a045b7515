"""The append-only configuration log: newest version per id, merges and
idempotent appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableml.models.store import table_location
from tableml.operators.latest import latest_config
from tableml.sources.folders import batch_paths, current_version, read_batches, read_current, write_batch, write_version
from tableml.sources.tables import CONFIG_COLUMNS, read_config

# Split point of the configuration log used by the merge query: versions
# before it form the keyed base table, versions from it on the batch.
UPSERT_CUTOFF = 1_700_000_000

_NEWEST_SQL = """
SELECT modifytime, modifyuser, isopenalert, isopenevent, id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modifytime DESC NULLS LAST,
         isopenalert DESC NULLS LAST, isopenevent DESC NULLS LAST,
         modifyuser DESC NULLS LAST) AS rn
  FROM {src}) WHERE rn = 1"""

CONFIG_LATEST_BY_ID_SQL = _NEWEST_SQL.format(src="behavior_config")


def config_latest_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Newest version of each configuration id."""
    return latest_config(read_config(spark, base))


def merge_newest(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of versions into a keyed table: per id, the newest of
    the stored row and the batch rows wins.  Merging a batch twice changes
    nothing, since the newest-version rule is a total order."""
    cols = CONFIG_COLUMNS
    return latest_config(base.select(*cols).unionByName(batch.select(*cols)))


CONFIG_UPSERT_SQL = _NEWEST_SQL.format(src=f"""(
  SELECT * FROM ({_NEWEST_SQL.format(src=f"(SELECT * FROM behavior_config WHERE modifytime < {UPSERT_CUTOFF})")})
  UNION ALL SELECT * FROM behavior_config WHERE modifytime >= {UPSERT_CUTOFF})""")


def upsert(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the keyed table stored in ``table_dir`` and return the
    table.

    The merged table takes the place of the stored one as its next version.  A
    batch that brings nothing new, such as one merged before, writes nothing.
    """
    stored = read_current(spark, table_dir)
    merged = merge_newest(stored, batch)
    if merged.exceptAll(stored).take(1):
        write_version(merged, table_dir)
    return read_current(spark, table_dir)


def config_upsert(spark: SparkSession, base: str, cutoff: int = UPSERT_CUTOFF) -> DataFrame:
    """The stored keyed table, begun from the versions before ``cutoff``, after
    merging the versions from ``cutoff`` on."""
    log = read_config(spark, base)
    table_dir = table_location(spark, "config_current", base, ("behavior_config",))
    if current_version(spark, table_dir) is None:
        write_version(latest_config(log.where(F.col("modifytime") < cutoff)), table_dir)
    return upsert(spark, table_dir, log.where(F.col("modifytime") >= cutoff))


CONFIG_HISTORY_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, modifytime ORDER BY isopenalert DESC NULLS LAST,
             isopenevent DESC NULLS LAST, modifyuser DESC NULLS LAST) AS rn
    FROM behavior_config) WHERE rn = 1)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, modifytime AS valid_from,
       lead(modifytime) OVER w AS valid_to, modifyuser, isopenalert, isopenevent
FROM v WINDOW w AS (PARTITION BY id ORDER BY modifytime)"""


def config_history(spark: SparkSession, base: str) -> DataFrame:
    """Periods of validity: what was set for each id, by whom, from when until
    when (null for what still holds).

    Versions of one instant are reduced to one before the shuffle, by the rule of
    the newest version.
    """
    flags = ["isopenalert", "isopenevent", "modifyuser"]
    versions = (read_config(spark, base).groupBy("id", "modifytime").agg(F.max(F.struct(*flags)).alias("v"))
                .select("id", "modifytime", "v.*"))
    order = Window.partitionBy("id").orderBy("modifytime")
    return versions.select(
        "id", F.row_number().over(order).alias("version"), F.col("modifytime").alias("valid_from"),
        F.lead("modifytime").over(order).alias("valid_to"), "modifyuser", "isopenalert", "isopenevent")


def append_to_config(spark: SparkSession, base: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """The stored copy of the configuration log after appending ``batch`` to it,
    once for each ``batch_id``.  The copy starts anew whenever the log changes."""
    table_dir = table_location(spark, "behavior_config", base, ("behavior_config",))
    if "initial" not in applied_batches(spark, table_dir):
        append_batch(spark, table_dir, read_config(spark, base), "initial")
    return append_batch(spark, table_dir, batch, batch_id)


def append_batch(spark: SparkSession, table_dir: str, batch: DataFrame,
                 batch_id: str) -> DataFrame:
    """Append a batch of configuration rows to an append-only table, once.

    The batch is recorded under ``batch_id``: once it is committed, running
    the append again writes nothing, and an interrupted attempt is never
    read, so the table ends as one run would leave it.  No row of the table
    is updated or deduplicated.  Returns the table as stored, with the
    schema the store reports.
    """
    if not batch_id or "/" in batch_id or "=" in batch_id:
        raise ValueError("batch_id must be a plain, non-empty name")
    write_batch(batch.select(*CONFIG_COLUMNS), table_dir, batch_id)
    return read_config_table(spark, table_dir)


def read_config_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row of an append-only configuration table, in all batches."""
    return read_batches(spark, table_dir).select(*CONFIG_COLUMNS)


def applied_batches(spark: SparkSession, table_dir: str) -> list[str]:
    """Ids of the batches completely written to the table."""
    return [p.rstrip("/").split("/")[-2].split("=", 1)[1]
            for p in batch_paths(spark, table_dir)]
