"""Clean tables and quarantines of the classifiers' and the segmentation's sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.models.store import table_location
from tableml.sources.folders import current_version, read_current, write_version
from tableml.sources.tables import (
    Checked,
    check_connections,
    check_labeled_vectors,
    check_land_cells,
    check_wholesale,
    load,
)

# Each source's reader and the reasons for which it refuses rows.
SOURCES = {
    "connections": (check_connections, ["null_value"]),
    "land_cells": (check_land_cells, ["cover_type"]),
    "vectors": (check_labeled_vectors, ["label", "width", "value"]),
    "wholesale": (check_wholesale, ["null_value"]),
}


def checked_source(spark: SparkSession, base: str, source: str) -> Checked:
    """Accepted rows in the reader's form; refused rows as they came, with ``reason``."""
    rows = load(spark, base, source)
    check, reasons = SOURCES[source]
    accepted, rejected = check(rows)
    reason = F.col("reason") if len(reasons) > 1 else F.lit(reasons[0])
    return Checked(accepted, rejected.select(*rows.columns, reason.alias("reason")))


def ingested(spark: SparkSession, base: str, source: str) -> Checked:
    """The clean table and the quarantine of one source as stored.

    They are written once for each state of the source's files, so a repeated run
    writes nothing, and one that was interrupted writes what is missing.
    """
    checked = None
    folders = [table_location(spark, f"{source}_{part}", base, (source,)) for part in Checked._fields]
    for part, folder in enumerate(folders):
        if current_version(spark, folder) is None:
            checked = checked or checked_source(spark, base, source)
            write_version(checked[part], folder)
    return Checked(*(read_current(spark, folder) for folder in folders))


def training_sources_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Store all four sources and report how many rows went where, with a row for
    every outcome."""
    counts = []
    for source, (_, reasons) in SOURCES.items():
        stored = ingested(spark, base, source)
        found = (stored.accepted.agg(F.count("*").alias("n")).select(F.lit("accepted").alias("outcome"), "n")
                 .unionByName(stored.rejected.groupBy(F.col("reason").alias("outcome")).agg(F.count("*").alias("n"))))
        outcomes = spark.createDataFrame([(source, o) for o in ["accepted", *reasons]], "source string, outcome string")
        counts.append(outcomes.join(found, "outcome", "left").select("source", "outcome", F.coalesce("n", F.lit(0)).alias("n_rows")))
    return reduce(DataFrame.unionByName, counts)
