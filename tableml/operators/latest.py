"""Newest row per key: the state an upsert of every version would leave.

The newest row is chosen with one grouped ``max`` over a struct whose fields
are the ordering keys followed by the remaining columns.  That is a
partial (map-side) aggregation: each task reduces its own rows to one per
key before the shuffle, so repeated keys and hot keys cost no more than
distinct ones, and the result does not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    ``order`` items are compared left to right, larger wins; Spark compares
    struct fields with NULL lowest.  Remaining columns break any further
    tie, so exact repeats collapse and the choice is deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(c).alias(c) for c in rest]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(c) for c in df.columns if c in keys]
                       + [F.col(f"_best.{c}").alias(c) for c in rest]
                       ).select(*df.columns)


_OLDEST = -(2 ** 63)
ROWS_PER_PART = 1 << 20  # ratings whose pairs one task holds in memory


def latest_ratings(valid: DataFrame) -> DataFrame:
    """Current rating of each (userId, movieId) pair.

    Largest ``ts`` wins, a NULL ``ts`` is older than any other, and equal
    ``ts`` go to the larger rating.

    Rows are shuffled once by pair (pairs are nearly unique, so combining
    before the shuffle would save little).  Then two hash aggregations with
    primitive buffers run in the same stage: the largest rating per (pair,
    ts), and per pair the rating at the largest ts, with NULL ts mapped
    below every instant.  No sort is needed, unlike a ``max`` over a struct.

    Rows are counted first: where the session's shuffle parts would be too large,
    there are more, so that what a task holds does not grow with the table.  The
    parts of a large table are named by number, or adaptive execution would merge
    them by their size on disk, which is far below that in memory.
    """
    width, parts = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-valid.count() // ROWS_PER_PART)
    per_instant = (valid.select("userId", "movieId", "rating", "ts")
                   .repartition(*([max(parts, width)] if parts > 1 else []), "userId", "movieId")
                   .groupBy("userId", "movieId", "ts").agg(F.max("rating").alias("r")))
    instant = F.coalesce(F.unix_micros("ts"), F.lit(_OLDEST))
    return per_instant.groupBy("userId", "movieId").agg(
        F.max_by("r", instant).alias("rating"), F.max("ts").alias("ts"))


def latest_config(config: DataFrame) -> DataFrame:
    """Newest version of each configuration id.

    Largest ``modifytime`` wins; ties go to the larger ``isopenalert``,
    then ``isopenevent``, then ``modifyuser``, NULLs lowest.
    """
    return newest_per_key(
        config.select("modifytime", "modifyuser", "isopenalert", "isopenevent", "id"),
        ["id"],
        ["modifytime", "isopenalert", "isopenevent", "modifyuser"])
