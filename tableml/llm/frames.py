"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableml.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def shuffle_width(spark: SparkSession) -> int:
    """How many parts a shuffle has, which is sized to the data like that of
    any other Spark job."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def settled(df: DataFrame) -> DataFrame:
    """``df`` kept by ``checkpoint``.  Spark removes the shuffle files of finished
    steps when their plans are collected as garbage, which a long job with a
    quiet driver may never come to, so it is asked for here."""
    kept = df.checkpoint()
    df.sparkSession.sparkContext._jvm.System.gc()
    return kept


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without columns that an operator is about to add; names are
    compared as Spark does, without case."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def new_names(df: DataFrame, n: int) -> list[str]:
    """``n`` names for working columns that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    free = (f"_{k}" for k in range(len(taken) + n))
    return [name for name in free if name not in taken][:n]


def own_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets ``operator``, whose working columns begin with an underscore, take
    tables that have such columns: they have other names while it runs."""
    @wraps(operator)
    def run(docs: DataFrame, *args, **settings) -> DataFrame:
        own = [c for c in docs.columns if c.startswith("_")]
        taken, free = {c.lower() for c in docs.columns}, (f"column{k}" for k in count())
        names = {c: next(name for name in free if name not in taken) for c in own}
        if not names:
            return operator(docs, *args, **settings)

        def renamed(setting):
            return names.get(setting, setting) if isinstance(setting, str) else setting

        found = operator(docs.withColumnsRenamed(names), *map(renamed, args), **{k: renamed(v) for k, v in settings.items()})
        return found.withColumnsRenamed({name: c for c, name in names.items()})
    return run


def extended(schema: StructType, ddl: str) -> StructType:
    """``schema`` followed by the fields of ``ddl``."""
    return StructType(schema.fields + StructType.fromDDL(ddl).fields)


def rebuilt(batch: pa.RecordBatch, drop: Sequence[str] = (), **columns) -> pa.RecordBatch:
    """``batch`` with some columns replaced in place, dropped, or added at its end."""
    out = {n: columns.pop(n, c) for n, c in zip(batch.schema.names, batch.columns) if n not in drop}
    return pa.RecordBatch.from_pydict(out | columns)
