"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_median(df: DataFrame, keys: Sequence[str], value: str, width: float = 1.0) -> DataFrame:
    """``keys`` and ``median`` of the non-null ``value`` of each group: the middle
    one, or the mean of the middle two.

    Values are first counted in bins of ``width``, combined before the shuffle.
    Only those in the bins that hold the middle are then put in order, so a group
    with a third of all rows isn't gathered anywhere.
    """
    keys = list(keys)
    binned = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"), F.floor(F.col(value) / width).alias("_bin"))
    counts = binned.groupBy(*keys, "_bin").agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    # Places of the middle values, counted from 1; they are the same one in a group of odd size.
    middle = (counts.withColumn("_before", F.sum("_n").over(group.orderBy("_bin")) - F.col("_n"))
              .withColumn("_total", F.sum("_n").over(group))
              .withColumns({"_low": F.floor((F.col("_total") + 1) / 2), "_high": F.floor((F.col("_total") + 2) / 2)})
              .where("_before < _high and _before + _n >= _low"))
    named = {c: f"_of_{c}" for c in [*keys, "_bin"]}
    middle = middle.select(*(F.col(c).alias(n) for c, n in named.items()), "_before", "_low", "_high")
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in named.items()]
    place = F.row_number().over(Window.partitionBy(*keys, "_bin").orderBy("_value")) + F.col("_before")
    return binned.join(middle, same).withColumn("_place", place).where("_place = _low or _place = _high").groupBy(*keys).agg(F.avg("_value").alias("median"))
