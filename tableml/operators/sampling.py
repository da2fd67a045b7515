"""Reproducible splits and samples.

Splits assign each row from a seeded 64-bit hash of its own values, so
the parts depend only on the seed and the row, never on partitioning,
task order or retries; an executor lost mid-job recomputes exactly the
same parts.  No shuffle is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Resolution of the hash draw: a row's draw is one of this many equally
# likely buckets.
HASH_BUCKETS = 1_000_000
FILE_PLACE = ("_metadata.file_path", "_metadata.row_index")


def hash_unit(seed: int, cols: Sequence[str | Column]) -> Column:
    """A seeded draw in [0, 1) from the values of ``cols``."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(int(seed)), *exprs)
    return F.pmod(h, F.lit(HASH_BUCKETS)).cast("double") / F.lit(float(HASH_BUCKETS))


def split_column(df: DataFrame, weights: Sequence[float], names: Sequence[str],
                 seed: int = 42, cols: Sequence[str] | None = None) -> Column:
    """Part name of each row for a split with the given ``weights``."""
    if len(weights) != len(names) or not weights:
        raise ValueError("one name per weight is required")
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    u = hash_unit(seed, cols or df.columns)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr


def hash_split(df: DataFrame, weights: Sequence[float], seed: int = 42,
               names: Sequence[str] | None = None,
               cols: Sequence[str] | None = None) -> list[DataFrame]:
    """Disjoint parts that together hold every row, one per weight."""
    names = list(names or [f"part{i}" for i in range(len(weights))])
    part = split_column(df, weights, names, seed, cols)
    tagged = df.withColumn("_part", part)
    return [tagged.where(F.col("_part") == n).drop("_part") for n in names]


def bernoulli_sample(df: DataFrame, fraction: float = 0.9, seed: int = 42,
                     place: Sequence[str] = FILE_PLACE) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw comes from the columns ``place``, by default the row's place in the
    file that it was read from.  So the sample is the same however files are split
    over tasks, and exact repeats are drawn apart.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(hash_unit(seed, place) < F.lit(float(fraction)))


def stratified_key_draw(key: str | Column, stratum: str | Column,
                        fraction: float, seed: int = 42) -> Column:
    """True when ``key`` is drawn within its ``stratum``.

    Every row sharing a (key, stratum) pair gets the same draw, so all
    copies of a drawn key land together; strata are drawn independently
    with the same rate.  One pass, no join.
    """
    return hash_unit(seed, [key, stratum]) < F.lit(float(fraction))
