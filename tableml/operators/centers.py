"""Nearest-centre assignment and k-means cost against given centres.

Centres are model-sized (one vector per cluster), so they travel inside
the expression as literals and no join or shuffle is needed.  A few
centres become plain arithmetic, which stays in generated code; many
centres become one literal array scanned by array functions, so the
expression (and its compile time) does not grow with their number.  Both
compute the same sums in the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest centres-times-width product written out as arithmetic terms.
MAX_INLINE_TERMS = 512


def squared_distance(features: str | Column, center: Sequence[float]) -> Column:
    """Squared Euclidean distance from an array column to one centre."""
    f = F.col(features) if isinstance(features, str) else features
    terms = [(f.getItem(i) - F.lit(float(c))) * (f.getItem(i) - F.lit(float(c)))
             for i, c in enumerate(center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_center(features: str | Column, centers: Sequence[Sequence[float]]) -> Column:
    """Struct (d2, cluster): the nearest centre's squared distance and index.

    Ties go to the lower index, as ``least`` compares the struct's fields in
    order.
    """
    if not centers:
        raise ValueError("at least one centre is required")
    width = len(centers[0])
    if any(len(c) != width for c in centers):
        raise ValueError("centres differ in width")
    if len(centers) * width > MAX_INLINE_TERMS:
        return _nearest_by_scan(features, centers)
    cands = [F.struct(squared_distance(features, c).alias("d2"),
                      F.lit(i).alias("cluster")) for i, c in enumerate(centers)]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def _nearest_by_scan(features: str | Column, centers: Sequence[Sequence[float]]) -> Column:
    """The same struct as ``nearest_center``, from one literal array of
    centres: distances to all centres, then the first smallest."""
    f = F.col(features) if isinstance(features, str) else features
    table = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    d2 = F.transform(table, lambda c: F.aggregate(
        F.zip_with(f, c, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b))
    best = F.array_min(d2)
    return F.struct(best.alias("d2"), (F.array_position(d2, best) - 1).cast("int").alias("cluster"))


def assign_to_centers(df: DataFrame, centers: Sequence[Sequence[float]],
                      features: str = "features") -> DataFrame:
    """Adds ``cluster`` (nearest centre) and ``d2`` (its squared distance)."""
    best = nearest_center(features, centers)
    return (df.withColumn("_nearest", best)
            .withColumn("cluster", F.col("_nearest.cluster"))
            .withColumn("d2", F.col("_nearest.d2"))
            .drop("_nearest"))


def cost_at_centers(df: DataFrame, centers: Sequence[Sequence[float]],
                    features: str = "features") -> DataFrame:
    """One row: n rows and cost, the sum of squared distances to the
    nearest centre."""
    best = nearest_center(features, centers)
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(best["d2"]).alias("cost"))


def collect_centers(centers: DataFrame, vector: str, order: Sequence[str]) -> list[list[float]]:
    """Bring a small table of centres to the driver, in ``order``."""
    rows = centers.orderBy(*order).collect()
    return [list(map(float, r[vector])) for r in rows], rows
