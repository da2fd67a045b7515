"""Neighbours against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableml.llm.neighbours import embedding_neighbours, nearest_neighbours


def expected(rows, is_query, k=20):
    good = [(i, np.array(v, np.float64)) for i, v in rows if v is not None and None not in v
            and np.isfinite(v).all() and np.any(v)]
    ids, matrix = np.array([g[0] for g in good]), np.array([g[1] for g in good])
    out = {}
    for i, v in good:
        if is_query(i):
            score = (matrix * v).sum(1)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [-1.0, 0.0, 0.0]), (4, None),
            (5, [0.0, 0.0, 0.0]), (6, [nan, 1.0, 1.0]), (7, [inf, 0.0, 0.0]), (8, [1.0, None, 0.0]), (9, [0.5, 9.0, 0.1])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    got = by_query(nearest_neighbours(df, F.col("vec_id") >= 0, 2).collect())
    assert got == expected(rows, lambda i: True, 2) and [i for i, _ in got[2]] == [0, 1]
    assert nearest_neighbours(df.limit(0), F.col("vec_id") >= 0).count() == 0
    assert nearest_neighbours(df, F.col("vec_id") < 0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_recall(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, got = expected(rows, lambda i: i % 20 == 0), by_query(embedding_neighbours(spark, path).collect())
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.98 * sum(map(len, want.values()))
    exact = {(q, i): s for q in want for i, s in want[q]}
    assert all(abs(s - exact.get((q, i), s)) < 1e-9 for q in got for i, s in got[q])
    print(hits / sum(map(len, want.values())))
