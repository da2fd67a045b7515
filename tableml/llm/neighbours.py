"""Nearest neighbours by inner product, from one-bit codes.

Vectors are scaled to length one and turned by one random rotation, after
which a vector's signs alone estimate its inner products without bias.  With
each vector's signs go two scalars: its length, and how well the signs agree
with it, which corrects the estimate and bounds its error.  A candidate is
compared in full only where its upper bound reaches what enough others
surpass for certain.

Queries meet all other vectors in blocks of bounded size: every block of
candidates is sent to every block of queries, and only each query's best few
of a block go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableml.llm.frames import read_table

NEAREST = 20
CANDIDATES, QUERIES = 4096, 1024  # vectors in a block of each
# Width of the error bound in standard deviations of the estimate.
CONFIDENCE = 3.0


def rotation(dim: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(20_000 + dim).standard_normal((dim, dim)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def sign_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths and agreement of each vector with its signs."""
    length = np.linalg.norm(vectors.astype(np.float64), axis=1)
    turned = (vectors / length[:, None]).astype(np.float32) @ rotation(vectors.shape[1])
    agreement = np.abs(turned).sum(1) / np.sqrt(np.float32(vectors.shape[1]))
    return np.packbits(turned > 0, axis=1), length, agreement


def bounds(codes: np.ndarray, length: np.ndarray, agreement: np.ndarray, queries: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the inner products, candidates by queries."""
    dim = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    estimate = signs @ (queries.astype(np.float32) @ rotation(dim)).T
    estimate *= (length / (agreement * np.sqrt(dim))).astype(np.float32)[:, None]
    spread = CONFIDENCE * np.sqrt(np.maximum(1 - agreement**2, 0) / max(dim - 1, 1)) / agreement
    error = np.outer(length * spread, np.linalg.norm(queries, axis=1)).astype(np.float32)
    return estimate - error, estimate + error


def _block_search(ids, vectors, codes, length, agreement, query_ids, queries, k):
    """Query, id and inner product of each query's best ``k`` in one block."""
    low, high = bounds(codes, length, agreement, queries)
    low[ids[:, None] == query_ids] = -np.inf
    floor = np.partition(low, len(ids) - k, axis=0)[-k] if len(ids) > k else np.full(len(queries), -np.inf)
    found = []
    for j, query in enumerate(queries):
        at = np.flatnonzero((high[:, j] >= floor[j]) & (ids != query_ids[j]))
        score = (vectors[at] * query).sum(1)
        best = np.lexsort((ids[at], -score))[:k]
        found.append((np.full(len(best), query_ids[j]), ids[at][best], score[best]))
    return [np.concatenate(x) for x in zip(*found)]


def _matrix(batch: pa.RecordBatch, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows that take part."""
    rows = [(i, v) for i, v in zip(*(c.to_pylist() for c in batch.columns))
            if i is not None and v is not None and len(v) == dim and None not in v]
    ids, vectors = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.float64).reshape(-1, dim)
    good = np.isfinite(vectors).all(1) & vectors.any(1)
    return ids[good], vectors[good]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEAREST, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``is_query`` holds,
    the ``k`` other rows with the largest inner products, ties to smaller ids.

    Scores are exact; with a small probability, set by ``CONFIDENCE``, a
    neighbour is missed.  Vectors that are null, zero, hold null or non-finite
    values, or are not as wide as most take no part, nor do rows without an id.
    A query's own id is never its neighbour; rows that repeat another id are
    neighbours each.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), is_query.alias("q"))
    dim, asked = rows.where("v is not null").agg(F.mode(F.size("v")), F.count_if("q")).first()
    dim, blocks = dim or 1, max(1, -(-asked // QUERIES))

    def pack_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, full = _matrix(batch, dim)
            for lo in range(0, len(ids), CANDIDATES):
                part = slice(lo, lo + CANDIDATES)
                codes, length, agreement = sign_codes(full[part])
                yield pa.RecordBatch.from_pydict({"ids": [ids[part].tobytes()], "vectors": [full[part].tobytes()],
                                                  "codes": [codes.tobytes()], "length": [length.tobytes()],
                                                  "agreement": [agreement.tobytes()]})

    def pack_queries(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, full = _matrix(table.select(["id", "v"]).combine_chunks().to_batches()[0], dim)
        ids, once = np.unique(ids, return_index=True)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "query_ids": [ids.tobytes()],
                         "queries": [full[once].tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                raw = {n: batch.column(n)[row].as_buffer() for n in batch.schema.names if n != "block"}
                ids, query_ids = np.frombuffer(raw["ids"], np.int64), np.frombuffer(raw["query_ids"], np.int64)
                if not len(query_ids):
                    continue
                query, near, score = _block_search(
                    ids, np.frombuffer(raw["vectors"]).reshape(-1, dim),
                    np.frombuffer(raw["codes"], np.uint8).reshape(len(ids), -1), np.frombuffer(raw["length"]),
                    np.frombuffer(raw["agreement"], np.float32), query_ids, np.frombuffer(raw["queries"]).reshape(-1, dim), k)
                yield pa.RecordBatch.from_pydict({"query_id": query, "vec_id": near, "score": score})

    candidates = (rows.select("id", "v")
                  .mapInArrow(pack_candidates, "ids binary, vectors binary, codes binary, length binary, agreement binary")
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    queries = (rows.where("q").select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
               .groupBy("block").applyInArrow(pack_queries, "block int, query_ids binary, queries binary"))
    found = candidates.join(queries, "block").mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
