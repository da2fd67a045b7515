"""Text quality scores learnt from labelled documents.

A document is described by a few statistics of its characters and words.
Random Fourier features of them approximate a Gaussian kernel, so a linear
ridge regression learns curved borders; its normal equations are sums over
rows, which partitions build and Spark adds up.  An isotonic fit on rows kept
aside turns the regression's values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.llm.frames import extended, read_table, rebuilt, without
from tableml.llm.spans import SPACE, WORD, find_spans, hash_spans, hash_windows, text_slices
from tableml.session import checkpoint_root

FEATURES = 256  # random Fourier features
GAMMA = 0.08  # kernel exp(-GAMMA * squared distance) of standardised statistics
RIDGE = 1e-3  # penalty, as a share of the number of rows
STEPS = 1000  # values between 0 and 1 that the calibration tells apart


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for lo, hi in ranges:
        out[lo:hi + 1] = True
    return out


# Classes of bytes whose shares of a text are taken.
CLASSES = {"upper": _bytes((0x41, 0x5A)), "digit": _bytes((0x30, 0x39)), "white space": SPACE,
           "line feed": _bytes((0x0A, 0x0A)), "stop": _bytes((0x2C, 0x2C), (0x2E, 0x2E)),
           "symbol": ~WORD & ~SPACE & ~_bytes((0x2C, 0x2C), (0x2E, 0x2E)), "beyond ASCII": _bytes((0x80, 0xFF))}
STATISTICS = [*CLASSES, "log words", "word length", "words without letters", "distinct words", "distinct word triples"]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; zeros where it has no words."""
    out = np.zeros((len(column), len(STATISTICS)))
    for first, data, offsets in text_slices(column):
        rows = len(offsets) - 1
        here, size = out[first:first + rows], np.maximum(np.diff(offsets), 1)
        for j, inside in enumerate(CLASSES.values()):
            at = np.flatnonzero(inside[data])
            here[:, j] = np.diff(np.searchsorted(at, offsets)) / size
        starts, ends, row = find_spans(data, offsets, ~SPACE)
        words = np.bincount(row, minlength=rows)
        some = np.maximum(words, 1)
        letters, letter_row = find_spans(data, offsets, WORD)[::2]
        holder = np.unique(np.searchsorted(starts, letters, "right"))
        hashes = hash_spans(data, starts, ends)
        triples = hash_windows(hashes, 3)
        inside = row[:len(triples)] == row[2:] if len(triples) else np.zeros(0, bool)
        here[:, 7] = np.log1p(words)
        here[:, 8] = np.bincount(row, ends - starts, rows) / some
        here[:, 9] = 1 - np.bincount(row[holder - 1], minlength=rows) / some
        here[:, 10] = _distinct(row, hashes, rows) / some
        here[:, 11] = _distinct(row[:len(triples)][inside], triples[inside], rows) / np.maximum(words - 2, 1)
        here[words == 0] = 0
    return out


def _distinct(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Distinct hashes in each row; 40 bits tell the words of one text apart."""
    both = np.unique((row.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    return np.bincount((both >> np.uint64(40)).astype(np.int64), minlength=rows)


@dataclass
class QualityModel:
    """Everything that scoring needs; a few kilobytes."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    values: np.ndarray  # regression values, ascending
    chances: np.ndarray  # and the probabilities they stand for

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        """The random features and a constant."""
        rng = np.random.default_rng(11)
        turn = rng.standard_normal((statistics.shape[1], FEATURES)) * np.sqrt(2 * GAMMA)
        waves = np.clip((statistics - self.mean) / self.scale, -8, 8) @ turn + rng.uniform(0, 2 * np.pi, FEATURES)
        return np.column_stack([np.cos(waves) * np.sqrt(2 / FEATURES), np.ones(len(statistics))])

    def regress(self, statistics: np.ndarray) -> np.ndarray:
        return self.fourier(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.regress(statistics), self.values, self.chances)


def isotonic(values: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and means of the blocks of a non-decreasing fit to ``labels``
    over ascending ``values``."""
    blocks: list[list[float]] = []
    for v, y, w in zip(values, labels, weight):
        blocks.append([v * w, y * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _training_rows(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """``aside, label, statistics`` of the labelled documents."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = text_statistics(batch.column(1)).ravel()
            yield pa.RecordBatch.from_pydict({"id": batch.column(0), "statistics": pa.ListArray.from_arrays(
                pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(STATISTICS)), pa.array(flat))})

    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("double").alias("label"))
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(describe, "id long, statistics array<double>").join(known.where("label IN (0, 1)"), "id")
            .select((F.pmod(F.xxhash64("id"), F.lit(4)) == 0).alias("aside"), "label", "statistics"))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Learn from every document whose id has a label of 0 or 1.

    A quarter of them, by a hash of the id, is kept aside for the calibration.
    Other labels and labels without a document are ignored; rows that repeat an
    id count each.  Without any label every score is 0.5.
    """
    checkpoint_root(docs.sparkSession)
    rows = _training_rows(docs, labels, id_col, text_col, label_col).checkpoint()
    one = F.col("statistics")
    moments = rows.agg(*(f(one[i]) for i in range(len(STATISTICS)) for f in (F.avg, F.stddev_pop))).first()
    plain = np.array([0.0 if m is None else m for m in moments])
    model = QualityModel(plain[::2], np.maximum(plain[1::2], 1e-6), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    size = FEATURES + 1

    def arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch.column("label").to_numpy(), batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            label, statistics = arrays(batch)
            z = model.fourier(statistics)
            total += z.T @ np.column_stack([z, label])
        yield pa.RecordBatch.from_pydict({"line": np.arange(size, dtype=np.int32), "sums": [r.tobytes() for r in total]})

    def add(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        total = np.frombuffer(b"".join(table.column("sums").to_pylist())).reshape(table.num_rows, -1).sum(0)
        return pa.table({"line": pa.array([key[0].as_py()], pa.int32()), "sums": [total.tobytes()]})

    lines = (rows.where("not aside").mapInArrow(equations, "line int, sums binary")
             .groupBy("line").applyInArrow(add, "line int, sums binary").collect())  # one row per feature
    total = np.zeros((size, size + 1))
    for line in lines:
        total[line["line"]] = np.frombuffer(line["sums"])
    if total[-1, -2] == 0:
        return model
    penalty = RIDGE * total[-1, -2] * np.eye(size)
    penalty[-1, -1] = 0
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    def regressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, statistics = arrays(batch)
            step = np.round(np.clip(model.regress(statistics), -1, 2) * STEPS).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"step": step, "label": label})

    steps = (rows.where("aside").mapInArrow(regressed, "step int, label double").groupBy("step")
             .agg(F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("step").collect())  # 3 * STEPS at most
    if steps:
        step, label, n = (np.array(x, float) for x in zip(*steps))
        model.values, model.chances = isotonic(step / STEPS, label, n)
    else:
        model.values, model.chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``score``, the probability from 0 to 1 that a text is good.
    Null and empty texts get the score of a text without words.  A column of
    that name is replaced."""
    docs = without(docs, ["score"])
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield rebuilt(batch, score=pa.array(model.score(text_statistics(batch.column(at)))))

    return docs.mapInArrow(run, extended(docs.schema, "score double"))


def fold(id_col: str = "doc_id") -> Column:
    """Fold 0, 1 or 2 of a document; fold 1 is never learnt from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside fold 1."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels").where(fold() != 1))
    return score_quality(docs, model).select("doc_id", (fold() == 1).alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))
