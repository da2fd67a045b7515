"""Removal of lines that repeat across documents.

A line's key is the line without white space at its ends and with A-Z in
lower case.  The keys that enough documents hold are indexed by sharded
minimal perfect hashes: bit arrays that number a shard's keys from 0 without
storing them, so that fingerprints, document counts and the one document
that keeps the line are plain arrays.  Documents probe those arrays; lines
are never joined with lines.

The index of a shard is as large as its share of the repeated lines, and
each task holds one at a time while probes stream past it, so neither the
driver nor a broadcast ever holds the whole index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.llm.frames import extended, own_names, read_table, rebuilt, shuffle_width, without
from tableml.llm.spans import LOWER, SPACE, hash_spans, mix, text_slices

MIN_DOCS = 3
MIN_CHARS = 20
# Copies of each shard's index, so that the probes for a line that very many
# documents share are spread over several tasks.
COPIES = 4
# Bits for each key at a level of the hash; more make fewer levels.
ROOM = 2


class PerfectHash:
    """Numbers a fixed set of distinct 64-bit keys from 0 to their count - 1.

    Keys alone in their slot of a level's bit array are placed there; the
    others go on to the next, smaller level.  A key's number is the count of
    set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, placed = [], 0
        while len(keys):
            size = ROOM * len(keys) + 64
            slots = self._slots(keys, len(self.levels), size)
            alone = np.bincount(slots, minlength=size)[slots] == 1
            bits = np.zeros(-(-size // 64) * 64, bool)
            bits[slots[alone]] = True
            words = np.packbits(bits, bitorder="little").view(np.uint64)
            before = placed + np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((size, words, before))
            placed, keys = int(before[-1]), keys[~alone]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; any number, or -1, for a key outside the set."""
        out, live = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            slots = self._slots(keys[live], level, size)
            word, bit = words[slots >> 6], (slots & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[live[hit]] = (before[slots >> 6] + below)[hit]
            live = live[~hit]
        return out


def _line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int):
    """Key, row and number within its text of each line whose key is long enough."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    row = np.searchsorted(offsets, starts, "right") - 1
    # A break at the end of a text starts a last, empty line at the next text's
    # first byte; empty lines have no key, so only their count matters here.
    first = np.searchsorted(starts, offsets[:-1], "left")
    ends = np.append(starts[1:], len(data))
    solid = np.flatnonzero(~SPACE[data])
    lo, hi = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = np.flatnonzero(hi > lo)
    starts, ends, row = solid[lo[full]], solid[hi[full] - 1] + 1, row[full]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long_enough = np.flatnonzero(chars[ends] - chars[starts] >= min_chars)
    starts, ends, row, full = starts[long_enough], ends[long_enough], row[long_enough], full[long_enough]
    breaks_before = np.searchsorted(breaks, starts)
    number = breaks_before - np.searchsorted(breaks, offsets[row])
    return hash_spans(LOWER[data], starts, ends), row, number


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy(zero_copy_only=False)


def repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key, n_docs, keeper``: keys that at least ``min_docs`` rows hold, with
    the largest id among them."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _ids(batch)
            for first, data, offsets in text_slices(batch.column(1)):
                key, row, _ = _line_keys(data, offsets, min_chars)
                order = np.lexsort((key, row))
                key, row = key[order], row[order]
                new = np.ones(len(key), bool)
                new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
                yield pa.RecordBatch.from_pydict({"key": key[new].view(np.int64), "id": ids[first + row[new]]})

    found = _usable(docs, id_col, text_col).mapInArrow(keys, "key long, id long")
    return (found.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper"))
            .where(F.col("n_docs") >= min_docs))


def _usable(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .where("id is not null and text is not null"))


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def _index_parts(repeated: DataFrame, shards: int) -> DataFrame:
    """The repeated keys, packed into one row for each shard."""
    place = F.pmod(F.shiftrightunsigned("key", 32), F.lit(shards)).cast("int")

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        data = [table.column(c).to_numpy().astype(np.int64).tobytes() for c in ("key", "keeper", "n_docs")]
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "data": [b"".join(data)]})

    return (repeated.withColumn("shard", place).groupBy("shard")
            .applyInArrow(pack, "shard int, data binary"))


@own_names
def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut from their texts, plus ``n_lines`` and
    ``n_dropped``.

    Lines end at a line feed.  A key of at least ``min_chars`` characters that
    at least ``min_docs`` rows hold stays only in the row with the largest id
    among them; all lines with that key go from every other row.  What is left
    is joined by line feeds.  Null and empty texts are one empty line and stay
    as they are, as do rows without an id.  Rows that repeat an id count each
    and lose the same keys.  Columns named like those added are replaced.
    """
    spark = docs.sparkSession
    shards = shuffle_width(spark)
    repeated = repeated_lines(docs, min_docs, min_chars, id_col, text_col)
    index = (_index_parts(repeated, shards)
             .select("shard", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"),
                     F.lit(0).alias("kind"), "data"))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            ids = _ids(batch)
            for first, data, offsets in text_slices(batch.column(1)):
                key, row, _ = _line_keys(data, offsets, min_chars)
                shard = _shard(key, shards)
                order = np.argsort(shard, kind="stable")
                cuts = np.flatnonzero(np.diff(shard[order])) + 1
                parts = [p for p in np.split(order, cuts) if len(p)]
                turn += 1
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard[p[0]] for p in parts], pa.int32()),
                    "copy": pa.array([turn % COPIES] * len(parts), pa.int32()),
                    "kind": pa.array([1] * len(parts), pa.int32()),
                    "data": pa.array([key[p].tobytes() + ids[first + row[p]].astype(np.int64).tobytes() for p in parts], pa.binary())})

    def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            found = []
            for shard, copy, kind, data in zip(*(c.to_pylist() for c in batch.columns)):
                a, b, *c = np.frombuffer(data, np.int64).reshape(3 - kind, -1)
                if kind == 0:
                    at, numbers = (shard, copy), PerfectHash(a.view(np.uint64))
                    order = np.empty(len(a), np.int64)
                    order[numbers.number(a.view(np.uint64))] = np.arange(len(a))
                    fingerprints, keepers, counts = a[order], b[order], c[0][order]
                elif at == (shard, copy):
                    n = numbers.number(a.view(np.uint64))
                    drop = (n >= 0) & (fingerprints[n] == a) & (counts[n] >= min_docs) & (keepers[n] != b)
                    found.append((b[drop], a[drop]))
            if found:
                ids, keys = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_pydict({"_id": ids, "_key": keys})

    asked = _usable(docs, id_col, text_col).mapInArrow(probes, "shard int, copy int, kind int, data binary")
    dropped = (index.unionByName(asked).repartition(shards, "shard", "copy")
               .sortWithinPartitions("shard", "copy", "kind")
               .mapInArrow(lookup, "_id long, _key long")
               .groupBy("_id").agg(F.collect_set("_key").alias("_keys")))
    docs = without(docs, ["n_lines", "n_dropped"])
    at = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column(at).to_pylist(), batch.column("_keys")
            total, gone = [(text or "").count("\n") + 1 for text in texts], [0] * len(texts)
            held = np.flatnonzero(lists.is_valid())
            for first, data, offsets in text_slices(batch.column(at).take(pa.array(held, pa.int64()))):
                key, row, number = _line_keys(data, offsets, min_chars)
                edges = np.searchsorted(row, np.arange(len(offsets)))
                for i, lo, hi in zip(held[first:].tolist(), edges[:-1], edges[1:]):
                    lines = set(number[lo:hi][np.isin(key[lo:hi].view(np.int64), lists[i].values.to_numpy())].tolist())
                    if lines:
                        texts[i] = "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in lines)
                        gone[i] = len(lines)
            yield rebuilt(batch, ["_keys"], **{text_col: pa.array(texts, pa.string())},
                          n_lines=pa.array(total, pa.int64()), n_dropped=pa.array(gone, pa.int64()))

    joined = docs.join(dropped, docs[id_col] == dropped["_id"], "left").drop("_id")
    return joined.mapInArrow(cut, extended(docs.schema, "n_lines long, n_dropped long"))


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What line removal leaves of every document: line counts and a digest."""
    return (drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped",
                    F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")))
