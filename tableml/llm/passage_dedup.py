"""Removal of word passages that already stand earlier in the corpus.

A window is a fixed number of consecutive words of one text.  Grouping every
window of a corpus would shuffle more bytes than the texts have, so a
count-min sketch comes first: every window is represented by the smallest
fingerprint among its short word groups, each partition counts where those
smallest groups stand, and the merged counters never fall below a window's
true count.  Only windows estimated to repeat are then grouped exactly.  The
sketch has a fixed size, whatever the corpus; a fuller sketch only lets more
windows through to the exact step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.llm.frames import extended, own_names, read_table, rebuilt, shuffle_width, without
from tableml.llm.spans import SPACE, find_spans, hash_spans, hash_windows, mix, text_slices

WINDOW = 20
# Counters in each row of the sketch, and its rows.  Of a counter only "two or
# more" matters, so the merged sketch takes DEPTH * WIDTH bits: 16 MB.
WIDTH = 1 << 26
DEPTH = 2
PART = 1 << 22  # counters merged in one piece


def slide(op, x: np.ndarray, n: int) -> np.ndarray:
    """``op`` (minimum or maximum) over every ``n`` consecutive values."""
    width = 1
    while width * 2 <= n:
        x, width = op(x[:-width], x[width:]), width * 2
    return op(x[:len(x) - (n - width)], x[n - width:]) if width < n else x


def _windows(data: np.ndarray, offsets: np.ndarray, window: int):
    """For every window of words, also those that cross texts: whether it lies
    in one text, its fingerprint, its smallest word group; then all word groups
    and the words' rows."""
    starts, ends, row = find_spans(data, offsets, ~SPACE)
    if len(starts) < window:
        none = np.zeros(0, np.uint64)
        return np.zeros(0, bool), none, none, none, row
    words = hash_spans(data, starts, ends)
    groups = hash_windows(words, _group(window))
    smallest = slide(np.minimum, groups, window - _group(window) + 1)
    return (row[:len(smallest)] == row[window - 1:], hash_windows(words, window), smallest, groups, row)


def _group(window: int) -> int:
    return max(1, window * 2 // 5)


def _counters(groups: np.ndarray) -> list[np.ndarray]:
    return [mix(groups + np.uint64(k)) % np.uint64(WIDTH) + np.uint64(k * WIDTH) for k in range(1, DEPTH + 1)]


def _anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """The word groups that are the smallest of a window, once for each place."""
    inside, _, smallest, groups, _ = _windows(data, offsets, window)
    if not inside.any():
        return groups[:0]
    n = window - _group(window) + 1
    edge = np.zeros(n - 1, np.uint64)
    covering = np.concatenate([edge, np.where(inside, smallest, np.uint64(0)), edge])
    return groups[slide(np.maximum, covering, n) == groups]


def repetition_sketch(docs: DataFrame, anchors: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Bits of the merged sketch's counters that reached two.

    ``docs`` has the columns ``id`` and ``text``; ``anchors`` gives what is
    counted in a slice of texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in text_slices(batch.column(1)):
                found.append(anchors(data, offsets))
            if found:
                cells, n = np.unique(np.concatenate(_counters(np.concatenate(found))), return_counts=True)
                cells = np.repeat(cells - np.uint64(WIDTH), np.minimum(n, 2))
                parts = np.split(cells, np.searchsorted(cells, np.arange(PART, DEPTH * WIDTH, PART, np.uint64)))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(range(len(parts)), pa.int32()),
                    "cells": pa.array([(p % np.uint64(PART)).astype(np.uint32).tobytes() for p in parts], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts = None, np.zeros(PART, np.uint8)

        def done():
            return pa.RecordBatch.from_pydict({"part": pa.array([at], pa.int32()),
                                               "bits": [np.packbits(counts > 1, bitorder="little").tobytes()]})

        for batch in batches:
            for part, cells in zip(*(c.to_pylist() for c in batch.columns)):
                if part != at:
                    if at is not None:
                        yield done()
                    at, counts = part, np.zeros(PART, np.uint8)
                cells = np.frombuffer(cells, np.uint32)
                again = cells[1:][cells[1:] == cells[:-1]]
                counts[cells] = np.minimum(counts[cells] + 1, 2)
                counts[again] = 2
        if at is not None:
            yield done()

    merged = (docs.mapInArrow(count, "part int, cells binary").repartition("part")
              .sortWithinPartitions("part").mapInArrow(merge, "part int, bits binary").collect())
    bits = np.zeros((DEPTH * WIDTH // PART, PART // 8), np.uint8)
    for row in merged:  # at most DEPTH * WIDTH / PART rows
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def repeats(anchors: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which anchors the sketch estimates to stand in two places or more."""
    seen = np.ones(len(anchors), bool)
    for cells in _counters(anchors):
        cells = cells - np.uint64(WIDTH)
        seen &= (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return seen


def _suspects(data: np.ndarray, offsets: np.ndarray, window: int, bits: np.ndarray):
    """Positions (in words of the slice) and fingerprints of the windows
    estimated to repeat, and the words' rows."""
    inside, prints, smallest, _, row = _windows(data, offsets, window)
    if not len(inside):
        return np.zeros(0, np.int64), prints, row
    new = np.concatenate([[True], smallest[1:] != smallest[:-1]])
    seen = repeats(smallest[new], bits)
    at = np.flatnonzero(seen[np.cumsum(new) - 1] & inside)
    return at, prints[at], row


def first_places(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Index of the smallest (id, start) of every distinct key."""
    order = np.lexsort((starts, ids, keys))
    keys = keys[order]
    return order[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else order


def named_places(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places in a text, each with half of the fingerprint of what stands there, so
    that other texts of the same id don't take them for theirs."""
    return (keys.astype(np.uint64) << np.uint64(32) | starts.astype(np.uint64)).view(np.int64)


def _first_windows(docs: DataFrame, window: int, sketch: Broadcast) -> DataFrame:
    """``_id, _firsts``: where suspected windows stand for the first time."""
    shards = shuffle_width(docs.sparkSession)

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(zero_copy_only=False), []
            for first, data, offsets in text_slices(batch.column(1)):
                at, keys, row = _suspects(data, offsets, window, sketch.value)
                begin = np.searchsorted(row, row[at])
                found.append((keys, ids[first + row[at]], at - begin))
            keys, owner, start = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
            # Of copies within a batch only the earliest can be the first.
            keep = first_places(keys, owner, start)
            keys, owner, start = keys[keep], owner[keep], start[keep]
            cuts = np.searchsorted(keys, [(k << 64) // shards for k in range(1, shards)])
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(range(shards), pa.int32()),
                "data": pa.array([b"".join(x.tobytes() for x in part) for part in
                                  zip(*(np.split(x.astype(t), cuts) for x, t in
                                        ((keys, np.uint64), (owner, np.int64), (start, np.int32))))], pa.binary())})

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for data in batch.column(1).to_pylist():
                n = len(data) // 20
                held.append((np.frombuffer(data, np.uint64, n), np.frombuffer(data, np.int64, n, 8 * n),
                             np.frombuffer(data, np.int32, n, 16 * n)))
        if held:
            keys, owner, start = (np.concatenate(x) for x in zip(*held))
            del held
            keep = first_places(keys, owner, start)
            owner, start = owner[keep], named_places(keys[keep], start[keep])
            for lo in range(0, len(owner), 1 << 16):
                yield pa.RecordBatch.from_pydict({"_id": owner[lo:lo + (1 << 16)], "_start": start[lo:lo + (1 << 16)]})

    return (docs.mapInArrow(suspected, "shard int, data binary").repartition(shards, "shard")
            .mapInArrow(firsts, "_id long, _start long")
            .groupBy("_id").agg(F.collect_list("_start").alias("_firsts")))


@own_names
def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` without words covered by a window that also starts earlier, plus
    ``n_words`` and ``n_removed``.

    Earlier means in a row with a smaller id, or at an earlier word of the same
    text; windows are judged on the texts as given.  The words left are joined
    by single spaces.  Null texts stay null and have no words.  Rows without an
    id lose nothing and make nothing repeated; of rows that
    share an id, none is earlier than another's same place.  Columns named like those added are replaced.
    """
    usable = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
              .where("id is not null and text is not null"))
    sketch = docs.sparkSession.sparkContext.broadcast(
        repetition_sketch(usable, lambda data, offsets: _anchors(data, offsets, window)))
    firsts = _first_windows(usable, window, sketch)
    docs = without(docs, ["n_words", "n_removed"])
    at, key = docs.columns.index(text_col), docs.columns.index(id_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, n_words, n_removed = batch.column("_firsts"), [], []
            texts, null, nameless = [], batch.column(at).is_null().to_pylist(), batch.column(key).is_null().to_pylist()
            for first, data, offsets in text_slices(batch.column(at)):
                suspects, prints, row = _suspects(data, offsets, window, sketch.value)
                begin = np.searchsorted(row, np.arange(len(offsets)))
                owner = np.searchsorted(begin, suspects, "right") - 1
                edges = np.searchsorted(owner, np.arange(len(offsets)))
                places = named_places(prints, suspects - begin[owner])
                for i in range(len(offsets) - 1):
                    words = data[offsets[i]:offsets[i + 1]].tobytes().split()
                    total, mine = len(words), suspects[edges[i]:edges[i + 1]] - begin[i]
                    if len(mine) and not nameless[first + i]:
                        known = lists[first + i].values
                        if known is not None:
                            mine = mine[~np.isin(places[edges[i]:edges[i + 1]], known.to_numpy())]
                        change = np.zeros(total + 1, np.int32)
                        np.add.at(change, mine, 1)
                        np.add.at(change, mine + window, -1)
                        words = list(compress(words, np.cumsum(change)[:total] == 0))
                    n_words.append(total)
                    n_removed.append(total - len(words))
                    texts.append(None if null[first + i] else b" ".join(words))
            yield rebuilt(batch, ["_firsts"], **{text_col: pa.array(texts, pa.binary()).cast(pa.string())},
                          n_words=pa.array(n_words, pa.int64()), n_removed=pa.array(n_removed, pa.int64()))

    joined = docs.join(firsts, docs[id_col] == firsts["_id"], "left").drop("_id")
    return joined.mapInArrow(cut, extended(docs.schema, "n_words long, n_removed long"))


def passage_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What passage removal leaves of every document: word counts and a digest."""
    return (drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "n_removed",
                    F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")))
