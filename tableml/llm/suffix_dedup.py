"""Removal of long byte strings that already stand earlier in the corpus.

Only matches of at least ``length`` bytes count, so suffixes are ordered by a
fingerprint of their beginning instead of letter by letter.  One suffix stands
for a run of neighbouring ones: every string of ``length`` bytes has an anchor,
the place of its smallest inner fingerprint, and strings with the same anchor
form a run.

The index is sharded by anchor, and each shard is a logarithmic family of
suffix arrays: every new batch of texts brings a sorted array, which is scanned
against the levels there are.  Of a match the level keeps the place that stands
first in the corpus; the rest of the batch is merged with the levels that are not
larger, so that sizes grow geometrically and an entry moves only a logarithmic
number of times.

Runs that match an earlier run as a whole are settled by that.  Runs that share
only their anchor with others match in part; their strings are indexed one by
one in a second family.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.llm.frames import extended, own_names, read_table, rebuilt, shuffle_width, without
from tableml.llm.passage_dedup import named_places, repeats, repetition_sketch, slide
from tableml.llm.spans import mix, text_slices

LENGTH = 100
SHARD_BYTES = 1 << 24  # of text whose entries one shard holds in memory
PIECE = 1 << 20  # entries that are packed at a time
_ODD = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


ENTRY = np.dtype([("key", "<u8"), ("detail", "<u8"), ("id", "<i8"), ("start", "<i4")])


class SuffixLevels:
    """A family of arrays of entries, each sorted by ``detail``, which no two
    share, and at least twice as large as the next."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> None:
        """Scans ``batch``, sorted as ``first_places`` does, against every level.
        Of a match the earlier place stays, in its level; what matches nothing
        becomes a level, together with those that are not larger."""
        for level in self.levels:
            at, found = _matches(level, batch)
            here, there = batch[found], level[at[found]]
            earlier = (here["id"] < there["id"]) | ((here["id"] == there["id"]) & (here["start"] < there["start"]))
            level[at[found][earlier]] = here[earlier]
            batch = batch[~found]
        while self.levels and len(self.levels[-1]) < 2 * len(batch):
            batch = _woven(self.levels.pop(), batch)
        if len(batch):
            self.levels.append(batch)

    def merged(self) -> np.ndarray:
        return reduce(_woven, reversed(self.levels), np.zeros(0, ENTRY))


def _matches(level: np.ndarray, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each entry of ``batch`` stands or would stand in ``level``, and whether it does."""
    names = np.ascontiguousarray(level["detail"])
    at = np.searchsorted(names, batch["detail"])
    return at, names[np.minimum(at, len(names) - 1)] == batch["detail"]


def _woven(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Two sorted arrays without common entries as one."""
    return np.insert(a, np.searchsorted(a["detail"], b["detail"]), b)


def first_places(entries: np.ndarray) -> np.ndarray:
    """Sorted by detail; of equal ones the first place only."""
    entries = entries[np.lexsort((entries["start"], entries["id"], entries["detail"]))]
    return entries[np.append(True, entries["detail"][1:] != entries["detail"][:-1])] if len(entries) else entries


def _packed(entries: np.ndarray) -> bytes:
    """In the order of their places, all first bytes, then all second ones: ids and
    starts hardly change from one to the next and compress well."""
    entries = entries[np.lexsort((entries["start"], entries["id"]))]
    return entries.view(np.uint8).reshape(-1, ENTRY.itemsize).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(ENTRY.itemsize, -1).T.copy().view(ENTRY).ravel()


class _Strings:
    """Fingerprints of a slice's byte strings, and the runs they form."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        n, inner = len(data), max(1, length * 2 // 5)
        self.length, self.offsets = length, offsets
        with np.errstate(over="ignore"):
            self.power = np.cumprod(np.full(n + 1, _ODD, np.uint64))
            self.back = np.cumprod(np.full(n + 1, pow(_ODD, -1, 1 << 64), np.uint64))
            self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * self.power[:n])])
        if n < length:
            self.begins = self.ends = np.zeros(0, np.int64)
            self.anchors = np.zeros(0, np.uint64)
            return
        parts = mix(self.prints(np.arange(n - inner + 1), inner))
        bits = np.uint64(n.bit_length())
        places = np.arange(len(parts), dtype=np.uint64)
        chosen = slide(np.minimum, (parts >> bits << bits) | places, length - inner + 1) & ((np.uint64(1) << bits) - np.uint64(1))
        outside = np.zeros(len(chosen) + 1, bool)
        for end in offsets[1:-1].tolist():
            outside[max(0, end - length + 1):end] = True
        outside[-1] = True
        edge = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (outside[1:-1] != outside[:-2])])
        begins = np.flatnonzero(edge)
        ends = np.append(begins[1:], len(chosen))
        keep = ~outside[begins]
        # No run lies in two texts, even where a text ends without a whole string.
        self.begins, self.ends = begins[keep], ends[keep]
        self.anchors = parts[chosen[self.begins].astype(np.int64)]

    def prints(self, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Fingerprint of ``size`` bytes from each start."""
        return (self.sums[starts + size] - self.sums[starts]) * self.back[starts]

    def whole(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of all the bytes that runs cover."""
        size = ends - begins + self.length - 1
        return mix(self.prints(begins, size) + size.astype(np.uint64))

    def suspects(self, bits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Begin, end, anchor and row of the runs whose anchors repeat."""
        at = repeats(self.anchors, bits)
        begins = self.begins[at]
        return begins, self.ends[at], self.anchors[at], np.searchsorted(self.offsets, begins, "right") - 1


def _each(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after another."""
    size = ends - begins
    return np.repeat(begins - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


def _indexed(entries: DataFrame, shards: int, keep: Callable[[np.ndarray], dict], schema: str) -> DataFrame:
    """What ``keep`` makes of each shard's merged family."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixLevels()
        for batch in batches:
            for data in batch.column(1).to_pylist():
                family.add(first_places(_unpacked(data)))
        merged = family.merged()
        out = keep(merged) if len(merged) else {}
        for lo in range(0, len(next(iter(out.values()), ())), 1 << 16):
            yield pa.RecordBatch.from_pydict({k: v[lo:lo + (1 << 16)] for k, v in out.items()})

    return entries.repartition(shards, "shard").mapInArrow(run, schema)


def _dealt(entries: list[np.ndarray], shards: int, by: str) -> pa.RecordBatch:
    """A batch's entries, cut by shard."""
    merged = first_places(np.concatenate([*entries, np.zeros(0, ENTRY)]))
    merged = merged[np.argsort(merged[by])]
    cuts = np.searchsorted(merged[by], np.array([(k << 64) // shards for k in range(1, shards)], np.uint64))
    return pa.RecordBatch.from_pydict({"shard": pa.array(range(shards), pa.int32()),
                                       "data": pa.array(map(_packed, np.split(merged, cuts)), pa.binary())})


def _entries(key, detail, ids, start) -> np.ndarray:
    out = np.empty(len(detail), ENTRY)
    out["key"], out["detail"], out["id"], out["start"] = key, detail, ids, start
    return out


@own_names
def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` plus ``kept``, the UTF-8 bytes of the text without those covered by
    a string of ``length`` bytes that also starts earlier; ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of removed stretches.

    Earlier means in a row with a smaller id, or at an earlier byte of the same
    text; strings are judged on the texts as given and never cross them.  What
    is kept may cut a character in two.  Null texts are empty.  Rows without an
    id lose nothing and make nothing repeated; of rows that share an
    id, none is earlier than another's same place.  Columns named like those added are replaced.
    """
    spark = docs.sparkSession
    usable = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
              .where("id is not null and text is not null"))
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(shuffle_width(spark), -(-size // SHARD_BYTES))
    sketch = spark.sparkContext.broadcast(repetition_sketch(usable, lambda d, o: _Strings(d, o, length).anchors))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for first, data, offsets in text_slices(batch.column(1)):
                strings = _Strings(data, offsets, length)
                begins, ends, anchors, row = strings.suspects(sketch.value)
                # Anchors only bring runs together, so six of their bytes are enough.
                found.append(_entries(anchors & ~np.uint64(0xFFFF), strings.whole(begins, ends), ids[first + row], begins - offsets[row]))
                if sum(map(len, found)) >= PIECE:
                    yield _dealt(found, shards, "key")
                    found = []
            yield _dealt(found, shards, "key")

    def open_runs(entries: np.ndarray) -> dict:
        """Runs that stand first, named as odd ones if their anchor has others."""
        _, anchor, runs = np.unique(entries["key"], return_inverse=True, return_counts=True)
        shared = runs[anchor] > 1
        return {"_id": entries["id"], "_run": named_places(entries["detail"] << np.uint64(1) | shared.astype(np.uint64), entries["start"])}

    firsts = (_indexed(usable.mapInArrow(runs, "shard int, data binary"), shards, open_runs, "_id long, _run long")
              .groupBy("_id").agg(F.collect_list("_run").alias("_runs")))
    docs = without(docs, ["kept", "n_bytes", "n_removed", "n_spans"])
    joined = docs.join(firsts, docs[id_col] == firsts["_id"], "left").drop("_id")
    at, key = docs.columns.index(text_col), docs.columns.index(id_col)

    def row_runs(batch: pa.RecordBatch):
        """For each slice: first row, bytes, offsets, strings, suspected runs, and
        whether each is first alone (0), first with others (1) or not first (2)."""
        lists = batch.column("_runs")
        for first, data, offsets in text_slices(batch.column(at)):
            strings = _Strings(data, offsets, length)
            begins, ends, _, row = strings.suspects(sketch.value)
            state, edges = np.full(len(begins), 2, np.int8), np.searchsorted(row, np.arange(len(offsets)))
            whole = strings.whole(begins, ends) << np.uint64(1)
            names = [named_places(whole | np.uint64(shared), begins - offsets[row]) for shared in (0, 1)]
            for i in np.unique(row).tolist():
                known = lists[first + i].values
                if known is not None:
                    known, mine = known.to_numpy(), slice(edges[i], edges[i + 1])
                    state[mine][np.isin(names[0][mine], known)] = 0
                    state[mine][np.isin(names[1][mine], known)] = 1
            yield first, data, offsets, strings, begins, ends, row, state

    def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("_runs").is_valid())
            ids, found = batch.column(key).cast(pa.int64()).fill_null(0).to_numpy(), []
            for first, _, offsets, strings, begins, ends, _, state in row_runs(batch):
                starts = _each(begins[state == 1], ends[state == 1])
                row = np.searchsorted(offsets, starts, "right") - 1
                found.append(_entries(0, mix(strings.prints(starts, length)), ids[first + row], starts - offsets[row]))
                if sum(map(len, found)) >= PIECE:
                    yield _dealt(found, shards, "detail")
                    found = []
            yield _dealt(found, shards, "detail")

    # Rows without runs are left out inside the task: with a condition in the plan,
    # the texts would be shuffled once more for it.
    single = (_indexed(joined.mapInArrow(single_strings, "shard int, data binary"), shards,
                       lambda e: {"_id": e["id"], "_start": named_places(e["detail"], e["start"])}, "_id long, _start long")
              .groupBy("_id").agg(F.collect_list("_start").alias("_starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            nameless, lists = batch.column(key).is_null().to_pylist(), batch.column("_starts")
            for first, data, offsets, strings, begins, ends, row, state in row_runs(batch):
                for i in range(len(offsets) - 1):
                    text, mine = data[offsets[i]:offsets[i + 1]], slice(*np.searchsorted(row, [i, i + 1]))
                    change = np.zeros(len(text) + 1, np.int32)
                    if mine.stop > mine.start and not nameless[first + i]:
                        begin, end, how = begins[mine] - offsets[i], ends[mine] - offsets[i], state[mine]
                        np.add.at(change, begin[how == 2], 1)
                        np.add.at(change, end[how == 2] + length - 1, -1)
                        starts, known = _each(begin[how == 1], end[how == 1]), lists[first + i].values
                        if known is not None:
                            keys = mix(strings.prints(starts + offsets[i], length))
                            starts = starts[~np.isin(named_places(keys, starts), known.to_numpy())]
                        np.add.at(change, starts, 1)
                        np.add.at(change, starts + length, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                    kept.append(text[~gone].tobytes() if spans else text.tobytes())
                    counts.append((len(text), int(gone.sum()), spans))
            n_bytes, n_removed, n_spans = (pa.array(x, pa.int64()) for x in (zip(*counts) if counts else [[]] * 3))
            yield rebuilt(batch, ["_runs", "_starts"], kept=pa.array(kept, pa.binary()), n_bytes=n_bytes,
                          n_removed=n_removed, n_spans=n_spans)

    return (joined.join(single, joined[id_col] == single["_id"], "left").drop("_id")
            .mapInArrow(cut, extended(docs.schema, "kept binary, n_bytes long, n_removed long, n_spans long")))


def byte_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What byte-string removal leaves of every document: counts and a digest."""
    return (drop_repeated_bytes(read_table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
