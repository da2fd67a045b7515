"""Near-duplicate documents by MinHash signatures, compared batch by batch.

1. Each distinct shingle set gets a signature.  Sets that agree on a whole band
   of it share a bucket, and only these are candidates.
2. Candidates' signatures are compared a batch of hashes at a time.  A pair is
   given up as soon as the chance that it is similar enough, given the matches
   so far, falls below ``MISS``.
3. The full sets of what is left are compared, so every link is exact.

Pairs are never listed within a bucket.  First every set asks the most central
set of its buckets.  What that links is one group from then on, and only sets
outside their bucket's main group are compared further: with a part of each
bucket, which links most of them, and then with all of it.  Buckets and groups
of any size are dealt out in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.llm.frames import new_names, read_table, settled, without
from tableml.llm.near_duplicates import (
    FILTER_BITS,
    connected,
    node_filter,
    packed,
    set_name,
    shingle_sets,
    similar,
    unpacked,
)
from tableml.llm.spans import mix
from tableml.session import checkpoint_root

SHINGLE = 5
PERCENT = 80
# Sets of similarity 0.8 share no band with a chance of 3 in a million.
BANDS, BAND = 24, 4
HASHES = BANDS * BAND
BATCH = 16
MISS = 1e-6  # chance of giving up a similar pair after a batch
BLOCK = 1024  # sets in one part of a bucket or group
BLOCK_TOKENS = 1 << 22  # and their shingles, about
LEADER_PARTS = 64  # that the sets asking one leader are dealt to
SLICE_ROWS = 500

FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)).tolist()


def least_matches(percent: int, miss: float) -> list[int]:
    """Matching hashes after each batch below which a pair is given up.

    Hashes are kept as single bytes, which also agree by chance.  With nothing
    known before, the chance that two sets match with probability ``p`` or more,
    after ``m`` matches among ``n`` hashes, is that of at most ``m`` successes in
    ``n + 1`` trials of ``p``.
    """
    p = percent / 100 + (1 - percent / 100) / 256
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m, chance = 0, (1 - p) ** (n + 1)
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * p ** m * (1 - p) ** (n + 1 - m)
        out.append(m)
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each hash over each set, none of them empty."""
    flat = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    return np.stack([np.minimum.reduceat(flat * np.uint64(f), starts) for f in FACTORS], axis=1)


def signed_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """``id, version, node, size, signature, bands`` for ``id, version, text``:
    the set's name, its number of shingles, a byte of each hash, and the bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(lo, SLICE_ROWS)
                sets = list(shingle_sets(part.column(2), shingle))
                size = np.array([len(s) for s in sets])
                full = np.flatnonzero(size)
                signature, bands = [None] * len(sets), [None] * len(sets)
                if len(full):
                    least = signatures([sets[i] for i in full])
                    short = (least >> np.uint64(56)).astype(np.uint8)
                    keys = np.zeros((len(full), BANDS), np.uint64)
                    for k in range(BAND):
                        keys = mix(keys + least[:, k::BAND])
                    for i, s, b in zip(full.tolist(), short, keys.view(np.int64)):
                        signature[i], bands[i] = s.tobytes(), b
                yield pa.RecordBatch.from_pydict({
                    "id": part.column(0), "version": part.column(1),
                    "node": pa.array([set_name(s) for s in sets], pa.int64()), "size": pa.array(size, pa.int64()),
                    "signature": pa.array(signature, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})

    return texts.mapInArrow(run, "id long, version long, node long, size long, signature binary, bands array<long>")


def full_sets(texts: DataFrame, shingle: int, nodes: DataFrame) -> DataFrame:
    """``node, data``: the shingles of each of the sets ``nodes``, made from the texts again."""
    wanted = texts.sparkSession.sparkContext.broadcast(node_filter(nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, SLICE_ROWS):
                out = {}
                for s in shingle_sets(batch.slice(lo, SLICE_ROWS).column(0), shingle):
                    name = set_name(s)
                    bit = name % FILTER_BITS
                    if name not in out and wanted.value[bit >> 3] >> (bit & 7) & 1:
                        out[name] = packed(s)
                yield pa.RecordBatch.from_pydict({"node": pa.array(out.keys(), pa.int64()),
                                                  "data": pa.array(out.values(), pa.binary())})

    return texts.select("text").mapInArrow(run, "node long, data binary").dropDuplicates(["node"])


def ask_blocks(rows: DataFrame, data: DataFrame, table: Callable, find: Callable) -> DataFrame:
    """``node, root, found``: what asking sets found in their block.

    ``rows`` has ``block``; ``asks``, 0 for the sets that make up the block and 1
    for those compared with it; ``node``; its ``root``; and its ``home``.
    ``table`` builds what a block is searched by, from all of these sets' ``data``,
    and ``find`` searches it for one set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, members, built = None, [], None
        for batch in batches:
            out = []
            for block, asks, node, root, home, held in zip(*(c.to_pylist() for c in batch.columns)):
                if block != at:
                    at, members, built = block, [], None
                if not asks:
                    members.append((root, home, held))
                elif members or built:
                    if built is None:
                        built, members = table(*zip(*members)), []
                    out += [(node, root, found) for found in find(built, root, held)]
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(("node", "root", "found"), map(list, zip(*out)))))

    return (rows.join(data, "node").select("block", "asks", "node", "root", "home", "data")
            .repartition("block").sortWithinPartitions("block", "asks").mapInArrow(run, "node long, root long, found long"))


def likely(rows: DataFrame, short: DataFrame, percent: int, miss: float, every: bool) -> DataFrame:
    """``node, root, home``: homes of sets of other groups that may be similar to
    ``node``: ``every`` one, or that of the set that matches best."""
    least = least_matches(percent, miss)

    def table(roots, homes, held):
        return np.array(roots), np.array(homes), np.frombuffer(b"".join(held), np.uint8).reshape(-1, HASHES)

    def find(built, root, held):
        roots, homes, matrix = built
        own = np.frombuffer(held, np.uint8)
        live, matches = np.flatnonzero(roots != root), 0
        for k, m in enumerate(least):
            cut = slice(k * BATCH, (k + 1) * BATCH)
            matches = matches + (matrix[live, cut] == own[cut]).sum(axis=1)
            keep = matches >= m
            live, matches = live[keep], matches[keep]
            if not len(live):
                return []
        return np.unique(homes[live]).tolist() if every else [int(homes[live[matches.argmax()]])]

    return ask_blocks(rows, short, table, find).withColumnRenamed("found", "home").distinct().transform(settled)


def confirmed(asked: DataFrame, placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: groups with similar sets, where ``asked`` names sets and the homes to compare them with."""
    def table(roots, _, held):
        tokens = [unpacked(h) for h in held]
        sizes = np.array([len(t) for t in tokens])
        flat = np.concatenate(tokens)
        order = np.argsort(flat, kind="stable")
        return np.array(roots), flat[order], np.repeat(np.arange(len(sizes)), sizes)[order], sizes

    def find(built, root, held):
        roots, flat, owner, sizes = built
        tokens = unpacked(held)
        lo, hi = np.searchsorted(flat, tokens, "left"), np.searchsorted(flat, tokens, "right")
        n = hi - lo
        inside = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(owner[inside], minlength=len(sizes))
        reached = np.unique(roots[similar(sizes, len(tokens), both, percent) & (roots != root)])
        roots[np.isin(roots, reached)] = root  # one group from now on
        return reached.tolist()

    blocks = placed.join(asked.select("home").distinct(), "home").select(F.col("home").alias("block"), F.lit(0).alias("asks"), "node", "root", "home")
    asks = asked.select(F.col("home").alias("block"), F.lit(1).alias("asks"), "node", "root", "home")
    return ask_blocks(blocks.unionByName(asks), sets, table, find).select(F.col("root").alias("a"), F.col("found").alias("b")).distinct()


def outside_main_group(members: DataFrame, placed: DataFrame, whole: bool) -> tuple[DataFrame, DataFrame]:
    """Blocks for buckets that hold several groups, and ``placed`` with a home for
    each of their sets.

    The sets outside a bucket's main group ask one part of the main group, or the
    ``whole`` bucket.  Groups have their homes together with the largest one that
    they share a bucket with, so a set that may be similar to many asks few homes.
    """
    members = members.select("bucket", "node").join(placed, "node").transform(settled)
    main = (members.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket")
            .agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("groups")).where("groups > 1")
            .select("bucket", "main", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))
    members = members.join(main, "bucket")
    host = placed.join(members.groupBy("root").agg(F.max("main").alias("host")), "root").select("node", "size", "root", F.col("host.root").alias("host"))
    parts = host.groupBy("host").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_TOKENS)).alias("homes"))
    homes = (host.join(parts, "host").select("node", "root", F.xxhash64("host", F.pmod(F.xxhash64("node"), "homes")).alias("home"))
             .transform(settled))

    outside = F.col("root") != F.col("main.root")
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    held = members.withColumn("part", part).where(F.lit(True) if whole else ~outside & (F.col("part") == 0))
    asks = members.where(outside).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1 if whole else F.lit(0))))
    blocks = held.withColumn("asks", F.lit(0)).unionByName(asks.withColumn("asks", F.lit(1)))
    return blocks.select(F.xxhash64("bucket", "part").alias("block"), "asks", "node").join(homes, "node"), homes


def minhash_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, miss: float = MISS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` plus ``n_shingles``, ``component_id``, the smallest id that links
    lead to, and ``kept``, whether that is the row's own.

    Words are what stands between white space, in lower case (A-Z).  A text with
    fewer than ``shingle`` words has them all as its one shingle.  Texts without
    words, null ones too, link with nothing and are kept, as are rows without an
    id, whose component is null and size 0.  Rows that repeat an id count by their texts:
    each has the component that its own text belongs to.  Columns named like those
    added are replaced.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    signed = signed_sets(texts, shingle).transform(settled)
    different = signed.where("size > 0").groupBy("node").agg(*(F.first(c).alias(c) for c in ("size", "signature", "bands")))

    banded = different.select("node", "size", F.posexplode("bands").alias("band", "key")).select(
        "node", "size", F.xxhash64("band", "key").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(shared, "bucket").transform(settled)
    placed = members.groupBy("node").agg(F.first("size").alias("size"), F.sum("n").alias("met")).transform(settled)
    short = different.join(placed.select("node"), "node").select("node", F.col("signature").alias("data")).transform(settled)
    sets = full_sets(texts, shingle, placed).transform(settled)

    # The set that meets most others is most likely what its copies were made from.
    leaders = members.join(placed.select("node", "met"), "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("first"))
    asked = (members.join(leaders, "bucket").select(F.col("first.node").alias("leader"), "node").where("node <> leader").distinct()
             .withColumn("block", F.xxhash64("leader", F.pmod(F.xxhash64("node"), F.lit(LEADER_PARTS)))))
    stars = (asked.select("block", F.lit(1).alias("asks"), "node")
             .unionByName(asked.select("block", F.lit(0).alias("asks"), F.col("leader").alias("node")).distinct())
             .withColumns({"root": F.col("node"), "home": F.col("node")}))
    alone = placed.select("node", F.col("node").alias("root"), F.col("node").alias("home"))
    links = confirmed(likely(stars, short, percent, miss, True), alone, sets, percent).transform(settled)

    for whole in (False, True):
        grouped = (placed.join(connected(links), "node", "left").select("node", "size", F.coalesce("root", "node").alias("root"))
                   .transform(settled))
        blocks, homes = outside_main_group(members, grouped, whole)
        more = confirmed(likely(blocks, short, percent, miss, whole), homes, sets, percent)
        links = links.unionByName(more).transform(settled)

    member = (signed.where("size > 0 and id is not null").join(connected(links), "node", "left")
              .select("id", "version", "size", F.coalesce("root", "node").alias("root")))
    smallest = member.groupBy("root").agg(F.min("id").alias("component_id"))
    found = member.distinct().join(smallest, "root")

    docs = without(docs, ["n_shingles", "component_id", "kept"])
    own, version = new_names(docs, 2)
    found = found.select(F.col("id").alias(own), F.col("version").alias(version), F.col("size").alias("n_shingles"), "component_id")
    return (docs.withColumns({own: F.col(id_col).cast("long"), version: F.xxhash64(text_col)}).join(found, [own, version], "left")
            .select(*(F.col(f"`{c}`") for c in docs.columns), F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
                    F.coalesce("component_id", own).alias("component_id"),
                    F.coalesce(F.col("component_id") == F.col(own), F.lit(True)).alias("kept")))


def minhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents by two-word shingles at 0.8."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return minhash_groups(docs, shingle=2).select("doc_id", "n_shingles", "component_id", "kept")
