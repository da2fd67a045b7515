"""Groups of documents whose word shingles are nearly the same sets.

Two documents link when their shingle sets have at least a given Jaccard
similarity; a component is everything that links reach.  Equal sets are one
set from the start, so exact copies cost nothing more.

1. Sets that share a minimum hash are compared with one of them.  Those that it
   links to, and those that are at least half as similar, are a group of similar
   documents, however large.
2. A token-group matrix holds, for each group, the union of its sets' rarest
   shingles.  Two sets of the wanted similarity always share several of these,
   so groups that share fewer cannot link and stay closed.
3. The remaining pairs of groups are opened: the smaller group's sets are
   compared with the other's, in blocks.  So are the sets within a group that
   step 1 has not linked to most of it.

No pairs within a group are ever listed, and sets travel only for groups that
are opened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.llm.frames import own_names, read_table, settled, shuffle_width, without
from tableml.llm.spans import LOWER, SPACE, find_spans, hash_spans, hash_windows, mix, text_slices
from tableml.session import checkpoint_root

SHINGLE = 5
PERCENT = 80
HOMES = 4  # minimum hashes by which sets find a first group
SHARED = 8  # rare shingles that linked sets share at least, if they have as many in common
TOKEN_BYTES = 6  # of a shingle's fingerprint that travel; enough within two sets
BLOCK = 1024  # sets compared with at a time
# At most so many shingles are learnt at a time as frequent ones, which are taken
# as the least rare.  First come those that repeat within a slice of rows, then
# those that more than MANY groups turn out to share.  Which ones are known changes
# the work that is done, never the result.
FREQUENT = 1_000_000
MANY = 8
FILTER_BITS = 1 << 27  # of the fixed-size filter for sets that have to travel


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for _, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, row = find_spans(data, offsets, ~SPACE)
        words = hash_spans(data, starts, ends)
        groups = hash_windows(words, shingle)
        edges = np.searchsorted(row, np.arange(len(offsets)))
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if hi - lo >= shingle:
                yield np.unique(groups[lo:hi - shingle + 1])
            elif hi > lo:  # all words as one, told apart from longer texts' shingles
                yield mix(hash_windows(words[lo:hi], hi - lo) + np.uint64(hi - lo))
            else:
                yield words[:0]


def set_name(tokens: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    return int(mix(mix(tokens).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set shares with any set it links to, at least."""
    return -(-percent * size // 100)


def among(tokens: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which tokens stand in the sorted ``table``."""
    if not len(table):
        return np.zeros(len(tokens), bool)
    return table[np.minimum(np.searchsorted(table, tokens), len(table) - 1)] == tokens


def packed(tokens: np.ndarray) -> bytes:
    return tokens.view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // TOKEN_BYTES, 8), np.uint8)
    out[:, :TOKEN_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, TOKEN_BYTES)
    return out.view(np.uint64).ravel()


def sizes_allow(percent: int, size: str, least: str, most: str) -> Column:
    """Whether a set of ``size`` can link to one of ``least`` to ``most``."""
    return (F.col(size) * 100 >= F.col(least) * percent) & (F.col(most) * 100 >= F.col(size) * percent)


def similar(a: int, b: int, both: np.ndarray | int, percent: int):
    return 100 * both >= percent * (a + b - both)


def united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b, moved``: each node of a task's edges below the smallest one that
    they lead to, and whether that is new."""
    held = [np.stack([c.to_numpy() for c in batch.columns[:2]]) for batch in batches]
    if not held:
        return
    names, ends = np.unique(np.concatenate(held, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root, before = np.arange(len(names)), None
    while before is None or (root != before).any():
        before, low = root.copy(), np.minimum(root[a], root[b])
        for node in (a, b, before[a], before[b]):
            np.minimum.at(root, node, low)
        root = root[root]
    node = np.flatnonzero(root != np.arange(len(names)))
    moved = ~np.isin(node * len(names) + root[node], a * len(names) + b)
    for lo in range(0, len(node), 1 << 16):
        part = slice(lo, lo + (1 << 16))
        yield pa.RecordBatch.from_pydict({"a": names[node[part]], "b": names[root[node[part]]], "moved": moved[part]})


def connected(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that the edges ``a, b`` lead to, for every
    node with an edge.  Each round unites what a task's edges connect, and then
    takes every node to where the one above it has moved.  Edges are dealt by their
    larger node, which has few of them, and results are kept by ``checkpoint``.  An
    edge is far smaller than a document, so an eighth of the partitions hold them."""
    parts = -(-shuffle_width(edges.sparkSession) // 8)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    while True:
        stars = edges.repartition("a").coalesce(parts).mapInArrow(united, "a long, b long, moved boolean")
        above = stars.groupBy("a").agg(F.min("b").alias("above")).withColumnRenamed("a", "b")
        edges = stars.join(above, "b", "left").select(
            "a", F.coalesce("above", "b").alias("b"), (F.col("moved") | F.col("above").isNotNull()).alias("moved")).coalesce(parts).transform(settled)
        if not edges.where("moved").take(1):
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))


def similar_roots(compared: DataFrame, placed: DataFrame) -> DataFrame:
    """``root, group``: for linked sets' ``root``, the one among those that a
    comparison found similar to it which most others are similar to."""
    pairs = (compared.join(placed.select(F.col("node").alias("a"), "root"), "a")
             .join(placed.select(F.col("node").alias("b"), F.col("root").alias("host")), "b")
             .where("root <> host").select("root", "host").distinct().transform(settled))
    hosts = pairs.groupBy("host").agg(F.count("*").alias("n"))
    return (pairs.unionByName(hosts.select(F.col("host").alias("root"), "host")).join(hosts, "host")
            .groupBy("root").agg(F.max(F.struct("n", "host")).alias("best")).select("root", F.col("best.host").alias("group")))


def node_filter(nodes: DataFrame) -> np.ndarray:
    """Bits of a fixed-size filter for the column ``node``.  Tasks pack them, so
    only words of 8 KB are fetched, however many nodes there are."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = {}
        for batch in batches:
            word, bit = (c.to_numpy() for c in batch.columns)
            for w in np.unique(word).tolist():
                words.setdefault(w, np.zeros(65536, bool))[bit[word == w]] = True
        for w, held in words.items():
            yield pa.RecordBatch.from_pydict({"word": pa.array([w], pa.int32()),
                                              "bits": [np.packbits(held, bitorder="little").tobytes()]})

    place = F.pmod("node", F.lit(FILTER_BITS))
    words = (nodes.select(F.shiftright(place, 16).cast("int").alias("word"), (place % 65536).cast("int").alias("bit"))
             .distinct().repartition("word").mapInArrow(pack, "word int, bits binary"))
    bits = np.zeros((FILTER_BITS >> 16, 8192), np.uint8)
    for row in words.collect():  # FILTER_BITS / 65536 rows at most
        bits[row["word"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


class _Sets:
    """Shingle sets of a table's texts, made anew from the texts when needed."""

    def __init__(self, docs: DataFrame, shingle: int, percent: int):
        self.docs, self.shingle, self.percent = docs, shingle, percent
        self.frequent = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.known = docs.sparkSession.sparkContext.broadcast((np.zeros(0, np.uint64), np.zeros(0, np.int64)))
        self.learn(self.repeated())

    def each(self, schema: str, rows: Callable[[list, list[np.ndarray]], dict]) -> DataFrame:
        shingle = self.shingle

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lo in range(0, batch.num_rows, 2000):
                    part = batch.slice(lo, 2000)
                    yield pa.RecordBatch.from_pydict(rows(part.column(0), list(shingle_sets(part.column(1), shingle))))

        return self.docs.mapInArrow(run, schema)

    def nodes(self) -> DataFrame:
        """``id, node, size, homes`` of every text, and ``rare``, its number of
        shingles that are not known as frequent."""
        known = self.known

        def rows(ids, sets):
            homes = [[int(mix(s + np.uint64(j)).min() >> np.uint64(1)) for j in range(HOMES)] if len(s) else [] for s in sets]
            return {"id": ids, "node": [set_name(s) for s in sets], "size": [len(s) for s in sets],
                    "rare": [len(s) - int(among(s, known.value[0]).sum()) for s in sets],
                    "homes": pa.array(homes, pa.list_(pa.int64()))}
        return self.each("id long, node long, size long, rare long, homes array<long>", rows)

    def repeated(self) -> DataFrame:
        """``token, n``: shingles that repeat within slices, and how often."""
        def rows(_, sets):
            tokens, n = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            return {"token": tokens[n > 1].view(np.int64), "n": n[n > 1]}
        return self.each("token long, n long", rows).groupBy("token").agg(F.sum("n").alias("n"))

    def learn(self, counts: DataFrame) -> bool:
        """Take the most frequent shingles of ``token, n`` for frequent from now on;
        whether there are any."""
        # Sixteen steps for each doubling, so that there are few of them at any size.
        counts = settled(counts.select("token", F.floor(F.log2("n") * 16).alias("step")))
        least, total = None, 0
        for row in counts.groupBy("step").agg(F.count("*").alias("tokens")).orderBy(F.desc("step")).collect():  # 1,024 at most
            total += row["tokens"]
            if total > FREQUENT:
                break
            least = row["step"]
        if least is None:
            return False
        top = counts.where(F.col("step") >= least).toArrow()
        token, step = (np.concatenate([old, top.column(c).to_numpy()]) for old, c in zip(self.frequent, ("token", "step")))
        order = np.lexsort((-step, token))
        token, step = token[order], step[order]
        new = np.concatenate([[True], token[1:] != token[:-1]])
        self.frequent = token, step = token[new], step[new]
        ordered = token[np.lexsort((token, step))].view(np.uint64)  # the least frequent first
        order = np.argsort(ordered)
        self.known = self.docs.sparkSession.sparkContext.broadcast((ordered[order], order))
        return True

    def rare_tokens(self) -> DataFrame:
        """``node, token``: the rarest shingles of each set, where another set
        has the same among its rarest."""
        percent, shards, known = self.percent, shuffle_width(self.docs.sparkSession), self.known

        def rows(_, sets):
            table, rank = known.value
            nodes, tokens = [], []
            for s in sets:
                if not len(s):
                    continue
                keep = len(s) - least_overlap(len(s), percent) + SHARED
                often = among(s, table)
                rare = s[~often]
                if len(rare) < keep:
                    rare = np.concatenate([rare, s[often][np.argsort(rank[np.searchsorted(table, s[often])])]])
                tokens.append(rare[:keep])
                nodes.append(np.full(len(tokens[-1]), set_name(s), np.int64))
            token = np.concatenate([*tokens, np.zeros(0, np.uint64)])
            node = np.concatenate([*nodes, np.zeros(0, np.int64)])
            shard = token % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(1, shards, dtype=np.uint64))
            return {"shard": pa.array(range(shards), pa.int32()),
                    "data": [token[o].tobytes() + node[o].tobytes() for o in np.split(order, cuts)]}

        def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [np.frombuffer(d, np.int64).reshape(2, -1) for b in batches for d in b.column(1).to_pylist() if d]
            if held:
                token, node = np.concatenate(held, axis=1)
                del held
                order = np.lexsort((node, token))
                token, node = token[order], node[order]
                new = np.concatenate([[True], (token[1:] != token[:-1]) | (node[1:] != node[:-1])])
                token, node = token[new], node[new]
                same = token[1:] == token[:-1]
                shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
                token, node = token[shared], node[shared]
                for lo in range(0, len(token), 1 << 16):
                    yield pa.RecordBatch.from_pydict({"token": token[lo:lo + (1 << 16)], "node": node[lo:lo + (1 << 16)]})

        return (self.each("shard int, data binary", rows).repartition(shards, "shard")
                .mapInArrow(repeated, "token long, node long"))

    def links(self, placed: DataFrame, percent: int) -> DataFrame:
        """``a, b, near``: links from asking sets to their block's sets that are
        similar by ``percent``, and whether they are so by the wanted similarity.

        ``placed`` has ``block`` and ``part``, which name a block, ``node``, and
        ``asks``: whether the set is compared with the block's others or is one
        of them.  ``root`` names what a set is already linked to; of all sets that
        are linked by then, one is enough.
        """
        wanted_percent, spark = self.percent, self.docs.sparkSession
        bits = node_filter(placed)
        wanted = spark.sparkContext.broadcast(bits)

        def rows(_, sets):
            out = {}
            for s in sets:
                name = set_name(s)
                bit = name % FILTER_BITS
                if wanted.value[bit >> 3] >> (bit & 7) & 1:
                    out[name] = packed(s)
            return {"node": pa.array(out.keys(), pa.int64()), "tokens": pa.array(out.values(), pa.binary())}

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, names, roots, members, matrix = None, [], [], [], None
            for batch in batches:
                found = []
                for block, part, asks, node, root, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                    if (block, part) != at:
                        at, names, roots, members, matrix = (block, part), [], [], [], None
                    tokens = unpacked(tokens)
                    if not asks:
                        if not names or names[-1] != node:
                            names.append(node)
                            roots.append(root)
                            members.append(tokens)
                        continue
                    if matrix is None:
                        sizes = np.array([len(m) for m in members])
                        flat = np.concatenate([*members, np.zeros(0, np.uint64)])
                        order = np.argsort(flat, kind="stable")
                        matrix = flat[order], np.repeat(np.arange(len(members)), sizes)[order], sizes, np.array(roots, np.int64)
                    flat, owner, sizes, known = matrix
                    if not len(flat):
                        continue
                    lo, hi = np.searchsorted(flat, tokens, "left"), np.searchsorted(flat, tokens, "right")
                    hit = hi > lo
                    # The union of the block's sets bounds the overlap with each.
                    if hit.sum() < least_overlap(len(tokens), percent):
                        continue
                    lo, n = lo[hit], (hi - lo)[hit]
                    inside = np.repeat(lo - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                    both = np.bincount(owner[inside], minlength=len(sizes))
                    linked = np.flatnonzero(similar(sizes, len(tokens), both, percent))
                    if not len(linked):
                        continue
                    reached, one = np.unique(known[linked], return_index=True)
                    for i in linked[one].tolist():
                        found.append((node, names[i], bool(similar(sizes[i], len(tokens), both[i], wanted_percent))))
                    if len(reached) > 1:  # they are linked now, through this set
                        known[np.isin(known, reached)] = reached[0]
                if found:
                    yield pa.RecordBatch.from_pydict(dict(zip(("a", "b", "near"), map(list, zip(*found)))))

        sets = self.each("node long, tokens binary", rows)
        return (placed.join(sets, "node").select("block", "part", "asks", "node", "root", "tokens")
                .repartition("block", "part").sortWithinPartitions("block", "part", "asks", "node")
                .mapInArrow(compare, "a long, b long, near boolean"))


@own_names
def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` plus ``n_shingles`` and ``component_id``, the smallest id that
    links lead to.

    Words are what stands between white space, in lower case (A-Z).  A text with
    fewer than ``shingle`` words has them all as its one shingle.  Texts without
    words, null ones too, link with nothing and are components of their own, as
    are rows without an id, whose component is null.  Rows that repeat an id are
    one document if their texts agree.  Columns named like those added are
    replaced.
    """
    checkpoint_root(docs.sparkSession)
    usable = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = _Sets(usable, shingle, percent)
    nodes = sets.nodes().transform(settled)
    different = nodes.where("size > 0").groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("size", "rare", "homes")))

    homes = different.select("node", "size", "rare", F.posexplode("homes").alias("kind", "home"))
    # Edits make shingles that few documents have, so the set with the fewest of
    # them is what its copies were most likely made from.
    leaders = (homes.groupBy("kind", "home").agg(F.min(F.struct("rare", "node", "size")).alias("first"), F.count("*").alias("n"))
               .where("n > 1").select("kind", "home", F.col("first.node").alias("leader"), F.col("first.size").alias("l_size")))
    asked = (homes.join(leaders, ["kind", "home"]).where("node <> leader")
             .where(sizes_allow(percent, "size", "l_size", "l_size")).select("leader", "node").distinct())
    parts = asked.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    first = sets.links(
        asked.join(parts, "leader").select(F.col("leader").alias("block"), F.pmod("node", "parts").cast("int").alias("part"),
                                           F.lit(1).alias("asks"), "node", F.col("node").alias("root"))
        .unionByName(parts.select(F.col("leader").alias("block"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                                  F.lit(0).alias("asks"), F.col("leader").alias("node"), F.col("leader").alias("root"))),
        percent // 2).transform(settled)

    linked = first.where("near").select("a", "b")
    placed = (different.join(connected(linked), "node", "left")
              .select("node", "size", F.coalesce("root", "node").alias("root")).transform(settled))
    groups = placed.join(similar_roots(first, placed), "root", "left").withColumn("group", F.coalesce("group", "root")).transform(settled)
    must = F.least(F.lit(SHARED), F.ceil(F.col("size") * percent / 100))

    def token_groups() -> tuple[DataFrame, DataFrame]:
        """The sets that share enough rare shingles to link, and the matrix."""
        rare = settled(sets.rare_tokens())
        able = settled(groups.join(rare.groupBy("node").agg(F.count("*").alias("n")), "node").withColumn("must", must)
                       .where("n >= must").select("node", "size", "root", "group", "must"))
        return able, settled(rare.join(able, "node").groupBy("token", "group").agg(F.min("must").alias("must")))

    able, matrix = token_groups()
    # A shingle that many groups share makes a pair of every two of them.  Once it is
    # known as frequent, sets that have rarer ones are compared by those instead.
    if sets.learn(matrix.groupBy("token").agg(F.count("*").alias("n")).where(F.col("n") > MANY)):
        able, matrix = token_groups()
    about = settled(able.groupBy("group", "root").agg(F.count("*").alias("n"), F.min("size").alias("least"), F.max("size").alias("most"))
                    .groupBy("group").agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"),
                                          F.count("*").alias("roots"), F.max(F.struct("n", "root")).alias("main"))
                    .withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int")))
    other = matrix.select("token", F.col("group").alias("other"), F.col("must").alias("o_must"))
    facts = about.select("group", "n", "least", "most", "parts")
    pairs = (matrix.join(other, "token").where("group < other").groupBy("group", "other")
             .agg(F.count("*").alias("shared"), F.min(F.least("must", "o_must")).alias("needed")).where("shared >= needed")
             .select("group", "other").join(facts, "group")
             .join(facts.select(*(F.col(c).alias(n) for c, n in zip(facts.columns, ("other", "o_n", "o_least", "o_most", "o_parts")))), "other")
             .where((F.col("most") * 100 >= F.col("o_least") * percent)
                    & (F.col("o_most") * 100 >= F.col("least") * percent))
             .withColumn("to", F.when(F.col("n") >= F.col("o_n"), F.struct(F.col("group").alias("block"), "least", "most", "parts"))
                         .otherwise(F.struct(F.col("other").alias("block"), F.col("o_least").alias("least"),
                                             F.col("o_most").alias("most"), F.col("o_parts").alias("parts"))))
             .select("to.*", F.when(F.col("n") >= F.col("o_n"), F.col("other")).otherwise(F.col("group")).alias("asking")).transform(settled))
    within = about.where("roots > 1").select(F.col("group").alias("block"), "parts", F.col("main.root").alias("main"))
    asking = (pairs.join(able, F.col("asking") == F.col("group")).where(sizes_allow(percent, "size", "least", "most"))
              .select("block", "parts", "node", "root")
              .unionByName(within.join(able, F.col("block") == F.col("group")).where("root <> main").select("block", "parts", "node", "root")))
    opened = pairs.select("block", "parts").unionByName(within.select("block", "parts")).distinct()
    second = sets.links(
        asking.select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("asks"), "node", "root")
        .unionByName(opened.join(able, F.col("block") == F.col("group"))
                     .select("block", F.pmod("node", "parts").cast("int").alias("part"), F.lit(0).alias("asks"), "node", "root")),
        percent)

    components = connected(linked.unionByName(second.select("a", "b")))
    member = (nodes.where("size > 0 and id is not null").join(components, "node", "left")
              .select("id", "size", F.coalesce("root", "node").alias("root")))
    smallest = member.groupBy("root").agg(F.min("id").alias("component_id"))
    found = member.join(smallest, "root").groupBy("id").agg(F.max("size").alias("n_shingles"), F.min("component_id").alias("component_id"))
    docs = without(docs, ["n_shingles", "component_id"])
    found = found.withColumnRenamed("id", "_id")
    return (docs.join(found, docs[id_col] == found["_id"], "left")
            .select(*docs.columns, F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
                    F.coalesce("component_id", F.col(id_col).cast("long")).alias("component_id")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents by four-word shingles at 0.85."""
    docs = read_table(spark, folder, "documents")
    found = near_duplicate_groups(docs.select("doc_id", "text"), shingle=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")
