"""Byte-level byte-pair encoding and decoding with a published vocabulary.

A text is split into pieces by a pattern, and within a piece the adjacent pair
of tokens with the lowest rank is merged, leftmost first, until none is left.
A segment tree over the piece's byte positions holds the smallest (rank,
position) of the pairs that start there: its root names the next merge, and a
merge changes three leaves, the merged pair's and those of its live
neighbours.  The trees of many pieces are worked on at once as rows of one
array; few or very long pieces are merged one by one, where an update ends at
the first node that it leaves as it was.  Each distinct piece is encoded once
per worker, as long as it remembers it.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.llm.frames import extended, read_table, rebuilt, without

# The split pattern that goes with the vocabulary's rank files.  Which characters
# are letters or numbers is up to the regex library's version of Unicode.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

NONE = np.iinfo(np.int64).max
CELLS = 1 << 18  # leaves worked on at once
FEW = 64  # pieces that are faster merged one by one than together
KNOWN_BYTES = 60_000_000  # memory for the pieces that a worker remembers
TEXTS = 256  # texts split before their new pieces are encoded together


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: base64 of a token's bytes and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_file(folder: str | None = None) -> str:
    """The multilingual vocabulary in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


class BytePairs:
    """Encoder and decoder for one vocabulary; ranks are the token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[t[:i]] << 32) + ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, bits: int) -> np.ndarray:
        """The tree's value for pairs of tokens that start at position ``at``."""
        pair = (left << 32) + right
        i = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[i] == pair, (self.merged[i] << bits) + at, NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of pieces of similar length, each packed as 32-bit integers."""
        n, size = len(pieces), np.array([len(p) for p in pieces])
        bits = max(1, int(size.max() - 1).bit_length())
        width = 1 << bits
        place, every = np.arange(width), np.arange(n)
        ids = np.zeros((n, width + 1), np.int64)
        ids[:, :width][place < size[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = after - 2
        live = place < size[:, None]
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = np.where(place + 1 < size[:, None],
                                   self._leaf(ids[:, :-1], ids[:, 1:], place, bits), NONE)
        for k in range(bits - 1, -1, -1):
            tree[:, 1 << k:2 << k] = tree[:, 2 << k:4 << k].reshape(n, -1, 2).min(2)
        while True:
            best = tree[every, 1]
            every, best = every[best != NONE], best[best != NONE]
            if not len(every):
                break
            at, token = best & (width - 1), best >> bits
            gone = after[every, at]
            then, prior = after[every, gone], before[every, at]
            ids[every, at], live[every, gone] = token, False
            after[every, at], before[every, np.minimum(then, width)] = then, at
            tree[every, width + gone] = NONE
            tree[every, width + at] = np.where(
                then < size[every], self._leaf(token, ids[every, np.minimum(then, width)], at, bits), NONE)
            has = np.flatnonzero(prior >= 0)
            tree[every[has], width + prior[has]] = self._leaf(ids[every[has], prior[has]], token[has], prior[has], bits)
            for leaf in (gone, at, np.maximum(prior, 0)):
                node = (width + leaf) >> 1
                for _ in range(bits):
                    tree[every, node] = np.minimum(tree[every, 2 * node], tree[every, 2 * node + 1])
                    node = node >> 1
        flat, ends = ids[:, :width][live].astype("<u4").tobytes(), 4 * np.cumsum(live.sum(1))
        return [flat[lo:hi] for lo, hi in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge_one(self, piece: bytes) -> bytes:
        """Token ids of one piece of at least two bytes, as ``merge`` gives them."""
        size, bits = len(piece), (len(piece) - 1).bit_length()
        width, ranks = 1 << bits, self.ranks
        single = self.single[np.frombuffer(piece, np.uint8)]
        cells = np.full(2 * width, NONE)
        cells[width:width + size - 1] = self._leaf(single[:-1], single[1:], np.arange(size - 1), bits)
        for k in range(bits - 1, -1, -1):
            cells[1 << k:2 << k] = cells[2 << k:4 << k].reshape(-1, 2).min(1)
        tree = array("q", cells.tobytes())
        after, before = array("q", range(1, size + 2)), array("q", range(-1, size))

        def put(start: int, end: int) -> None:
            """Set the leaf of ``start`` to the pair that reaches to ``end``, none if that is 0."""
            rank = ranks.get(piece[start:end]) if end else None
            node, value = width + start, NONE if rank is None else (rank << bits) + start
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        while tree[1] != NONE:
            at = tree[1] & (width - 1)
            gone = after[at]
            then, prior = after[gone], before[at]
            after[at], before[then] = then, at
            put(gone, 0)
            put(at, after[then] if then < size else 0)
            if prior >= 0:
                put(prior, then)
        ids, at = array("I"), 0
        while at < size:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return np.frombuffer(ids, np.uint32).astype("<u4").tobytes()

    def remember(self, piece: str, ids: bytes) -> None:
        self.known[piece] = ids
        self.known_bytes += sys.getsizeof(piece) + sys.getsizeof(ids) + 100  # the entry itself

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that are not remembered yet."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8")
            if raw in self.ranks:
                self.remember(piece, self.ranks[raw].to_bytes(4, "little"))
            else:
                by_width.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for bits, group in by_width.items():
            step = max(1, CELLS >> bits)
            for lo in range(0, len(group), step):
                names, raws = zip(*group[lo:lo + step])
                for piece, ids in zip(names, map(self.merge_one, raws) if len(raws) < FEW else self.merge(list(raws))):
                    self.remember(piece, ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, packed as little-endian 32-bit integers."""
        split, out = regex.compile(self.pattern).findall, []
        for lo in range(0, len(texts), TEXTS):
            pieces = [split(text or "") for text in texts[lo:lo + TEXTS]]
            if self.known_bytes > KNOWN_BYTES:
                self.known.clear()
                self.known_bytes = 0
            self.learn(set().union(*pieces).difference(self.known))
            out += [b"".join(map(self.known.__getitem__, p)) for p in pieces]
        return out

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``token_ids`` (little-endian 32-bit integers) and ``n_tokens``.

    Strings that other tokenisers treat as special are ordinary text.  Null and
    empty texts have no tokens.  Columns named like those added are replaced.
    """
    docs = without(docs, ["token_ids", "n_tokens"])
    at, model = docs.columns.index(text_col), docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(model.value, pattern)
        for batch in batches:
            for lo in range(0, batch.num_rows, 8 * TEXTS):
                part = batch.slice(lo, 8 * TEXTS)
                ids = pairs.encode(part.column(at).to_pylist())
                yield rebuilt(part, token_ids=pa.array(ids, pa.binary()),
                              n_tokens=pa.array([len(x) // 4 for x in ids], pa.int64()))

    return docs.mapInArrow(run, extended(docs.schema, "token_ids binary, n_tokens long"))


def decode_tokens(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` plus ``decoded``, the bytes that its token ids stand for (none for null)."""
    tokens = without(tokens, ["decoded"])
    at, model = tokens.columns.index(ids_col), tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(model.value)
        for batch in batches:
            yield rebuilt(batch, decoded=pa.array(map(pairs.decode, batch.column(at).to_pylist()), pa.binary()))

    return tokens.mapInArrow(run, extended(tokens.schema, "decoded binary"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token counts and both digests."""
    ranks = read_ranks(rank_file())
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = encode_texts(docs, ranks).drop("text")
    return decode_tokens(tokens, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
