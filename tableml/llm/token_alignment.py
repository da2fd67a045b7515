"""Which tokens of two tokenisers stand for the same text, and how usual that is.

Repeated texts cost nothing more: a shuffle by the full text leaves each one
once, with its number of copies.  It is tokenised by both vocabularies, and the
byte offsets where tokens of both end cut it into groups.  Every pair of tokens
within a group is linked.  A pair's count is the number of documents that hold it
linked.  Texts are worked on in slices, which ask for the count of each of their
pairs once, and the measures join the documents by their texts' digests.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableml.llm.byte_pairs import PATTERN
from tableml.llm.frames import new_names, read_table, without
from tableml.session import work_dir

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SLICE_CHARS = 3_000_000  # of text worked on at once; a longer text is a slice of its own
ID_BITS = 20  # of a token's id; vocabularies have fewer than a million tokens
LONG_TEXT = 50_000  # characters from which the fast encoder could run out of stack on white space
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

STORED = ("slice long, digest string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "pairs array<long>, times array<int>, asked array<long>, docs array<long>")


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones for themselves, the others in order from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(shown))
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


class TokenPair:
    """Both tokenisers, from the contents of a byte-level vocabulary's JSON file
    and a SentencePiece model file."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        vocabulary, values = json.loads(byte_level), byte_values()
        special = {token["content"] for token in vocabulary["added_tokens"]}
        ranks = {bytes(map(values.__getitem__, token)): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.steady = tokenizers.Tokenizer.from_str(byte_level.decode())
        self.steady.encode_special_tokens = True
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(ranks.values())] = [len(token) for token in ranks]

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self.pieces.get_piece_size())
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in zip(ids, map(self.pieces.id_to_piece, ids))]
        self.b_size = np.array([len(b) for b in self.b_bytes])
        self.ids = max(len(self.a_size), len(self.b_size))
        self.written = [f"{i}{end}" for end in (",", "|", ";", "") for i in range(self.ids)]

    def encode_a(self, text: str) -> list[int]:
        """Ids whose bytes are always those of the text: each byte is a token."""
        if len(text) < LONG_TEXT:
            return self.fast.encode_ordinary(text)
        return self.steady.encode(text, add_special_tokens=False).ids

    def align(self, texts: list[str], copies: np.ndarray) -> dict[str, list | pa.Array]:
        """Measures, groups and linked pairs of each text, and with the first one
        the distinct pairs of them all and how many documents hold each."""
        data = [f" {text}".encode() for text in texts]
        b = [ids if b"".join(map(self.b_bytes.__getitem__, ids)) == d else [] for ids, d in zip(self.pieces.encode(texts, num_threads=1), data)]
        a = [self.encode_a(f" {text}") if ids else [] for text, ids in zip(texts, b)]
        n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        out = {"n_a": n_a, "n_b": n_b, "n_groups": np.zeros(len(texts), np.int64), "n_links": np.zeros(len(texts), np.int64),
               "groups_sha256": [""] * len(texts)}
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        at, pair, times = self.linked(a, b, n_a, n_b, out)
        offsets = np.searchsorted(at, np.arange(len(texts) + 1)).astype(np.int32)
        out["pairs"] = pa.ListArray.from_arrays(offsets, pair)
        out["times"] = pa.ListArray.from_arrays(offsets, times.astype(np.int32))
        asked, where = np.unique(pair, return_inverse=True)
        docs = np.bincount(where, copies[at], len(asked)).astype(np.int64)
        first = np.array([0] + [len(asked)] * len(texts), np.int32)
        out["asked"], out["docs"] = pa.ListArray.from_arrays(first, asked), pa.ListArray.from_arrays(first, docs)
        return out

    def linked(self, a, b, n_a, n_b, out) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair and number of links of each distinct pair of each text."""
        if not len(a):
            return (np.zeros(0, np.int64),) * 3
        # The tokens of both cover the same bytes, so ends can be compared over all texts at once.
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ends = np.zeros((2, a_end[-1] + 1), bool)
        ends[0, a_end], ends[1, b_end] = True, True
        a_last, b_last = ends[1, a_end], ends[0, b_end]
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        in_a, in_b = np.bincount(a_group), np.bincount(b_group)
        text = np.repeat(np.arange(len(n_a)), n_a)[a_last]
        out["n_groups"] = np.bincount(text, minlength=len(n_a))
        total = np.concatenate([[0], np.cumsum(in_a * in_b)])
        edge = np.searchsorted(text, np.arange(len(n_a) + 1))
        out["n_links"] = np.diff(total[edge])

        # Groups in writing: a token's place is after those of both sides that come before it.
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a_group]] = a + a_last * self.ids
        closing = np.where(np.append(text[1:] != text[:-1], True), 3, 2)
        written[np.arange(len(b)) + np.cumsum(in_a)[b_group]] = b + b_last * closing[b_group] * self.ids
        lo = 0
        for i, n in enumerate((n_a + n_b).tolist()):
            if n:
                line = "".join(map(self.written.__getitem__, written[lo:lo + n].tolist()))
                out["groups_sha256"][i] = hashlib.sha256(line.encode()).hexdigest()
                lo += n

        # Equal tokens of a group count as one with its number, so a long group stays small.
        a, a_times = np.unique((a_group << ID_BITS) + a, return_counts=True)
        b, b_times = np.unique((b_group << ID_BITS) + b, return_counts=True)
        a_group, a = np.divmod(a, 1 << ID_BITS)
        b_group, b = np.divmod(b, 1 << ID_BITS)
        n = np.bincount(b_group)
        more = n[a_group]
        left = np.repeat(np.arange(len(a)), more)
        right = np.arange(more.sum()) + np.repeat((np.cumsum(n) - n)[a_group] - np.cumsum(more) + more, more)
        key = (((text[a_group[left]] << ID_BITS) + a[left]) << ID_BITS) + b[right]
        order = np.argsort(key)
        key, links = key[order], (a_times[left] * b_times[right])[order]
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        at, pair = np.divmod(key[new], 1 << 2 * ID_BITS)
        return at, pair, np.add.reduceat(links, new)


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    size = np.cumsum([len(t) for t in batch.column(0).to_pylist()])
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(size, (size[lo - 1] if lo else 0) + SLICE_CHARS, "right")))
        yield batch.slice(lo, hi - lo)
        lo = hi


def measured(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """The texts of one slice with what the counts of their pairs add up to."""
    known = np.argsort(counts["pair"].to_numpy())
    pair, n, best = (counts[c].to_numpy()[known] for c in ("pair", "n", "best"))
    pairs, times = (texts[c].combine_chunks() for c in ("pairs", "times"))
    edge = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
    at, times = np.searchsorted(pair, pairs.flatten().to_numpy()), times.flatten().to_numpy().astype(np.int64)
    out = texts.select(["digest", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    for name, value in (("n_best", best), ("count_sum", n)):
        total = np.concatenate([[0], np.cumsum(times * value[at])])
        out = out.append_column(name, pa.array(np.diff(total[edge]), pa.int64()))
    return out


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, text_col: str = "text") -> DataFrame:
    """``docs`` plus measures of how two tokenisers' tokens match in each text.

    ``byte_level`` and ``pieces`` are the files of a byte-level vocabulary (a) and
    of a SentencePiece model (b).  Both encode the text after a space, without
    special tokens.  Added are ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is the commonest of its first token,
    ties included), ``count_sum`` (of the links' pairs) and ``groups_sha256``, the
    digest of the groups as ``a1,a2|b1;a3|b2``.  Null and empty texts, and those
    that a tokeniser does not give back byte for byte, have no tokens: zeros and
    an empty string.  Every row counts as a document, repeated rows and ids too.
    Columns named like those added are replaced.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((read_file(byte_level), read_file(pieces)))
    docs = without(docs, [*MEASURES, "groups_sha256"])
    different = (docs.select(F.col(text_col).alias("text")).where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
                 .select("text", "copies", F.md5("text").alias("digest")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = None
        for batch in batches:
            both = both or TokenPair(*files.value)
            for part in text_slices(batch):
                digest = part.column(2).to_pylist()
                name = int.from_bytes(bytes.fromhex(digest[0])[:8], "little", signed=True)
                rows = both.align(part.column(0).to_pylist(), part.column(1).to_numpy())
                yield pa.RecordBatch.from_pydict({"slice": np.full(len(digest), name), "digest": digest} | rows)

    path = os.path.join(work_dir(spark, "token_alignment"), "texts")
    different.mapInArrow(run, STORED).write.parquet(path)

    asked = spark.read.parquet(path).select("slice", F.explode(F.arrays_zip("asked", "docs")).alias("e")).select(
        "slice", F.col("e.asked").alias("pair"), F.col("e.docs").alias("docs"))
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("n"))
    # A token has no more partners than the other vocabulary has tokens.
    top = F.max("n").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    counts = counts.withColumn("best", (F.col("n") == top).cast("long"))
    answers = asked.select("slice", "pair").join(counts, "pair")
    found = (spark.read.parquet(path).drop("asked", "docs").groupBy("slice").cogroup(answers.groupBy("slice"))
             .applyInArrow(measured, "digest string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                     "n_best long, count_sum long"))

    key, = new_names(docs, 1)
    return (docs.withColumn(key, F.md5(text_col)).join(found.withColumnRenamed("digest", key), key, "left")
            .select(*(F.col(f"`{c}`") for c in docs.columns), *(F.coalesce(c, F.lit(0)).alias(c) for c in MEASURES),
                    F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))


def document_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of both English vocabularies match in every document."""
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return align_tokenizers(docs, os.path.join(files, BYTE_FILE), os.path.join(files, PIECE_FILE)).drop("text")
