"""Passages of evaluation items inside documents.

Every run of ``window`` consecutive words of an item is a pattern; an item
with fewer words is one pattern.  One Aho-Corasick automaton holds all of
them, so a document is read once however many items there are.  Words are
compared in lower case (A-Z) and without the punctuation between them, and
matches are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.llm.frames import extended, read_table, rebuilt, without
from tableml.llm.spans import LOWER, WORD

WINDOW = 10
# Words of items in one automaton (about 70 trie nodes of 40 bytes each).
# A larger benchmark is dealt over several automata, each in a pass of its own.
AUTOMATON_WORDS = 200_000

_NORMAL = np.where(WORD, LOWER, 0x20).astype(np.uint8).tobytes()
_WORDS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
ADDED = "n_words long, n_hit long, items array<string>, hits array<struct<begin: int, end: int>>"


def normalised(text: str | None) -> str:
    """The words of ``text`` in lower case, joined by single spaces."""
    return b" ".join((text or "").encode("utf-8", "replace").translate(_NORMAL).split()).decode()


def build_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton | None:
    """Automaton over (item id, normalised text) pairs; a match gives the
    pattern's number of words and the items that hold it."""
    holders: dict[tuple[str, ...], set[str]] = {}
    for item, text in items:
        words = text.split()
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            holders.setdefault(tuple(words[i:i + window]), set()).add(item)
    if not holders:
        return None
    automaton = ahocorasick.Automaton()
    for words, found in holders.items():
        automaton.add_word(f" {' '.join(words)} ", (len(words), found))
    automaton.make_automaton()
    return automaton


def _runs(hit: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open ranges, as disjoint ranges in order."""
    out: list[tuple[int, int]] = []
    for lo, hi in sorted(hit):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", automaton_words: int = AUTOMATON_WORDS
                            ) -> DataFrame:
    """``docs`` plus ``n_words``; ``n_hit``, the words inside any occurrence of
    a pattern; ``items``, the ids of items with occurring patterns, sorted; and
    ``hits``, the character ranges of the runs of hit words.

    Null and empty texts have no words and no hits.  Items without an id or
    without words are ignored; rows that repeat an item change nothing.
    Columns named like those added are replaced.
    """
    rows = (benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
            .where("id is not null and text is not null"))
    blocks, size = [[]], 0
    for row in rows.toLocalIterator():
        text = normalised(row["text"])
        if size and size + text.count(" ") > automaton_words:
            blocks.append([])
            size = 0
        blocks[-1].append((row["id"], text))
        size += text.count(" ") + 1
    out = without(docs, ["n_words", "n_hit", "items", "hits"])
    at, schema = out.columns.index(text_col), extended(out.schema, ADDED)
    for number, block in enumerate(blocks):
        out = out.mapInArrow(_scanner(block, window, at, first=number == 0), schema)
    return out


def _scanner(items: list[tuple[str, str]], window: int, at: int, first: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(items, window)
        for batch in batches:
            texts = batch.column(at)
            if first:
                n_words, n_hit, found, hits = [], [], [[]] * len(texts), [[]] * len(texts)
            else:
                n_words, n_hit, found, hits = (batch.column(c).to_pylist()
                                               for c in ("n_words", "n_hit", "items", "hits"))
            for i, text in enumerate(texts):
                text = text.as_py()
                plain = normalised(text)
                if first:
                    n_words.append(plain.count(" ") + 1 if plain else 0)
                    n_hit.append(0)
                matches = list(automaton.iter(f" {plain} ")) if automaton and plain else []
                if not matches:
                    continue
                ranges, last, seen = [], 0, -1
                for end, (n, _) in matches:  # ends come in order
                    seen += plain.count(" ", last, end - 1) + (last == 0)
                    last = max(end - 1, 0)
                    ranges.append((seen - n + 1, seen + 1))
                places = [m.span() for m in _WORDS.finditer(text)]
                starts = {span[0]: w for w, span in enumerate(places)}
                ends = {span[1]: w + 1 for w, span in enumerate(places)}
                before = [(starts[h["begin"]], ends[h["end"]]) for h in hits[i]]
                runs = _runs(ranges + before)
                n_hit[i] = sum(hi - lo for lo, hi in runs)
                found[i] = sorted({*found[i], *(item for _, (_, ids) in matches for item in ids)})
                hits[i] = [{"begin": places[lo][0], "end": places[hi - 1][1]} for lo, hi in runs]
            span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
            yield rebuilt(batch, n_words=pa.array(n_words, pa.int64()), n_hit=pa.array(n_hit, pa.int64()),
                          items=pa.array(found, pa.list_(pa.string())), hits=pa.array(hits, pa.list_(span)))
    return scan


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it stems from the benchmark's items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "hits"))
