"""Spelling variants: words one letter apart, led back to the usual form.

A word's letters, each numbered by its occurrence, are a set, and words that
differ by one letter have sets that differ in at most two members.  The members
are dealt to ``PARTS`` parts, so such words agree on all but two parts.  Every
word has a signature for each choice of two parts to leave out.  Words that share
a signature are joined, and their edit distance decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableml.llm.frames import shuffle_width
from tableml.llm.spans import mix
from tableml.session import checkpoint_root

RUN = re.compile("[a-zÀ-ÿ]+")
MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5
PARTS = 8


def lower_ascii(text: str) -> str:
    """``text`` with only A-Z in lower case."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, text_col: str = "text") -> DataFrame:
    """``word, n``: the runs of Latin letters of all texts, in lower case (A-Z)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = Counter()
            for text in batch.column(0).to_pylist():
                n.update(RUN.findall(lower_ascii(text or "")))
            n = {word: times for word, times in n.items() if len(word) >= min_length}
            yield pa.RecordBatch.from_pydict({"word": pa.array(n.keys(), pa.string()), "n": pa.array(n.values(), pa.int64())})

    return docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_parts(words: DataFrame) -> DataFrame:
    """``word, parts``: for each part, the sum of its letters' fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            size = np.array([len(word) for word in words])
            row = np.repeat(np.arange(len(words)), size)
            letter = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
            order = np.lexsort((letter, row))
            row, letter = row[order], letter[order]
            new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (letter[1:] != letter[:-1])])[:len(row)])
            number = np.arange(len(row)) - np.repeat(new, np.diff(np.append(new, len(row))))
            member = mix((letter << np.uint64(32)) + number.astype(np.uint64))
            parts = np.zeros((len(words), PARTS), np.uint64)
            np.add.at(parts, (row, (member % np.uint64(PARTS)).astype(np.int64)), mix(member))
            yield pa.RecordBatch.from_pydict({"word": words, "parts": pa.array(list(parts.view(np.int64)), pa.list_(pa.int64()))})

    return words.select("word").mapInArrow(run, "word string, parts array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """``word, other``: words that differ by one letter inserted, deleted or
    replaced, both ways round.

    A replaced letter leaves the length as it is and changes at most two parts; an
    inserted one changes a single part, and the shorter word is looked up as one
    letter longer.
    """
    size = F.char_length("word")

    def signature(left_out: tuple[int, ...], length) -> F.Column:
        rest = [F.col("parts")[k] for k in range(PARTS) if k not in left_out]
        return F.xxhash64(F.lit(sum(1 << k for k in left_out)), length, *rest)

    replaced = [F.struct(signature(two, size).alias("key"), F.lit(0).alias("longer")) for two in combinations(range(PARTS), 2)]
    inserted = [F.struct(signature((k,), size + by).alias("key"), F.lit(1 + by).alias("longer")) for k in range(PARTS) for by in (0, 1)]
    signed = letter_parts(words).select("word", F.explode(F.array(*replaced, *inserted)).alias("s")).select("s.key", "s.longer", "word")
    other = signed.select("key", F.col("longer").alias("o_longer"), F.col("word").alias("other"))
    pairs = signed.join(other, "key").where(
        # Both of one length, or a longer one and a shorter one.
        ((F.col("longer") == 0) & (F.col("word") < F.col("other")) | (F.col("longer") == 1) & (F.col("o_longer") == 2))
        & (F.levenshtein("word", "other", 1) == 1)).select("word", "other").distinct()
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: where following the forms ends.  Each
    round doubles the steps that are followed."""
    roots, left = forms.select("word", F.col("form").alias("root")).checkpoint(), 1
    while left:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        left = roots.where("moved").limit(1).count()
        roots = roots.drop("moved")
    return roots


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO,
                      text_col: str = "text") -> DataFrame:
    """Every word of the texts with its usual form.

    Words are runs of Latin letters (A-Z in lower case) of at least ``min_length``
    letters found at least ``min_count`` times; null and empty texts have none, and
    repeated rows count each time.  ``form`` is the commonest word one letter away,
    ties to the first in code-point order, if it is at least ``ratio`` times (2 or
    more) as common; else null.  ``root`` follows the forms to the last and is the
    word itself where there is none.  ``n``, ``n_near`` and ``form_n`` count the
    word, the words near it, and its form.  Only the text column is read.
    """
    checkpoint_root(docs.sparkSession)
    words = word_counts(docs, min_length, text_col).where(F.col("n") >= min_count).checkpoint()
    near = near_words(words.repartition(shuffle_width(docs.sparkSession)))
    best = (near.join(words.select(F.col("word").alias("other"), F.col("n").alias("o_n")), "other").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("o_n")).alias("n"), "other")).alias("best")))
    usual = -F.col("best.n") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
