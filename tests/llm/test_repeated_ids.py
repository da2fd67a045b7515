"""Different texts under one id: decisions on one must not reach the other."""

import random

from tableml.llm.line_dedup import drop_repeated_lines
from tableml.llm.passage_dedup import drop_repeated_passages
from tableml.llm.suffix_dedup import drop_repeated_bytes


def words(seed, n):
    """Made-up words that no other seed has."""
    rng = random.Random(seed)
    return " ".join(f"{rng.randrange(16**6):06x}" for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_lines_of_the_other_text_stay(spark):
    shared, own = "a line that stands in several documents", "a line that stands nowhere else at all"
    rows = [(1, shared), (2, shared), (3, shared), (1, own)]
    got = {(r.doc_id, r.text, r.n_dropped) for r in drop_repeated_lines(table(spark, rows)).collect()}
    assert got == {(1, "", 1), (2, "", 1), (3, shared, 0), (1, own, 0)}


def test_passages_at_the_same_place_are_told_apart(spark):
    first, other = words(1, 40), words(2, 40)
    rows = [(1, other), (5, first), (5, other), (9, first)]
    got = sorted((r.doc_id, r.n_removed) for r in drop_repeated_passages(table(spark, rows)).collect())
    assert got == [(1, 0), (5, 0), (5, 40), (9, 40)]


def test_byte_strings_at_the_same_place_are_told_apart(spark):
    first, other, more = words(3, 40), words(4, 40), words(5, 40)
    rows = [(1, other), (5, first), (5, other), (9, first + " " + more), (10, more[:150] + first[20:])]
    got = sorted((r.doc_id, r.n_removed) for r in drop_repeated_bytes(table(spark, rows)).collect())
    assert got == [(1, 0), (5, 0), (5, len(other)), (9, len(first)), (10, 150 + len(first) - 20)]
