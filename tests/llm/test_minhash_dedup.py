"""MinHash near-duplicates against a comparison of all pairs."""

import random

import numpy as np
import pytest
from test_near_duplicates import expected

from tableml.llm.minhash_dedup import HASHES, least_matches, minhash_components, minhash_groups, signatures
from tableml.llm.spans import mix


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    errors = []
    for both in (100, 400, 700, 900):
        tokens = mix(rng.integers(0, 2**62, 2000 - both).astype(np.uint64))
        a, b = signatures([tokens[:1000], tokens[1000 - both:]])
        errors.append((a == b).mean() - both / (2000 - both))
    assert np.abs(errors).max() < 4 * 0.5 / HASHES ** 0.5


def test_similar_pairs_are_rarely_given_up():
    rng = np.random.default_rng(4)
    matches = (rng.random((200_000, HASHES)) < 0.8).reshape(200_000, -1, 16).sum(axis=2).cumsum(axis=1)
    given_up = (matches < least_matches(80, 0.001)).any(axis=1).mean()
    assert given_up < 0.006
    far = (rng.random((2000, HASHES)) < 0.4).reshape(2000, -1, 16).sum(axis=2).cumsum(axis=1)
    assert (far < least_matches(80, 1e-6)).any(axis=1).mean() > 0.9


def test_edited_copies_and_odd_rows(spark):
    rng, rows = random.Random(5), []
    for family in range(15):
        text = [rng.choice("abcdefghijklmnop") * rng.randrange(1, 6) for _ in range(rng.choice([3, 6, 20, 60, 300]))]
        for _ in range(rng.choice([2, 5, 60])):
            copy = list(text)
            for _ in range(rng.randrange(0, 1 + len(text) // 12)):
                copy[rng.randrange(len(copy))] = rng.choice("xyz") * rng.randrange(1, 9)
            rows.append((rng.randrange(10**9) * 15 + family, " ".join(copy)))
    rows += [(5, None), (6, ""), (7, " \n"), (8, "One two"), (9, "one\ttwo"), (10, "two one"), (11, "a a a a a a"), (13, "a a a"),
             (14, "long " * 300_000), (16, "x" * 2_000_000), (17, "y " + "x" * 2_000_000)]
    # Columns that are named like added ones or like working columns.
    df = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, text string, Kept int, _0 int, node int").repartition(5)
    for shingle in (2, 5):
        got = minhash_groups(df, shingle)
        assert got.columns == ["doc_id", "text", "_0", "node", "n_shingles", "component_id", "kept"]
        got, want = got.collect(), expected(rows, shingle, 80)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
        assert all(r.kept == (want[r.doc_id][1] == r.doc_id) for r in got)


def test_repeated_ids_rows_without_id_and_empty_table(spark):
    one, two = "one two three four five six", "seven eight nine ten eleven twelve"
    df = spark.createDataFrame([(None, one), (4, one), (4, one), (3, one), (9, two), (4, two), (2, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text or "", r.component_id or 0, r.kept) for r in minhash_groups(df).collect())
    assert got == [(0, one, 0, True), (2, "", 2, True), (3, one, 3, True), (4, one, 3, False), (4, one, 3, False),
                   (4, two, 4, True), (9, two, 4, False)]
    assert minhash_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash_components(spark, path).collect()}
    want = expected(rows, 2, 80)
    assert got == want and any(d != c for d, (_, c) in want.items())
