"""Near-duplicate groups against a comparison of all pairs."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tableml.llm.near_duplicates import FILTER_BITS, connected, document_components, near_duplicate_groups, node_filter

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, shingle, percent):
    sets = {}
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        sets[doc] = {tuple(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set()
    holders, root = defaultdict(list), {d: d for d in sets}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    for doc in sorted(sets):
        both = Counter(o for s in sets[doc] for o in holders[s])
        for other, n in both.items():
            if 100 * n >= percent * (len(sets[doc]) + len(sets[other]) - n):
                a, b = sorted((top(doc), top(other)))
                root[b] = a
        for s in sets[doc]:
            holders[s].append(doc)
    return {d: (len(sets[d]), top(d)) for d in sets}


def test_edited_copies(spark):
    rng, rows = random.Random(2), []
    for family in range(12):
        text = [rng.choice("abcdefghijklmnop") * rng.randrange(1, 4) for _ in range(rng.choice([3, 6, 20, 60, 200]))]
        for _ in range(rng.choice([2, 5, 40])):
            copy = list(text)
            for _ in range(rng.randrange(0, 1 + len(text) // 16)):
                copy[rng.randrange(len(copy))] = rng.choice("xyz")
            rows.append((rng.randrange(10**9) * 12 + family, " ".join(copy)))
    rows += [(5, None), (6, ""), (7, " \n"), (8, "One two"), (9, "one\ttwo"), (10, "two one"), (11, "a a a a a a a a"), (13, "a a a a")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, Component_Id int")
    for shingle, percent in ((4, 85), (5, 80), (1, 50)):
        got = near_duplicate_groups(df, shingle, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, shingle, percent)


def test_appended_copies_of_text_that_others_quote(spark):
    # Made-up words. Each text's words are in other documents too, so it meets those first, not its longer copy.
    texts = []
    for family in range(20):
        def words(kind, n):
            return [f"{kind}{family}n{i}" for i in range(n)]
        text = words("text", 250)
        texts += [text, text + words("appended", 30)]
        for start in range(0, 101, 25):
            also = words(f"also{start}n", 40)
            texts += [text[start:start + 150] + also, also + words(f"rest{start}n", 200)]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 1, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, 1, 85)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = "one two three four five six"
    df = spark.createDataFrame([(None, text), (4, text), (4, text), (3, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_groups(df).collect())
    assert got == [(0, 0), (3, 3), (4, 3), (4, 3)]
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_node_filter(spark):
    nodes = [0, 7, 7, 65536, FILTER_BITS + 9, -1, -(2**63), 2**63 - 1, *range(10**12, 10**12 + 5000)]
    bits = node_filter(spark.createDataFrame([(n,) for n in nodes], "node long"))
    assert np.flatnonzero(np.unpackbits(bits, bitorder="little")).tolist() == sorted({n % FILTER_BITS for n in nodes})


def test_connected(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 60), (80, 70)]
    random.Random(1).shuffle(chain)
    got = {r.node: r.root for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 70: 50, 80: 50}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in document_components(spark, path).collect()}
    want = expected(rows, 4, 85)
    assert got == want and any(d != c for d, (_, c) in want.items())
