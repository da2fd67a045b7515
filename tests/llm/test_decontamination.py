"""Benchmark passages against a scan of every word position."""

import hashlib
import re

import pytest

from tableml.llm.decontamination import contamination_report, find_benchmark_passages

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def expected(docs, items, window=10):
    patterns = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            patterns.setdefault(tuple(w[i:i + window]), set()).add(str(item))
    sizes = {len(p) for p in patterns}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for i in range(len(w)):
            for n in sizes:
                if i + n <= len(w) and (ids := patterns.get(tuple(w[i:i + n]))):
                    hit.update(range(i, i + n))
                    found |= ids
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def test_small_rows(spark):
    docs = [(1, "Zero one, TWO three; four five"), (2, "one two"), (3, None), (4, ""), (5, "?!"), (6, "two"),
            (7, "one-two-three one two three"), (8, "été é un deux trois"), (9, "x one two three y"), (10, "onetwo three")]
    items = [(1, "one two three four"), (2, "one two three four"), (2, "Deux"), (3, None), (4, "..."), (None, "zero"),
             (5, "É un deux"), (6, "é un deux")]
    docs_df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    items_df = spark.createDataFrame(items, "item_id int, text string")
    want = expected(docs, [i for i in items if i[0] is not None], 3)
    for limit in (1000, 1):  # one automaton, and one for each item
        got = find_benchmark_passages(docs_df, items_df, window=3, automaton_words=limit).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    spans = {r.doc_id: [docs[r.doc_id - 1][1][h.begin:h.end] for h in r.hits] for r in got}
    assert spans[1] == ["one, TWO three; four"] and spans[9] == ["one two three"] and spans[10] == []
    assert find_benchmark_passages(docs_df, items_df.limit(0)).where("n_hit > 0").count() == 0
    assert find_benchmark_passages(docs_df.limit(0), items_df).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{path}/{t}.parquet").select(k, "text").collect()]
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = expected(docs, items)
    got = contamination_report(spark, path).collect()
    assert any(r.contaminated for r in got) and len(got) == len(docs)
    for r in got:
        n, hit, ids = want[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(ids), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
