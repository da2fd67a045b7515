"""Passage removal against a dictionary of all windows."""

import hashlib
import random

import pytest

from tableml.llm.passage_dedup import drop_repeated_passages, passage_dedup_digests


def expected(rows, window=20):
    seen, out = {}, {}
    texts = {doc: (text or "").encode().split() for doc, text in rows}
    for doc in sorted(texts):
        words, hit = texts[doc], set()
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i:i + window]), (doc, i)) != (doc, i):
                hit.update(range(i, i + window))
        out[doc] = (len(words), len(hit), b" ".join(w for i, w in enumerate(words) if i not in hit).decode())
    return out


def test_small_rows(spark):
    rng = random.Random(5)
    base = [rng.choice("abcdefgh") for _ in range(60)]
    rows = [(7, " ".join(base)), (3, "\n".join(base[10:40])), (9, "z " + "\t ".join(base[5:30]) + " q"), (10, None),
            (11, ""), (12, " \n"), (13, "a " * 50), (14, "a " * 5), (15, "a a a"), (16, "A a a é a"),
            (-4, " ".join(rng.choice("ab") for _ in range(300)))]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, N_Words string")
    for window in (2, 5, 20):
        got = {r.doc_id: (r.n_words, r.n_removed, r.text or "") for r in drop_repeated_passages(df, window).collect()}
        assert got == expected(rows, window)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(30)))
    df = spark.createDataFrame([(None, text)] * 2 + [(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(df).collect()) == \
        [(0, 0), (0, 0), (1, 0), (1, 0), (2, 30)]
    assert drop_repeated_passages(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    want = expected(rows)
    got = passage_dedup_digests(spark, path).collect()
    assert any(r.n_removed for r in got) and len(got) == len(rows)
    assert all((r.n_words, r.n_removed) == want[r.doc_id][:2]
               and r.kept_sha256 == hashlib.sha256(want[r.doc_id][2].encode()).hexdigest() for r in got)
