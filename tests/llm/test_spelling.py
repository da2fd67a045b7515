"""Spelling variants against a comparison of every word with all others."""

import re
from collections import Counter

import pytest

from tableml.llm.spelling import spelling_variants


def expected(texts, min_length=6, min_count=5, ratio=5):
    n = Counter()
    for text in texts:
        n.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {w: c for w, c in n.items() if len(w) >= min_length and c >= min_count}
    # Words one letter apart are equal once each has lost one letter, or one of them has.
    holders = {}
    for w in words:
        for i in range(len(w)):
            holders.setdefault((w[:i], w[i + 1:]), set()).add(w)
    near = {w: set() for w in words}
    for w in words:
        for i in range(len(w)):
            near[w] |= holders[w[:i], w[i + 1:]]
            shorter = w[:i] + w[i + 1:]
            if shorter in words:
                near[w].add(shorter)
                near[shorter].add(w)
        near[w].discard(w)
    form = {}
    for w in words:
        best = min(near[w], key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, words[w], len(near[w]), words.get(form[w])


def found(df, **settings):
    return sorted((tuple(r) for r in spelling_variants(df, **settings).collect()), key=lambda r: r[0])


def test_small_rows(spark):
    texts = [None, "", "1 2 3", "Received " * 130 + "recieved recived receved " * 6, "received RECEIVED receivex " * 8, "receivexs " * 5,
             "letters lettres " * 9, "ÀÉÎÕÜÿ " * 5 + "àéîõüÿ ÀÉÎÕÜ " * 5, "aaaaaa aaaaaaa " * 5 + "aaaaaaaa " * 40, "short word " * 50,
             "one-letter_apart x" * 5, "w" * 100_000 + " " + ("v" * 5000 + " ") * 5 + ("v" * 4999 + " ") * 25]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "n long, text string, word int").repartition(4)
    assert found(df) == sorted(expected(texts))
    assert found(df, min_length=1, min_count=1, ratio=2) == sorted(expected(texts, 1, 1, 2))
    assert found(df.limit(0)) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    texts = [r.text for r in docs.select("text").collect()]
    assert found(docs) == sorted(expected(texts))
    assert found(docs, min_count=1, ratio=2) == sorted(expected(texts, min_count=1, ratio=2))
