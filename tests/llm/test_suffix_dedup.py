"""Byte-string removal against a dictionary of all strings."""

import hashlib
import random
import re

import numpy as np
import pytest

from tableml.llm.suffix_dedup import ENTRY, SuffixLevels, byte_dedup_digests, drop_repeated_bytes, first_places


def expected(rows, length=100):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            n = len(seen)
            seen.add(data[i:i + length])
            if len(seen) == n:
                gone[i:i + length] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        out[doc] = (len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    return out


def test_small_rows(spark):
    rng = random.Random(5)
    base = "".join(rng.choice("abcdé ") for _ in range(900))
    rows = [(7, base), (3, base[100:300]), (9, "z" + base[50:250] + "q" + base[400:]), (10, None), (11, ""), (12, "a" * 99),
            (13, "a" * 100), (14, "a" * 350), (15, "abcde" * 60), (16, base[:450] + "!" + base[451:]), (17, "abcde" * 21),
            (-4, "".join(rng.choice("ab") for _ in range(500))), (20, base), (21, base[:99]), (22, base[800:] + base[:99])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, Kept string")
    for length in (5, 20, 100):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
               for r in drop_repeated_bytes(df, length).collect()}
        assert got == expected(rows, length)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(60)))
    df = spark.createDataFrame([(None, text)] * 2 + [(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_bytes(df).collect()) == \
        [(0, 0), (0, 0), (1, 0), (1, 0), (2, len(text))]
    assert drop_repeated_bytes(df.limit(0)).count() == 0


def test_levels_grow_geometrically_and_keep_first_places():
    rng, family, first = np.random.default_rng(1), SuffixLevels(), {}
    for _ in range(50):
        batch = np.zeros(100, ENTRY)
        batch["detail"], batch["id"], batch["start"] = rng.integers(0, 2000, 100), rng.integers(-9, 9, 100), rng.integers(0, 99, 100)
        for e in batch:
            place = int(e["id"]), int(e["start"])
            first[int(e["detail"])] = min(first.get(int(e["detail"]), place), place)
        family.add(first_places(batch))
        assert all(len(a) >= 2 * len(b) for a, b in zip(family.levels, family.levels[1:]))
    merged = family.merged()
    assert [(int(e["detail"]), (int(e["id"]), int(e["start"]))) for e in merged] == sorted(first.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in byte_dedup_digests(spark, path).collect()}
    assert got == expected(rows)


def test_shards_follow_the_size_of_the_texts(spark, monkeypatch, capsys):
    monkeypatch.setattr("tableml.llm.suffix_dedup.SHARD_BYTES", 400)
    monkeypatch.setattr("tableml.llm.suffix_dedup.PIECE", 1)
    rng = random.Random(8)
    base = "".join(rng.choice("abcd ") for _ in range(900))
    rows = [(k, base[k * 40:k * 40 + 500] + str(k)) for k in range(20)]
    found = drop_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    found.explain()
    shards = re.findall(r"hashpartitioning\(shard#\d+, (\d+)\)", capsys.readouterr().out)
    assert shards and {int(n) for n in shards} == {-(-sum(len(t) for _, t in rows) // 400)}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found.collect()}
    assert got == expected(rows)
