"""Token ids against the tokeniser library that the rank files are made for."""

import hashlib
import os
import random
import unicodedata

import numpy as np
import pytest
import tiktoken

from tableml.llm.byte_pairs import PATTERN, BytePairs, decode_tokens, encode_texts, rank_file, read_ranks, token_digests


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(rank_file())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_odd_texts(ranks, library):
    rng = random.Random(3)
    texts = ["", " ", "a", "  \n\n x", "<|endoftext|>", "it's we'll", "日本語のテキスト", "🙂🙂🙂", "a" * 3000, "ab" * 700 + "é",
             "x  y \x00\x1f"]
    # Characters that Python's tables know; newer ones may be classed differently by the two regex engines.
    some = [c for c in map(chr, [*range(32, 127), *range(97, 123), *range(0xA0, 0x2500)]) if unicodedata.category(c) != "Cn"]
    texts += ["".join(rng.choices(some, k=200)) for _ in range(300)]
    pairs = BytePairs(ranks)
    for text, ids in zip(texts, pairs.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert pairs.decode(ids).decode() == text


def test_long_pieces(ranks, library):
    """Pieces without a break: alone, and many of them merged together."""
    rng = random.Random(5)
    pairs = BytePairs(ranks)
    long = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=20_000)), "=-" * 15_000]
    many = ["".join(rng.choices("etaoin", k=rng.randint(20, 40))) for _ in range(300)]
    for texts in (long, many, many[:5]):
        got = BytePairs(ranks).encode(texts)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [library.encode_ordinary(t) for t in texts]
    raws = [t.encode() for t in many]
    assert pairs.merge(raws) == [pairs.merge_one(raw) for raw in raws]


def test_remembered_pieces_are_bounded(ranks, monkeypatch):
    monkeypatch.setattr("tableml.llm.byte_pairs.KNOWN_BYTES", 1000)
    pairs, texts = BytePairs(ranks), [f"word{i} " * 3 for i in range(2000)]
    assert pairs.encode(texts) == BytePairs(ranks).encode(texts) and len(pairs.known) < 1500


def test_null_clashing_and_empty(spark, ranks):
    df = spark.createDataFrame([(1, None, "x"), (1, "", None), (None, "ab", "y")], "doc_id long, text string, N_Tokens string")
    got = decode_tokens(encode_texts(df, ranks), ranks)
    assert got.columns == ["doc_id", "text", "token_ids", "n_tokens", "decoded"]
    assert sorted((r.n_tokens, bytes(r.decoded)) for r in got.collect()) == [(0, b""), (0, b""), (1, b"ab")]
    assert encode_texts(df.limit(0), ranks).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, library, folder):
    path = os.path.join(data_root, folder)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    got = token_digests(spark, path).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = np.array(library.encode_ordinary(texts[r.doc_id]), "<u4")
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
