"""Line removal against a plain dictionary version."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from tableml.llm.line_dedup import PerfectHash, drop_repeated_lines, line_dedup_digests

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    """(doc_id, text) to {doc_id: (lines, dropped, kept text)}."""
    def key(line):
        return re.sub(r"\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line).translate(ASCII_LOWER)

    held = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines
                if not (len(key(x)) >= 20 and len(held[key(x)]) >= 3 and max(held[key(x)]) != doc)]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_small_rows(spark):
    long = "This line is long enough"
    rows = [(1, f"a\n{long}\nb"), (2, f"\t{long.upper()} \x0b"), (3, f"{long}\n\n{long}\n"), (4, None),
            (5, ""), (6, "\n"), (7, "ümlaut ümlaut ümlau"), (8, "ümlaut ümlaut ümlau"), (9, "ümlaut ümlaut ümlau"),
            (10, "ÜMLAUT ümlaut ümlaut"), (11, "ümlaut ümlaut ümlaut"), (12, "x" * 20), (13, "x" * 20 + "\n"),
            (14, "\n" + "x" * 20), (15, "x" * 5000), (16, "X" * 5000), (17, "x" * 5000 + "\n" + long)]
    df = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, N_lines int")
    got = drop_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in got.collect()}
    assert got == expected(rows)
    assert got[1] == (3, 1, "a\nb") and got[17][1] == 0


def test_rows_without_id_and_empty_table(spark):
    line = "the same words in every row"
    df = spark.createDataFrame([(None, line)] * 3 + [(1, line), (1, line)], "doc_id long, text string")
    assert {r.text for r in drop_repeated_lines(df).collect()} == {line}
    assert drop_repeated_lines(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    want = expected(rows)
    got = line_dedup_digests(spark, path).collect()
    assert len(got) == len(rows)
    assert all((r.n_lines, r.n_dropped) == want[r.doc_id][:2]
               and r.kept_sha256 == hashlib.sha256(want[r.doc_id][2].encode()).hexdigest() for r in got)


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    assert sorted(PerfectHash(keys).number(keys)) == list(range(len(keys)))
