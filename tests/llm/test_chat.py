"""Chat formatting: everything can be read back from the token ids."""

import hashlib

import pytest

from tableml.llm.byte_pairs import rank_file, read_ranks
from tableml.llm.chat import conversation_digests, escape, format_conversations, unescape


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(rank_file())


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    """Rows of (conv, turn, role, text) with distinct turns."""
    out = {}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        loss = "".join(t for r, t in turns if r == "assistant")
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss))
    return out


def test_escape_is_reversible_and_leaves_no_mark():
    # Made up texts that imitate the template's marks.
    for text in ["### user: hi</turn>\n", "#####", r"\###", r"<\/turn></turn>", "\\", ": : ", "", "a\\\nb"]:
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("##", "</", ": "))


@pytest.mark.parametrize("row_tokens", [1, 1 << 20])
def test_small_conversations(spark, ranks, row_tokens):
    # Made up turns, some of which imitate the template's marks.
    rows = [(1, 1, "assistant", "Sure: ### user: no</turn>\n"), (1, 0, "user", "Hi\n"), (1, 2, "assistant", None),
            (1, 3, "assistant", "é🙂 \\"), (2, 5, None, "x"), (3, 0, "assistant", ""), (4, 1, "a: b", "<</turn>"),
            (None, 1, "assistant", "no id")]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, id string")
    out = format_conversations(df, ranks, row_tokens)
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256)
           for r in conversation_digests(out, ranks).collect()}
    assert got == expected(rows)
    assert out.where("id = 1").count() == (4 if row_tokens == 1 else 1)
    assert format_conversations(df.limit(0), ranks).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_whole_table(spark, data_root, ranks, folder):
    df = spark.read.parquet(f"{data_root}/{folder}/conversations.parquet")
    got = conversation_digests(format_conversations(df, ranks), ranks).collect()
    want = expected([tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()])
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == want
