"""Token alignment against both tokenisers' own libraries and plain counting."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from tableml.llm.token_alignment import BYTE_FILE, PIECE_FILE, align_tokenizers, byte_values, document_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_FILE, PIECE_FILE)]
NONE = (0,) * 6 + ("",)


def expected(texts):
    a = tokenizers.Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b, value = sentencepiece.SentencePieceProcessor(model_file=FILES[1]), byte_values()
    aligned, count = [], Counter()
    for text in texts:
        data = f" {text or ''}".encode()
        left, right = a.encode(data.decode(), add_special_tokens=False).ids, b.encode(text or "")
        pieces = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in right]
        if not text or b"".join(pieces) != data:
            aligned.append(None)
            continue
        a_end, b_end, groups = 0, 0, [([], [])]
        left, right = list(zip(left, (bytes(value[c] for c in a.id_to_token(i)) for i in left))), list(zip(right, pieces))
        while left or right:
            if a_end == b_end and a_end:
                groups.append(([], []))
            side, tokens = (0, left) if a_end <= b_end else (1, right)
            i, token = tokens.pop(0)
            groups[-1][side].append(i)
            a_end, b_end = (a_end + len(token), b_end) if side == 0 else (a_end, b_end + len(token))
        links = Counter((i, j) for g in groups for i in g[0] for j in g[1])
        count.update(links.keys())
        aligned.append((groups, links))
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    for found in aligned:
        if not found:
            yield NONE
            continue
        groups, links = found
        line = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
               sum(n for p, n in links.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in links.items()),
               hashlib.sha256(line.encode()).hexdigest())


def measures(row):
    return (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups_sha256)


def test_odd_texts(spark):
    texts = [None, "", " ", "a", "a", "  two  spaces ", "<|endoftext|> <s> </s> <unk>", "▁ lower block", "naïve Überfall 東京 🙂🙂 \x00 \t\n\r\n",
             "ﬁ ﷺ Å half-width ｶﾅ", "x" * 3000, "ab" * 2000, "antidisestablishmentarianism" * 9, "the the the cat", "1234567890 12,5"]
    df = spark.createDataFrame([(i // 2, t, i, i) for i, t in enumerate(texts)], "doc_id long, text string, row int, N_a int").repartition(3)
    got = align_tokenizers(df, *FILES)
    assert got.columns[:3] == ["doc_id", "text", "row"] and len(got.columns) == 10
    assert [measures(r) for r in sorted(got.collect(), key=lambda r: r.row)] == list(expected(texts))
    assert align_tokenizers(df.limit(0), *FILES).count() == 0


def test_very_long_texts(spark):
    # White space without end, and a word without end.
    texts = ["a" + " " * 1_500_000 + "b", "xy" * 500_000]
    got = align_tokenizers(spark.createDataFrame([(t,) for t in texts], "text string"), *FILES).drop("text").collect()
    assert len(got) == 2 and all(r.n_groups > 0 and r.n_links >= max(r.n_a, r.n_b) for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    want = Counter(zip((r.doc_id for r in rows), expected([r.text for r in rows])))
    assert Counter((r.doc_id, measures(r)) for r in document_alignment(spark, path).collect()) == want
