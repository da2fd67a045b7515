"""The whole way from documents to token ids."""

import corpus_pipeline
from tableml.llm.byte_pairs import BytePairs, rank_file, read_ranks


def test_stages_and_result(spark, data_root):
    path = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    out = corpus_pipeline.run(spark, path)
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens"]
    rows, pairs = out.collect(), BytePairs(read_ranks(rank_file()))
    assert 0.5 * docs.count() < len(rows) < docs.count()
    assert all(len(pairs.decode(r.token_ids).decode()) == r.n_chars for r in rows)


def test_odd_tables(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/odd").count() > 0
