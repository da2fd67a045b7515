"""Operators on tables whose columns are named like their working columns."""

import pytest

from tableml.llm.licenses import find_licenses
from tableml.llm.line_dedup import drop_repeated_lines
from tableml.llm.near_duplicates import near_duplicate_groups
from tableml.llm.passage_dedup import drop_repeated_passages
from tableml.llm.suffix_dedup import drop_repeated_bytes


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_repeated_lines, drop_repeated_passages, find_licenses, drop_repeated_bytes])
def test_columns_that_begin_with_an_underscore(spark, operator):
    line = "a line that stands in three of these documents, under the MIT license"
    rows = [(i, f"{line}\nline {i}", i + 1) for i in range(4)]
    plain = operator(spark.createDataFrame(rows, "doc_id long, text string, more int"))
    for name in ("_id", "_lines", "_firsts", "_labels", "_spaced", "_runs", "_starts"):
        got = operator(spark.createDataFrame(rows, f"doc_id long, text string, {name} int"))
        assert got.columns == [name if c == "more" else c for c in plain.columns]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
    named = operator(spark.createDataFrame(rows, "_id long, _text string, column0 int"), id_col="_id", text_col="_text")
    assert sorted(map(tuple, named.collect())) == sorted(map(tuple, plain.collect()))
