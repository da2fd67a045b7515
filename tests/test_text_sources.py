"""Text readers: each table is written out in its delimited or line format
and read back; the result must equal the table, and bad lines must fail or
be refused."""

from __future__ import annotations

import csv
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from comparing import rows_of_spark
from tableml.sources import text as T
from tableml.sources.tables import (
    CONNECTION_FEATURES,
    LAND_FEATURES,
    load,
    read_connections,
    read_posts,
)


def _write(lines):
    folder = tempfile.mkdtemp(prefix="text-")
    path = os.path.join(folder, "data.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_movies_round_trip_with_quotes_and_repeated_header(spark, odd):
    movies = load(spark, odd, "movies").where("movieId IS NOT NULL AND genres IS NOT NULL")
    rows = movies.collect()
    folder = tempfile.mkdtemp(prefix="text-")
    path = os.path.join(folder, "movies.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        w.writerow(["movieId", "title", "genres"])
        for i, r in enumerate(rows):
            if i == len(rows) // 2:
                w.writerow(["movieId", "title", "genres"])
            w.writerow([r.movieId, r.title, r.genres])
    got = T.read_movies_csv(spark, path).accepted
    want = [(r.movieId, r.title if r.title != "" else None, r.genres) for r in rows]
    assert Counter(rows_of_spark(got)) == Counter(
        tuple(v if not isinstance(v, float) else round(v, 6) for v in t) for t in want)


def test_quoted_title_is_not_split(spark):
    # A made-up catalogue line for the test.
    path = _write(['7,"Cat, The (1999)",Drama'])
    row = T.read_movies_csv(spark, path).accepted.first()
    assert (row.movieId, row.title, row.genres) == (7, "Cat, The (1999)", "Drama")


def test_ratings_csv(spark, sf0001):
    ratings = load(spark, sf0001, "ratings").where("rating IS NOT NULL").collect()
    lines = ["userId,movieId,rating,timestamp"] + [
        f"{r.userId},{r.movieId},{r.rating},{0}" for r in ratings]
    got = T.read_ratings_csv(spark, _write(lines)).accepted
    assert Counter(rows_of_spark(got)) == Counter(
        (r.userId, r.movieId, round(r.rating, 6)) for r in ratings)


@pytest.mark.parametrize("column", ["userId", "movieId", "rating"])
def test_bad_line_fails_whichever_column_is_selected(spark, column):
    # Made-up rating lines; the second has no valid movie id.
    path = _write(["1,2,3.5", "1,x,4.0"])
    with pytest.raises(Exception, match="bad rating line"):
        T.read_ratings_csv(spark, path).accepted.select(column).collect()


def test_vectors_empty_fields(spark):
    # Made-up vector lines for the test.
    path = _write(["1, 2,,3", "1,2,3,"])
    with pytest.raises(Exception):
        T.read_vectors(spark, path, sep=",").accepted.collect()
    dropped = T.read_vectors(spark, path, sep=",", on_error="drop")
    assert [r.features for r in dropped.accepted.collect()] == [[1.0, 2.0, 3.0]]
    assert dropped.rejected.count() == 1
    kept = T.read_vectors(spark, path, sep=",", drop_empty=True).accepted.collect()
    assert sorted(r.features for r in kept) == [[1.0, 2.0, 3.0], [1.0, 2.0, 3.0]]
    spaced = T.read_vectors(spark, _write(["1 2 "]), sep=" ").accepted.first()
    assert spaced.features == [1.0, 2.0]


def test_label_first_and_last(spark, sf0001):
    vecs = load(spark, sf0001, "vectors").where(
        "label IS NOT NULL AND NOT exists(features, x -> isnan(x))").collect()
    lines = [" ".join([repr(r.label)] + [repr(x) for x in r.features]) for r in vecs]
    got = T.read_label_first(spark, _write(lines), sep=" ").accepted
    assert Counter(rows_of_spark(got)) == Counter(
        (round(r.label, 6), tuple(round(x, 6) for x in r.features)) for r in vecs)
    cells = load(spark, sf0001, "land_cells").collect()
    lines = [",".join(str(getattr(r, c)) for c in LAND_FEATURES + ["cover_type"]) for r in cells]
    got = T.read_label_last(spark, _write(lines)).accepted
    assert Counter(rows_of_spark(got)) == Counter(
        (float(r.cover_type - 1), tuple(float(getattr(r, c)) for c in LAND_FEATURES))
        for r in cells)


def test_numeric_table(spark, sf0001):
    rows = load(spark, sf0001, "measurements").collect()
    lines = [",".join(repr(v) for v in r) for r in rows]
    got = T.read_numeric_table(spark, _write(lines)).accepted
    assert Counter(rows_of_spark(got)) == Counter(tuple(round(v, 6) for v in r) for r in rows)


def test_netflow_keeps_each_field(spark, sf0001):
    raw = load(spark, sf0001, "connections")
    rows = raw.collect()
    lines = [",".join("" if v is None else str(v) for v in r) for r in rows]
    got = T.read_netflow(spark, _write(lines), on_error="drop")
    assert Counter(rows_of_spark(got.accepted)) == Counter(
        rows_of_spark(read_connections(spark, sf0001).accepted))
    # A made-up record for the test: positions 24 and 25 differ.
    fields = ["0", "tcp", "http", "SF"] + ["0"] * 37 + ["normal."]
    fields[24], fields[25] = "0.1", "0.9"
    row = T.read_netflow(spark, _write([",".join(fields)])).accepted.first()
    assert (row.serror_rate, row.srv_serror_rate) == (0.1, 0.9)
    assert len(CONNECTION_FEATURES) == 38


def test_post_dump_file(spark, odd):
    lines = [r.line for r in load(spark, odd, "post_lines").orderBy("line_no").collect()]
    got = T.read_post_dump(spark, _write(lines)).accepted
    want = read_posts(spark, odd).accepted
    assert Counter(rows_of_spark(got)) == Counter(rows_of_spark(want))
    assert got.where(F.col("Id") == "").count() == want.where(F.col("Id") == "").count()


def test_load_default_and_preview(spark, sf0001):
    df = T.load_default(spark, f"{sf0001}/movies.parquet")
    assert df.count() == load(spark, sf0001, "movies").count()
    text = T.preview(df, 3)
    assert text.splitlines()[0].startswith("struct<movieId:bigint")
    assert len(text.splitlines()) == 4
