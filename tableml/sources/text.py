"""Readers for delimited and line-based text files.

Files are read with ``spark.read.text``, one row per line, and split into
typed columns by native expressions, so large files split across tasks.
Header lines are dropped wherever they occur (files are often
concatenated), not only as the first line.  Conversions that fail either
fail the job (``on_error="fail"``) or move the line to the rejects
(``on_error="drop"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.sources.tables import (
    CONNECTION_CATEGORICAL,
    CONNECTION_FEATURES,
    Checked,
    parse_post_lines,
)

# Fields of a raw connection record, in file order: duration, the three
# categorical fields, the 37 other numeric fields, and the label.
NETFLOW_FIELDS = CONNECTION_FEATURES[:1] + CONNECTION_CATEGORICAL + CONNECTION_FEATURES[1:] + [
    "label"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in column ``value``."""
    return spark.read.text(path)


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _finish(parsed: DataFrame, ok: Column, cols: list[str], on_error: str,
            what: str) -> Checked:
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    if on_error == "fail":
        guarded = parsed.select(*[
            F.when(~ok, F.raise_error(F.concat(F.lit(f"bad {what} line: "), F.col("value"))))
            .otherwise(F.col(c)).alias(c) for c in cols])
        return Checked(guarded, parsed.limit(0).select("value"))
    return Checked(parsed.where(ok).select(*cols), parsed.where(~ok).select("value"))


def _numbers(fields: Column) -> Column:
    return F.transform(fields, lambda x: _strip_ws(x).try_cast("double"))


def _all_parsed(nums: Column) -> Column:
    """True when every field converted (a failed conversion gives NULL)."""
    return ~F.exists(nums, lambda x: x.isNull())


def read_movies_csv(spark: SparkSession, path: str, on_error: str = "fail") -> Checked:
    """movieId, title, genres from comma-separated lines with quoted titles
    ('7,"Cat, The (1999)",Drama'); header lines starting with 'movieId' and
    empty lines are dropped."""
    lines = read_lines(spark, path).where(
        ~F.col("value").startswith("movieId") & (F.length(_strip_ws(F.col("value"))) > 0))
    parsed = lines.select("value", F.from_csv(
        "value", "movieId STRING, title STRING, genres STRING",
        {"escape": '"', "mode": "PERMISSIVE"}).alias("r"))
    movie_id = _strip_ws(F.col("r.movieId")).try_cast("bigint")
    out = parsed.select("value", movie_id.alias("movieId"),
                        F.col("r.title").alias("title"), F.col("r.genres").alias("genres"))
    return _finish(out, F.col("movieId").isNotNull(), ["movieId", "title", "genres"],
                   on_error, "movie")


def read_ratings_csv(spark: SparkSession, path: str, on_error: str = "fail") -> Checked:
    """userId, movieId, rating from 'user,movie,rating[,timestamp]' lines;
    header lines starting with 'user' are dropped, extra fields ignored."""
    lines = read_lines(spark, path).where(
        ~F.col("value").startswith("user") & (F.length(_strip_ws(F.col("value"))) > 0))
    f = F.split("value", ",", -1)
    out = lines.select(
        "value",
        _strip_ws(f[0]).try_cast("bigint").alias("userId"),
        _strip_ws(f[1]).try_cast("bigint").alias("movieId"),
        _strip_ws(f[2]).try_cast("double").alias("rating"))
    ok = (F.size(f) >= 3) & F.col("userId").isNotNull() & F.col("movieId").isNotNull() \
        & F.col("rating").isNotNull()
    return _finish(out, ok, ["userId", "movieId", "rating"], on_error, "rating")


def _split_fields(value: Column, sep: str) -> Column:
    """Fields of a line; trailing separators are ignored."""
    escaped = "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep
    trimmed = F.regexp_replace(value, f"({escaped})+$", "")
    return F.split(trimmed, escaped, -1)


def read_vectors(spark: SparkSession, path: str, sep: str = " ", drop_empty: bool = False,
                 skip_prefix: str | None = None, on_error: str = "fail") -> Checked:
    """One dense vector per line, in ``features``.

    With ``drop_empty`` empty fields are removed (which shifts later
    values); otherwise a line with an empty field is bad.  Lines starting
    with ``skip_prefix`` are headers.
    """
    lines = read_lines(spark, path).where(F.length(_strip_ws(F.col("value"))) > 0)
    if skip_prefix:
        lines = lines.where(~F.startswith("value", F.lit(skip_prefix)))
    raw = _split_fields(F.col("value"), sep)
    if drop_empty:
        raw = F.filter(raw, lambda x: F.length(_strip_ws(x)) > 0)
    out = lines.select("value", raw.alias("raw")).select(
        "value", "raw", _numbers(F.col("raw")).alias("features"))
    ok = (F.size("features") > 0) & _all_parsed(F.col("features"))
    return _finish(out, ok, ["features"], on_error, "vector")


def read_label_first(spark: SparkSession, path: str, sep: str = " ",
                     on_error: str = "fail") -> Checked:
    """label (first field) and features (the rest) from dense lines."""
    vec = read_vectors(spark, path, sep, on_error=on_error)
    out = vec.accepted.select(
        F.to_json("features").alias("value"),
        F.element_at("features", 1).alias("label"),
        F.slice("features", 2, F.size("features") - 1).alias("features"))
    ok = F.size("features") >= 1
    checked = _finish(out, ok, ["label", "features"], on_error, "labelled")
    return Checked(checked.accepted, checked.rejected.unionByName(vec.rejected))


def read_label_last(spark: SparkSession, path: str, sep: str = ",", offset: float = -1.0,
                    on_error: str = "fail") -> Checked:
    """label (last field plus ``offset``) and features (the others)."""
    vec = read_vectors(spark, path, sep, on_error=on_error)
    out = vec.accepted.select(
        F.to_json("features").alias("value"),
        (F.element_at("features", -1) + F.lit(offset)).alias("label"),
        F.slice("features", 1, F.size("features") - 1).alias("features"))
    checked = _finish(out, F.size("features") >= 1, ["label", "features"], on_error,
                      "labelled")
    return Checked(checked.accepted, checked.rejected.unionByName(vec.rejected))


def read_numeric_table(spark: SparkSession, path: str,
                       names: tuple[str, ...] = ("f0", "f1", "f2", "f3", "label"),
                       sep: str = ",", on_error: str = "fail") -> Checked:
    """Headerless numbers; the first ``len(names)`` fields as named doubles."""
    vec = read_vectors(spark, path, sep, on_error=on_error)
    n = len(names)
    out = vec.accepted.select(F.to_json("features").alias("value"),
                              *[F.col("features")[i].alias(c) for i, c in enumerate(names)],
                              F.size("features").alias("_w"))
    checked = _finish(out, F.col("_w") >= n, list(names), on_error, "numeric")
    return Checked(checked.accepted, checked.rejected.unionByName(vec.rejected))


def read_netflow(spark: SparkSession, path: str, on_error: str = "fail") -> Checked:
    """Connection records from 42-field comma-separated lines: the 38
    numeric features by name (each from its own field) and the label; the
    categorical fields are dropped."""
    lines = read_lines(spark, path).where(F.length(_strip_ws(F.col("value"))) > 0)
    f = F.split("value", ",", -1)
    cols = []
    for i, name in enumerate(NETFLOW_FIELDS):
        if name in CONNECTION_FEATURES:
            cols.append(_strip_ws(f[i]).try_cast("double").alias(name))
        elif name == "label":
            cols.append(_strip_ws(f[i]).alias("label"))
    out = lines.select("value", F.size(f).alias("_w"), *cols)
    ok = F.col("_w") == len(NETFLOW_FIELDS)
    for name in CONNECTION_FEATURES:
        ok = ok & F.col(name).isNotNull()
    return _finish(out, ok, CONNECTION_FEATURES + ["label"], on_error, "connection")


def read_post_dump(spark: SparkSession, path: str) -> Checked:
    """Posts from an XML dump file with one element per line; malformed row
    lines are refused with a position key in ``line_no`` (increasing in
    file order, not dense)."""
    lines = read_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    return parse_post_lines(lines)


def load_default(spark: SparkSession, path: str, fmt: str | None = None,
                 schema: str | None = None) -> DataFrame:
    """A table in the session's default data source format (Parquet unless
    ``spark.sql.sources.default`` says otherwise), or in ``fmt``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.load(path, format=fmt) if fmt else reader.load(path)


def preview(df: DataFrame, n: int = 20) -> str:
    """The schema and the first ``n`` rows as text, for a console or a log.

    Only ``n`` rows are fetched.
    """
    schema = df.schema.simpleString()
    rows = df.limit(n).collect()
    return "\n".join([schema] + [str(tuple(r)) for r in rows])
