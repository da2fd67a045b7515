"""Typed, validated readers for the library's Parquet tables.

Each reader returns plain DataFrames.  Readers that validate return a
:class:`Checked` pair: the accepted rows and the refused rows (with a
reason).  They are two DataFrames over the same input, so a job that writes
both reads it twice.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.functions.columns import is_valid_rating
from tableml.functions.text import normalize_text, strip_markup
from tableml.session import table_path

# The 38 numeric fields of a connection record, in the order of the classic
# intrusion-detection layout (the three categorical fields protocol_type,
# service and flag, which follow duration in the raw layout, are dropped).
CONNECTION_FEATURES = [
    "duration",
    "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent",
    "hot", "num_failed_logins", "logged_in", "num_compromised", "root_shell",
    "su_attempted", "num_root", "num_file_creations", "num_shells",
    "num_access_files", "num_outbound_cmds", "is_host_login", "is_guest_login",
    "count", "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate",
    "srv_rerror_rate", "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate",
    "dst_host_count", "dst_host_srv_count", "dst_host_same_srv_rate",
    "dst_host_diff_srv_rate", "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
]
CONNECTION_CATEGORICAL = ["protocol_type", "service", "flag"]

# The 54 land-cell features in table order: ten terrain measures, four
# wilderness-area flags and forty soil-type flags.
LAND_TERRAIN = ["elevation", "aspect", "slope", "horizontal_distance_to_hydrology",
                "vertical_distance_to_hydrology", "horizontal_distance_to_roadways",
                "hillshade_9am", "hillshade_noon", "hillshade_3pm",
                "horizontal_distance_to_fire_points"]
LAND_FEATURES = (LAND_TERRAIN + [f"wilderness_area{i}" for i in range(1, 5)]
                 + [f"soil_type{i}" for i in range(1, 41)])

# The eight values of a wholesale customer's vector, in vector order.
WHOLESALE_VALUES = ["Channel", "Region", "Fresh", "Milk", "Grocery", "Frozen",
                    "Detergents_Paper", "Delicassen"]

# Columns of the append-only configuration table.
CONFIG_COLUMNS = ["modifytime", "modifyuser", "isopenalert", "isopenevent", "id"]

RATING_COLUMNS = ["userId", "movieId", "rating", "ts"]

POST_ATTRIBUTES = ["Id", "PostTypeId", "ParentId", "CreationDate", "Score", "OwnerUserId", "Tags", "Title", "Body"]
_POST_SCHEMA = ", ".join(f"_{a} STRING" for a in [*POST_ATTRIBUTES, "corrupt_record"])
_POST_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
}


class Checked(NamedTuple):
    """Rows a reader accepts, and the rows it refuses."""

    accepted: DataFrame
    rejected: DataFrame


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` from a folder with one Parquet table per name."""
    return spark.read.parquet(table_path(base, name))


# --------------------------------------------------------------------------
# ratings


def rating_reject_reason(rating: str | Column = "rating") -> Column:
    """Why validation refuses a rating row, or NULL when it is accepted."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return (F.when(r.isNull(), F.lit("null_rating"))
            .when((r < 0.5) | (r > 5.0) | F.isnan(r), F.lit("out_of_range")))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows that pass validation: ids present, rating in [0.5, 5.0]."""
    return ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                         & is_valid_rating("rating"))


def check_ratings(ratings: DataFrame) -> Checked:
    """Split rating rows into accepted ones and rejects with a reason.

    Together they hold every input row exactly once.
    """
    ok = (F.col("userId").isNotNull() & F.col("movieId").isNotNull()
          & is_valid_rating("rating"))
    accepted = ratings.where(ok).select(*RATING_COLUMNS)
    reason = F.coalesce(rating_reject_reason("rating"), F.lit("null_id"))
    rejected = (ratings.where(~ok | ok.isNull())
                .select(*RATING_COLUMNS, reason.alias("reason")))
    return Checked(accepted, rejected)


def read_ratings(spark: SparkSession, base: str) -> Checked:
    return check_ratings(load(spark, base, "ratings").select(*RATING_COLUMNS))


def read_valid_ratings(spark: SparkSession, base: str) -> DataFrame:
    return valid_ratings(load(spark, base, "ratings").select(*RATING_COLUMNS))


# --------------------------------------------------------------------------
# movies


def read_movies(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue, unchanged; a NULL movieId fails the job when run."""
    movies = load(spark, base, "movies").select("movieId", "title", "genres")
    checked_id = F.when(F.col("movieId").isNull(),
                        F.raise_error(F.lit("movies: NULL movieId"))
                        ).otherwise(F.col("movieId")).cast("bigint")
    return movies.select(checked_id.alias("movieId"), "title", "genres")


# --------------------------------------------------------------------------
# posts


def post_rows(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """``line_no``, ``line`` and the attributes (``_Id`` and so on) of every
    '<row ' line, which is parsed once; ``_corrupt_record`` is set where it is
    not well-formed.

    Expanding the parsed struct as a generator keeps the optimiser from copying
    the parser into every filter and column that uses it.
    """
    stripped = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    rows = (lines.select(F.col(line_no_col).alias("line_no"), stripped.alias("line"))
            .where(F.col("line").startswith("<row ")))
    return rows.select("line_no", "line", F.inline(F.array(F.from_xml("line", _POST_SCHEMA, _POST_OPTIONS))))


def post_text(title: str = "_Title", body: str = "_Body") -> Column:
    """The title, a space and the body without markup."""
    return normalize_text(F.coalesce(F.col(title), F.lit("")), strip_markup(F.coalesce(F.col(body), F.lit(""))))


def parse_post_lines(lines: DataFrame, line_col: str = "line",
                     line_no_col: str = "line_no") -> Checked:
    """Parse an XML post dump held one line per row.

    Lines are stripped of surrounding white space; only lines then starting
    with '<row ' are posts.  Each is parsed as one XML element, attribute
    values decoded.  Lines that are not well-formed are refused with their
    line number.  Output: Id, Tags, Text (title, a space, the body with
    markup removed; newlines to spaces, runs of spaces collapsed).
    """
    parsed = post_rows(lines, line_col, line_no_col)
    posts = parsed.where(F.col("_corrupt_record").isNull()).select(
        F.coalesce("_Id", F.lit("")).alias("Id"), F.coalesce("_Tags", F.lit("")).alias("Tags"), post_text().alias("Text"))
    malformed = (parsed.where(F.col("_corrupt_record").isNotNull())
                 .select("line_no", "line", F.lit("malformed").alias("reason")))
    return Checked(posts, malformed)


def read_posts(spark: SparkSession, base: str) -> Checked:
    return parse_post_lines(load(spark, base, "post_lines"))


# --------------------------------------------------------------------------
# connections


def check_connections(connections: DataFrame) -> Checked:
    """38 named numeric features and the label; rows with a NULL feature are
    refused.  The three categorical fields are dropped."""
    complete = F.lit(True)
    for name in CONNECTION_FEATURES:
        complete = complete & F.col(name).isNotNull()
    cols = [F.col(c).cast("double").alias(c) for c in CONNECTION_FEATURES]
    accepted = connections.where(complete).select(*cols, "label")
    rejected = (connections.where(~complete)
                .select(*CONNECTION_CATEGORICAL, *cols, "label",
                        F.lit("null_feature").alias("reason")))
    return Checked(accepted, rejected)


def read_connections(spark: SparkSession, base: str) -> Checked:
    return check_connections(load(spark, base, "connections"))


# --------------------------------------------------------------------------
# land cells


def land_feature_columns(land_cells: DataFrame) -> list[str]:
    """The 54 feature columns of a land cell, in layout order."""
    missing = [c for c in LAND_FEATURES if c not in land_cells.columns]
    if missing:
        raise ValueError(f"land_cells: missing feature columns {missing}")
    return LAND_FEATURES


def check_land_cells(land_cells: DataFrame) -> Checked:
    """Zero-based cover label and a 54-wide feature array; cover types
    outside 1..7 are refused."""
    names = land_feature_columns(land_cells)
    ok = F.col("cover_type").between(1, 7)
    features = F.array(*[F.col(c).cast("double") for c in names])
    accepted = land_cells.where(ok).select(
        (F.col("cover_type") - 1).cast("double").alias("label"),
        features.alias("features"))
    rejected = (land_cells.where(~ok | ok.isNull())
                .withColumn("reason", F.lit("cover_type")))
    return Checked(accepted, rejected)


def read_land_cells(spark: SparkSession, base: str) -> Checked:
    return check_land_cells(load(spark, base, "land_cells"))


# --------------------------------------------------------------------------
# measurements


def read_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Four measurements and the class, as doubles; every row kept."""
    m = load(spark, base, "measurements")
    return m.select(*[F.col(c).cast("double").alias(c)
                      for c in ["f0", "f1", "f2", "f3", "label"]])


# --------------------------------------------------------------------------
# labelled vectors


def common_width(vectors: DataFrame, features: str = "features") -> int:
    """The most common array length (ties to the shorter).  One small
    grouped result reaches the driver."""
    top = (vectors.groupBy(F.size(features).alias("w")).count()
           .orderBy(F.desc("count"), F.asc("w")).limit(1).collect())
    if not top:
        raise ValueError("no vectors to infer a width from")
    return int(top[0]["w"])


def check_labeled_vectors(vectors: DataFrame, width: int | None = None) -> Checked:
    """Rows with a 0/1 label and exactly ``width`` finite, non-null values.

    Refused rows carry the first failing reason of 'label', 'width',
    'value'.
    """
    width = common_width(vectors) if width is None else width
    f = F.col("features")
    bad_value = F.exists(f, lambda x: x.isNull() | F.isnan(x))
    reason = (F.when(~F.col("label").isin(0.0, 1.0) | F.col("label").isNull(), "label")
              .when(f.isNull() | (F.size(f) != width), "width")
              .when(bad_value, "value"))
    tagged = vectors.select("vec_id", "label", "features", reason.alias("reason"))
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return Checked(accepted, rejected)


def read_labeled_vectors(spark: SparkSession, base: str) -> Checked:
    return check_labeled_vectors(load(spark, base, "vectors"))


# --------------------------------------------------------------------------
# wholesale


def check_wholesale(wholesale: DataFrame) -> Checked:
    """Eight-wide spend vectors; a customer with a missing value is refused
    whole, never shifted or padded."""
    complete = F.lit(True)
    for name in WHOLESALE_VALUES:
        complete = complete & F.col(name).isNotNull()
    accepted = wholesale.where(complete).select(
        "customer_id", "dataset",
        F.array(*[F.col(c).cast("double") for c in WHOLESALE_VALUES]).alias("features"))
    rejected = wholesale.where(~complete).withColumn("reason", F.lit("missing_value"))
    return Checked(accepted, rejected)


def read_wholesale_vectors(spark: SparkSession, base: str) -> Checked:
    return check_wholesale(load(spark, base, "wholesale"))


# --------------------------------------------------------------------------
# configuration log, botnet feed, recommendation requests


def read_config(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "behavior_config").select(*CONFIG_COLUMNS)


def read_botnet(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "kb_botnet").select("id", "ip", "reported_at", "feed")


def read_requests(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "rec_requests").select(
        "request_id", "userId", "movieId", "n", "requested_at")
