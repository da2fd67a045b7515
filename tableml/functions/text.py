"""Text expressions for the post dump and the text classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default markup pattern: '<', a run of non-white-space characters, '>'.
# The greedy run makes each match leftmost-longest, so '<p>Hi</p>' is
# removed whole and an opening tag with attributes ('<a href="u">') is
# left in place.
MARKUP_PATTERN = r"<\S+>"
# Number of hashed term buckets used by the text classifier.
NUM_TERM_BUCKETS = 64_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_markup(body: str | Column, pattern: str = MARKUP_PATTERN) -> Column:
    """Replace every match of ``pattern`` with one space."""
    return F.regexp_replace(_col(body), pattern, " ")


def normalize_text(title: str | Column, body: str | Column) -> Column:
    """Title, a space and the body; newlines become spaces and runs of
    spaces collapse to one.  Tabs stay, nothing is trimmed."""
    joined = F.concat(_col(title), F.lit(" "), _col(body))
    return F.regexp_replace(F.regexp_replace(joined, "\n", " "), " {2,}", " ")


def split_tags(tags: str | Column) -> Column:
    """The names between '<' and '>' of a tag string such as '<java><jar>'."""
    return F.regexp_extract_all(_col(tags), F.lit(r"<([^<>]*)>"), 1)


def tag_label(tags: str | Column, target: str = "java",
              exact: bool = False) -> Column:
    """1.0 when the tag string mentions ``target``, else 0.0.

    By default this is a case-sensitive substring test, so '<javascript>'
    counts for 'java'; with ``exact`` one whole tag must equal the target.
    """
    t = F.coalesce(_col(tags), F.lit(""))
    hit = (F.array_contains(split_tags(t), target) if exact
           else F.instr(t, target) > 0)
    return F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))


def tokenize(text: str | Column) -> Column:
    """Lower-case, then split at every single white-space character.

    Leading and inner empty tokens are kept and trailing ones dropped, the
    way Java's ``String.split`` behaves; text made only of white space
    gives no tokens.
    """
    lowered = F.lower(_col(text))
    trimmed = F.regexp_replace(lowered, r"\s+$", "")
    return (F.when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, r"\s", -1)))


def bucket_ids(words: str | Column, num_buckets: int = NUM_TERM_BUCKETS) -> Column:
    """Hashed bucket of each word: Spark's Murmur3 ``hash`` modulo the
    bucket count.

    Equal words always share a bucket.  ``HashingTF`` uses a corrected
    Murmur3 variant for the tail bytes of a string, so an individual id may
    differ from its vector index; counts per post are unaffected.
    """
    return F.transform(_col(words), lambda w: F.pmod(F.hash(w), F.lit(num_buckets)))
