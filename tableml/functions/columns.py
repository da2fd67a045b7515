"""Scalar expressions over rating, timestamp and address columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale accepted by validation: half stars from 0.5 to 5.0;
# off-grid values inside the range are kept.
MIN_RATING = 0.5
MAX_RATING = 5.0
# Ratings above this offset express a liking in implicit-feedback mode.
CONFIDENCE_OFFSET = 2.5

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """True for a non-null rating between 0.5 and 5.0 inclusive.

    Written as plain comparisons so the Parquet reader receives them as
    pushed filters.
    """
    r = _col(rating)
    return r.isNotNull() & (r >= F.lit(MIN_RATING)) & (r <= F.lit(MAX_RATING))


def rating_confidence(rating: str | Column = "rating",
                      offset: float = CONFIDENCE_OFFSET) -> Column:
    """Implicit-feedback confidence: the rating minus ``offset``.

    Negative means dislike, zero no opinion.
    """
    return _col(rating) - F.lit(offset)


def preference_target(confidence: str | Column) -> Column:
    """1.0 when the confidence is positive, else 0.0 (null stays null)."""
    return (_col(confidence) > 0).cast("double")


def clamp(value: str | Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Limit ``value`` to [lo, hi]; NULL and NaN give NULL, never a bound.

    ``greatest``/``least`` skip NULLs and order NaN above every number, so
    both are routed around them explicitly.
    """
    v = _col(value)
    return (F.when(v.isNull() | F.isnan(v), F.lit(None).cast("double"))
            .otherwise(F.greatest(F.least(v, F.lit(hi)), F.lit(lo))))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def normalize_ip(ip: str | Column) -> Column:
    """Canonical text of a reported address, or NULL when it is none.

    Surrounding white space is removed.  Four dot-separated decimal groups
    lose their leading zeros ('010.001.002.003' becomes '10.1.2.3'); text
    containing ':' is an IPv6 address and is lower-cased.  Anything else
    (NULL, empty, 'unknown', free text) is not an address.
    """
    s = F.regexp_replace(_col(ip), r"^\s+|\s+$", "")
    dotted = s.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$")
    v4 = F.regexp_replace(s, r"(^|\.)0+(?=[0-9])", "$1")
    return (F.when(dotted, v4)
            .when(F.instr(s, ":") > 0, F.lower(s))
            .otherwise(F.lit(None).cast("string")))
