"""Column expressions: native Spark SQL functions only, so every one of them
stays inside whole-stage code generation."""

from tableml.functions.columns import (
    clamp,
    is_valid_rating,
    normalize_ip,
    rating_confidence,
    preference_target,
    utc_day,
)
from tableml.functions.text import (
    bucket_ids,
    normalize_text,
    split_tags,
    strip_markup,
    tag_label,
    tokenize,
)

__all__ = [
    "bucket_ids",
    "clamp",
    "is_valid_rating",
    "normalize_ip",
    "normalize_text",
    "preference_target",
    "rating_confidence",
    "split_tags",
    "strip_markup",
    "tag_label",
    "tokenize",
    "utc_day",
]
