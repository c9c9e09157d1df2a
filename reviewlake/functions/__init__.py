"""Column functions: parsing, counting, hashing, routing and JSON lines."""

from reviewlake.functions.columns import (
    engagement,
    hash_fraction_keep,
    hash_unit,
    list_count,
    nonzero_flag,
    parse_timestamp,
    parse_timestamp_format,
    split_labels,
    split_tokens,
    strip_ws,
    text_length,
    year_of,
)

__all__ = [
    "engagement",
    "hash_fraction_keep",
    "hash_unit",
    "list_count",
    "nonzero_flag",
    "parse_timestamp",
    "parse_timestamp_format",
    "split_labels",
    "split_tokens",
    "strip_ws",
    "text_length",
    "year_of",
]
