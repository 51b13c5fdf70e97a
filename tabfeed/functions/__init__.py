"""Column expressions shared by the operators and recipes."""

from tabfeed.functions.hashing import hash_below, hash_bucket, hash_prefix
from tabfeed.functions.text import (
    DECIMAL_TEXT,
    decode_utf8,
    field_count,
    is_missing,
    parse_decimal,
    positional_fields,
    quoted_tokens,
    reads_as_nan,
    split_plain,
    split_quoted,
    strip_trailing_cr,
    unquote,
)

__all__ = [
    "DECIMAL_TEXT", "decode_utf8", "field_count", "hash_below", "hash_bucket", "hash_prefix",
    "is_missing", "parse_decimal", "positional_fields", "quoted_tokens", "reads_as_nan",
    "split_plain", "split_quoted", "strip_trailing_cr", "unquote",
]
