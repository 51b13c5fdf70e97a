"""Record-level operators: decode message payloads and split delimited text into fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfeed.functions.text import (
    column,
    decode_utf8,
    positional_fields,
    quoted_tokens,
    split_plain,
    unquote,
)


def decode_payload(df: DataFrame, value_col: str = "value", keep: Sequence[str] = ("timestamp",),
                   output: str = "value") -> DataFrame:
    """Decode a binary payload column as UTF-8 text (invalid bytes become U+FFFD).

    Works on batch and streaming frames alike; ``keep`` carries envelope columns along.
    """
    return df.select(*[column(k) for k in keep], decode_utf8(column(value_col)).alias(output))


def split_fields(df: DataFrame, names: Sequence[str], sep: str = "\t",
                 keep: Sequence[str] = (), text_col: str = "value",
                 quoted: bool = False) -> DataFrame:
    """Split a text column on ``sep`` into named fields by position.

    Missing fields are null, extra ones ignored and empty ones stay ``''``. Quotes are
    ordinary characters unless ``quoted``, in which case a field starting with a double
    quote runs to its closing quote. The text is split once per row.
    """
    text = column(text_col)
    parts = quoted_tokens(text, sep) if quoted else split_plain(text, sep)
    split = df.select(*[column(k) for k in keep], parts.alias("_parts"))
    clean = unquote if quoted else None
    return split.select(*[column(k) for k in keep],
                        *positional_fields(F.col("_parts"), names, clean))
