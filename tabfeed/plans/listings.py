"""The listing recipe: parse each feed into 13 raw text fields, stack them, clean them.

Three feeds carry the same listing lines:

* the **file feed**: lines of text files dropped in a spool folder. Fields are split on
  tab, and a field that starts with a double quote runs to its closing quote;
* the **stream feed**: rows landed earlier by the message landing, already split into 13
  positional strings plus the message time;
* the **message feed**: raw topic envelopes, whose payload is decoded and split on every
  tab with no quote handling.

All parsing and cleaning is narrow (per-row projections and one filter), so a whole feed
cleans in a single scan with no shuffle, on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfeed.functions.text import (
    decode_utf8,
    parse_decimal,
    positional_fields,
    quoted_tokens,
    split_plain,
    strip_trailing_cr,
    unquote,
)
from tabfeed.operators.clean import (
    blank_to_null,
    evaluate_once,
    drop_incomplete,
    fill_constant,
    invalid_to_null,
    recode_values,
    replace_sentinel,
    strip_count_marks,
    strip_currency,
    strip_size_units,
)
from tabfeed.operators.setops import union_feeds
from tabfeed.schema import LISTING_FIELDS, NUMERIC_FIELDS, STREAM_FIELDS

# Cleaning rule values.
SIZE_UNITS = "Mk"                     # unit letters deleted from sizes, without scaling
SIZE_SENTINEL = "Varies with device"  # size that depends on the device; becomes 0
COUNT_MARKS = "+,"                    # deleted from install counts
INVALID_TYPES = ("0", "2509")         # type codes that mean nothing
TYPE_CODES = {"Free": "0", "Paid": "1"}
CURRENCY = "$"

# Stages of the cleaning rules, in order, as named by the missing-value profile.
CLEANING_STAGES = ("raw", "blank_to_null", "stripped", "type_filled", "cleaned")


def file_feed(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Parse listing-file lines into the 13 raw text fields.

    A trailing carriage return is removed first and empty lines are skipped; header lines
    stay (cleaning drops them, as their rating is not a number).
    """
    line = strip_trailing_cr(F.col(line_col))
    trimmed = lines.select(*keep, line.alias("_line")).where(F.col("_line") != "")
    split = trimmed.select(*keep, quoted_tokens(F.col("_line")).alias("_parts"))
    return split.select(*keep, *positional_fields(F.col("_parts"), LISTING_FIELDS, unquote))


def stream_feed(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Take a landed table's first 13 columns by position under the canonical names.

    A trailing carriage return is removed from the last field.
    """
    src = landed.columns[: len(LISTING_FIELDS)]
    cols = [F.col(f"`{c}`").alias(n) for c, n in zip(src, LISTING_FIELDS)]
    cols[-1] = strip_trailing_cr(F.col(f"`{src[-1]}`")).alias(LISTING_FIELDS[-1])
    return landed.select(*keep, *cols)


def message_fields(messages: DataFrame, names: Sequence[str] = LISTING_FIELDS,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message payload as UTF-8 and split it on every tab into named fields.

    Invalid bytes become U+FFFD, empty fields stay ``''``, carriage returns and spaces are
    kept, missing fields are null and extra ones ignored. A null payload gives all nulls.
    """
    split = messages.select(*keep, split_plain(decode_utf8(F.col("value"))).alias("_parts"))
    return split.select(*keep, *positional_fields(F.col("_parts"), names))


def message_feed(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Message payloads as listing rows: ``message_fields``, last field's trailing CR removed."""
    fields = message_fields(messages, LISTING_FIELDS, keep)
    last = LISTING_FIELDS[-1]
    return fields.withColumn(last, strip_trailing_cr(F.col(last)))


def union_raw(feeds: dict[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Stack raw feeds by position, tagging each row with its feed's name. Repeats are kept."""
    tagged = [
        df.select(F.lit(name).alias(source_col), *[F.col(c) for c in df.columns])
        for name, df in feeds.items()
    ]
    return union_feeds(*tagged, names=[source_col, *LISTING_FIELDS])


def stage_blank_to_null(df: DataFrame) -> DataFrame:
    return blank_to_null(df, LISTING_FIELDS)


def stage_stripped(df: DataFrame) -> DataFrame:
    df = strip_size_units(df, "size", SIZE_UNITS)
    df = replace_sentinel(df, "size", SIZE_SENTINEL, "0")
    df = strip_count_marks(df, "installs", COUNT_MARKS)
    df = strip_currency(df, "price", CURRENCY)
    return invalid_to_null(df, "type", INVALID_TYPES)


def stage_type_filled(df: DataFrame) -> DataFrame:
    df = recode_values(df, "type", TYPE_CODES)
    return fill_constant(df, "type", "0")


def stage_typed(df: DataFrame) -> DataFrame:
    return df.withColumns({c: parse_decimal(F.col(c)) for c in NUMERIC_FIELDS})


def apply_rules(raw: DataFrame) -> DataFrame:
    """Apply every cleaning rule to raw text fields, without dropping any row.

    Blanks become null (untrimmed); size loses its unit letters and the device-dependent
    sentinel becomes 0; installs lose ``+`` and ``,``; type codes ``0`` and ``2509`` become
    null, ``Free`` and ``Paid`` become 0 and 1 and null becomes 0; price loses ``$``; the six
    numeric fields become doubles by strict decimal reading. Other columns pass through.
    """
    return raw.transform(stage_blank_to_null).transform(stage_stripped) \
        .transform(stage_type_filled).transform(stage_typed)


def clean(raw: DataFrame) -> DataFrame:
    """Clean raw listing rows: apply the rules, then drop rows with any null or NaN field.

    The typed fields are computed once per row; see ``evaluate_once``.
    """
    return drop_incomplete(evaluate_once(apply_rules(raw)), LISTING_FIELDS)


def clean_listings(*feeds: DataFrame) -> DataFrame:
    """Merge raw feeds, each 13 positional text fields, into one complete, typed table.

    Feeds are stacked by position with repeats kept, then cleaned (see ``clean``). Works
    on batch frames, or on streaming frames when all feeds are streams.
    """
    raw = union_feeds(*[f.select(*[F.col(f"`{c}`") for c in f.columns[:len(LISTING_FIELDS)]])
                        for f in feeds], names=list(LISTING_FIELDS))
    return clean(raw).select(*LISTING_FIELDS)


def failed_columns(typed: DataFrame) -> F.Column:
    """Names of the cleaned listing fields that are null or NaN, in field order."""
    flags = []
    for c in LISTING_FIELDS:
        bad = F.col(c).isNull()
        if c in NUMERIC_FIELDS:
            bad = bad | F.isnan(F.col(c))
        flags.append(F.when(bad, F.lit(c)))
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


# ---------------------------------------------------------------- the same rules in SQL
#
# DuckDB statements of the feeds and cleaning rules over tables registered under their own
# names (spool_lines, landed_listings). They state the results independently of the Spark
# code above and serve as an independent check in the tests.


def _sql_strip_cr(x: str) -> str:
    return f"CASE WHEN suffix({x}, chr(13)) THEN left({x}, length({x}) - 1) ELSE {x} END"


def _sql_decimal(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*') "
        f"THEN TRY_CAST(trim({x}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
        " AS DOUBLE) "
        f"WHEN lower(trim({x})) = 'nan' THEN CAST('NaN' AS DOUBLE) END"
    )


def _sql_file_parts(line: str) -> str:
    """The file-feed tokenizer: tab split, with double-quoted fields holding tabs."""
    return (
        f"CASE WHEN strpos({line}, '\"') = 0 THEN string_split({line}, chr(9)) "
        f"ELSE list_transform(regexp_extract_all(chr(9) || {line}, "
        "'\\t(\"[^\"]*\"?[^\\t]*|[^\\t]*)', 0), "
        "lambda t: CASE WHEN starts_with(substr(t, 2), '\"') "
        "THEN regexp_replace(substr(t, 2), '^\"([^\"]*)\"?.*$', '\\1') "
        "ELSE substr(t, 2) END) END"
    )


_FIELD_LIST = ", ".join(LISTING_FIELDS)
_FILE_PARTS = ", ".join(f"p[{i + 1}] AS {n}" for i, n in enumerate(LISTING_FIELDS))
_STREAM_PARTS = ", ".join(
    f"{_sql_strip_cr(s) if s == STREAM_FIELDS[-1] else s} AS {n}"
    for s, n in zip(STREAM_FIELDS, LISTING_FIELDS)
)

# Common table expressions: file_rows, stream_rows, raw_union (source + 13 text fields).
RAW_FEEDS_CTES_SQL = f"""
file_lines AS (
  SELECT {_sql_strip_cr('line')} AS line FROM spool_lines
),
file_parts AS (
  SELECT {_sql_file_parts('line')} AS p
  FROM file_lines WHERE line <> ''
),
file_rows AS (SELECT {_FILE_PARTS} FROM file_parts),
stream_rows AS (
  SELECT {_STREAM_PARTS} FROM landed_listings
),
raw_union AS (
  SELECT 'file' AS source, * FROM file_rows
  UNION ALL
  SELECT 'stream' AS source, * FROM stream_rows
)"""

_BLANK = ", ".join(f"nullif({c}, '') AS {c}" for c in LISTING_FIELDS)
_STRIPPED = ", ".join(
    {
        "size": "CASE WHEN replace(replace(size, 'M', ''), 'k', '') = 'Varies with device' THEN '0'"
                " ELSE replace(replace(size, 'M', ''), 'k', '') END AS size",
        "installs": "replace(replace(installs, '+', ''), ',', '') AS installs",
        "type": "CASE WHEN type IN ('0', '2509') THEN NULL ELSE type END AS type",
        "price": "replace(price, '$', '') AS price",
    }.get(c, c)
    for c in LISTING_FIELDS
)
_FILLED = ", ".join(
    "coalesce(CASE type WHEN 'Free' THEN '0' WHEN 'Paid' THEN '1' ELSE type END, '0') AS type"
    if c == "type" else c
    for c in LISTING_FIELDS
)
_TYPED = ", ".join(
    f"{_sql_decimal(c)} AS {c}" if c in NUMERIC_FIELDS else c for c in LISTING_FIELDS)
_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in NUMERIC_FIELDS else "")
    for c in LISTING_FIELDS
)

# Common table expressions after RAW_FEEDS_CTES_SQL: one per cleaning stage, then clean.
# Each stage keeps the feed name and the raw size text next to the 13 fields.
CLEANING_CTES_SQL = f"""
blank_rows AS (SELECT source, size AS raw_size, {_BLANK} FROM raw_union),
stripped_rows AS (SELECT source, raw_size, {_STRIPPED} FROM blank_rows),
filled_rows AS (SELECT source, raw_size, {_FILLED} FROM stripped_rows),
typed_rows AS (SELECT source, raw_size, {_TYPED} FROM filled_rows),
clean AS (SELECT source, raw_size, {_FIELD_LIST} FROM typed_rows WHERE {_COMPLETE})"""

# WITH clause that defines raw_union and clean, to prefix report statements.
LISTINGS_WITH_SQL = f"WITH {RAW_FEEDS_CTES_SQL},{CLEANING_CTES_SQL}"

UNION_RAW_FEEDS_SQL = f"WITH {RAW_FEEDS_CTES_SQL}\nSELECT * FROM raw_union"

CLEAN_LISTINGS_SQL = f"{LISTINGS_WITH_SQL}\nSELECT {_FIELD_LIST} FROM clean"
