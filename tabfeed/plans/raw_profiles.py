"""Profiles of the raw, stacked feeds and of the cleaning stages.

These answer "what does the dirt look like": frequency tables of raw codes, summaries of
numeric-looking text, distinct counts and missing cells per column and per stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfeed.functions.text import is_missing
from tabfeed.operators.clean import evaluate_once, invalid_to_null, recode_values
from tabfeed.operators.profile import (
    approx_distinct_counts,
    distinct_count,
    distinct_values,
    missing_counts,
    summary_stats,
    top_values,
)
from tabfeed.plans import listings as L
from tabfeed.plans.feeds import union_raw_feeds
from tabfeed.schema import LISTING_FIELDS


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return union_raw_feeds(spark, base).select(*LISTING_FIELDS)


def raw_size_counts(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 raw size texts by count (``''`` is a value, null a group counting 0)."""
    return top_values(_raw(spark, base).select("size"), "size", 20)


def stripped_size_counts(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 sizes after blanks become null, unit letters go and the sentinel becomes 0."""
    stripped = L.stage_stripped(L.stage_blank_to_null(_raw(spark, base)))
    return top_values(stripped.select("size"), "size", 10)


def price_counts(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 raw price texts by count, blanks as null."""
    return top_values(L.stage_blank_to_null(_raw(spark, base)).select("price"), "price", 20)


def content_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 content rating texts by count, blanks as null."""
    blank = L.stage_blank_to_null(_raw(spark, base))
    return top_values(blank.select("content_rating"), "content_rating", 20)


def raw_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 raw type codes by count before recoding, blanks as null."""
    return top_values(L.stage_blank_to_null(_raw(spark, base)).select("type"), "type", 20)


def recoded_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 type codes after invalid codes are nulled and Free/Paid recoded, before filling."""
    blank = L.stage_blank_to_null(_raw(spark, base)).select("type")
    recoded = recode_values(invalid_to_null(blank, "type", L.INVALID_TYPES), "type", L.TYPE_CODES)
    return top_values(recoded, "type", 20)


def raw_numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of the raw size, installs and price texts."""
    return summary_stats(_raw(spark, base), ["size", "installs", "price"])


def raw_size_distinct_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct non-null raw size texts."""
    return distinct_count(_raw(spark, base), "size", "distinct_sizes")


def distinct_raw_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw size text, null included."""
    return distinct_values(_raw(spark, base), "size")


def missing_counts_raw(spark: SparkSession, base: str) -> DataFrame:
    """Missing cells (null, or text reading as NaN) per column of the raw union."""
    return missing_counts(_raw(spark, base), list(LISTING_FIELDS))


def missing_counts_by_stage(spark: SparkSession, base: str) -> DataFrame:
    """Missing cells per column after each cleaning stage, from raw union to cleaned table.

    The stages before any row is dropped are counted in one aggregation, with each stage's
    fields side by side on the same row. The last stage is counted over the cleaned table
    itself, where a cell is missing when it is null or a number that is NaN.
    """
    steps = {
        "blank_to_null": L.stage_blank_to_null,
        "stripped": L.stage_stripped,
        "type_filled": L.stage_type_filled,
    }
    uncut = [s for s in L.CLEANING_STAGES if s != "cleaned"]
    prefix = {s: f"_{i}_" for i, s in enumerate(uncut)}
    raw = current = _raw(spark, base)
    for stage in uncut:
        if stage in steps:
            current = steps[stage](current)
        current = current.withColumns({f"{prefix[stage]}{c}": F.col(c) for c in LISTING_FIELDS})
    counted = evaluate_once(current.select(
        *[f"{prefix[s]}{c}" for s in uncut for c in LISTING_FIELDS])).agg(*[
            F.count_if(is_missing(F.col(f"{prefix[s]}{c}"), "string")).alias(f"{prefix[s]}{c}")
            for s in uncut for c in LISTING_FIELDS])
    rows = [F.struct(F.lit(s).alias("stage"), *[F.col(f"{prefix[s]}{c}").alias(c) for c in LISTING_FIELDS])
            for s in uncut]
    cleaned = L.clean(raw)
    kept = cleaned.agg(*[
        F.count_if(F.isnan(c) | F.col(c).isNull() if c in L.NUMERIC_FIELDS else F.col(c).isNull()).alias(c)
        for c in LISTING_FIELDS])
    return counted.select(F.inline(F.array(*rows))).unionByName(
        kept.select(F.lit("cleaned").alias("stage"), *LISTING_FIELDS))


def approx_distinct_counts_raw(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values of each raw column (0.8% std. error)."""
    return approx_distinct_counts(_raw(spark, base), list(LISTING_FIELDS))


# ---------------------------------------------------------------- the profiles in SQL
# DuckDB statements of the same results, over the feed tables; see listings.LISTINGS_WITH_SQL.

_W = L.LISTINGS_WITH_SQL


def _top_sql(col: str, source: str, k: int, value: str | None = None) -> str:
    value = value or col
    return (f"{_W}\nSELECT {value} AS {col}, count({value}) AS item_count FROM {source} "
            f"GROUP BY 1 ORDER BY item_count DESC, {col} ASC NULLS LAST LIMIT {k}")


RAW_SIZE_COUNTS_SQL = _top_sql("size", "raw_union", 20)
STRIPPED_SIZE_COUNTS_SQL = _top_sql("size", "stripped_rows", 10)
PRICE_COUNTS_SQL = _top_sql("price", "blank_rows", 20)
CONTENT_RATING_COUNTS_SQL = _top_sql("content_rating", "blank_rows", 20)
RAW_TYPE_COUNTS_SQL = _top_sql("type", "blank_rows", 20)
RECODED_TYPE_COUNTS_SQL = _top_sql(
    "type", "blank_rows", 20,
    value="CASE WHEN type IN ('0', '2509') THEN NULL WHEN type = 'Free' THEN '0' "
          "WHEN type = 'Paid' THEN '1' ELSE type END",
)


def _finite_sql(c: str) -> str:
    v = L._sql_decimal(c)
    return f"CASE WHEN isfinite({v}) THEN {v} END"


RAW_NUMERIC_SUMMARY_SQL = f"{_W}\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({_finite_sql(c)}) AS mean, "
    f"stddev_samp({_finite_sql(c)}) AS stddev, min({c}) AS min, max({c}) AS max FROM raw_union"
    for c in ("size", "installs", "price")
)

RAW_SIZE_DISTINCT_COUNT_SQL = f"{_W}\nSELECT count(DISTINCT size) AS distinct_sizes FROM raw_union"

DISTINCT_RAW_SIZES_SQL = f"{_W}\nSELECT DISTINCT size FROM raw_union"


def _missing_text_sql(c: str) -> str:
    return f"count_if({c} IS NULL OR lower(trim({c})) = 'nan') AS {c}"


MISSING_COUNTS_RAW_SQL = (
    f"{_W}\nSELECT {', '.join(_missing_text_sql(c) for c in LISTING_FIELDS)} FROM raw_union"
)

MISSING_COUNTS_BY_STAGE_SQL = f"{_W}\n" + " UNION ALL ".join(
    [
        f"SELECT '{stage}' AS stage, {', '.join(_missing_text_sql(c) for c in LISTING_FIELDS)} "
        f"FROM {table}"
        for stage, table in (("raw", "raw_union"), ("blank_to_null", "blank_rows"),
                             ("stripped", "stripped_rows"), ("type_filled", "filled_rows"))
    ]
    + [
        "SELECT 'cleaned' AS stage, " + ", ".join(
            f"count_if({c} IS NULL OR isnan({c})) AS {c}" if c in L.NUMERIC_FIELDS
            else f"count_if({c} IS NULL) AS {c}"
            for c in LISTING_FIELDS
        ) + " FROM clean"
    ]
)
