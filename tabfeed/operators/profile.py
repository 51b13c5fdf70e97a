"""Profiling operators: shapes, summaries, frequency tables and missing-value counts.

Every profile is computed as one aggregation over the input, so a table is scanned once
per profile. Aggregates are partial on the map side and merged after a small shuffle
keyed by the group (or none, for whole-table profiles).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
)

from tabfeed.functions.text import column, is_missing, parse_decimal


def _names(df: DataFrame, cols: Iterable[str] | None) -> list[str]:
    return list(df.columns) if cols is None else list(cols)


def _simple_type(df: DataFrame, name: str) -> str:
    dt = df.schema[name].dataType
    if isinstance(dt, StringType):
        return "string"
    if isinstance(dt, (DoubleType, FloatType)):
        return "double"
    return dt.simpleString()


def table_shape(df: DataFrame, label: str, label_col: str = "stage",
                column_count: int | None = None) -> DataFrame:
    """One row: ``label``, the row count and the column count of ``df``."""
    width = len(df.columns) if column_count is None else column_count
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(label).alias(label_col), "row_count", F.lit(width).cast("int").alias("column_count")
    )


def column_profile(df: DataFrame, label: str, label_col: str = "stage") -> DataFrame:
    """One row per column of ``df``: ``position`` (from 0), ``column``, ``type`` and ``filled``,
    the number of values that are not null."""
    counted = df.agg(*[F.count(column(c)).alias(f"_{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(label).alias(label_col), F.lit(i).alias("position"), F.lit(name).alias("column"),
                     F.lit(kind).alias("type"), F.col(f"_{i}").alias("filled"))
            for i, (name, kind) in enumerate(df.dtypes)]
    return counted.select(F.inline(F.array(*rows)))


def _finite(v: Column) -> Column:
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def summary_stats(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max: one labelled row per column.

    For a text column, ``count`` counts non-null values, the mean and standard deviation
    are taken over the values that read as finite decimal numbers, and min and max compare
    the texts by code point. For a numeric column all five are numeric. If the columns mix
    text and numbers, min and max are returned as text.
    """
    names = _names(df, cols)
    if not names:
        raise ValueError("summary_stats needs at least one column")
    kinds = {c: _simple_type(df, c) for c in names}
    text_minmax = any(k == "string" for k in kinds.values())
    aggs = []
    for i, c in enumerate(names):
        col = column(c)
        value = _finite(parse_decimal(col)) if kinds[c] == "string" else col.cast("double")
        extreme = col.cast("string") if text_minmax else col.cast("double")
        aggs += [
            F.count(col).alias(f"c{i}"),
            F.avg(value).alias(f"m{i}"),
            F.stddev_samp(value).alias(f"s{i}"),
            F.min(extreme).alias(f"lo{i}"),
            F.max(extreme).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"c{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(names)
    ]
    return one.select(F.inline(F.array(*rows)))


def distinct_count(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One row: the exact number of distinct non-null values of ``col``."""
    return df.agg(F.count_distinct(column(col)).alias(alias or f"distinct_{col}"))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row with the exact distinct non-null count of every column."""
    names = _names(df, cols)
    return df.agg(*[F.count_distinct(column(c)).alias(c) for c in names])


def _sketch_input(df: DataFrame, name: str) -> Column:
    # The sketch ignores empty strings and byte arrays; a constant prefix keeps every value
    # (the empty one included) distinct and non-empty, and leaves nulls null.
    dt = df.schema[name].dataType
    if isinstance(dt, StringType):
        return F.concat(F.lit("="), column(name))
    if isinstance(dt, BinaryType):
        return F.concat(F.lit(b"=").cast("binary"), column(name))
    if isinstance(dt, (IntegerType, LongType)):
        return column(name)
    return column(name).cast("string")


def approx_distinct_counts(df: DataFrame, cols: Sequence[str] | None = None,
                           lg_config_k: int = 14) -> DataFrame:
    """One row with a HyperLogLog estimate of distinct non-null values per column.

    Each column keeps one DataSketches HLL sketch of ``2**lg_config_k`` registers (about
    ``1.04 / 2**(lg_config_k/2)`` relative standard error, 0.8% at 14, and exact for small
    counts). Sketches are built per task and merged, so this costs one scan and a shuffle
    of a few kilobytes per task at any scale.
    """
    names = _names(df, cols)
    sketches = df.agg(*[F.hll_sketch_agg(_sketch_input(df, c), lg_config_k).alias(c)
                        for c in names])
    return sketches.select(*[F.hll_sketch_estimate(column(c)).alias(c) for c in names])


def value_counts(df: DataFrame, col: str, count_nulls: bool = False,
                 count_col: str = "item_count") -> DataFrame:
    """Frequency of each value of ``col``, null as one group.

    By default the count is of non-null values, so the null group shows 0; with
    ``count_nulls`` it counts rows.
    """
    counted = F.count(F.lit(1)) if count_nulls else F.count(column(col))
    return df.groupBy(column(col)).agg(counted.alias(count_col))


def top_values(df: DataFrame, col: str, k: int = 20, count_nulls: bool = False,
               count_col: str = "item_count") -> DataFrame:
    """The ``k`` most frequent values of ``col``; ties by value ascending, null last."""
    counts = value_counts(df, col, count_nulls=count_nulls, count_col=count_col)
    return counts.orderBy(F.desc(count_col), column(col).asc_nulls_last()).limit(k)


def histogram_counts(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Bar heights: rows per non-null value of ``col``. Values are not split."""
    return df.where(column(col).isNotNull()).groupBy(column(col)).agg(
        F.count(F.lit(1)).alias(count_col))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Every distinct value of ``col``, null included if present."""
    return df.select(column(col)).distinct()


def missing_expressions(df: DataFrame, cols: Sequence[str] | None = None) -> list[Column]:
    """Per column, the number of cells that are null or NaN (text reading as NaN counts)."""
    return [
        F.count_if(is_missing(column(c), _simple_type(df, c))).alias(c)
        for c in _names(df, cols)
    ]


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: per column, the number of null or NaN cells. ``''`` is not missing."""
    return df.agg(*missing_expressions(df, cols))


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float],
                     by: Sequence[str] = (), names: Sequence[str] | None = None,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``col`` per group, each a value present in the data.

    The rank error is at most ``n / accuracy``. The sketch is mergeable, so it aggregates
    map-side like a count.
    """
    names = list(names) if names is not None else [f"q{int(p * 100)}" for p in probabilities]
    q = F.percentile_approx(column(col), list(probabilities), accuracy)
    keys = [column(b) for b in by]
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"), q.alias("_q"))
    quantiles = [F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    return out.select(*keys, "listings", *quantiles)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; ordered, and so repeatable, when ``order_by`` is given.

    An ordered preview plans as a top-k (``TakeOrderedAndProject``): each task keeps its
    own best ``n`` rows and only those reach the final merge.
    """
    if order_by:
        df = df.orderBy(*[column(c).asc_nulls_last() for c in order_by])
    return df.limit(n)
