"""Cleaning operators: projections, null handling, recodes and text fixes.

Each operator takes a DataFrame and column names and returns a new DataFrame, so they
chain with ``df.transform``. All of them are single projections or filters made of
built-in expressions; Catalyst merges a chain of them into one codegen stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tabfeed.functions.text import column, parse_decimal


def _names(df: DataFrame, cols: Iterable[str] | None) -> list[str]:
    return list(df.columns) if cols is None else list(cols)


def _type_of(df: DataFrame, name: str):
    return df.schema[name].dataType


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[column(c) for c in cols])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove the named columns; names that are absent are ignored."""
    return df.drop(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to new types; text that does not convert becomes null instead of failing."""
    return df.withColumns({c: column(c).try_cast(t) for c, t in types.items()})


def blank_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn the empty string into null in the given text columns. Does not trim."""
    targets = [c for c in _names(df, cols) if isinstance(_type_of(df, c), StringType)]
    return df.withColumns({c: F.nullif(column(c), F.lit("")) for c in targets})


def replace_sentinel(df: DataFrame, col: str, sentinel, value) -> DataFrame:
    """Replace one exact sentinel value, such as ``'Varies with device'``, by ``value``."""
    dtype = _type_of(df, col)
    c = column(col)
    return df.withColumn(col, F.when(c == F.lit(sentinel), F.lit(value).cast(dtype)).otherwise(c))


def invalid_to_null(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Null out known-bad codes. Comparison is exact; nulls stay null."""
    c = column(col)
    return df.withColumn(col, F.when(~c.isin(list(values)), c))


def recode_values(df: DataFrame, col: str, mapping: Mapping) -> DataFrame:
    """Map exact values to new ones; other values and nulls pass through unchanged."""
    c = column(col)
    expr: Column | None = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None
                else expr.when(c == F.lit(old), F.lit(new)))
    return df if expr is None else df.withColumn(col, expr.otherwise(c))


def fill_constant(df: DataFrame, col: str, value) -> DataFrame:
    """Fill nulls in one column with a constant of the column's type. NaN is not filled."""
    dtype = _type_of(df, col)
    return df.withColumn(col, F.coalesce(column(col), F.lit(value).cast(dtype)))


def drop_incomplete(df: DataFrame, cols: Iterable[str] | None = None,
                    nan_is_missing: bool = True) -> DataFrame:
    """Drop rows with a null, and by default a floating NaN, in any of the given columns."""
    conds = []
    for c in _names(df, cols):
        cond = column(c).isNotNull()
        if nan_is_missing and isinstance(_type_of(df, c), (DoubleType, FloatType)):
            cond = cond & ~F.isnan(column(c))
        conds.append(cond)
    if not conds:
        return df
    keep = conds[0]
    for cond in conds[1:]:
        keep = keep & cond
    return df.where(keep)


def strip_size_units(df: DataFrame, col: str, units: str = "Mk",
                     scale: Mapping[str, float] | None = None) -> DataFrame:
    """Delete every unit letter (case-sensitive): ``19M`` -> ``19``, ``201k`` -> ``201``.

    By default sizes are not scaled. With ``scale`` (such as ``{'M': 1, 'k': 1/1024}``) a
    size carrying a unit letter is multiplied by that unit's factor, giving a number in a
    common unit; text that is not a number then becomes null.
    """
    c = column(col)
    stripped = F.translate(c, units, "")
    if not scale:
        return df.withColumn(col, stripped)
    number = parse_decimal(stripped)
    expr = None
    for unit, factor in scale.items():
        branch = number * F.lit(float(factor))
        has_unit = c.contains(unit)
        expr = F.when(has_unit, branch) if expr is None else expr.when(has_unit, branch)
    return df.withColumn(col, expr.otherwise(number))


def strip_count_marks(df: DataFrame, col: str, marks: str = "+,") -> DataFrame:
    """Delete plus signs and thousands separators: ``10,000+`` -> ``10000``."""
    return df.withColumn(col, F.translate(column(col), marks, ""))


def strip_currency(df: DataFrame, col: str, symbols: str = "$") -> DataFrame:
    """Delete currency symbols: ``$4.99`` -> ``4.99``."""
    return df.withColumn(col, F.translate(column(col), symbols, ""))


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so later filters stay above this projection.

    Catalyst pushes a filter below projections by substituting each column with the
    expression that computes it; for parsed and typed columns that repeats the parsing in
    the filter for every reference. A filter on generated columns is not pushed below the
    generator, so the projection under it runs once per row and the filter reads its
    results. The generator stays inside whole-stage codegen and emits exactly one row per
    input row.
    """
    return df.select(F.inline(F.array(F.struct(*[column(c) for c in df.columns]))))


def size_in_megabytes(raw: Column, cleaned: Column) -> Column:
    """Megabytes from a raw size text and its unit-stripped number.

    ``k`` sizes are kilobytes (divided by 1024), ``M`` sizes are megabytes, anything else
    (such as a device-dependent size) is null.
    """
    return (F.when(raw.contains("k"), cleaned / F.lit(1024.0))
            .when(raw.contains("M"), cleaned))
