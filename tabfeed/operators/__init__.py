"""Schema-independent DataFrame operators: cleaning, profiling and set operations."""

from tabfeed.operators.clean import (
    blank_to_null,
    cast_columns,
    drop_columns,
    drop_incomplete,
    fill_constant,
    invalid_to_null,
    recode_values,
    replace_sentinel,
    select_columns,
    size_in_megabytes,
    strip_count_marks,
    strip_currency,
    strip_size_units,
)
from tabfeed.operators.profile import (
    approx_distinct_counts,
    approx_quantiles,
    distinct_count,
    distinct_counts,
    distinct_values,
    histogram_counts,
    missing_counts,
    missing_expressions,
    preview,
    summary_stats,
    table_shape,
    top_values,
    value_counts,
)
from tabfeed.operators.setops import union_feeds

__all__ = [
    "approx_distinct_counts", "approx_quantiles", "blank_to_null", "cast_columns",
    "distinct_count", "distinct_counts", "distinct_values", "drop_columns", "drop_incomplete",
    "fill_constant", "histogram_counts", "invalid_to_null", "missing_counts",
    "missing_expressions", "preview", "recode_values", "replace_sentinel",
    "select_columns", "size_in_megabytes", "strip_count_marks", "strip_currency",
    "strip_size_units", "summary_stats", "table_shape", "top_values", "union_feeds",
    "value_counts",
]
