"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def union_feeds(*dfs: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Stack DataFrames by column position, keeping duplicates.

    Columns take ``names`` (default: the first frame's names). A position whose types
    differ between inputs is cast to string on every side, so mixed feeds never fail on
    an implicit cast. The union is a narrow operation: no shuffle.
    """
    if not dfs:
        raise ValueError("union_feeds needs at least one DataFrame")
    width = len(dfs[0].columns)
    if any(len(d.columns) != width for d in dfs):
        raise ValueError("all inputs must have the same number of columns")
    names = list(names) if names is not None else list(dfs[0].columns)
    renamed = [d.toDF(*names) for d in dfs]
    mixed = {
        n for i, n in enumerate(names)
        if len({d.schema.fields[i].dataType for d in renamed}) > 1
    }
    if mixed:
        renamed = [
            d.withColumns({n: F.col(n).cast(StringType()) for n in mixed}) for d in renamed
        ]
    out = renamed[0]
    for d in renamed[1:]:
        out = out.unionByName(d)
    return out
