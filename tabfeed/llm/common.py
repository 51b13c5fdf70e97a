"""Helpers shared by the corpus operators: stored steps, skew-safe joins, word columns."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfeed.sources.files import read_table, write_table
from tabfeed.workspace import run_folder

#: Inside a regular-expression class: space, tab, line feed, vertical tab, form feed, return.
SPACES = r"\x20\x09-\x0D"
#: A word is a longest run of other characters.
WORD = f"[^{SPACES}]+"
#: A key with more than one row in so many is joined by broadcast; there are at most as many.
HEAVY_KEYS = 1000


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where this process did.

    Workers elsewhere need it installed; an unreachable folder in their path does no harm.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table under ``folder``."""
    share_package(spark)
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the cluster's shared storage and read it back.

    Later steps start from the files, so losing an executor costs a re-read only.
    """
    share_package(df.sparkSession)
    return write_table(df, run_folder(df.sparkSession, name))


def text_or_empty(name: str = "text") -> Column:
    """The text column, with null read as an empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def join_per_key(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    """Inner join of ``rows`` to one row per key in ``groups``, safe for very frequent keys.

    ``size`` is the column of ``groups`` that counts the key's rows. Keys with more than
    1/``HEAVY_KEYS`` of all rows are fewer than ``HEAVY_KEYS``, so they are broadcast and their
    rows stay where they are; the others are small enough for an ordinary shuffled join.
    ``rows`` and ``groups`` are read twice and should be stored tables. Keys are not null.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = F.col(size) * HEAVY_KEYS > F.lit(total)
    frequent = F.broadcast(groups.where(heavy))
    by_broadcast = rows.join(frequent, list(keys))
    others = rows.join(frequent.select(*keys), list(keys), "left_anti")
    return by_broadcast.unionByName(others.join(groups.where(~heavy), list(keys)))


def sorted_parts(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Store ``df`` sorted by ``order``, with ``_part`` (the sorted part) and ``_row`` within it.

    Rows are dealt by the whole sort key, so a frequent first key spreads over several parts.
    """
    at = F.monotonically_increasing_id()
    return stored(df.orderBy(*order).withColumns(
        {"_part": F.shiftright(at, 33), "_row": at.bitwiseAND((1 << 33) - 1)}), "sorted")


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Store ``df`` sorted by ``order`` with ``name``: each row's place in that order, from 0.

    Rows are counted per sorted part, and only the parts' counts (one row each) are added up.
    """
    parts = sorted_parts(df, order)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (parts.join(F.broadcast(counts), "_part")
            .withColumn(name, F.col("_before") + F.col("_row")).drop("_part", "_row", "_before"))
