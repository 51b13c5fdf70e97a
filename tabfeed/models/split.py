"""Repeatable train/test splits and cross-validation folds.

A keyed split sends every row of one key (an app) to the same side, decided by a hash of
the key alone, so it does not change with row order, partitioning or reruns, and needs no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfeed.functions.hashing import hash_below, hash_bucket


def keyed_split(df: DataFrame, key: str, fraction: float = 0.7, seed: int | str = 42,
                split_col: str = "split") -> DataFrame:
    """Tag each row ``'train'`` or ``'test'`` by a seeded MD5 hash of ``key``."""
    return df.withColumn(
        split_col, F.when(hash_below(F.col(key), seed, fraction), F.lit("train")).otherwise("test")
    )


def assign_folds(df: DataFrame, key: str, folds: int, seed: int | str,
                 fold_col: str = "fold") -> DataFrame:
    """Add an integer fold ``0 .. folds-1`` from a seeded hash of ``key``."""
    return df.withColumn(fold_col, hash_bucket(F.col(key), seed, folds))
