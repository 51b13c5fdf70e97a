"""A stored history of states by day, which takes in arrivals in any order.

The table keeps, per key and UTC day, the latest state that arrived for that day. Taking arrivals in
only adds their own days' states, so it costs as much as the arrivals, however long the history is.
A late record changes the state of its own day, and one that is taken in twice changes nothing. The
versions, each with the dates between which it held, are made from these states when they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabfeed.functions.times import utc_date
from tabfeed.streaming.sinks import log_batch, merge_log, read_log


def arrival_days(messages: DataFrame, partition: Sequence[str] = ("topic", "partition")) -> DataFrame:
    """Add ``arrived``: the latest UTC day of any message up to this one's ``offset`` in its partition.

    That is the day on which a message came in, if its partition had another message of that day.
    One row per partition, with the offset at which each day began, is broadcast.
    """
    began = messages.groupBy(*partition, utc_date("timestamp").alias("day")).agg(F.min("offset").alias("at"))
    days = began.groupBy(*partition).agg(F.collect_list(F.struct("at", "day")).alias("_days"))
    so_far = F.filter("_days", lambda d: d["at"] <= F.col("offset"))
    return messages.join(F.broadcast(days), list(partition)).select(
        *[messages[c] for c in messages.columns], F.array_max(F.transform(so_far, lambda d: d["day"])).alias("arrived"))


def daily_states(records: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key and UTC day of ``timestamp`` the latest ``values``, the greatest of several at that time."""
    return records.groupBy(*keys, utc_date("timestamp").alias("day")).agg(
        F.max(F.struct("timestamp", *values)).alias("state"))


def latest_states(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One state per key and day out of all those that were taken in."""
    return log.groupBy(*keys, "day").agg(F.max("state").alias("state"))


def take_in(records: DataFrame, path: str, batch_id: int, keys: Sequence[str], values: Sequence[str],
            merge_every: int = 20) -> None:
    """Add arrived ``records`` to the history at ``path`` as its batch ``batch_id``.

    Batches are numbered upwards. Readers see the batch whole once it is written. Every
    ``merge_every`` batches the states are stored together, so that readers open few files.
    """
    states = daily_states(records, keys, values)
    log_batch(states, path, batch_id)
    if (batch_id + 1) % merge_every == 0:
        merged = latest_states(read_log(records.sparkSession, path, states.schema), keys)
        merge_log(merged.withColumn("batch_id", F.lit(batch_id).cast("long")), path, batch_id)


def versions(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unbroken stretches of equal states: keys, values, ``valid_from`` and ``valid_to`` (null: still valid).

    A key has at most one state a day, so even the busiest one is a short sequence.
    """
    in_order = Window.partitionBy(*keys).orderBy("day")
    values = [F.col(f"state.{c}") for c in states.schema["state"].dataType.names if c != "timestamp"]
    begun = states.select(*keys, "day", F.struct(*values).alias("_now")).withColumn(
        "_before", F.lag("_now").over(in_order)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    return begun.select(*keys, "_now.*", F.col("day").alias("valid_from"), F.lead("day").over(in_order).alias("valid_to"))


def read_history(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """All versions in the history at ``path``; ``schema`` is that of its ``daily_states``."""
    return versions(latest_states(read_log(spark, path, schema), keys), keys)


def valid_on(history: DataFrame, day) -> DataFrame:
    """The versions that held on a date, at most one per key."""
    day = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
