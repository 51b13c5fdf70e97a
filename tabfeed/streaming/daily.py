"""Running counts per day that stay exact however late a row arrives.

A watermark alone would drop rows that come after their day was closed. Here each micro-batch
adds its counts to those of the days still open and stores them; a day that is older than the
allowed lateness is stored as closed and leaves the running state. A row that arrives even later
is stored as a further closed count of its day. The result adds up all closed counts and the
open ones of the latest batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from tabfeed.functions.times import utc_date
from tabfeed.streaming.sinks import read_sink


def _stored_schema(rows: DataFrame, keys: Sequence[str]) -> StructType:
    return StructType([StructField("day", DateType()), *[rows.schema[k] for k in keys],
                       StructField("listings", LongType()), StructField("open", BooleanType()),
                       StructField("attempt", StringType())])


def daily_counts_sink(rows: DataFrame, keys: Sequence[str], path: str, checkpoint: str,
                      late_days: int = 3) -> DataStreamWriter:
    """Count a stream's rows per UTC day of ``timestamp`` and ``keys`` into ``path``.

    Each batch is one small file in ``<path>/batch_id=<n>/attempt=<id>``, made from its own rows
    and the batch before. A batch replayed after a failure adds an equal attempt, of which
    readers take one.
    """
    schema = _stored_schema(rows, keys)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(utc_date("timestamp").alias("day"), *keys).agg(
            F.count(F.lit(1)).alias("listings"))
        if batch_id > 0:
            last = batch.sparkSession.read.schema(schema).parquet(f"{path}/batch_id={batch_id - 1}")
            attempt = last.agg(F.min("attempt")).first()[0]
            running = last.where(F.col("open") & (F.col("attempt") == attempt))
            counts = counts.unionByName(running.select(counts.columns)).groupBy("day", *keys).agg(
                F.sum("listings").alias("listings"))
        newest = F.max("day").over(Window.partitionBy())
        still_open = F.col("day") >= F.date_sub(newest, late_days)
        counts.withColumn("open", still_open).coalesce(1).write.parquet(
            f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def read_daily_counts(spark: SparkSession, path: str, rows: DataFrame,
                      keys: Sequence[str]) -> DataFrame:
    """Current counts of a ``daily_counts_sink`` over ``rows``: ``day``, ``keys``, ``listings``."""
    schema = StructType([*_stored_schema(rows, keys).fields, StructField("batch_id", LongType())])
    log = read_sink(spark, path, schema)
    attempts = log.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    latest = log.agg(F.max("batch_id")).first()[0]
    counted = log.join(attempts, ["batch_id", "attempt"]).where(
        ~F.col("open") | (F.col("batch_id") == F.lit(latest)))
    return counted.groupBy("day", *keys).agg(F.sum("listings").alias("listings"))
