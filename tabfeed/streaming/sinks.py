"""Checkpointed streaming sinks and the runner that drives them.

Every sink here is restartable: the query's checkpoint records source progress, and the
output is either Spark's file sink (whose commit log makes a batch visible only once it
is complete) or a batch-keyed log written with ``foreachBatch`` (where a replayed batch
adds an identical attempt, so nothing is counted twice and nothing is deleted).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tabfeed.sources.files import child_names


def parquet_stream_sink(stream: DataFrame, path: str, checkpoint: str,
                        partition_by: Sequence[str] = ()) -> DataStreamWriter:
    """Append each micro-batch to the Parquet folder ``path``, progress kept in ``checkpoint``.

    Batch readers of ``path`` see only committed batches (through ``_spark_metadata``).
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def rolling_text_sink(stream: DataFrame, path: str, checkpoint: str,
                      interval: str = "60 seconds") -> DataStreamWriter:
    """Land one text column as plain text files, a new set of files every ``interval``.

    Files also roll with the input: each micro-batch writes its own files, so bounding a
    batch's input (the source's ``max_bytes``) bounds every file's size. Files never roll
    by line count.
    """
    if len(stream.columns) != 1:
        raise ValueError("a text sink takes exactly one string column")
    return (stream.writeStream.format("text").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval))


def log_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows to ``<path>/batch_id=<n>/attempt=<id>``.

    Nothing is ever deleted: a batch replayed after a failure writes a second attempt with
    the same rows, and an unfinished write stays in Spark's hidden temporary folder.
    """
    rows.write.parquet(f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def merge_log(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store ``rows``, what a log says up to a batch, so that readers can skip that part of the log.

    ``rows`` have the log's columns and ``batch_id``. Readers use merged rows only once they are
    complete, so a merge that fails, or is done twice after a restart, changes no result.
    """
    rows.write.parquet(f"{path}_merged/{batch_id}/{uuid.uuid4().hex}")


def complete_write(spark: SparkSession, folder: str) -> str | None:
    """Of the writes in ``folder``, equal but for unfinished ones, the path of a finished one."""
    done = [name for name in child_names(spark, folder) if "_SUCCESS" in child_names(spark, f"{folder}/{name}")]
    return f"{folder}/{min(done)}" if done else None


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a log of ``log_batch`` with their ``batch_id``: the latest merged ones and all later batches.

    However many batches were written, only those since the last merge are read. A batch is read
    whole or, while it is still being written, not at all.
    """
    columns = StructType([*schema.fields, StructField("batch_id", LongType())])
    start, merged = -1, spark.createDataFrame([], columns)
    for n in sorted((int(n) for n in child_names(spark, f"{path}_merged")), reverse=True):
        if complete := complete_write(spark, f"{path}_merged/{n}"):
            start, merged = n, spark.read.schema(columns).parquet(complete)
            break
    later = [complete for name in child_names(spark, path)
             if name.startswith("batch_id=") and int(name.partition("=")[2]) > start
             and (complete := complete_write(spark, f"{path}/{name}"))]
    if not later:
        return merged
    return merged.unionByName(
        spark.read.schema(columns).option("basePath", path).parquet(*later).select(*columns.names))


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row from the latest batch that holds it; repeated attempts agree."""
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct("batch_id", *values), F.col("batch_id")).alias("_latest"))
    return latest.where("_latest IS NOT NULL").select(*keys, "_latest.*").select(*log.columns)


def batch_log_sink(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                   keys: Sequence[str] = (), merge_every: int = 20) -> DataStreamWriter:
    """Log each micro-batch of a running aggregate with one row per ``keys`` under ``path``.

    Every ``merge_every`` batches, the latest row of each key is stored once more, so that
    ``read_latest`` never has to read more than that many batches.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log_batch(batch, path, batch_id)
        if (batch_id + 1) % merge_every == 0:
            merge_log(latest_per_key(read_log(batch.sparkSession, path, batch.schema), keys), path, batch_id)

    return (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint))


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch read of a streaming file sink's committed output.

    A stream that never saw data commits no batch and may leave no folder; that reads as an
    empty table of ``schema``.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str] = (),
                schema: StructType | None = None) -> DataFrame:
    """Current result of a ``batch_log_sink``: per key, the row from the latest batch holding it.

    With no keys (a whole-stream aggregate) it is the latest batch's single row. If no batch
    was ever written, the result is empty, and needs the ``schema``.
    """
    schema = schema or spark.read.parquet(path).drop("batch_id", "attempt").schema
    return latest_per_key(read_log(spark, path, schema), keys).drop("batch_id")


def run_checkpointed(writer: DataStreamWriter, trigger: str | None = "available_now",
                     timeout: float | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start a checkpointed query and, for a bounded trigger, wait until it has drained.

    ``trigger`` is ``'available_now'`` (process everything present, then stop), a
    processing-time interval such as ``'60 seconds'`` (run until stopped), or None to keep
    the writer's own trigger. A restart with the same checkpoint resumes where the last
    committed batch ended, with nothing lost or repeated.
    """
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    if trigger == "available_now":
        finished = query.awaitTermination(timeout) if timeout else query.awaitTermination()
        if finished is False:
            query.stop()
            raise TimeoutError(f"stream did not drain within {timeout} s")
        if query.exception() is not None:
            raise query.exception()
    return query


def stop_after_batches(query: StreamingQuery, batches: int, timeout: float = 300.0) -> int:
    """Stop a running query after ``batches`` non-empty micro-batches, or once it is idle.

    Returns the number of non-empty batches completed. The stop may land in the middle of
    a batch; that batch's partial output stays uncommitted and is redone on restart.
    """
    deadline = time.monotonic() + timeout
    done = 0
    while time.monotonic() < deadline and query.isActive:
        progress = query.recentProgress
        done = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
        if done >= batches:
            break
        status = query.status
        idle = (progress and progress[-1].get("numInputRows", 0) == 0
                and not status.get("isDataAvailable", True))
        if idle:
            break
        time.sleep(0.1)
    query.stop()
    return done
