"""Message-topic sources and publishing.

The production transport is a Kafka-compatible broker, reached through Spark's own Kafka
connector; connection options pass through unchanged. The same envelope schema can also be
kept as Parquet files, which Spark streams with its file source: that is how a topic's
retained messages are replayed from storage, and how the jobs run without a broker.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tabfeed.functions.text import strip_trailing_cr
from tabfeed.sources.spool import ANY_AGE

# Schema of a message envelope, as Spark's Kafka source delivers it.
ENVELOPE_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])


def kafka_source(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "earliest",
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to one topic from ``starting_offsets``; extra options pass through unchanged."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def envelope_files_source(spark: SparkSession, path: str, topic: str | None = None,
                          path_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message envelopes kept as Parquet files under ``path``, oldest files first.

    Every file present at the first batch is read (the earliest offsets); later files
    arrive in later batches, whatever their date. ``topic`` keeps only that topic's messages.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFileAge", ANY_AGE)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def topic_source(spark: SparkSession, topic: str, *, servers: str | None = None,
                 path: str | None = None, path_glob: str | None = None,
                 starting_offsets: str = "earliest",
                 options: Mapping[str, str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic's envelopes as a stream, from a broker (``servers``) or stored files (``path``)."""
    if servers:
        return kafka_source(spark, servers, topic, starting_offsets, options)
    if path is None:
        raise ValueError("give either servers (a broker) or path (stored envelopes)")
    return envelope_files_source(spark, path, topic, path_glob, max_files_per_trigger)


def message_frame(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One keyless message per line: ``key`` null, ``value`` its UTF-8 bytes minus a trailing CR."""
    value = F.encode(strip_trailing_cr(F.col(line_col)), "UTF-8")
    return lines.select(F.lit(None).cast(BinaryType()).alias("key"), value.alias("value"))


def publish(frame: DataFrame, topic: str, *, servers: str | None = None,
            path: str | None = None, options: Mapping[str, str] | None = None) -> None:
    """Publish a ``key``/``value`` frame on ``topic``.

    With ``servers`` the frame goes to the broker through Spark's Kafka writer. With
    ``path`` the messages are appended to stored envelope files instead, each with its
    topic, the writing task as partition, a position within it and the publish time.
    """
    if servers:
        writer = (frame.select("key", "value").write.format("kafka")
                  .option("kafka.bootstrap.servers", servers).option("topic", topic))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if path is None:
        raise ValueError("give either servers (a broker) or path (stored envelopes)")
    envelopes = frame.select(
        "key", "value", F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    envelopes.write.mode("append").parquet(path)


def publish_lines(spark: SparkSession, path: str, topic: str, *, servers: str | None = None,
                  sink_path: str | None = None, path_glob: str = "*.txt",
                  options: Mapping[str, str] | None = None) -> None:
    """Publish every line of the files under ``path`` matching ``path_glob`` as a keyless message.

    The file-name match is case-sensitive. Order across files is not kept.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", path_glob)
             .text(path).select(F.col("value").alias("line")))
    publish(message_frame(lines), topic, servers=servers, path=sink_path, options=options)
