"""Streaming jobs: land and clean listing messages and spool files, keep running counts,
and score arriving listings.

Each job is a Structured Streaming query with a checkpoint, so it can run continuously
(processing-time trigger) or drain what is available and stop (``availableNow``), and a
restart resumes from the last committed batch. The jobs that take the feed tables folder
treat ``feed_messages`` as the listing topic's stored envelopes; on a cluster the same
builders take a broker address instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfeed.functions.times import utc_week_start
from tabfeed.operators.profile import missing_expressions
from tabfeed.plans import listings as L
from tabfeed.plans.feeds import stream_rows
from tabfeed.plans.modeling import (
    save_linear_model,
    save_reference_model,
    split_listings,
    unseen_levels,
)
from tabfeed.models.regression import load_model
from tabfeed.schema import LABEL, LISTING_FIELDS, LISTING_TOPIC, STREAM_FIELDS
from tabfeed.sources.files import table_stream_location
from tabfeed.sources.messages import topic_source
from tabfeed.sources.spool import spool_source
from tabfeed.streaming.charts import read_charts, weekly_charts_sink
from tabfeed.streaming.daily import daily_counts_sink, read_daily_counts
from tabfeed.streaming.retries import without_retries
from tabfeed.streaming.sinks import (
    batch_log_sink,
    parquet_stream_sink,
    read_latest,
    read_sink,
    rolling_text_sink,
    run_checkpointed,
)
from tabfeed.workspace import run_folder

# Input that one landing task takes, and so the size of a landed file.
ROLL_BYTES = 10 * 1024 * 1024
ROLL_INTERVAL = "60 seconds"


def listing_topic(spark: SparkSession, base: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The listing topic as a stream of envelopes, replayed from the stored ``feed_messages``."""
    path, glob = table_stream_location(spark, base, "feed_messages")
    return topic_source(spark, LISTING_TOPIC, path=path, path_glob=glob,
                        max_files_per_trigger=max_files_per_trigger)


# ---------------------------------------------------------------- builders

def landed_messages(messages: DataFrame) -> DataFrame:
    """Envelopes as the landed table: 13 positional text fields (stream names), then time."""
    return L.message_fields(messages, STREAM_FIELDS, keep=("timestamp",)).select(
        *STREAM_FIELDS, "timestamp")


def ingest_messages(messages: DataFrame, path: str, checkpoint: str):
    """Writer that lands a message stream as a Parquet table (see ``landed_messages``)."""
    return parquet_stream_sink(landed_messages(messages), path, checkpoint)


def ingest_listings(messages: DataFrame, path: str, checkpoint: str,
                    trigger: str | None = "available_now"):
    """Run the message landing: 13 text fields and the time, appended to ``path``.

    Returns the streaming query; with the default trigger it has drained what was
    available and stopped, and a later run with the same checkpoint lands only new
    messages.
    """
    return run_checkpointed(ingest_messages(messages, path, checkpoint), trigger=trigger)


def cleaned_messages(messages: DataFrame, keep=()) -> DataFrame:
    """Messages parsed as the stream feed and cleaned; ``keep`` carries envelope columns along."""
    return L.clean(L.message_feed(messages, keep=keep))


def score_messages(messages: DataFrame, model_path: str, out: str) -> DataFrame:
    """Score the messages that arrived since the last run with the model saved at ``model_path``.

    Partition, offset, app and prediction of each complete listing are appended to
    ``<out>/scores``, with the progress in ``<out>/checkpoint``. Returns all scores so far.
    """
    cleaned = cleaned_messages(messages, keep=("partition", "offset"))
    scored = load_model(model_path).transform(cleaned).select(
        "partition", "offset", "app", "prediction")
    run_checkpointed(parquet_stream_sink(scored, f"{out}/scores", f"{out}/checkpoint"))
    return read_sink(messages.sparkSession, f"{out}/scores", scored.schema)


def score_for_review(messages: DataFrame, model_path: str, out: str) -> DataFrame:
    """Score newly arrived messages with a model saved by ``save_reference_model``, unchanged.

    Time, rating, prediction, the mean rating of the training rows and whether the listing is
    ``unseen`` (of an unknown category or content rating) are appended to ``<out>/scores``, with
    the progress in ``<out>/checkpoint``. Returns all scores so far.
    """
    model = load_model(model_path)
    scored = model.transform(cleaned_messages(messages, keep=("timestamp",))).select(
        "timestamp", LABEL, "prediction", "mean_rating", unseen_levels(model).alias("unseen"))
    run_checkpointed(parquet_stream_sink(scored, f"{out}/scores", f"{out}/checkpoint"))
    return read_sink(messages.sparkSession, f"{out}/scores", scored.schema)


def weekly_error(scores: DataFrame) -> DataFrame:
    """Listings, unseen ones and the others' RMSE per UTC week, beside that of the mean rating."""
    def rmse(prediction: str) -> Column:
        return F.sqrt(F.avg(F.when(~F.col("unseen"), F.pow(F.col(LABEL) - F.col(prediction), 2))))

    return scores.groupBy(utc_week_start("timestamp").alias("week_start")).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("unseen").alias("unseen"),
        rmse("prediction").alias("rmse"), rmse("mean_rating").alias("mean_rmse"))


def content_rating_counts(messages: DataFrame) -> DataFrame:
    """Running count of complete listings per content rating."""
    return cleaned_messages(messages).groupBy("content_rating").agg(
        F.count(F.lit(1)).alias("listings"))


def message_missing_counts(messages: DataFrame) -> DataFrame:
    """Running count of messages and of missing fields per column (one row)."""
    fields = L.message_fields(messages, LISTING_FIELDS)
    return fields.agg(F.count(F.lit(1)).alias("messages"),
                      *missing_expressions(fields, list(LISTING_FIELDS)))


def land_spool(spark: SparkSession, spool_dir: str, landing: str, checkpoint: str,
               interval: str = ROLL_INTERVAL, max_bytes: int | None = None):
    """Writer that lands each new spool file's lines as rolled plain-text files.

    Consumed (``.COMPLETED``) files are skipped and every other file is landed once. A batch
    takes all that is there (or about ``max_bytes``) every ``interval``; its tasks split the
    input at 10 MiB, in a session of their own, and each writes one file.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", ROLL_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.files.minPartitionNum", 1)  # else the input is split by cores
    lines = spool_source(session, spool_dir, max_bytes=max_bytes).select("value")
    return rolling_text_sink(lines, landing, checkpoint, interval)


def spool_file_rows(spark: SparkSession, spool_dir: str, max_files: int | None = None) -> DataFrame:
    """Streamed spool lines as the file feed's 13 raw text fields."""
    lines = spool_source(spark, spool_dir, max_files=max_files, skip_suffix=None)
    return L.file_feed(lines, "value")


def clean_stream(spark: SparkSession, spool_dir: str, messages: DataFrame) -> DataFrame:
    """Spool files and messages, both streaming, cleaned into typed listings."""
    raw = L.union_raw({"file": spool_file_rows(spark, spool_dir),
                       "message": L.message_feed(messages)})
    return L.clean(raw).select(*LISTING_FIELDS)


# ---------------------------------------------------------------- jobs over the feed tables

def ingest_listing_messages(spark: SparkSession, base: str) -> DataFrame:
    """Land every listing message as 13 text fields and its time; return the landed table.

    The stream starts from the earliest offset and appends each micro-batch to a Parquet
    folder with its checkpoint beside it; the result is read back through the sink's
    commit log.
    """
    run = run_folder(spark, "ingest_listing_messages")
    landed = landed_messages(listing_topic(spark, base))
    run_checkpointed(parquet_stream_sink(landed, f"{run}/landed", f"{run}/landed_checkpoint"))
    return read_sink(spark, f"{run}/landed", landed.schema)


def subscribe_listing_topic(spark: SparkSession, base: str) -> DataFrame:
    """Every envelope of the listing topic from its earliest offsets, exactly as stored."""
    run = run_folder(spark, "subscribe_listing_topic")
    topic = listing_topic(spark, base)
    run_checkpointed(parquet_stream_sink(topic, f"{run}/messages", f"{run}/checkpoint"))
    return read_sink(spark, f"{run}/messages", topic.schema)


def stream_content_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running counts of complete listings per content rating over the message stream."""
    run = run_folder(spark, "stream_content_rating_counts")
    counts = content_rating_counts(listing_topic(spark, base))
    run_checkpointed(batch_log_sink(counts, f"{run}/counts", f"{run}/checkpoint", "update",
                                    ["content_rating"]))
    return read_latest(spark, f"{run}/counts", ["content_rating"], counts.schema)


def stream_missing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running count of messages and missing fields per column over the message stream."""
    run = run_folder(spark, "stream_missing_counts")
    counts = message_missing_counts(listing_topic(spark, base))
    run_checkpointed(batch_log_sink(counts, f"{run}/counts", f"{run}/checkpoint", "complete"))
    return read_latest(spark, f"{run}/counts", (), counts.schema)


def score_listing_stream(spark: SparkSession, base: str) -> DataFrame:
    """Score arriving messages with the saved linear rating model.

    The model, feature stages included, is fitted on the training rows of the file and
    landed feeds and saved; the streaming job loads the saved copy, cleans each message
    and appends its partition, offset, app and prediction to a checkpointed table.
    """
    run = run_folder(spark, "score_listing_stream")
    save_linear_model(split_listings(spark, base), f"{run}/model")
    return score_messages(listing_topic(spark, base), f"{run}/model", run)


def daily_listing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Complete listings per UTC day of message time and content rating, late messages included."""
    run = run_folder(spark, "daily_listing_counts")
    cleaned = cleaned_messages(listing_topic(spark, base), keep=("timestamp",))
    run_checkpointed(daily_counts_sink(cleaned, ["content_rating"], f"{run}/counts", f"{run}/checkpoint"))
    return read_daily_counts(spark, f"{run}/counts", cleaned, ["content_rating"])


def weekly_error_of_saved_model(spark: SparkSession, base: str) -> DataFrame:
    """Weekly error on arriving messages of a linear model fitted on the landed listings.

    The model is fitted and saved once; the streaming job loads the saved copy and never refits,
    so a rising error shows when retraining is due.
    """
    run = run_folder(spark, "weekly_error_of_saved_model")
    save_reference_model(L.clean(stream_rows(spark, base)), f"{run}/model")
    return weekly_error(score_for_review(listing_topic(spark, base), f"{run}/model", run))


def weekly_category_charts(spark: SparkSession, base: str) -> DataFrame:
    """Weekly charts of the ten most reviewed apps per category, kept while messages arrive."""
    run = run_folder(spark, "weekly_category_charts")
    cleaned = cleaned_messages(listing_topic(spark, base), keep=("timestamp",))
    run_checkpointed(weekly_charts_sink(cleaned, run, f"{run}/checkpoint"))
    return read_charts(spark, run)


def land_messages_without_retries(spark: SparkSession, base: str) -> DataFrame:
    """Land the message stream as 13 text fields each, without the retries of producers."""
    run = run_folder(spark, "land_messages_without_retries")
    place = ("partition", "offset", "timestamp")
    landed = L.message_fields(without_retries(listing_topic(spark, base)), keep=place)
    run_checkpointed(parquet_stream_sink(landed, f"{run}/landed", f"{run}/checkpoint"))
    return read_sink(spark, f"{run}/landed", landed.schema)


# ---------------------------------------------------------------- results in SQL
# DuckDB statement of what the topic subscription returns, over the stored envelopes.

SUBSCRIBE_LISTING_TOPIC_SQL = "SELECT * FROM feed_messages WHERE topic = 'app_listings'"
