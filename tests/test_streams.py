"""Streaming jobs equal their batch counterparts, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabfeed.models.regression import load_model
from tabfeed.operators.profile import missing_counts
from tabfeed.plans import feeds, modeling, streams
from tabfeed.plans import listings as L
from tabfeed.schema import LISTING_FIELDS, LISTING_TOPIC, STREAM_FIELDS
from tabfeed.sources.messages import ENVELOPE_SCHEMA, topic_source
from tabfeed.streaming.daily import daily_counts_sink, read_daily_counts
from tabfeed.streaming.sinks import (
    batch_log_sink,
    parquet_stream_sink,
    read_latest,
    run_checkpointed,
    stop_after_batches,
)
from tests.compare import assert_same_rows
from tests.conftest import table_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return table_dir(request.param)


def test_ingest_lands_every_message_once(spark, tables):
    landed = streams.ingest_listing_messages(spark, tables)
    expected = L.message_fields(feeds.feed_messages(spark, tables), STREAM_FIELDS,
                                keep=("timestamp",)).select(*STREAM_FIELDS, "timestamp")
    assert landed.columns == [*STREAM_FIELDS, "timestamp"]
    assert_same_rows(landed.collect(), expected.collect())


def test_subscription_returns_stored_envelopes(spark, tables):
    got = streams.subscribe_listing_topic(spark, tables)
    assert_same_rows(got.collect(), feeds.feed_messages(spark, tables).collect())


def test_running_content_rating_counts_equal_batch(spark, tables):
    got = streams.stream_content_rating_counts(spark, tables)
    batch = L.clean(L.message_feed(feeds.feed_messages(spark, tables)))
    expected = batch.groupBy("content_rating").agg(F.count(F.lit(1)).alias("listings"))
    assert_same_rows(got.collect(), expected.collect())


def test_running_missing_counts_equal_batch(spark, tables):
    got = streams.stream_missing_counts(spark, tables)
    fields = L.message_fields(feeds.feed_messages(spark, tables), LISTING_FIELDS)
    expected = fields.agg(F.count(F.lit(1)).alias("messages")).crossJoin(
        missing_counts(fields, list(LISTING_FIELDS)))
    assert got.columns == ["messages", *LISTING_FIELDS]
    assert_same_rows(got.collect(), expected.collect())


def test_streamed_scores_equal_batch_scores(spark):
    tables = table_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="score-")
    modeling.save_linear_model(modeling.split_listings(spark, tables), f"{out}/model")
    model = load_model(f"{out}/model")
    cleaned = streams.cleaned_messages(streams.listing_topic(spark, tables),
                                       keep=("partition", "offset"))
    scored = model.transform(cleaned).select("partition", "offset", "app", "prediction")
    run_checkpointed(parquet_stream_sink(scored, f"{out}/scores", f"{out}/cp"))
    streamed = spark.read.parquet(f"{out}/scores")
    batch = model.transform(L.clean(L.message_feed(feeds.feed_messages(spark, tables),
                                                   keep=("partition", "offset"))))
    assert_same_rows(streamed.collect(),
                     batch.select("partition", "offset", "app", "prediction").collect(), digits=12)
    assert streamed.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0


# ---------------------------------------------------------------- restarts on made-up inputs

def _envelopes(spark, start: int, n: int):
    # made-up listing messages, one per offset
    rows = []
    for i in range(start, start + n):
        line = (f"App {i}\tTOOLS\t4.{i % 10}\t{i}\t{i % 9 + 1}M\t1,000+\tFree\t0\tEveryone\tTools"
                f"\tMay 1, 2018\t1.0\t4.1 and up")
        rows.append((None, bytearray(line.encode()), LISTING_TOPIC, 0, i,
                     dt.datetime(2018, 6, 1) + dt.timedelta(minutes=i), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_ingest_restart_lands_each_message_once(spark):
    run = tempfile.mkdtemp(prefix="ingest-restart-")
    topic = f"{run}/topic"
    for part in range(4):
        _envelopes(spark, part * 50, 50).coalesce(1).write.mode("append").parquet(topic)

    def writer():
        source = topic_source(spark, LISTING_TOPIC, path=topic, max_files_per_trigger=1)
        return streams.ingest_messages(source, f"{run}/landed", f"{run}/cp")

    stop_after_batches(run_checkpointed(writer(), trigger="0 seconds"), batches=2)
    _envelopes(spark, 200, 50).coalesce(1).write.mode("append").parquet(topic)
    run_checkpointed(writer())
    landed = spark.read.parquet(f"{run}/landed")
    assert landed.count() == 250
    assert landed.select("App").distinct().count() == 250


def _write_spool_file(root: str, name: str, lines: list[str]) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(f"{x}\n" for x in lines))


def test_spool_landing_restart_lands_each_file_once(spark):
    run = tempfile.mkdtemp(prefix="spool-restart-")
    spool = f"{run}/spool"
    # made-up spool files: plain, Windows line ends, already consumed, in progress
    _write_spool_file(spool, "d1/a.txt", ["a1", "a2", ""])
    _write_spool_file(spool, "d1/b.txt", ["b1\r", "b2\r"])
    _write_spool_file(spool, "d2/c.txt.COMPLETED", ["c1"])
    landing, cp = f"{run}/landing", f"{run}/cp"
    run_checkpointed(streams.land_spool(spark, spool, landing, cp))
    _write_spool_file(spool, "d2/d.tmp", ["d1"])
    _write_spool_file(spool, "d3/e.TXT", ["e1", "e2"])
    run_checkpointed(streams.land_spool(spark, spool, landing, cp))
    lines = sorted(r[0] for r in spark.read.text(landing).collect())
    assert lines == sorted(["a1", "a2", "", "b1", "b2", "d1", "e1", "e2"])


def test_running_counts_restart_does_not_double_count(spark):
    run = tempfile.mkdtemp(prefix="counts-restart-")
    topic = f"{run}/topic"
    _envelopes(spark, 0, 40).write.mode("append").parquet(topic)

    def writer():
        source = topic_source(spark, LISTING_TOPIC, path=topic)
        return batch_log_sink(streams.content_rating_counts(source), f"{run}/counts",
                              f"{run}/cp", "update")

    run_checkpointed(writer())
    _envelopes(spark, 40, 25).write.mode("append").parquet(topic)
    run_checkpointed(writer())
    got = read_latest(spark, f"{run}/counts", ["content_rating"]).collect()
    assert [tuple(r) for r in got] == [("Everyone", 65)]


def test_clean_stream_restart_adds_only_new_files_and_messages(spark):
    run = tempfile.mkdtemp(prefix="clean-restart-")
    spool, topic = f"{run}/spool", f"{run}/topic"
    # made-up listing lines and messages
    good = "File App {}\tTOOLS\t4.1\t10\t2M\t1,000+\tFree\t0\tEveryone\tTools\tMay 1, 2018\t1.0\t4.1 and up"
    _write_spool_file(spool, "d1/a.txt", [good.format(1), good.format(2), "App\tCategory"])
    _envelopes(spark, 0, 10).write.mode("append").parquet(topic)

    def writer():
        messages = topic_source(spark, LISTING_TOPIC, path=topic)
        cleaned = streams.clean_stream(spark, spool, messages)
        return parquet_stream_sink(cleaned, f"{run}/out", f"{run}/cp")

    run_checkpointed(writer())
    _write_spool_file(spool, "d2/b.txt", [good.format(3)])
    _envelopes(spark, 10, 5).write.mode("append").parquet(topic)
    run_checkpointed(writer())
    out = spark.read.parquet(f"{run}/out")
    assert out.columns == list(LISTING_FIELDS)
    apps = sorted(r["app"] for r in out.collect())
    assert apps == sorted([f"File App {i}" for i in (1, 2, 3)] + [f"App {i}" for i in range(15)])


def test_spool_line_stream_restart_reads_only_new_files(spark):
    from tabfeed.sources.spool import relative_path, spool_source

    run = tempfile.mkdtemp(prefix="lines-restart-")
    spool = f"{run}/spool"
    _write_spool_file(spool, "d1/a.txt", ["a1\r", ""])
    _write_spool_file(spool, "d1/b.txt.COMPLETED", ["b1"])

    def writer():
        lines = spool_source(spark, spool, max_files=1, skip_suffix=None)
        lines = lines.select(relative_path(F.col("file_path"), spool).alias("file_path"), "value")
        return parquet_stream_sink(lines, f"{run}/out", f"{run}/cp")

    run_checkpointed(writer())
    _write_spool_file(spool, "d2/c.txt", ["c1"])
    run_checkpointed(writer())
    got = sorted(tuple(r) for r in spark.read.parquet(f"{run}/out").collect())
    assert got == [("d1/a.txt", ""), ("d1/a.txt", "a1"), ("d1/b.txt.COMPLETED", "b1"),
                   ("d2/c.txt", "c1")]


def test_empty_topic_gives_empty_results(spark):
    folder = tempfile.mkdtemp(prefix="empty-topic-")
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(f"{folder}/feed_messages.parquet")
    landed = streams.ingest_listing_messages(spark, folder)
    assert landed.columns == [*STREAM_FIELDS, "timestamp"] and landed.count() == 0
    counts = streams.stream_content_rating_counts(spark, folder)
    assert counts.columns == ["content_rating", "listings"] and counts.count() == 0


def test_topic_table_stored_as_directory_streams_all_parts(spark):
    folder = tempfile.mkdtemp(prefix="dir-topic-")
    _envelopes(spark, 0, 30).repartition(3).write.parquet(f"{folder}/feed_messages.parquet")
    landed = streams.ingest_listing_messages(spark, folder)
    assert landed.count() == 30


def test_read_latest_tolerates_replayed_attempts(spark):
    log = tempfile.mkdtemp(prefix="batch-log-")
    first = spark.createDataFrame([("Everyone", 3), ("Teen", 1)], "content_rating string, listings long")
    first.write.parquet(f"{log}/batch_id=0/attempt=a")
    first.write.parquet(f"{log}/batch_id=0/attempt=b")  # the same batch written again on replay
    spark.createDataFrame([("Everyone", 5)], "content_rating string, listings long") \
        .write.parquet(f"{log}/batch_id=1/attempt=c")
    got = sorted(tuple(r) for r in read_latest(spark, log, ["content_rating"], first.schema).collect())
    assert got == [("Everyone", 5), ("Teen", 1)]


def test_old_files_arriving_later_are_read(spark, tmp_path):
    """A file moved into the folder keeps its old date; a restart must still take it."""
    import os
    import time

    from tabfeed.plans import streams
    from tabfeed.streaming.sinks import run_checkpointed

    spool, landing, progress = (str(tmp_path / x) for x in ("spool", "landing", "progress"))
    os.makedirs(spool)
    for name, days in (("new.txt", 0), ("moved.txt", 30)):
        path = os.path.join(spool, name)
        with open(path, "w") as f:
            f.write(f"{name}\n")
        then = time.time() - days * 86_400
        os.utime(path, (then, then))
        run_checkpointed(streams.land_spool(spark, spool, landing, progress))
    assert {r[0] for r in spark.read.text(landing).collect()} == {"new.txt", "moved.txt"}


def test_large_spool_file_lands_in_small_files(spark, tmp_path):
    from tabfeed.plans import streams
    from tabfeed.streaming.sinks import run_checkpointed

    spool = tmp_path / "spool"
    spool.mkdir()
    (spool / "large.txt").write_text(("x" * 99 + "\n") * 320_000)
    run_checkpointed(streams.land_spool(spark, str(spool), str(tmp_path / "landing"), str(tmp_path / "cp")))
    sizes = [p.stat().st_size for p in (tmp_path / "landing").glob("part-*")]
    assert sum(sizes) == 32_000_000 and max(sizes) <= streams.ROLL_BYTES + 100


def test_saved_model_scores_later_messages_without_a_refit(spark, tmp_path):
    base = table_dir("sf0.001")
    topic, model, out = (str(tmp_path / x) for x in ("topic", "model", "out"))
    modeling.save_linear_model(modeling.split_listings(spark, base), model)
    messages = feeds.feed_messages(spark, base).select(*ENVELOPE_SCHEMA.names)
    for half in (0, 1):
        messages.where(F.col("offset") % 2 == half).write.mode("append").parquet(topic)
        arrived = topic_source(spark, LISTING_TOPIC, path=topic)
        scores = streams.score_messages(arrived, model, out)
        so_far = messages.where(F.col("offset") % 2 <= half)
        expected = load_model(model).transform(
            streams.cleaned_messages(so_far, keep=("partition", "offset")))
        assert_same_rows(scores.collect(), expected.select(*scores.columns).collect())


def test_daily_counts_equal_batch(spark, tables):
    got = streams.daily_listing_counts(spark, tables)
    cleaned = streams.cleaned_messages(feeds.feed_messages(spark, tables), keep=("timestamp",))
    expected = cleaned.where("timestamp IS NOT NULL").groupBy(
        F.to_date("timestamp").alias("day"), "content_rating").agg(
            F.count(F.lit(1)).alias("listings"))
    assert_same_rows(got.collect(), expected.collect())


def test_daily_counts_take_rows_of_closed_days_and_survive_restarts(spark, tmp_path):
    days = [[1, 1, 2], [20, 21], [1, 20, 30], []]  # days of one month, as they arrive
    expected = {}
    for at, batch in enumerate(days):
        spark.createDataFrame([(dt.datetime(2018, 7, d), "Teen") for d in batch],
                              "timestamp timestamp, content_rating string").write.parquet(f"{tmp_path}/in/{at}")
        rows = spark.readStream.schema("timestamp timestamp, content_rating string").parquet(f"{tmp_path}/in/*")
        run_checkpointed(daily_counts_sink(rows, ["content_rating"], f"{tmp_path}/out", f"{tmp_path}/progress"))
        for d in batch:
            expected[d] = expected.get(d, 0) + 1
        found = read_daily_counts(spark, f"{tmp_path}/out", rows, ["content_rating"]).collect()
        assert {r["day"].day: r["listings"] for r in found} == expected


def test_broker_source_passes_its_options():
    from types import SimpleNamespace

    from tabfeed.sources.messages import kafka_source

    class Reader(dict):
        def format(self, name):
            return self.option("format", name)

        def option(self, key, value):
            self[key] = value
            return self

        def load(self):
            return dict(self)

    got = kafka_source(SimpleNamespace(readStream=Reader()), "host:1", "listings",
                       options={"maxOffsetsPerTrigger": "5"})
    assert got == {"format": "kafka", "kafka.bootstrap.servers": "host:1", "subscribe": "listings",
                   "startingOffsets": "earliest", "maxOffsetsPerTrigger": "5"}
