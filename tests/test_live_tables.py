"""Tables kept by streams: merged logs, weekly charts, landing without retries. All messages are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabfeed.functions.times import utc_week_start
from tabfeed.plans import feeds, streams
from tabfeed.schema import LISTING_TOPIC
from tabfeed.sources.messages import ENVELOPE_SCHEMA, topic_source
from tabfeed.streaming.charts import read_charts, weekly_charts_sink
from tabfeed.streaming.retries import without_retries
from tabfeed.streaming.sinks import (batch_log_sink, latest_per_key, log_batch, merge_log, parquet_stream_sink,
                                     read_latest, read_log, run_checkpointed, stop_after_batches)
from tests.compare import assert_same_rows
from tests.conftest import table_dir


def test_reading_a_merged_log_stays_cheap(spark, tmp_path):
    path, current = f"{tmp_path}/log", {}
    for n in range(30):
        batch = {f"k{n % 7}": n, "all": n}
        current |= batch
        rows = spark.createDataFrame(list(batch.items()), "k string, n long").coalesce(1)
        log_batch(rows, path, n)
        if n % 10 == 9:
            merge_log(latest_per_key(read_log(spark, path, rows.schema), ["k"]).coalesce(1), path, n)
        assert len(read_log(spark, path, rows.schema).inputFiles()) <= 11
    assert dict(map(tuple, read_latest(spark, path, ["k"], rows.schema).collect())) == current
    # A merge that was cut off leaves no success mark and is not read.
    os.makedirs(f"{path}_merged/40/cut-off")
    log_batch(rows, path, 30)
    assert dict(map(tuple, read_latest(spark, path, ["k"], rows.schema).collect())) == current


def envelopes(spark, rows):
    return spark.createDataFrame(
        [(None, None if v is None else bytearray(v.encode()), LISTING_TOPIC, p, o, t, 0) for p, o, t, v in rows],
        ENVELOPE_SCHEMA)


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    """Eight files of messages in offset order, with retries, genuine repeats, late times and nulls."""
    rng, start, rows = random.Random(6), dt.datetime(2018, 7, 1, 12), []
    for offset in range(400):
        app, day = rng.randrange(30), offset // 25
        line = (f"App {app}\t{rng.choice(['GAME', 'TOOLS'])}\t4.0\t{rng.randrange(99)}\t1M\t5+\tFree\t0\tTeen\tTools"
                "\tMay 1, 2018\t1.0\t4.1 and up")
        late = rng.choice([0, 0, 0, 2])
        time = start + dt.timedelta(days=day - late, seconds=rng.randrange(4000))
        repeat = rng.random()
        if repeat < 0.2 and rows:
            line, time = rows[-1][3], rows[-1][2] + dt.timedelta(seconds=rng.choice([-60, 5, 60, 61, 90]))
        rows.append((offset % 2 if repeat >= 0.2 else rows[-1][0] if rows else 0, offset, time,
                     rng.choice([line] * 20 + [None, ""])))
    folder = str(tmp_path_factory.mktemp("topic"))
    for at in range(0, 400, 50):
        envelopes(spark, rows[at:at + 50]).coalesce(1).write.mode("append").parquet(folder)
    return folder, rows


def source(spark, folder):
    return topic_source(spark, LISTING_TOPIC, path=folder, max_files_per_trigger=1)


def kept(rows):
    """Messages that repeat no earlier one of their partition within a minute, by plain comparison."""
    return [(p, o, t, v) for p, o, t, v in rows if v is None or not any(
        q == p and n < o and w == v and abs((t - s).total_seconds()) <= 60 for q, n, s, w in rows)]


def test_retries_are_dropped_across_batches_and_restarts(spark, topic, tmp_path):
    folder, rows = topic

    def writer():
        return parquet_stream_sink(without_retries(source(spark, folder)), f"{tmp_path}/out", f"{tmp_path}/progress")

    stop_after_batches(run_checkpointed(writer(), trigger="0 seconds"), batches=3)
    run_checkpointed(writer())
    found = spark.read.parquet(f"{tmp_path}/out").collect()
    expected = kept(rows)
    assert len(expected) < len(rows)
    assert_same_rows([(*r[:3], None if r[3] is None else bytes(r[3]).decode()) for r in found], expected)


def test_feed_messages_land_without_retries(spark):
    tables = table_dir("sf0.001")
    rows = [(r["partition"], r["offset"], r["timestamp"], r["value"] and bytes(r["value"]))
            for r in feeds.feed_messages(spark, tables).collect()]
    found = streams.land_messages_without_retries(spark, tables)
    assert found.columns == feeds.parse_listing_messages(spark, tables).columns
    assert {(r["partition"], r["offset"]) for r in found.collect()} == {r[:2] for r in kept(rows)}


def plain_charts(listings):
    newest, charts = {}, defaultdict(list)
    for r in listings:
        key, value = (r["week"], r["app"]), (r["timestamp"], r["reviews"], [-b for b in r["category"].encode()], r["category"])
        newest[key] = max(newest.get(key, value), value)
    for (week, app), (_, reviews, _, category) in newest.items():
        charts[week, category].append((-reviews, app.encode(), app))
    places = {(w, c, app): i for (w, c), own in charts.items() for i, (_, _, app) in enumerate(sorted(own)[:10], 1)}
    return [(w, c, i, app, -next(n for n, _, a in charts[w, c] if a == app), places.get((w - dt.timedelta(7), c, app)))
            for (w, c, app), i in places.items()]


def test_charts_equal_those_of_the_whole_topic(spark, topic, tmp_path):
    folder, _ = topic
    path = str(tmp_path)

    def writer():
        listings = streams.cleaned_messages(source(spark, folder), keep=("timestamp",))
        return weekly_charts_sink(listings, path, f"{path}/progress", merge_every=3)

    stop_after_batches(run_checkpointed(writer(), trigger="0 seconds"), batches=2)
    run_checkpointed(writer())
    whole = streams.cleaned_messages(spark.read.parquet(folder), keep=("timestamp",))
    expected = plain_charts(whole.withColumn("week", utc_week_start("timestamp")).collect())
    assert_same_rows(read_charts(spark, path).collect(), expected)


def test_charts_of_the_feed(spark):
    tables = table_dir("odd")
    whole = streams.cleaned_messages(feeds.feed_messages(spark, tables), keep=("timestamp",))
    expected = plain_charts(whole.withColumn("week", utc_week_start("timestamp")).collect())
    assert_same_rows(streams.weekly_category_charts(spark, tables).collect(), expected)


def test_running_counts_are_merged_while_they_run(spark, topic, tmp_path):
    folder, _ = topic
    counts = streams.content_rating_counts(source(spark, folder))
    run_checkpointed(batch_log_sink(counts, f"{tmp_path}/counts", f"{tmp_path}/progress", "update", ["content_rating"], 3))
    expected = streams.cleaned_messages(spark.read.parquet(folder)).groupBy("content_rating").agg(F.count(F.lit(1)))
    assert_same_rows(read_latest(spark, f"{tmp_path}/counts", ["content_rating"], counts.schema).collect(), expected.collect())
    assert len(os.listdir(f"{tmp_path}/counts_merged")) == 2
