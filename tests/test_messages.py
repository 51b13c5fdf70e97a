"""Message parsing against a brute-force Python decoder, and the three-feed clean."""

from __future__ import annotations

import codecs

import pytest
from pyspark.sql import functions as F

from tabfeed.plans import feeds
from tabfeed.plans import listings as L
from tabfeed.schema import LISTING_FIELDS
from tests.compare import assert_same_rows
from tests.conftest import table_dir


def _each_byte_replaced(err: UnicodeDecodeError):
    return "�" * (err.end - err.start), err.end


codecs.register_error("each_byte", _each_byte_replaced)


def _fields(payload: bytes | None) -> tuple:
    if payload is None:
        return (None,) * 13
    parts = bytes(payload).decode("utf-8", errors="each_byte").split("\t")
    return tuple(parts[i] if i < len(parts) else None for i in range(13))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_parsed_messages_equal_python_decoding(spark, tables):
    folder = table_dir(tables)
    got = feeds.parse_listing_messages(spark, folder)
    assert got.columns == ["partition", "offset", "timestamp", *LISTING_FIELDS]
    raw = feeds.feed_messages(spark, folder).select("partition", "offset", "timestamp", "value")
    expected = [(r["partition"], r["offset"], r["timestamp"], *_fields(r["value"]))
                for r in raw.collect()]
    assert_same_rows(got.collect(), expected)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_clean_all_sources_adds_messages_to_the_two_feed_clean(spark, tables):
    folder = table_dir(tables)
    got = feeds.clean_all_sources(spark, folder)
    assert got.columns == [*LISTING_FIELDS, "source"]
    two = L.clean(feeds.union_raw_feeds(spark, folder)).select(
        *LISTING_FIELDS,
        F.when(F.col("source") == "stream", "landed").otherwise(F.col("source")).alias("source"))
    msgs = L.clean(feeds.message_rows(spark, folder)).select(*LISTING_FIELDS,
                                                              F.lit("message").alias("source"))
    assert_same_rows(got.collect(), two.unionByName(msgs).collect())
