"""The cleaning rules on edge-case listings, through the file feed and the stream feed.

The listing rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabfeed.plans import listings as L
from tabfeed.schema import LISTING_FIELDS, STREAM_FIELDS

EDGE_LINES = [
    "Alpha Notes|TOOLS|4.1|240|19M|10,000+|Free|0|Everyone|Tools|March 3, 2018|1.0|4.1 and up",
    "Beta Chess|GAME|4.7|9100|8.5M|5,000,000+|Paid|$4.99|Teen|Board;Puzzle|May 9, 2018|2.3|5.0 and up",
    "Gamma Torch|TOOLS|3.9|12|201k|100+|Free|0|Everyone|Tools|June 1, 2017|1.1|4.1 and up",
    "Delta Chat|SOCIAL|4.0|16777217|Varies with device|1,000,000,000+|Free|0|Teen|Social|July 4, 2018|9.0|6.0 and up",
    "Blank Rating|TOOLS||5|2M|10+|Free|0|Everyone|Tools|May 1, 2018|1.0|4.1 and up",
    "Nan Rating|TOOLS|NaN|0|2M|10+|Free|0|Everyone|Tools|May 1, 2018|1.0|4.1 and up",
    "Zero Type|GAME|3.5|40|3M|500+|0|0|Everyone|Card|May 2, 2018|1.0|4.1 and up",
    "Code Type|GAME|3.6|41|3M|500+|2509|0|Everyone|Card|May 2, 2018|1.0|4.1 and up",
    "Blank Type|GAME|3.7|42|3M|500+||0|Mature 17+|Card|May 2, 2018|1.0|4.1 and up",
    "Blank Version|FINANCE|4.4|70|6M|1,000+|Free|0|Everyone|Finance|May 3, 2018||4.1 and up",
    "Shifted Row|2.2|17|4.0M|1,000+|Free|0|Everyone|Tools|May 4, 2018|1.2|4.1 and up",
    "Bad Reviews|TOOLS|4.2|many|5M|100+|Free|0|Everyone|Tools|May 5, 2018|1.0|4.1 and up",
    "Alpha Notes|TOOLS|4.1|240|19M|10,000+|Free|0|Everyone|Tools|March 3, 2018|1.0|4.1 and up",
    "App|Category|Rating|Reviews|Size|Installs|Type|Price|Content Rating|Genres|Last Updated|Current Ver|Android Ver",
]

EXPECTED = sorted([
    ("Alpha Notes", 4.1, 240.0, 19.0, 10000.0, 0.0, 0.0),
    ("Alpha Notes", 4.1, 240.0, 19.0, 10000.0, 0.0, 0.0),
    ("Beta Chess", 4.7, 9100.0, 8.5, 5000000.0, 1.0, 4.99),
    ("Gamma Torch", 3.9, 12.0, 201.0, 100.0, 0.0, 0.0),
    ("Delta Chat", 4.0, 16777217.0, 0.0, 1000000000.0, 0.0, 0.0),
    ("Zero Type", 3.5, 40.0, 3.0, 500.0, 0.0, 0.0),
    ("Code Type", 3.6, 41.0, 3.0, 500.0, 0.0, 0.0),
    ("Blank Type", 3.7, 42.0, 3.0, 500.0, 0.0, 0.0),
])

PINNED = ["app", "rating", "reviews", "size", "installs", "type", "price"]


def _tabbed(line: str) -> str:
    return line.replace("|", "\t")


def _file_lines(spark, crlf: bool = False):
    suffix = "\r" if crlf else ""
    return spark.createDataFrame([(_tabbed(x) + suffix,) for x in EDGE_LINES], "line string")


def _landed_rows(spark):
    rows = []
    for x in EDGE_LINES:
        parts = _tabbed(x).split("\t")
        parts = (parts + [None] * 13)[:13]
        rows.append((*parts, dt.datetime(2018, 5, 1)))
    schema = ", ".join(f"{c} string" for c in STREAM_FIELDS) + ", timestamp timestamp"
    return spark.createDataFrame(rows, schema)


def _pinned(df):
    return sorted(tuple(r) for r in df.select(*PINNED).collect())


def test_file_feed_keeps_expected_rows(spark):
    assert _pinned(L.clean(L.file_feed(_file_lines(spark)))) == EXPECTED


def test_windows_line_ends_clean_the_same(spark):
    assert _pinned(L.clean(L.file_feed(_file_lines(spark, crlf=True)))) == EXPECTED


def test_stream_feed_keeps_expected_rows(spark):
    assert _pinned(L.clean(L.stream_feed(_landed_rows(spark)))) == EXPECTED


def test_union_keeps_repeats_and_counts_add_up(spark):
    raw = L.union_raw({"file": L.file_feed(_file_lines(spark)),
                       "stream": L.stream_feed(_landed_rows(spark))})
    assert raw.count() == 2 * len(EDGE_LINES)
    assert L.clean(raw).count() == 2 * len(EXPECTED)


def test_cleaned_types_and_columns(spark):
    cleaned = L.clean(L.file_feed(_file_lines(spark)))
    assert cleaned.columns == list(LISTING_FIELDS)
    types = dict(cleaned.dtypes)
    assert all(types[c] == "double" for c in ("rating", "reviews", "size", "installs", "type", "price"))


def test_empty_lines_are_skipped_and_quotes_hold_tabs(spark):
    # made-up lines: a quoted name with a tab, an empty line and a bare CR line
    lines = spark.createDataFrame(
        [('"Tab\tName"\tTOOLS\t4.0\t1\t1M\t1+\tFree\t0\tEveryone\tTools\tMay 1, 2018\t1\t4.1 and up',),
         ("",), ("\r",)], "line string")
    rows = L.file_feed(lines).collect()
    assert len(rows) == 1 and rows[0]["app"] == "Tab\tName" and rows[0]["android_ver"] == "4.1 and up"


def test_empty_input(spark):
    empty = spark.createDataFrame([], "line string")
    assert L.clean(L.file_feed(empty)).count() == 0


def test_all_null_column_drops_every_row(spark):
    landed = _landed_rows(spark).withColumn("Genres", F.lit(None).cast("string"))
    assert L.clean(L.stream_feed(landed)).count() == 0
