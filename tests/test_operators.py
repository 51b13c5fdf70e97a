"""Generic operators and recipe entry points on small made-up frames."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tabfeed.operators import (
    blank_to_null,
    cast_columns,
    drop_columns,
    drop_incomplete,
    fill_constant,
    invalid_to_null,
    recode_values,
    replace_sentinel,
    select_columns,
    strip_size_units,
    table_shape,
    union_feeds,
)
from tabfeed.operators.records import decode_payload, split_fields
from tabfeed.plans import listings as L
from tabfeed.sources.messages import publish_lines


def test_size_units_stripped_or_scaled(spark):
    df = spark.createDataFrame([("19M",), ("201k",), ("Varies with device",), ("3",)], "size string")
    plain = [r[0] for r in strip_size_units(df, "size").collect()]
    assert plain == ["19", "201", "Varies with device", "3"]
    scaled = [r[0] for r in strip_size_units(df, "size", scale={"M": 1, "k": 1 / 1024}).collect()]
    assert scaled[0] == 19.0 and abs(scaled[1] - 201 / 1024) < 1e-12
    assert scaled[2] is None and scaled[3] == 3.0


def test_null_handling_operators(spark):
    df = spark.createDataFrame([("", "0"), ("x", "2509"), ("y", None), ("z", "Free")], "a string, t string")
    out = blank_to_null(df, ["a"])
    out = invalid_to_null(out, "t", ["0", "2509"])
    out = recode_values(out, "t", {"Free": "0", "Paid": "1"})
    out = fill_constant(out, "t", "0")
    assert [tuple(r) for r in out.collect()] == [(None, "0"), ("x", "0"), ("y", "0"), ("z", "0")]
    assert drop_incomplete(out).count() == 3


def test_projection_and_cast_operators(spark):
    df = spark.createDataFrame([("1.5", "a", "Varies"), ("bad", "b", "2")], "x string, y string, z string")
    assert select_columns(df, ["y", "x"]).columns == ["y", "x"]
    assert drop_columns(df, ["y", "missing"]).columns == ["x", "z"]
    cast = cast_columns(df, {"x": "double"}).collect()
    assert cast[0]["x"] == 1.5 and cast[1]["x"] is None
    z = [r["z"] for r in replace_sentinel(df, "z", "Varies", "0").collect()]
    assert z == ["0", "2"]
    shape = table_shape(df, "t").first()
    assert (shape["stage"], shape["row_count"], shape["column_count"]) == ("t", 2, 3)


def test_union_by_position_widens_mixed_types(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("2", "y")], "m string, t string")
    out = union_feeds(a, b)
    assert out.columns == ["n", "s"] and dict(out.dtypes)["n"] == "string"
    assert sorted(r["n"] for r in out.collect()) == ["1", "2"]


def test_decode_and_split_records(spark):
    env = spark.createDataFrame(
        [(bytearray(b"a\tb\t"), dt.datetime(2018, 6, 1)), (None, dt.datetime(2018, 6, 2))],
        "value binary, timestamp timestamp")
    decoded = decode_payload(env)
    fields = split_fields(decoded, ["f1", "f2", "f3", "f4"], keep=("timestamp",))
    rows = [tuple(r)[1:] for r in fields.orderBy("timestamp").collect()]
    assert rows == [("a", "b", "", None), (None, None, None, None)]


def test_clean_listings_recipe_merges_feeds_by_position(spark):
    # made-up listing rows, one per feed, with different column names
    row = ("App", "TOOLS", "4.0", "10", "1M", "1+", "Free", "0", "Everyone", "Tools",
           "May 1, 2018", "1.0", "4.1 and up")
    a = spark.createDataFrame([row], ", ".join(f"c{i} string" for i in range(13)))
    b = spark.createDataFrame([row + (dt.datetime(2018, 5, 1),)],
                              ", ".join(f"d{i} string" for i in range(13)) + ", ts timestamp")
    out = L.clean_listings(a, b)
    assert out.count() == 2 and out.columns[0] == "app"


def test_publish_lines_reads_only_txt_files(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    # made-up spool files
    for name, text in (("a.txt", "x\r\ny\n"), ("b.TXT", "no\n"), ("c.txt.COMPLETED", "no\n")):
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    topic = os.path.join(root, "_topic")
    publish_lines(spark, root, "t", sink_path=topic)
    got = sorted(bytes(r["value"]) for r in spark.read.parquet(topic).collect())
    assert got == [b"x", b"y"]
    assert spark.read.parquet(topic).where(F.col("key").isNotNull()).count() == 0
