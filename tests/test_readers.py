"""Delimited, text and Parquet readers on small files the tests write."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tabfeed.sources.files import read_text_lines, scan_delimited, scan_parquet, scan_with_schema


def _write(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_scan_delimited_infers_types_from_header(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    _write(folder, "a.tsv", "Name\tScore\nx\t1.5\ny\t2\n")
    df = scan_delimited(spark, folder)
    assert df.columns == ["Name", "Score"]
    assert dict(df.dtypes)["Score"] == "double"
    assert sorted(r["Score"] for r in df.collect()) == [1.5, 2.0]


def test_scan_with_schema_nulls_unreadable_numbers(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    _write(folder, "a.tsv", "Name\tScore\nx\t1.5\ny\tmany\n")
    schema = StructType([StructField("name", StringType()), StructField("score", DoubleType())])
    rows = sorted(tuple(r) for r in scan_with_schema(spark, folder, schema).collect())
    assert rows == [("x", 1.5), ("y", None)]


def test_read_text_lines_walks_subfolders(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    _write(folder, "d1/a.txt", "l1\r\nl2\n")
    _write(folder, "d2/b.txt", "\nl3")
    lines = read_text_lines(spark, folder)
    assert sorted(r["line"] for r in lines.collect()) == ["", "l1", "l2", "l3"]
    assert lines.where("file_path like '%/d2/b.txt'").count() == 2


def test_scan_parquet_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="pq-"), "t")
    spark.createDataFrame([(1, "a"), (2, None)], "k int, v string").write.parquet(folder)
    assert sorted(tuple(r) for r in scan_parquet(spark, folder).collect()) == [(1, "a"), (2, None)]
