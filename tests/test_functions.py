"""Column expressions on small hand-made inputs, including odd rows."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabfeed.functions import (
    decode_utf8,
    field_count,
    hash_below,
    parse_decimal,
    split_plain,
    split_quoted,
    strip_trailing_cr,
)


def _one(spark, expr, rows, schema="x string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_strip_trailing_cr_removes_one(spark):
    out = _one(spark, strip_trailing_cr, [("a\r",), ("a\r\r",), ("a\rb",), ("",), (None,)])
    assert out == ["a", "a\r", "a\rb", "", None]


def test_split_plain_keeps_empty_and_quotes(spark):
    out = _one(spark, split_plain, [("a\t\tb\t",), ('"x\ty"\tz',), ("",), (None,)])
    assert out == [["a", "", "b", ""], ['"x', 'y"', "z"], [""], None]


def test_split_quoted_keeps_tabs_inside_quotes(spark):
    rows = [('"Kaq Tycoon\tEdition"\tGAME\t\t4.5',), ('a\t"b\tc',), ('"x"y\tz',),
            ('plain\t"quoted, here"\t',), ('mid "quote" text\tq',)]
    out = _one(spark, split_quoted, rows)
    assert out == [
        ["Kaq Tycoon\tEdition", "GAME", "", "4.5"],
        ["a", "b\tc"],
        ["x", "z"],
        ["plain", "quoted, here", ""],
        ['mid "quote" text', "q"],
    ]


def test_parse_decimal_is_strict(spark):
    rows = [(" 4.5 ",), ("+3",), (".5",), ("7.",), ("1d",), ("Infinity",), ("3.0M",),
            ("",), ("nan",), (" NaN ",), ("1,000",), (None,), ("-0.25",)]
    out = _one(spark, parse_decimal, rows)
    assert out[:4] == [4.5, 3.0, 0.5, 7.0]
    assert out[4:8] == [None, None, None, None]
    assert math.isnan(out[8]) and math.isnan(out[9])
    assert out[10:] == [None, None, -0.25]


def test_decode_utf8_replaces_each_invalid_byte(spark):
    payloads = [(bytearray(b"caf\xe9\tX"),), (bytearray("oké".encode()),), (None,)]
    out = _one(spark, decode_utf8, payloads, "x binary")
    assert out == ["caf�\tX", "oké", None]


def test_field_count_ignores_trailing_cr(spark):
    out = _one(spark, field_count, [("a\tb\r",), ("",), ("\t\t",), (None,)])
    assert out == [2, 1, 3, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab\t\" x", max_size=12), min_size=1, max_size=4))
def test_split_quoted_matches_plain_split_without_quotes(spark, fields):
    line = "\t".join(f.replace('"', "") for f in fields)
    df = spark.createDataFrame([(line,)], "x string")
    got = df.select(split_quoted(F.col("x"))).first()[0]
    assert got == line.split("\t")


def test_hash_below_matches_threshold(spark):
    import hashlib

    apps = ["Alpha", "Beta", "Gamma", " spaced ", "été", "\U0001F600 emoji"]
    df = spark.createDataFrame([(a,) for a in apps], "app string")
    got = dict(df.select("app", hash_below(F.col("app"), 42, 0.7).alias("t")).collect())
    for a in apps:
        digest = int(hashlib.md5(f"42:{a}".encode()).hexdigest()[:8], 16)
        assert got[a] == (digest < 0xB3333333)


def reference_split(line: str) -> list[str]:
    """Plain-Python statement of the quoted tab split, for comparison."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            close = line.find('"', i + 1)
            if close == -1:
                fields.append(line[i + 1:])
                return fields
            fields.append(line[i + 1:close])
            nxt = line.find("\t", close + 1)
            if nxt == -1:
                return fields
            i = nxt + 1
        else:
            nxt = line.find("\t", i)
            if nxt == -1:
                fields.append(line[i:])
                return fields
            fields.append(line[i:nxt])
            i = nxt + 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab"\t x', max_size=10), min_size=1, max_size=20))
def test_split_quoted_matches_reference(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "x string")
    got = [r[0] for r in df.select(split_quoted(F.col("x"))).collect()]
    assert got == [reference_split(x) for x in lines]


def test_quoted_field_ending_in_tab(spark):
    out = _one(spark, split_quoted, [('"x\t"\tz',), ('"x\t"y"\tz',), ('a\t"',)])
    assert out == [["x\t", "z"], ["x\t", "z"], ["a", ""]]


def test_each_byte_of_a_cut_sequence_is_replaced(spark):
    from tabfeed.functions.text import decode_utf8

    # Deliberately corrupted payloads.
    cases = {b"a\xe2\x82 b": "a�� b", b"\xf0\x9f\x98": "�" * 3, b"\x80x": "�x",
             "é€😀".encode() + b"\xff": "é€😀�", b"": "", b"\xc0\xaf": "��"}
    rows = spark.createDataFrame([(bytearray(k),) for k in cases], "payload binary")
    found = {bytes(r[0]): r[1] for r in rows.select("payload", decode_utf8("payload")).collect()}
    assert found == cases
