"""Completing "not modified" captures."""

from __future__ import annotations

import datetime as dt

from tabfeed.llm.revisits import resolve_revisits


def test_revisits_take_the_last_earlier_response(spark):
    day = dt.datetime(2024, 1, 1)
    at = [day + dt.timedelta(hours=h) for h in range(9)]
    rows = [  # made up for the test
        (1, "http://www.Site.org/a/", at[0], 200, {"ETag": '"v1"', "Content-Length": "9", "Age": "0"}, "d1"),
        (2, "https://site.org/a#x", at[1], 304, {"etag": 'W/"v1"', "Content-Length": "0", "Age": "5"}, None),
        (3, "https://site.org/a?utm_source=f", at[2], 200, {"ETag": '"v2"'}, "d2"),
        (4, "https://site.org/a", at[3], 304, {"ETag": '"v1"'}, None),
        (5, "https://site.org/a", at[4], 304, None, None),
        (6, "https://site.org/b", at[5], 304, {}, None),
        (7, None, at[6], 304, {}, None), (8, "https://site.org/a", None, 304, {}, None),
        (9, "https://site.org/b", at[7], 200, {}, "d3")]
    rows += [(100 + i, "https://busy.org", at[1] + dt.timedelta(seconds=i), 200 if i == 0 else 304, {}, f"b{i}")
             for i in range(500)]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, "
                                        "headers map<string,string>, payload_digest string")
    found = {r["record_id"]: r for r in resolve_revisits(table).collect()}
    assert len(found) == 6 + 499
    assert found[2]["refers_to"] == 1 and found[2]["headers"] == {
        "etag": 'W/"v1"', "content-length": "9", "age": "5"}
    assert found[4]["outcome"] == "changed" and found[4]["refers_to"] is None
    assert found[5]["refers_to"] == 3 and found[5]["payload_digest"] == "d2"
    assert {found[i]["outcome"] for i in (6, 7, 8)} == {"no response"}
    assert all(found[100 + i]["refers_to"] == 100 for i in range(1, 500))
    assert resolve_revisits(table.where("false")).count() == 0
