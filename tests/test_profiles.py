"""Approximate profiles stay within their stated error; generic profile operators on odd input."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabfeed.operators.profile import (
    approx_distinct_counts,
    distinct_counts,
    missing_counts,
    summary_stats,
    top_values,
    value_counts,
)
from tabfeed.plans import raw_profiles, reports
from tabfeed.plans.feeds import clean_listings
from tabfeed.schema import LISTING_FIELDS
from tests.conftest import table_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, tables):
    folder = table_dir(tables)
    est = raw_profiles.approx_distinct_counts_raw(spark, folder).first()
    exact = distinct_counts(raw_profiles._raw(spark, folder), list(LISTING_FIELDS)).first()
    for c in LISTING_FIELDS:
        assert est[c] >= 0
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c], c


def test_approx_distinct_counts_empty_text_and_all_null(spark):
    df = spark.createDataFrame([("", None), ("a", None), ("", None)], "x string, y string")
    row = approx_distinct_counts(df).first()
    assert row["x"] == 2 and row["y"] == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rating_quantiles_within_rank_error(spark, tables):
    folder = table_dir(tables)
    got = {r["category"]: r for r in reports.rating_quantiles_by_category(spark, folder).collect()}
    ratings = (clean_listings(spark, folder).groupBy("category")
               .agg(F.sort_array(F.collect_list("rating")).alias("r")).collect())
    for row in ratings:
        values, n = row["r"], len(row["r"])
        q = got[row["category"]]
        assert q["listings"] == n
        assert q["p25"] <= q["p50"] <= q["p75"]
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q[name]]
            assert ranks, (row["category"], name)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_value_counts_null_group_counts_zero(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("",)], "v string")
    got = {r["v"]: r["item_count"] for r in value_counts(df, "v").collect()}
    assert got == {"a": 2, None: 0, "": 1}


def test_top_values_ties_by_value_then_null_last(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    assert [tuple(r) for r in top_values(df, "v", 3).collect()] == [("c", 2), ("a", 1), ("b", 1)]
    assert top_values(df, "v", 10).collect()[-1]["v"] is None


def test_summary_and_missing_on_dotted_and_spaced_names(spark):
    df = spark.createDataFrame([("1", 2.0), (" nan ", float("nan")), (None, 4.0)],
                               "`a.b` string, `c d` double")
    summary = {r["column"]: r for r in summary_stats(df, ["a.b"]).collect()}
    assert summary["a.b"]["count"] == 2 and summary["a.b"]["mean"] == 1.0
    assert summary["a.b"]["stddev"] is None
    miss = missing_counts(df).first()
    assert miss["a.b"] == 2 and miss["c d"] == 1


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cleaned_stage_counts_what_cleaning_keeps(spark, tables, monkeypatch):
    """A cleaning step that forgets to drop incomplete rows shows up in the last stage."""
    from tabfeed.plans import listings as L
    from tabfeed.plans import raw_profiles

    def cleaned():
        counts = raw_profiles.missing_counts_by_stage(spark, table_dir(tables)).where("stage = 'cleaned'")
        return sum(counts.drop("stage").first())

    assert cleaned() == 0
    monkeypatch.setattr(L, "clean", L.apply_rules)
    assert cleaned() > 0


def test_columns_by_stage(spark):
    from tabfeed.plans import feeds

    tables = table_dir("sf0.001")
    rows = feeds.listing_columns_by_stage(spark, tables).collect()
    kinds = {(r["stage"], r["column"]): (r["type"], r["filled"]) for r in rows}
    cleaned = feeds.clean_listings(spark, tables).count()
    assert kinds["file_feed", "rating"][0] == "string"
    assert kinds["cleaned", "rating"] == kinds["model_table", "rating"] == ("double", cleaned)
