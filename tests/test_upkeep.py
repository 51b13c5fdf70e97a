"""Feed upkeep and trend jobs on small tables made up for the tests, and against SQL."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tabfeed.plans import feeds, modeling, streams, upkeep
from tests.compare import assert_same_rows
from tests.conftest import duck_for, table_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (upkeep.find_repeated_spool_files, upkeep.FIND_REPEATED_SPOOL_FILES_SQL),
    (upkeep.compact_landed_listings, upkeep.COMPACT_LANDED_LISTINGS_SQL)])
def test_job_matches_sql(spark, tables, job, sql):
    found, expected = job(spark, table_dir(tables)), duck_for(table_dir(tables)).sql(sql)
    assert found.columns == expected.columns
    assert_same_rows(found.collect(), expected.fetchall())


def test_only_files_with_equal_lines_in_order_repeat(spark):
    files = {"a": ["x", "y", ""], "b": ["x\r", "y\r", "\r"], "c": ["y", "x", ""], "d": ["x", "y"],
             "e": ["x\r\r", "y", ""]}
    lines = spark.createDataFrame(
        [(path, no, line) for path, own in files.items() for no, line in enumerate(own, 1)],
        "file_path string, line_no long, line string")
    found = {r["file_path"]: (r["first_path"], r["repeated"]) for r in upkeep.repeated_files(lines).collect()}
    assert found == {p: ("a", True) if p == "b" else (p, False) for p in files}


def test_compacting_again_changes_nothing(spark, tmp_path):
    rows = [("App", None, dt.datetime(2018, 3, 1, 23, 59, 59, 999999)), ("", "x", dt.datetime(2018, 3, 2)),
            (None, "x", dt.datetime(2018, 3, 2))]
    landed = spark.createDataFrame(rows * 3, "App string, Type string, timestamp timestamp").repartition(6)
    once = upkeep.compact_landed(landed, f"{tmp_path}/once")
    twice = upkeep.compact_landed(once.drop("day"), f"{tmp_path}/twice")
    assert_same_rows(once.collect(), [(*r, r[2].date()) for r in rows])
    assert_same_rows(twice.collect(), once.collect())
    assert len(once.inputFiles()) == 2


def test_compacting_moves_rows_once_and_keeps_odd_ones(spark, tmp_path):
    at = dt.datetime(2018, 3, 1, 12)
    rows = [("App", "", at), ("App", None, at), ("app", "", at), ("App ", "", at), (None, None, None), ("", None, None),
            ("App", "", at + dt.timedelta(microseconds=1))] + [(f"App {i}", None, at) for i in range(50)]
    landed = spark.createDataFrame(rows * 2 + rows[:1] * 100, "App string, Type string, timestamp timestamp").repartition(5)
    plan = upkeep.distinct_by_day(landed.localCheckpoint())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1
    found = upkeep.compact_landed(landed, f"{tmp_path}/compact")
    assert_same_rows(found.collect(), [(*r, r[2] and r[2].date()) for r in rows])


def test_types_are_inferred_from_all_values(spark):
    # Values are made up: one column each of whole, decimal, mixed, too long and no numbers.
    rows = [("1", "1", "1", "9223372036854775807", None), (" -7 ", ".5", "x", "9223372036854775808", " "),
            (None, "NaN", "2", "", "")]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    found = table.agg(*[upkeep.inferred_type(table[c]).alias(c) for c in table.columns]).first()
    assert tuple(found) == ("bigint", "double", "string", "double", "string")


def test_every_stage_lists_its_columns(spark):
    rows = upkeep.column_types_by_stage(spark, table_dir("sf0.001")).collect()
    stages = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["position"]):
        stages[r["stage"]].append((r["column_name"], r["data_type"]))
    assert {s: len(c) for s, c in stages.items()} == {
        "file_feed": 13, "stream_feed": 14, "union": 13, "cleaned": 13, "model_table": 8}
    assert stages["stream_feed"][-1] == ("timestamp", "timestamp")
    assert ("Content Rating", "string") in stages["file_feed"]
    assert dict(stages["model_table"])["reviews"] == "double"


def test_growth_runs_from_first_to_last_time_seen(spark):
    first, last = dt.datetime(2018, 3, 1), dt.datetime(2018, 3, 9)
    rows = [("a", 5.0, first), ("a", 7.0, first), ("a", 99.0, dt.datetime(2018, 3, 2)), ("a", 8.0, last),
            ("a", 6.0, last), ("b", 3.0, first), ("b", 4.0, first)]
    table = spark.createDataFrame(rows, "app string, reviews double, timestamp timestamp")
    assert_same_rows(feeds.review_growth(table).collect(),
                     [("a", first, last, 7.0, 8.0, 1.0), ("b", first, first, 4.0, 4.0, 0.0)])


def test_fastest_growing_apps_are_the_top_of_all(spark):
    tables = table_dir("sf0.001")
    seen = defaultdict(list)
    timed = feeds.L.stream_feed(feeds.landed_listings(spark, tables), keep=("timestamp",)).unionByName(
        feeds.L.message_feed(feeds.feed_messages(spark, tables), keep=("timestamp",)))
    for r in feeds.L.clean(timed).collect():
        seen[r["app"]].append((r["timestamp"], r["reviews"]))
    growth = {a: max(s)[1] - max(n for t, n in s if t == min(s)[0]) for a, s in seen.items()}
    expected = sorted(growth.items(), key=lambda g: (-g[1], g[0].encode()))[:20]
    assert [(r["app"], r["gained"]) for r in feeds.fastest_growing_apps(spark, tables).collect()] == expected


def test_missing_ratings_are_predicted_by_one_model(spark):
    tables = table_dir("sf0.01")
    found = modeling.predict_missing_ratings(spark, tables).toPandas()
    rejected = feeds.rejected_listing_rows(spark, tables)
    assert len(found) == rejected.where("failed_columns = array('rating')").count() > 0
    assert found["model"].nunique() == 1 and found["prediction"].notna().all()
    inputs = ["category", "content_rating", "reviews", "size", "installs", "type", "price"]
    assert found.groupby(inputs)["prediction"].nunique().max() == 1


def test_weekly_error_counts_every_scored_listing(spark):
    tables = table_dir("sf0.01")
    found = streams.weekly_error_of_saved_model(spark, tables).collect()
    cleaned = streams.cleaned_messages(feeds.feed_messages(spark, tables))
    assert sum(r["listings"] for r in found) == cleaned.count()
    assert all(r["week_start"].weekday() == 0 for r in found)
    assert sum(r["rmse"] < r["mean_rmse"] for r in found) > len(found) / 2


def test_weekly_error_leaves_out_unseen_levels(spark):
    at = dt.datetime(2018, 7, 8, 23)  # a Sunday
    scores = spark.createDataFrame(
        [(at, 4.0, 3.0, 2.0, False), (at, 1.0, 5.0, 2.0, True), (dt.datetime(2018, 7, 9), 1.0, 5.0, 2.0, True)],
        "timestamp timestamp, rating double, prediction double, mean_rating double, unseen boolean")
    assert_same_rows(streams.weekly_error(scores).collect(), [
        (dt.date(2018, 7, 2), 2, 1, 1.0, 2.0), (dt.date(2018, 7, 9), 1, 1, None, None)])


def test_types_per_file_name_the_odd_file(spark):
    """Listing lines are made up; one file has a word among its reviews and a fraction among its ratings."""
    good = ["App", "GAME", "4", "10", "19", "5", "0", "0", "Teen", "Board", "2018", "1", "4"]
    odd = ["App", "GAME", "4.5", "many", "", "5", "0", "0", "Teen", "Board", "2018", "1", "NaN"]
    header = list(upkeep.FILE_HEADER)
    files = {"a": [header, good, good], "b": [good, header, good + ["extra"]], "odd": [odd, good], "none": [header], "empty": [[""]]}
    lines = spark.createDataFrame([(p, "\t".join(f) + "\r") for p, own in files.items() for f in own],
                                  "file_path string, line string")
    found = {(r["file_path"], r["column_name"]): r for r in upkeep.types_per_file(lines).collect()}
    assert len(found) == 13 * len(files)
    reviews, rating, android = ([tuple(found[p, c])[3:] for p in files] for c in ("Reviews", "Rating", "Android Ver"))
    assert reviews == [("bigint", "string", "bigint", 0)] * 2 + [("string", "string", "bigint", 1)] + [(None, "string", "bigint", 0)] * 2
    assert rating[2] == ("double", "double", "bigint", 1) and android[2] == ("double", "double", "bigint", 1)
    assert found["odd", "Size"]["data_type"] == "bigint" and found["a", "App"]["position"] == 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_types_per_file_merge_to_those_of_the_feed(spark, tables):
    rows = upkeep.infer_types_per_spool_file(spark, table_dir(tables)).collect()
    stages = upkeep.column_types_by_stage(spark, table_dir(tables)).where("stage = 'file_feed'").collect()
    assert {(r["position"], r["column_name"], r["merged_type"]) for r in rows} == {tuple(r)[1:] for r in stages}
    assert len(rows) == 13 * upkeep.spool_lines(spark, table_dir(tables)).select("file_path").distinct().count()


def test_days_with_more_failures_than_before_are_flagged(spark):
    """Made-up records: ratings fail once a day, then often on the tenth, after a gap of eight days never judged."""
    good = ["App", "GAME", "4.5", "10", "19M", "5+", "Free", "0", "Teen", "Board", "2018", "1", "4"]
    bad = [*good[:2], "none", *good[3:]]
    days = {1: (1, 49), 2: (1, 49), 3: (0, 50), 10: (20, 30), 19: (50, 0)}
    rows = [(dt.datetime(2018, 7, day, 23, 59), *line) for day, (b, g) in days.items() for line in [bad] * b + [good] * g]
    records = spark.createDataFrame(rows, "timestamp timestamp, " + ", ".join(f"{c} string" for c in upkeep.LISTING_FIELDS))
    found = {(r["day"].day, r["column_name"]): tuple(r)[2:] for r in upkeep.dirty_days(records.repartition(4)).collect()}
    assert len(found) == 13 * len(days)
    assert found[1, "rating"] == (50, 1, None, False) and found[2, "rating"] == (50, 1, 0.02, False)
    assert found[10, "rating"] == (50, 20, 0.0, True) and found[10, "app"] == (50, 0, 0.0, False)
    assert found[19, "rating"] == (50, 50, None, False)


def test_feed_days_sum_to_all_records(spark):
    tables = table_dir("odd")
    rows = upkeep.flag_dirty_feed_days(spark, tables).collect()
    total = feeds.landed_listings(spark, tables).count() + feeds.feed_messages(spark, tables).count()
    assert sum(r["records"] for r in rows if r["column_name"] == "app") == total
    assert sum(r["flagged"] for r in rows) < len(rows) / 5
