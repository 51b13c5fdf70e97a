"""Listing history and monthly retraining against plain recomputation. All records are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabfeed.functions.times import utc_date
from tabfeed.plans import listings as L, modeling
from tabfeed.plans.feeds import timed_feeds
from tabfeed.schema import LABEL, LISTING_FIELDS
from tabfeed.streaming.history import arrival_days, daily_states, read_history, take_in, valid_on
from tests.conftest import table_dir

START = dt.datetime(2018, 5, 1)


def plain_versions(records):
    """Versions of (key, time, state) records by a loop over each key's days."""
    latest = defaultdict(dict)
    for key, time, *state in records:
        day = time.date()
        latest[key][day] = max(latest[key].get(day, (time, *state)), (time, *state))
    found = []
    for key, days in latest.items():
        begun = []
        for day in sorted(days):
            if not begun or begun[-1][1] != days[day][1:]:
                begun.append((day, days[day][1:]))
        ends = [day for day, _ in begun[1:]] + [None]
        found += [(key, *state, day, end) for (day, state), end in zip(begun, ends)]
    return sorted(found, key=repr)


def test_arrivals_in_any_order_give_the_history_of_one_build(spark, tmp_path):
    rng = random.Random(3)
    records = [(rng.choice(["busy"] * 9 + [f"app {i}" for i in range(9)]),
                START + dt.timedelta(days=rng.randrange(12), hours=rng.randrange(3)),
                rng.choice("ab"), float(rng.randrange(2))) for _ in range(300)]
    schema = "app string, timestamp timestamp, category string, price double"
    batches = [records[at:at + 50] for at in range(0, 300, 50)]
    states = daily_states(spark.createDataFrame([], schema), ["app"], ["category", "price"]).schema
    path = f"{tmp_path}/history"
    assert read_history(spark, path, states, ["app"]).count() == 0
    for n, batch in enumerate([*batches, batches[2], []]):  # one is taken in again, one is empty
        take_in(spark.createDataFrame(batch, schema).coalesce(2), path, n, ["app"], ["category", "price"], merge_every=3)
    history = read_history(spark, path, states, ["app"])
    assert sorted(map(tuple, history.collect()), key=repr) == plain_versions(records)
    # A batch that is still being written, without its success mark, is not read.
    half = tmp_path / "history" / "batch_id=8" / "attempt=half"
    daily_states(spark.createDataFrame([("new", START, "a", 0.0)], schema), ["app"], ["category", "price"]).write.parquet(str(half))
    (half / "_SUCCESS").unlink()
    assert read_history(spark, path, states, ["app"]).where("app = 'new'").count() == 0
    day = START.date() + dt.timedelta(days=5)
    held = {r["app"]: r["valid_from"] for r in valid_on(history, day).collect()}
    assert held == {r[0]: r[3] for r in plain_versions(records) if r[3] <= day and (r[4] is None or r[4] > day)}


def test_a_late_message_arrives_on_the_day_reached_before_it(spark):
    times = [(0, 1, 0), (0, 2, 1), (0, 3, 0), (0, 4, 3), (1, 1, 2), (1, 2, 0)]
    rows = [("listings", p, o, START + dt.timedelta(days=d)) for p, o, d in times]
    found = arrival_days(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp"))
    assert {(r["partition"], r["offset"]): (r["arrived"] - START.date()).days for r in found.collect()} == {
        (0, 1): 0, (0, 2): 1, (0, 3): 1, (0, 4): 3, (1, 1): 2, (1, 2): 2}


def test_monthly_retraining(spark):
    tables = table_dir("sf0.001")
    found = modeling.retrain_and_promote_model(spark, tables).orderBy("month").collect()
    rows = L.clean(timed_feeds(spark, tables)).withColumn("month", F.trunc(utc_date("timestamp"), "month"))
    rows = rows.select(*LISTING_FIELDS, "month").cache()
    months = sorted(r["month"] for r in rows.select("month").distinct().collect())
    assert [r["month"] for r in found] == months[1:]
    serving = months[1]
    for r in found:
        assert r["serving_month"] == serving
        assert r["training_rows"] == rows.where(F.col("month") < F.lit(r["month"])).count()
        assert r["promoted"] == (serving != r["month"] and r["new_rmse"] < r["serving_rmse"])
        serving = r["month"] if r["promoted"] else serving
    # The last month again, with models fitted anew.
    last = found[-1]
    month = rows.where(F.col("month") == F.lit(last["month"]))
    seen = rows.where(F.col("month") < F.lit(last["serving_month"]))
    for c in ("category", "content_rating"):
        month = month.join(seen.select(c).distinct(), c, "left_semi")
    assert last["scored"] == month.count()
    for before, rmse in ((last["serving_month"], last["serving_rmse"]), (last["month"], last["new_rmse"])):
        train = rows.where(F.col("month") < F.lit(before)).withColumn("split", F.lit("train"))
        scored = modeling.fit_models(train, ("linear",)).pipeline("linear").transform(month)
        errors = [(r[LABEL] - r["prediction"]) ** 2 for r in scored.select(LABEL, "prediction").collect()]
        assert rmse == pytest.approx((sum(errors) / len(errors)) ** 0.5)
    rows.unpersist()


def test_only_complete_models_serve(spark, tmp_path):
    models = str(tmp_path)
    assert modeling.serving_model(spark, models) is None
    for name in ("may", "june"):
        modeling.serve(spark, models, name)
        assert modeling.serving_model(spark, models) == name
    (tmp_path / "serving" / "3").mkdir()
    assert modeling.serving_model(spark, models) == "june"
    modeling.serve(spark, models, "july")
    assert modeling.serving_model(spark, models) == "july"
