"""Properties of the split, the feature stages and the rating models on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfeed.plans import modeling
from tests.conftest import table_dir


@pytest.fixture(scope="module")
def tables():
    return table_dir("sf0.01")


@pytest.fixture(scope="module")
def split_pdf(spark, tables):
    return modeling.split_listings(spark, tables).toPandas()


def _rmse(a, b) -> float:
    a, b = np.asarray(a, float), np.asarray(b, float)
    return float(np.sqrt(np.mean((a - b) ** 2)))


def _mean_baseline(pdf):
    train = pdf[pdf.split == "train"]
    return {s: _rmse(g.rating, train.rating.mean()) for s, g in pdf.groupby("split")}


def test_split_is_keyed_and_independent_of_partitioning(spark, tables, split_pdf):
    assert split_pdf.groupby("app").split.nunique().max() == 1
    again = modeling.split_rows(modeling.clean_listings(spark, tables).repartition(7, "rating"))
    counts = dict(again.groupBy("split").count().collect())
    assert counts == split_pdf.split.value_counts().to_dict()
    share = (split_pdf.split == "train").mean()
    assert 0.6 < share < 0.8


def test_feature_vectors_layout(spark, tables):
    idx = modeling.category_indices(spark, tables).toPandas()
    n_cat = (idx.feature == "category").sum()
    n_cr = (idx.feature == "content_rating").sum()
    fv = modeling.listing_feature_vectors(spark, tables).toPandas()
    lengths = fv.features.map(len)
    assert (lengths == 5 + n_cat + n_cr).all()
    train = np.vstack(fv[fv.split == "train"].features.to_numpy())
    assert np.isfinite(np.vstack(fv.features.to_numpy())).all()
    assert train[:, :5].min() >= 0.0 and train[:, :5].max() <= 1.0


def test_category_indices_follow_training_frequency(spark, tables, split_pdf):
    idx = modeling.category_indices(spark, tables).toPandas()
    train = split_pdf[split_pdf.split == "train"]
    for feature in ("category", "content_rating"):
        counts = train[feature].value_counts()
        order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        got = idx[idx.feature == feature].sort_values("index")
        assert list(got.level) == [k for k, _ in order]
        assert list(got.level_count) == [v for _, v in order]
        assert list(got["index"]) == list(range(len(order)))


def test_one_hot_has_one_indicator_per_training_row(spark, tables):
    oh = modeling.category_one_hot(spark, tables).toPandas()
    train = oh[oh.split == "train"]
    assert (train.category_vector.map(sum) == 1.0).all()
    assert (train.content_rating_vector.map(sum) == 1.0).all()


def test_linear_fit_reaches_least_squares_minimum(spark, tables):
    fv = modeling.listing_feature_vectors(spark, tables).toPandas()
    train = fv[fv.split == "train"]
    x = np.vstack(train.features.to_numpy())
    x = np.hstack([np.ones((len(x), 1)), x])
    coef, *_ = np.linalg.lstsq(x, train.label.to_numpy(), rcond=None)
    floor = _rmse(train.label, x @ coef)
    pred = modeling.fit_linear_rating_model(spark, tables).toPandas()
    fitted = pred[pred.split == "train"]
    assert _rmse(fitted.rating, fitted.prediction) <= floor * 1.01


def test_tree_laws(spark, tables, split_pdf):
    pred = modeling.fit_rating_tree(spark, tables).toPandas()
    train = pred[pred.split == "train"]
    assert pred.prediction.nunique() <= 32
    assert pred.prediction.between(train.rating.min(), train.rating.max()).all()
    assert _rmse(train.rating, train.prediction) < _mean_baseline(split_pdf)["train"]


def test_forest_laws_and_reproducibility(spark, tables, split_pdf):
    first = modeling.fit_rating_forest(spark, tables).toPandas()
    second = modeling.fit_rating_forest(spark, tables).toPandas()
    key = ["app", "split", "rating", "prediction"]
    assert first.sort_values(key).prediction.tolist() == second.sort_values(key).prediction.tolist()
    train = first[first.split == "train"]
    test = first[first.split == "test"]
    assert first.prediction.between(train.rating.min(), train.rating.max()).all()
    assert _rmse(test.rating, test.prediction) < _mean_baseline(split_pdf)["test"]


def test_tuning_picks_lowest_mean_error(spark, tables):
    table = modeling.tune_tree_depth(spark, tables).toPandas()
    assert sorted(table.max_depth) == [1, 6, 10]
    assert table.chosen.sum() == 1
    best = table.sort_values(["mean_rmse", "max_depth"]).iloc[0]
    assert bool(table[table.max_depth == best.max_depth].chosen.iloc[0])


def test_compare_models_laws(spark, tables, split_pdf):
    table = modeling.compare_rating_models(spark, tables).toPandas()
    assert len(table) == 8
    assert set(table.model) == {"linear", "tree", "tuned_tree", "forest"}
    baseline = _mean_baseline(split_pdf)
    rows = split_pdf.split.value_counts().to_dict()
    for _, r in table.iterrows():
        assert r["rows"] == rows[r["split"]]
        if r["split"] == "test":
            assert r["rmse"] < baseline["test"]


def counted_listings(spark, split_pdf):
    """Cleaned listings, and a counter of how often one of their rows was computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.createDataFrame(split_pdf.drop(columns="split").head(2000))
    return rows.mapInPandas(count, rows.schema), seen


def test_models_and_errors_share_one_pass_over_the_listings(spark, split_pdf):
    listings, seen = counted_listings(spark, split_pdf)
    assert modeling.compare_models(listings).count() == 8
    assert seen.value == 2000


def test_choosing_the_best_model_takes_one_pass_over_the_listings(spark, split_pdf):
    listings, seen = counted_listings(spark, split_pdf)
    unrated = spark.createDataFrame(split_pdf.drop(columns=["split", "rating"]).head(50))
    rows = modeling.predicted_by_best(listings, unrated).select("model", "prediction").collect()
    assert len(rows) == 50 and len({r["model"] for r in rows}) == 1
    assert all(1 <= r["prediction"] <= 6 for r in rows)
    assert seen.value == 2000


def test_category_mean_baseline(spark, tables, split_pdf):
    got = {r["split"]: (r["rows"], r["rmse"])
           for r in modeling.category_mean_baseline_rmse(spark, tables).collect()}
    train = split_pdf[split_pdf.split == "train"]
    means = train.groupby("category").rating.mean()
    pred = split_pdf.category.map(means).fillna(train.rating.mean())
    for s in ("train", "test"):
        m = split_pdf.split == s
        assert got[s][0] == m.sum()
        assert got[s][1] == pytest.approx(_rmse(split_pdf.rating[m], pred[m]), rel=1e-9)


def test_saved_model_scores_exactly_as_fitted(spark, tables):
    df = modeling.save_and_reload_rating_model(spark, tables)
    assert df.where(F.col("prediction") != F.col("reloaded_prediction")).count() == 0
    assert df.count() > 0


def test_linear_rmse_by_category_adds_up(spark, tables, split_pdf):
    table = modeling.linear_rmse_by_category(spark, tables).toPandas()
    assert table.test_rows.sum() == (split_pdf.split == "test").sum()


def test_coefficients_and_importances_name_every_feature(spark, tables):
    coef = modeling.linear_model_coefficients(spark, tables).toPandas()
    imp = modeling.forest_feature_importances(spark, tables).toPandas()
    assert coef.feature.iloc[0] == "intercept"
    assert len(coef) == len(imp) + 1
    assert imp.importance.sum() == pytest.approx(1.0)


def test_label_index_follows_frequency(spark):
    from tabfeed.models.features import index_label

    df = spark.createDataFrame([("b",), ("a",), ("b",)], "kind string")
    rows = index_label("kind").fit(df).transform(df).collect()
    assert {r["kind"]: r["label"] for r in rows} == {"b": 0.0, "a": 1.0}


def test_scaling_follows_its_formula(spark):
    from pyspark.ml.functions import vector_to_array

    from tabfeed.models.features import assemble_numeric, min_max_scale

    train = spark.createDataFrame([(2.0, 7.0), (6.0, 7.0)], "x double, same double")
    new = spark.createDataFrame([(3.0, 7.0), (10.0, 7.0)], "x double, same double")
    vectors = assemble_numeric(["x", "same"], "numeric")
    scaler = min_max_scale().fit(vectors.transform(train))
    got = scaler.transform(vectors.transform(new)).select(vector_to_array("numeric_scaled").alias("v"))
    assert sorted(r["v"] for r in got.collect()) == [[0.25, 0.5], [2.0, 0.5]]
