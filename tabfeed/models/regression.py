"""Regressors, scoring, error measures, tuning and model persistence.

All fitting is Spark ML: the data stay distributed and only sufficient statistics (Gram
matrices, split histograms) reach the driver. Every random choice takes a seed.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def linear(label: str, features: str = "features", max_iter: int = 100) -> LinearRegression:
    """Least squares with an intercept and no penalty."""
    return LinearRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True)


def tree(label: str, features: str = "features", max_depth: int = 5, max_bins: int = 32,
         seed: int = 42) -> DecisionTreeRegressor:
    """One regression tree: variance impurity."""
    return DecisionTreeRegressor(featuresCol=features, labelCol=label, maxDepth=max_depth,
                                 maxBins=max_bins, impurity="variance", seed=seed)


def forest(label: str, features: str = "features", num_trees: int = 20, max_depth: int = 5,
           max_bins: int = 32, seed: int = 42) -> RandomForestRegressor:
    """Bootstrapped regression trees with a random feature subset per split, averaged."""
    return RandomForestRegressor(featuresCol=features, labelCol=label, numTrees=num_trees,
                                 maxDepth=max_depth, maxBins=max_bins, impurity="variance",
                                 featureSubsetStrategy="auto", bootstrap=True, seed=seed)


def predict(model, df: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` column."""
    return model.transform(df)


def regression_error(df: DataFrame, label: str, prediction: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """Rows and root-mean-square error of ``label - prediction``, per group of ``by``."""
    err = F.col(label) - F.col(prediction)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


class Tuned:
    """Result of ``tune_with_shared_features``: mean metric per value, the best value, its model."""

    def __init__(self, values, means, best, model):
        self.values = list(values)
        self.means = list(means)
        self.best = best
        self.bestModel = model


def mean_errors(train: DataFrame, feature_stages, make_estimator, values: Sequence, label: str,
                fold_col: str, folds: int = 2, features: str = "features",
                parallelism: int | None = None) -> list[float]:
    """Cross-validated mean RMSE per value of an estimator parameter that no feature stage depends on.

    For each fold the feature stages are fitted once on the other folds, and the fold's
    featurized rows are cached while one estimator per value is fitted on them (values in
    parallel threads) and scored by RMSE on the held-out fold. This gives the same mean
    errors as cross-validating the whole pipeline per value, with the feature passes done
    once per fold instead of once per value and fold. ``feature_stages`` is a callable
    returning fresh, unfitted stages. Tree fits keep a copy of the rows each, so a lower
    ``parallelism`` needs less memory.
    """
    values = list(values)
    sums = [0.0] * len(values)
    for fold in range(folds):
        fit_rows = train.where(F.col(fold_col) != fold)
        held_rows = train.where(F.col(fold_col) == fold)
        fitted = Pipeline(stages=list(feature_stages())).fit(fit_rows)
        fit_set = fitted.transform(fit_rows).select(features, label).persist(
            StorageLevel.MEMORY_AND_DISK)
        held_set = fitted.transform(held_rows).select(features, label).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            def score(value):
                model = make_estimator(value).fit(fit_set)
                return regression_error(model.transform(held_set), label).first()["rmse"]

            with ThreadPoolExecutor(parallelism or len(values)) as pool:
                for i, rmse in enumerate(pool.map(score, values)):
                    sums[i] += float(rmse)
        finally:
            fit_set.unpersist()
            held_set.unpersist()
    return [total / folds for total in sums]


def best_value(values: Sequence, means: Sequence[float]):
    """The value with the lowest mean error, ties to the earlier one."""
    return values[min(range(len(means)), key=lambda i: (means[i], i))]


def tune_with_shared_features(train: DataFrame, feature_stages, make_estimator,
                              values: Sequence, label: str, fold_col: str, folds: int = 2,
                              features: str = "features",
                              parallelism: int | None = None) -> Tuned:
    """Choose an estimator parameter by its ``mean_errors`` and refit the best on all of ``train``.

    The feature stages are refitted too, and their rows cached, as a tree reads them once per level.
    """
    values = list(values)
    means = mean_errors(train, feature_stages, make_estimator, values, label, fold_col, folds, features, parallelism)
    best = best_value(values, means)
    fitted = Pipeline(stages=list(feature_stages())).fit(train)
    rows = fitted.transform(train).select(features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = PipelineModel(stages=[*fitted.stages, make_estimator(best).fit(rows)])
    finally:
        rows.unpersist()
    return Tuned(values, means, best, model)


def save_model(model: PipelineModel, path: str) -> str:
    """Write a fitted pipeline, feature stages included, to ``path`` (which must not exist)."""
    model.write().save(path)
    return path


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Load a fitted pipeline written by ``save_model``, optionally through a given session."""
    reader = PipelineModel.read()
    if spark is not None:
        reader = reader.session(spark)
    return reader.load(path)
