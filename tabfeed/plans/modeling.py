"""Rating models for listings: split, features, fits, tuning, comparison and persistence.

The label is the cleaned rating; features are the five numeric fields scaled to the
training range followed by indicator vectors of category and content rating. Rows are
split 70/30 by a hash of the app name, so an app never straddles the split, and every
fitted stage sees training rows only.

Training frames are persisted while several fits read them and released afterwards.
Scoring is a per-row projection, so the returned frames stay lazy and distributed.
"""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tabfeed.functions.times import utc_date
from tabfeed.models import features as FE
from tabfeed.models import regression as R
from tabfeed.models.split import assign_folds, keyed_split
from tabfeed.operators.clean import evaluate_once
from tabfeed.plans import listings as L
from tabfeed.plans.feeds import clean_listings, timed_feeds, union_raw_feeds
from tabfeed.schema import LABEL, LISTING_FIELDS, MODEL_CATEGORICAL, MODEL_NUMERIC
from tabfeed.sources.files import child_names, write_table
from tabfeed.workspace import run_folder

SPLIT_SEED = 42          # seed of the keyed train/test split
TRAIN_FRACTION = 0.7
FOLD_SEED = 7            # seed of the keyed cross-validation folds
FOLDS = 2
TUNED_DEPTHS = (1, 6, 10)
MODEL_SEED = 42          # seed of tree and forest fitting


def split_rows(df: DataFrame) -> DataFrame:
    """Tag cleaned listings ``train`` / ``test`` by the seeded hash of the app name."""
    return keyed_split(df, "app", TRAIN_FRACTION, SPLIT_SEED)


def training(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def split_listings(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned listings with their ``split``, repeats kept."""
    return split_rows(clean_listings(spark, base))


def feature_stages() -> Pipeline:
    return FE.feature_pipeline(MODEL_NUMERIC, MODEL_CATEGORICAL, "features")


def fit_features(split_df: DataFrame) -> PipelineModel:
    """Fit the feature stages on the training rows of a split table (one pass per stage)."""
    return feature_stages().fit(training(split_df))


def scaled_numeric_features(spark: SparkSession, base: str) -> DataFrame:
    """The five numeric features rescaled to the training range, for every listing."""
    split_df = split_listings(spark, base)
    scaled = fit_features(split_df).transform(split_df)
    arr = vector_to_array(F.col("numeric_scaled"))
    return scaled.select("app", "split",
                         *[arr[i].alias(f"{c}_scaled") for i, c in enumerate(MODEL_NUMERIC)])


def category_indices(spark: SparkSession, base: str) -> DataFrame:
    """Training levels of category and content rating, numbered by falling frequency.

    The numbering is the fitted indexer's own; the level counts come from one grouped
    aggregation of the training rows.
    """
    split_df = split_listings(spark, base)
    train = training(split_df)
    indexer = FE.index_categories(MODEL_CATEGORICAL).fit(train)
    numbering = spark.createDataFrame(
        [(feature, level, i)
         for feature, labels in zip(MODEL_CATEGORICAL, indexer.labelsArray)
         for i, level in enumerate(labels)],
        StructType([StructField("feature", StringType(), False),
                    StructField("level", StringType(), False),
                    StructField("index", IntegerType(), False)]),
    )
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in MODEL_CATEGORICAL
    ])).alias("fl")).select("fl.feature", "fl.level")
    counts = stacked.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("level_count"))
    return counts.join(numbering, ["feature", "level"]).select(
        "feature", "level", "level_count", "index")


def category_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Indicator vectors of category and content rating over the training levels."""
    split_df = split_listings(spark, base)
    encoded = fit_features(split_df).transform(split_df)
    return encoded.select(
        "app", "split",
        *[vector_to_array(F.col(f"{c}_vector")).alias(f"{c}_vector") for c in MODEL_CATEGORICAL],
    )


def listing_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Label and assembled feature vector of every cleaned listing."""
    split_df = split_listings(spark, base)
    featurized = fit_features(split_df).transform(split_df)
    return featurized.select("app", "split", F.col(LABEL).alias("label"),
                             vector_to_array(F.col("features")).alias("features"))


# ---------------------------------------------------------------- fitting

def training_partitions(rows: int) -> int:
    """Number of partitions for so many training rows: up to 64 small ones, then large ones."""
    return max(1, min(64, -(-rows // 20_000)), -(-rows // 2_000_000))


@contextmanager
def training_rows(split_df: DataFrame):
    """The training rows with their cross-validation fold, persisted while models are fitted.

    Feature stages, regressors and every cross-validation fold read this one copy instead
    of re-parsing the feeds; it is released on exit. Lost blocks are recomputed from the
    scan, so a lost executor only costs time.
    """
    train = assign_folds(training(split_df), "app", FOLDS, FOLD_SEED).select(
        LABEL, *MODEL_NUMERIC, *MODEL_CATEGORICAL, "fold")
    # Seeded sampling follows partitions and row order, so both must depend on the rows alone.
    # Equal rows are counted and then numbered, so that many of them spread over partitions.
    counted = train.groupBy(*train.columns).agg(F.count(F.lit(1)).alias("_n")).persist(StorageLevel.MEMORY_AND_DISK)
    parts = training_partitions(counted.agg(F.sum("_n")).first()[0] or 0)
    dealt = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_n"))).drop("_n").repartition(
        parts, *train.columns, "_copy")
    train = dealt.sortWithinPartitions(*train.columns, "_copy").drop("_copy").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train.count()  # from here on the dealt rows are kept, and the counted ones can make room
        counted.unpersist()
        yield train
    finally:
        train.unpersist()
        counted.unpersist()


class FittedModels:
    """The feature stages and the chosen regressors, fitted on persisted training rows.

    The depth of ``tuned_tree`` is chosen first. All regressors then share one copy of the features.
    """

    def __init__(self, train: DataFrame, which=("linear", "tree", "forest")):
        estimators = {
            "linear": R.linear(LABEL),
            "tree": R.tree(LABEL, seed=MODEL_SEED),
            "forest": R.forest(LABEL, seed=MODEL_SEED),
        }
        if "tuned_tree" in which:
            depth = R.best_value(TUNED_DEPTHS, R.mean_errors(train, **TUNING))
            estimators["tuned_tree"] = tree_of_depth(depth)
        self.features = feature_stages().fit(train)
        featurized = self.features.transform(train).select("features", LABEL)
        featurized = featurized.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.models = {name: estimators[name].fit(featurized) for name in which}
        finally:
            featurized.unpersist()

    def pipeline(self, name: str) -> PipelineModel:
        """Feature stages and one regressor as a single fitted pipeline."""
        return PipelineModel(stages=[*self.features.stages, self.models[name]])


def fit_models(split_df: DataFrame, which=("linear", "tree", "forest")) -> FittedModels:
    """Fit the feature stages and the chosen regressors on a split table's training rows."""
    with training_rows(split_df) as train:
        return FittedModels(train, which)


def _predictions(model: PipelineModel, split_df: DataFrame) -> DataFrame:
    return model.transform(split_df).select("app", "split", LABEL, "prediction")


def fit_linear_rating_model(spark: SparkSession, base: str) -> DataFrame:
    """Unpenalised least squares fitted on training rows; predictions for every listing."""
    split_df = split_listings(spark, base)
    return _predictions(fit_models(split_df, ("linear",)).pipeline("linear"), split_df)


def fit_rating_tree(spark: SparkSession, base: str) -> DataFrame:
    """Depth-5 regression tree fitted on training rows; predictions for every listing."""
    split_df = split_listings(spark, base)
    return _predictions(fit_models(split_df, ("tree",)).pipeline("tree"), split_df)


def fit_rating_forest(spark: SparkSession, base: str) -> DataFrame:
    """20-tree random forest fitted on training rows; predictions for every listing."""
    split_df = split_listings(spark, base)
    return _predictions(fit_models(split_df, ("forest",)).pipeline("forest"), split_df)


def tree_of_depth(depth: int) -> R.DecisionTreeRegressor:
    return R.tree(LABEL, max_depth=depth, seed=MODEL_SEED)


#: How the tree depth is cross-validated over the keyed folds. Trees are fitted one after the other,
#: as each fit keeps its own copy of the rows.
TUNING = {"feature_stages": lambda: feature_stages().getStages(), "make_estimator": tree_of_depth,
          "values": TUNED_DEPTHS, "label": LABEL, "fold_col": "fold", "folds": FOLDS, "parallelism": 1}


def tune_depth(train: DataFrame) -> R.Tuned:
    """Cross-validate the tree depth over the keyed folds of persisted training rows.

    Each fold fits the whole feature chain on the other fold and a tree per depth; the
    best depth is refitted, features included, on all training rows.
    """
    return R.tune_with_shared_features(train, **TUNING)


def _depth_table(spark: SparkSession, depths, metrics) -> DataFrame:
    best = min(range(len(depths)), key=lambda i: (metrics[i], depths[i]))
    rows = [(int(d), float(m), i == best) for i, (d, m) in enumerate(zip(depths, metrics))]
    return spark.createDataFrame(rows, "max_depth int, mean_rmse double, chosen boolean")


def tune_tree_depth(spark: SparkSession, base: str) -> DataFrame:
    """Mean two-fold RMSE of trees of depth 1, 6 and 10, and the chosen depth."""
    with training_rows(split_listings(spark, base)) as train:
        tuned = tune_depth(train)
    return _depth_table(spark, TUNED_DEPTHS, tuned.means)


RATING_MODELS = ("linear", "tree", "tuned_tree", "forest")


def candidate_errors(split_df: DataFrame, fitted: FittedModels) -> DataFrame:
    """Rows and RMSE per model and split.

    The four models score every row in one chained projection over a single scan, from features
    that are made once; the predictions are then unpivoted and reduced to 8 rows by one aggregation.
    """
    scored = fitted.features.transform(split_df).select("split", LABEL, "features")
    for name in RATING_MODELS:
        scored = fitted.models[name].transform(scored) \
            .withColumnRenamed("prediction", f"p_{name}")
    long = scored.select("split", LABEL, F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(f"p_{m}").alias("prediction"))
        for m in RATING_MODELS])))
    return R.regression_error(long, LABEL, by=["model", "split"]).select(
        "model", "split", "rows", "rmse")


def fit_candidates(listings: DataFrame) -> tuple[FittedModels, DataFrame]:
    """The four rating models, fitted on the training rows of cleaned ``listings``, and their errors.

    The columns that models read are stored first, so the feeds are cleaned once for both.
    """
    split_df = write_table(
        split_rows(listings).select("app", LABEL, *MODEL_NUMERIC, *MODEL_CATEGORICAL, "split"),
        run_folder(listings.sparkSession, "model-rows"))
    with training_rows(split_df) as train:
        fitted = FittedModels(train, RATING_MODELS)
    return fitted, candidate_errors(split_df, fitted)


def compare_models(listings: DataFrame) -> DataFrame:
    """Training and test RMSE of the linear model, tree, tuned tree and forest.

    ``listings`` are cleaned listings. They are split by app; feature stages and models are
    fitted on training rows only.
    """
    return fit_candidates(listings)[1]


def compare_rating_models(spark: SparkSession, base: str) -> DataFrame:
    """Training and test RMSE of the four rating models on the cleaned feeds."""
    return compare_models(clean_listings(spark, base))


def predicted_by_best(listings: DataFrame, unrated: DataFrame) -> DataFrame:
    """``unrated`` rows with the ``prediction`` and name of the rating ``model`` with the lowest test error.

    The four compared models are fitted on cleaned ``listings``; ties go to the first in
    ``RATING_MODELS``. Categories and content ratings unseen in training are scored by the other
    features.
    """
    fitted, errors = fit_candidates(listings)
    rmse = {r["model"]: r["rmse"] for r in errors.where(F.col("split") == "test").collect()}
    best = min(RATING_MODELS, key=lambda m: rmse.get(m, float("inf")))
    return fitted.pipeline(best).transform(unrated).withColumn("model", F.lit(best))


def predict_missing_ratings(spark: SparkSession, base: str) -> DataFrame:
    """A predicted rating for every raw record that cleaning drops for its rating alone."""
    typed = evaluate_once(L.apply_rules(union_raw_feeds(spark, base)))
    unrated = typed.where(L.failed_columns(typed) == F.array(F.lit(LABEL)))
    return predicted_by_best(clean_listings(spark, base), unrated).select(
        "source", "app", "category", *MODEL_NUMERIC, "content_rating", "model", "prediction")


def category_mean_baseline_rmse(spark: SparkSession, base: str) -> DataFrame:
    """RMSE of predicting each row's training mean rating for its category.

    Categories without training rows fall back to the overall training mean. The feeds are
    read once: a row's error depends only on its split, category and rating, so means and
    errors come from the counts of those, a table that stays small as the feeds grow.
    """
    counts = split_listings(spark, base).groupBy("split", "category", LABEL).agg(
        F.count(F.lit(1)).alias("n"))

    def train_mean(window: Window) -> Column:
        known = F.when(F.col("split") == "train", F.col("n"))
        return F.sum(known * F.col(LABEL)).over(window) / F.sum(known).over(window)

    scored = counts.withColumn("prediction", F.coalesce(
        train_mean(Window.partitionBy("category")), train_mean(Window.partitionBy())))
    squares = F.sum(F.col("n") * F.pow(F.col(LABEL) - F.col("prediction"), 2))
    return scored.groupBy("split").agg(
        F.sum("n").alias("rows"), F.sqrt(squares / F.sum("n")).alias("rmse"))


def linear_rmse_by_category(spark: SparkSession, base: str) -> DataFrame:
    """The linear model's test RMSE per category."""
    split_df = split_listings(spark, base)
    fitted = fit_models(split_df, ("linear",))
    scored = fitted.pipeline("linear").transform(split_df.where(F.col("split") == "test"))
    return R.regression_error(scored, LABEL, by=["category"]).select(
        "category", F.col("rows").alias("test_rows"), "rmse")


def linear_model_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """The fitted linear model's intercept and one coefficient per named feature."""
    fitted = fit_models(split_listings(spark, base), ("linear",))
    model = fitted.models["linear"]
    names = FE.feature_names(fitted.features, MODEL_NUMERIC, MODEL_CATEGORICAL)
    rows = [("intercept", float(model.intercept))]
    rows += [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def forest_feature_importances(spark: SparkSession, base: str) -> DataFrame:
    """Share of the forest's variance reduction owed to each named feature (sums to 1)."""
    fitted = fit_models(split_listings(spark, base), ("forest",))
    model = fitted.models["forest"]
    names = FE.feature_names(fitted.features, MODEL_NUMERIC, MODEL_CATEGORICAL)
    imp = model.featureImportances.toArray()
    rows = [(n, float(v)) for n, v in zip(names, imp)]
    return spark.createDataFrame(rows, "feature string, importance double")


def save_linear_model(split_df: DataFrame, path: str) -> PipelineModel:
    """Fit the linear rating model with its feature stages on training rows and save it."""
    model = fit_models(split_df, ("linear",)).pipeline("linear")
    R.save_model(model, path)
    return model


def save_reference_model(listings: DataFrame, path: str) -> None:
    """Fit the linear rating model on all ``listings`` and save it with what to judge it by.

    The saved pipeline also adds ``mean_rating``, the mean rating it was fitted on.
    """
    everything = listings.withColumn("split", F.lit("train"))
    model = fit_models(everything, ("linear",)).pipeline("linear")
    mean = everything.agg(F.avg(LABEL)).first()[0]
    baseline = SQLTransformer(statement=f"SELECT *, {mean!r}D AS mean_rating FROM __THIS__")
    R.save_model(PipelineModel(stages=[*model.stages, baseline]), path)


def unseen_levels(model: PipelineModel) -> Column:
    """Whether a scored row has a category or content rating that ``model`` never saw."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    return reduce(Column.__or__, [
        F.col(f"{c}_index") >= len(labels) for c, labels in zip(MODEL_CATEGORICAL, indexer.labelsArray)])


# ---------------------------------------------------------------- monthly retraining

def serve(spark: SparkSession, models: str, name: str) -> None:
    """Let the saved model ``<models>/<name>`` serve from now on.

    Each change is a small table of its own, which readers follow once it is complete, so they
    always find one whole model: the old or the new one.
    """
    turn = 1 + max((int(n) for n in child_names(spark, f"{models}/serving")), default=0)
    spark.createDataFrame([(name,)], "name string").coalesce(1).write.parquet(f"{models}/serving/{turn}")


def serving_model(spark: SparkSession, models: str) -> str | None:
    """Name of the model that serves, None before the first."""
    for turn in sorted((int(n) for n in child_names(spark, f"{models}/serving")), reverse=True):
        if "_SUCCESS" in child_names(spark, f"{models}/serving/{turn}"):
            return spark.read.schema("name string").parquet(f"{models}/serving/{turn}").first()["name"]
    return None


def compare_on_month(rows: DataFrame, serving: PipelineModel, new: PipelineModel) -> Row:
    """``scored`` rows and both models' RMSE, over rows whose levels the serving model knows."""
    known = serving.transform(rows).where(~unseen_levels(serving)).select(
        *LISTING_FIELDS, F.col("prediction").alias("_serving"))

    def rmse(prediction: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col(prediction), 2)))

    return new.transform(known).agg(F.count(F.lit(1)).alias("scored"), rmse("_serving").alias("serving_rmse"),
                                    rmse("prediction").alias("new_rmse")).first()


def retrain_monthly(listings: DataFrame, models: str) -> DataFrame:
    """Refit the linear rating model before each month; it serves once it beats the serving one.

    ``listings`` are cleaned listings with their ``month`` (a date), stored by month. Every model is
    fitted on all earlier months and saved under ``models``, and both predict the month's own rows. Returns a
    row per month after the first: ``month``, ``training_rows``, ``serving_month`` (the month before
    which the serving model was fitted), ``scored``, ``serving_rmse``, ``new_rmse`` and ``promoted``.
    """
    spark = listings.sparkSession
    sizes = sorted(map(tuple, listings.groupBy("month").count().collect()))
    found, earlier = [], 0
    for at, (month, rows) in enumerate(sizes):
        if at:
            before = listings.where(F.col("month") < F.lit(month)).withColumn("split", F.lit("train"))
            R.save_model(fit_models(before, ("linear",)).pipeline("linear"), f"{models}/{month}")
            if serving_model(spark, models) is None:
                serve(spark, models, str(month))
            serving = serving_model(spark, models)
            scored, old, new = compare_on_month(
                listings.where(F.col("month") == F.lit(month)),
                R.load_model(f"{models}/{serving}"), R.load_model(f"{models}/{month}"))
            promoted = new is not None and serving != str(month) and new < old
            if promoted:
                serve(spark, models, str(month))
            found.append((month, earlier, date.fromisoformat(serving), scored, old, new, promoted))
        earlier += rows
    return spark.createDataFrame(found, "month date, training_rows long, serving_month date, scored long, "
                                        "serving_rmse double, new_rmse double, promoted boolean")


def retrain_and_promote_model(spark: SparkSession, base: str) -> DataFrame:
    """Monthly retraining on the landed listings and messages, and which new models came to serve."""
    run = run_folder(spark, "retrain_and_promote_model")
    month = F.trunc(utc_date("timestamp"), "month")
    cleaned = L.clean(timed_feeds(spark, base)).select(*LISTING_FIELDS, month.alias("month"))
    return retrain_monthly(write_table(cleaned, f"{run}/listings", ["month"]), f"{run}/models")


def save_and_reload_rating_model(spark: SparkSession, base: str) -> DataFrame:
    """Score test rows with the fitted linear model and with a copy reloaded from disk.

    The copy is loaded through a fresh session. Both predictions are computed in the same
    pass over the test rows.
    """
    split_df = split_listings(spark, base)
    path = run_folder(spark, "linear_rating_model")
    model = save_linear_model(split_df, path)
    reloaded = R.load_model(path, spark.newSession())
    test = split_df.where(F.col("split") == "test").select(*LISTING_FIELDS)
    first = model.transform(test).select(*LISTING_FIELDS, F.col("prediction").alias("_first"))
    both = reloaded.transform(first)
    return both.select("app", LABEL, F.col("_first").alias("prediction"),
                       F.col("prediction").alias("reloaded_prediction"))

