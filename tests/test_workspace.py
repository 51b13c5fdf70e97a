"""Run folders and model saving never reuse or replace an existing path."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler

from tabfeed.models.regression import save_model
from tabfeed.workspace import run_folder, work_dir


def test_run_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    base = work_dir(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_saving_a_model_refuses_an_existing_path(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    model = Pipeline(stages=[VectorAssembler(inputCols=["x", "y"], outputCol="v")]).fit(df)
    target = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    save_model(model, target)
    with pytest.raises(Exception):
        save_model(model, target)
