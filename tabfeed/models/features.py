"""Feature stages: numeric assembly and scaling, category indexing and indicator vectors.

These are Spark ML stages, so fitting them is a distributed aggregation (ranges, level
counts) and applying them is a per-row projection that ships with the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, StringIndexer, VectorAssembler


def assemble_numeric(cols: Sequence[str], output: str = "numeric") -> VectorAssembler:
    """Pack numeric columns into one vector. Null or NaN input is an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="error")


def min_max_scale(input_col: str = "numeric", output: str = "numeric_scaled") -> MinMaxScaler:
    """Rescale each vector entry by the fitted range: ``(x - min) / (max - min)``.

    A constant entry maps to 0.5, and new data is not clipped to [0, 1].
    """
    return MinMaxScaler(inputCol=input_col, outputCol=output, min=0.0, max=1.0)


def index_categories(cols: Sequence[str], outputs: Sequence[str] | None = None) -> StringIndexer:
    """Number each column's levels 0.. by falling frequency, ties alphabetically.

    Values not seen when fitting, and nulls, get the next index ``n``.
    """
    outputs = list(outputs) if outputs is not None else [f"{c}_index" for c in cols]
    return StringIndexer(inputCols=list(cols), outputCols=outputs,
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def one_hot_encode(inputs: Sequence[str], outputs: Sequence[str] | None = None) -> OneHotEncoder:
    """Indicator vectors for category indices.

    The dropped last slot is the unseen-value bucket of ``index_categories``, so a vector
    has one entry per fitted level and an unseen value is all zeros.
    """
    outputs = list(outputs) if outputs is not None else [f"{c}_vector" for c in inputs]
    return OneHotEncoder(inputCols=list(inputs), outputCols=outputs, dropLast=True,
                         handleInvalid="error")


def concat_features(inputs: Sequence[str], output: str = "features") -> VectorAssembler:
    """Concatenate vector and numeric columns, in order, into the feature vector."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output)


def index_label(col: str, output: str = "label") -> StringIndexer:
    """Index a categorical label column (for classification; a continuous label stays as is)."""
    return StringIndexer(inputCol=col, outputCol=output, handleInvalid="error")


def feature_pipeline(numeric: Sequence[str], categorical: Sequence[str],
                     output: str = "features") -> Pipeline:
    """Numeric columns scaled to [0, 1], then one indicator vector per categorical column.

    The feature vector is the scaled numerics followed by each categorical's indicators,
    in the given order. Fit it on training rows only.
    """
    index_cols = [f"{c}_index" for c in categorical]
    vector_cols = [f"{c}_vector" for c in categorical]
    return Pipeline(stages=[
        assemble_numeric(numeric, "numeric"),
        min_max_scale("numeric", "numeric_scaled"),
        index_categories(categorical, index_cols),
        one_hot_encode(index_cols, vector_cols),
        concat_features(["numeric_scaled", *vector_cols], output),
    ])


def feature_names(feature_model, numeric: Sequence[str], categorical: Sequence[str]) -> list[str]:
    """Names of the feature vector's entries for a fitted ``feature_pipeline``."""
    from pyspark.ml.feature import StringIndexerModel

    indexer = next(s for s in feature_model.stages if isinstance(s, StringIndexerModel))
    names = [f"{c}_scaled" for c in numeric]
    for c, labels in zip(categorical, indexer.labelsArray):
        names += [f"{c}={level}" for level in labels]
    return names
