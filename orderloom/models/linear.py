"""Linear models, fitted with MLlib and scored as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, lit

from orderloom.schema import DOUBLE
from orderloom.sources.scratch import checkpoint_with_metrics

# A small L2 (ridge) penalty keeps the fit well-defined when features are constant or collinear.
REG_PARAM = 1e-3


class LinearModel(NamedTuple):
    """An intercept and a weight for each feature column. Serialised as a JSON list."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.score()))


def _prepare_training_data(
    df: DataFrame, label: Column, feature_cols: Sequence[str]
) -> tuple[DataFrame, dict]:
    return checkpoint_with_metrics(
        df.select(label.cast(DOUBLE).alias("label"), *feature_cols),
        rows=count("*"),
        mean=coalesce(avg("label"), lit(0.0)),
        varies=F.min("label") < F.max("label"),
    )


def _fit(
    estimator: LinearRegression | LogisticRegression, training_df: DataFrame
) -> LinearModel:
    feature_cols = training_df.drop("label").columns
    model = estimator.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            training_df
        )
    )
    return LinearModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )


def fit_least_squares(
    df: DataFrame, label: Column, feature_cols: Sequence[str]
) -> LinearModel:
    """Fit a linear regression. Return an intercept-only model if the input is empty or the label is constant."""
    training_df, label_stats = _prepare_training_data(df, label, feature_cols)
    if not label_stats["varies"]:
        return LinearModel(label_stats["mean"], {})
    return _fit(LinearRegression(regParam=REG_PARAM, solver="normal"), training_df)


def fit_logistic(
    df: DataFrame, label: Column, feature_cols: Sequence[str]
) -> LinearModel:
    """Fit a logistic regression. Fall back to the smoothed base rate if either class is missing."""
    training_df, label_stats = _prepare_training_data(df, label, feature_cols)
    if not label_stats["varies"]:
        positives = label_stats["rows"] * label_stats["mean"]
        return LinearModel(
            math.log((positives + 1) / (label_stats["rows"] - positives + 1)), {}
        )
    return _fit(LogisticRegression(regParam=REG_PARAM), training_df)
