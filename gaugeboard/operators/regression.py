"""Linear and logistic regression models, trained with MLlib and scored with native column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    lit,
)

from gaugeboard.functions.numbers import clamp
from gaugeboard.operators.scaling import Scaling, fit_scaling, standardize, weighted_sum

RIDGE_PENALTY = 0.01

# Features are clipped to this z-score by default, so outliers neither skew the fit nor cause extrapolation.
MAX_Z_SCORE = 4.0


@dataclass(frozen=True)
class LinearModel:
    """A model with one weight per standardized feature. A ``logistic`` model outputs a probability.

    During both training and scoring, features are clipped to ``max_deviations`` standard deviations from
    the mean. ``None`` disables clipping.
    """

    scaling: Scaling
    weights: list[float]
    intercept: float
    logistic: bool
    max_deviations: float | None = MAX_Z_SCORE

    def prediction(self) -> Column:
        """Return the prediction for each row. Null features are imputed with their training mean."""
        score = weighted_sum(
            _input_columns(self.scaling, self.max_deviations),
            self.weights,
            self.intercept,
        )
        return 1 / (1 + exp(-score)) if self.logistic else score


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    ridge: float = RIDGE_PENALTY,
    max_deviations: float | None = MAX_Z_SCORE,
) -> LinearModel:
    """Fit a ridge regression. If the label or all features are constant, predict the mean label (0 with no data)."""
    training_df, scaling, label_stddev = _prepare_training_data(
        df, features, label, max_deviations
    )
    if not (scaling and label_stddev):
        return LinearModel(
            {}, [], training_df.agg(avg("label")).first()[0] or 0.0, logistic=False
        )
    model = LinearRegression(regParam=ridge * label_stddev, solver="normal").fit(
        training_df
    )
    return LinearModel(
        scaling,
        model.coefficients.toArray().tolist(),
        model.intercept,
        False,
        max_deviations,
    )


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    ridge: float = RIDGE_PENALTY,
    max_deviations: float | None = MAX_Z_SCORE,
) -> LinearModel:
    """Fit a binary logistic regression. If the label or all features are constant, predict the smoothed base rate."""
    training_df, scaling, label_stddev = _prepare_training_data(
        df, features, label, max_deviations
    )
    if not (scaling and label_stddev):
        positives, total = training_df.agg(
            count_if(col("label") > 0), count("*")
        ).first()
        return LinearModel(
            {}, [], math.log((positives + 1) / (total - positives + 1)), logistic=True
        )
    model = LogisticRegression(regParam=ridge).fit(training_df)
    return LinearModel(
        scaling,
        model.coefficients.toArray().tolist(),
        model.intercept,
        True,
        max_deviations,
    )


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the area under the ROC curve, or ``None`` if fewer than two classes are present."""
    if df.agg(count_distinct(label_col)).first()[0] < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, numBins=0
    )
    return evaluator.evaluate(
        df.select(score_col, col(label_col).cast("double")).dropna()
    )


def _input_columns(scaling: Scaling, max_deviations: float | None) -> list[Column]:
    imputed = [coalesce(column, lit(0.0)) for column in standardize(scaling).values()]
    return (
        imputed
        if max_deviations is None
        else [clamp(column, -max_deviations, max_deviations) for column in imputed]
    )


def _prepare_training_data(
    df: DataFrame, features: Sequence[str], label: Column, max_deviations: float | None
) -> tuple[DataFrame, Scaling, float]:
    labelled = df.select(*features, label.cast("double").alias("label")).dropna(
        subset="label"
    )
    scaling = fit_scaling(labelled, labelled.columns)
    _, label_stddev = scaling.pop("label", (0.0, 0.0))
    vector = array_to_vector(
        array(*_input_columns(scaling, max_deviations)).cast("array<double>")
    )
    return labelled.select(vector.alias("features"), "label"), scaling, label_stddev
