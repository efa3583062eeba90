"""Estimate cutting tool wear from vibration and forecast remaining useful life."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from gaugeboard.functions.times import epoch_seconds_to_local
from gaugeboard.operators.regression import (
    LinearModel,
    area_under_roc,
    fit_linear,
    fit_logistic,
)
from gaugeboard.signals.features import MIN_RECORDING_VALUES
from gaugeboard.signals.levels import SECONDS_PER_DAY, tool_starts
from gaugeboard.signals.readings import filter_recorded_readings
from gaugeboard.workspace import materialize

WEAR_THRESHOLD_UM = 200.0

# Quantiles of the absolute amplitude. They use every value, shift by at most one rank per outlier, and
# scale with the signal, so the models do not depend on its unit.
AMPLITUDE_QUANTILES = {"size_25": 0.25, "size_50": 0.5, "size_75": 0.75, "size_90": 0.9}
FEATURES = tuple(AMPLITUDE_QUANTILES)

# Shrinkage weight of the plant-wide wear rate, equal to that of a tool history with this Sxx (days squared).
_PLANT_RATE_WEIGHT = 0.25
# The last epoch second of the year 9999 at UTC+8.
_MAX_EPOCH_SECONDS = 253_402_271_999


def compute_wear_features(
    readings: DataFrame, min_values: int = MIN_RECORDING_VALUES
) -> DataFrame:
    """Return amplitude quantiles over all numeric readings of each recording that has at least ``min_values``.

    The quantiles are approximated with a mergeable sketch whose relative rank error is below 1 in 10,000.
    """
    quantiles = percentile_approx(F.abs("reading"), list(AMPLITUDE_QUANTILES.values()))
    stats_df = (
        filter_recorded_readings(readings)
        .groupBy("recording_id")
        .agg(count("*").alias("values"), quantiles.alias("sizes"))
    )
    feature_cols = (
        col("sizes")[index].alias(name) for index, name in enumerate(FEATURES)
    )
    return stats_df.filter(col("values") >= min_values).select(
        "recording_id", *feature_cols
    )


def build_wear_dataset(readings: DataFrame, recordings: DataFrame) -> DataFrame:
    """Join the features with the recording metadata and assign each recording to a ``split``.

    Recordings without a wear label or tool ID are only scored. The rest are split by tool, with every
    fourth tool held out, so that the test set measures performance on unseen tools.
    """
    split = (
        when(col("wear_um").isNull() | col("tool_id").isNull(), "score")
        .when(col("tool_id") % 4 == 0, "test")
        .otherwise("train")
    )
    labelled_df = compute_wear_features(readings).join(recordings, "recording_id")
    return materialize(
        labelled_df.withColumns(
            {"split": split, "worn": col("wear_um") >= WEAR_THRESHOLD_UM}
        )
    )


def fit_wear_model(examples: DataFrame) -> LinearModel:
    """Fit a linear regression on the training split to predict wear in micrometres."""
    return fit_linear(_filter_by_split(examples, "train"), FEATURES, col("wear_um"))


def estimate_wear(features: DataFrame, model: LinearModel) -> DataFrame:
    """Add the predicted wear as ``predicted_um``, clipping negative values to 0."""
    return features.withColumn("predicted_um", greatest(model.prediction(), lit(0.0)))


def evaluate_wear_estimates(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of test rows and their mean absolute error."""
    mae = avg(F.abs(col("predicted_um") - col("wear_um"))).alias("mean_absolute_error")
    return (
        _filter_by_split(predictions, "test")
        .agg(count("*").alias("rows"), mae)
        .first()
        .asDict()
    )


def fit_worn_model(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression on the training split to predict whether wear has reached ``WEAR_THRESHOLD_UM``."""
    return fit_logistic(_filter_by_split(examples, "train"), FEATURES, col("worn"))


def predict_worn_probability(features: DataFrame, model: LinearModel) -> DataFrame:
    """Add the predicted probability that the tool is worn as ``worn_chance``."""
    return features.withColumn("worn_chance", model.prediction())


def evaluate_worn_classifier(predictions: DataFrame) -> dict[str, float | None]:
    """Return the area under the ROC curve on the test split."""
    return {
        "area_under_roc": area_under_roc(
            _filter_by_split(predictions, "test"), "worn_chance", "worn"
        )
    }


def forecast_remaining_life(
    predictions: DataFrame, threshold_um: float = WEAR_THRESHOLD_UM
) -> DataFrame:
    """Forecast when each tool's wear will reach ``threshold_um``, given the output of ``estimate_wear``.

    A linear regression of predicted wear on time gives each tool's current wear and wear rate. Rates from
    short histories are unreliable, so they are shrunk towards the plant-wide rate, which a tool with one
    recording uses directly. ``remaining_days`` is measured from the last recording. It is 0 once the
    threshold is reached, and otherwise null if wear is not increasing. ``change_at`` is null if
    ``remaining_days`` is null or the date would fall after the year 9999.
    """
    history_df = tool_starts(predictions).withColumn(
        "day", col("start_second") / SECONDS_PER_DAY
    )
    tool_stats_df = materialize(
        history_df.groupBy("tool_id").agg(
            count("*").alias("recording_count"),
            F.max("start_second").alias("last_second"),
            (F.max("day") - avg("day")).alias("days_since_middle"),
            avg("predicted_um").alias("middle_um"),
            regr_sxx("predicted_um", "day").alias("time_spread"),
            regr_sxy("predicted_um", "day").alias("growth"),
        )
    )
    plant_rate = (
        tool_stats_df.agg(try_divide(F.sum("growth"), F.sum("time_spread"))).first()[0]
        or 0.0
    )
    regularised_rate = (col("growth") + _PLANT_RATE_WEIGHT * plant_rate) / (
        col("time_spread") + _PLANT_RATE_WEIGHT
    )
    wear_rate = when(regularised_rate > 0, regularised_rate).otherwise(
        max(plant_rate, 0.0)
    )
    current_wear = col("middle_um") + wear_rate * col("days_since_middle")
    remaining_days = when(current_wear >= threshold_um, 0.0).otherwise(
        try_divide(threshold_um - current_wear, wear_rate)
    )
    due_epoch_seconds = col("last_second") + remaining_days * SECONDS_PER_DAY
    return tool_stats_df.select(
        "tool_id",
        "recording_count",
        epoch_seconds_to_local(col("last_second")).alias("last_started_at"),
        current_wear.alias("current_wear_um"),
        wear_rate.alias("wear_um_per_day"),
        remaining_days.alias("remaining_days"),
        epoch_seconds_to_local(
            when(due_epoch_seconds <= _MAX_EPOCH_SECONDS, floor(due_epoch_seconds))
        ).alias("change_at"),
    )


def _filter_by_split(examples: DataFrame, split: str) -> DataFrame:
    return examples.filter(col("split") == split)
