"""Analyses of the stored readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeboard.signals import features, levels, timeline, tool_life
from gaugeboard.signals.controller import compute_features_by_state, compute_utilisation
from gaugeboard.sources.tables import load_table

SURVIVAL_CUT_OFF = datetime(2020, 3, 30)


def distinct_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw slot IDs."""
    return _load_readings(spark, data_dir).select("slot_id").distinct()


def slot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean value per time slot."""
    return features.compute_slot_features(_load_readings(spark, data_dir)).select(
        "time_slot", "average_value"
    )


def slot_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum signed value per time slot."""
    return features.compute_slot_features(_load_readings(spark, data_dir)).select(
        "time_slot", "min_value"
    )


def slot_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum signed value per time slot."""
    return features.compute_slot_features(_load_readings(spark, data_dir)).select(
        "time_slot", "max_value"
    )


def slot_rms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean square (RMS) per time slot."""
    return features.compute_slot_features(_load_readings(spark, data_dir)).select(
        "time_slot", "root_mean_square"
    )


def minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal features per machine and wall-clock minute."""
    return features.compute_minute_features(_load_readings(spark, data_dir))


def feature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the signal features by machine, day and slot, with subtotals and a plant-wide total."""
    return features.compute_feature_rollup(_load_readings(spark, data_dir))


def shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's waveform shape features, which are common indicators of tool wear."""
    return features.compute_shape_features(_load_readings(spark, data_dir))


def features_by_controller_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal features per machine and the controller state at the time of each reading."""
    return compute_features_by_state(
        _load_readings(spark, data_dir), load_table(spark, data_dir, "controller_lines")
    )


def machine_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and median absolute deviation per machine, for setting alarm thresholds."""
    return levels.machine_quantiles(_load_readings(spark, data_dir))


def approx_slot_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles per time slot in a single pass."""
    return levels.slot_quantile_estimates(_load_readings(spark, data_dir))


def peak_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten readings by absolute value per machine and day."""
    return levels.peak_readings(_load_readings(spark, data_dir))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier readings using per-machine z-scores."""
    return levels.outliers(_load_readings(spark, data_dir))


def machine_rms_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's daily RMS with its baseline over the previous seven days."""
    return levels.rms_drift(_load_readings(spark, data_dir))


def tool_rms_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend in RMS across each tool's recordings."""
    return levels.tool_rms_trend(
        _load_readings(spark, data_dir), load_table(spark, data_dir, "recordings")
    )


def rolling_rms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's rolling RMS and peak over a trailing five-second window."""
    return timeline.compute_rolling_rms(_load_readings(spark, data_dir))


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sampling gaps longer than one second in each recording."""
    return timeline.find_sampling_gaps(_load_readings(spark, data_dir))


def resample_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each recording to per-second RMS, interpolating across gaps."""
    return timeline.resample_seconds(_load_readings(spark, data_dir))


def cutting_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each recording into the intervals in which the tool is cutting."""
    return timeline.detect_cutting_passes(_load_readings(spark, data_dir))


def spectrum_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's power in four frequency bands, to detect chatter and harmonics."""
    return timeline.compute_spectrum_bands(_load_readings(spark, data_dir))


def machine_utilisation(
    spark: SparkSession, data_dir: str, valid_seconds: int = 60
) -> DataFrame:
    """Report how long each machine spent cutting, idle, in setup or in alarm per day."""
    return compute_utilisation(
        load_table(spark, data_dir, "controller_lines"), valid_seconds
    )


def tool_survival(
    spark: SparkSession, data_dir: str, cut_off: datetime = SURVIVAL_CUT_OFF
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for cutting tools, per machine and plant-wide."""
    return tool_life.estimate_survival_curves(
        tool_life.compute_tool_lifetimes(
            load_table(spark, data_dir, "tool_changes"), cut_off
        )
    )


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "readings")
