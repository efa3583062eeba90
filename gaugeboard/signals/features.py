"""Signal features for groups of readings. Each function scans once and pre-aggregates before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    kurtosis,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from gaugeboard.functions.moments import (
    MOMENTS_SCHEMA,
    feature_columns,
    moment_merge_aggregates,
    moment_aggregates,
    max_abs_value,
    root_mean_square,
)
from gaugeboard.functions.times import extract_clock_minute
from gaugeboard.operators.rows import is_bad_row, with_columns_no_pushdown
from gaugeboard.signals.readings import (
    cast_readings,
    filter_numeric_readings,
    filter_recorded_readings,
)
from gaugeboard.sources.batch_table import UpsertTable

DAILY_SLOT_KEY = ("machine_id", "work_date", "time_slot")
MIN_RECORDING_VALUES = 30

_SKEWNESS_TOLERANCE = 1e-9


def aggregate_features(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count, mean, signed minimum and maximum, and root mean square of ``reading`` for each key."""
    return (
        readings.groupBy(*keys)
        .agg(*moment_aggregates("reading"))
        .select(*keys, *feature_columns())
    )


def compute_slot_features(readings: DataFrame) -> DataFrame:
    """Return the features per time slot, using only readings whose three fields are all numeric."""
    return aggregate_features(cast_readings(readings, "drop"), ["time_slot"])


def compute_features_by_origin(readings: DataFrame) -> DataFrame:
    """Return the row count per ``origin`` and day, with the features of the rows whose fields are all numeric."""
    typed_df = cast_readings(readings, "keep", slot_type="double")
    masked_df = typed_df.withColumn("reading", when(~is_bad_row(), col("reading")))
    daily_df = masked_df.groupBy("origin", "work_date").agg(
        count("*").alias("row_count"), *moment_aggregates("reading")
    )
    return daily_df.select("origin", "work_date", "row_count", *feature_columns())


def compute_minute_features(readings: DataFrame) -> DataFrame:
    """Return the features per machine, day and ``HHmm`` minute. Slots, by contrast, combine every tenth minute."""
    numeric_df = with_columns_no_pushdown(
        filter_numeric_readings(readings),
        minute_slot=extract_clock_minute(col("stamp")),
    )
    return aggregate_features(
        numeric_df.filter(col("minute_slot").isNotNull()),
        ["machine_id", "work_date", "minute_slot"],
    )


def compute_recording_features(
    readings: DataFrame, min_values: int = MIN_RECORDING_VALUES
) -> DataFrame:
    """Return the features of each recording with at least ``min_values`` numeric readings, enough for modelling."""
    return aggregate_features(
        filter_recorded_readings(readings), ["recording_id"]
    ).filter(col("value_count") >= min_values)


def compute_feature_rollup(readings: DataFrame) -> DataFrame:
    """Roll up the features by machine, day and slot, labelling each aggregation level in ``grain``.

    The rollup merges pre-aggregated slot moments, which avoids replicating the raw readings for each grain.
    """
    grain = (
        when(grouping("machine_id") == 1, "all")
        .when(grouping("work_date") == 1, "machine")
        .when(grouping("time_slot") == 1, "day")
        .otherwise("slot")
    )
    rollup_df = (
        _compute_daily_slot_moments(readings)
        .rollup(*DAILY_SLOT_KEY)
        .agg(grain.alias("grain"), *moment_merge_aggregates())
    )
    return rollup_df.select("grain", *DAILY_SLOT_KEY, *feature_columns())


def compute_shape_features(readings: DataFrame) -> DataFrame:
    """Return each recording's standard deviation, peak-to-peak range, crest factor, skewness and kurtosis.

    These are population statistics (divisor n), and kurtosis is Pearson's rather than excess kurtosis.
    A constant signal, as from a stuck sensor, has a standard deviation of exactly 0 and null skewness and kurtosis.
    """
    stats_df = (
        filter_recorded_readings(readings)
        .groupBy("recording_id")
        .agg(
            *moment_aggregates("reading"),
            stddev_pop("reading").alias("std_dev"),
            F.skewness("reading").alias("skewness"),
            (kurtosis("reading") + 3).alias("kurtosis"),
        )
    )
    has_variance = col("max_value") > col("min_value")
    skewness = col("skewness")
    return stats_df.select(
        "recording_id",
        "value_count",
        when(has_variance, col("std_dev")).otherwise(0.0).alias("std_dev"),
        (col("max_value") - col("min_value")).alias("peak_to_peak"),
        try_divide(max_abs_value(), root_mean_square()).alias("crest_factor"),
        when(
            has_variance,
            when(F.abs(skewness) <= _SKEWNESS_TOLERANCE, 0.0).otherwise(skewness),
        ).alias("skewness"),
        when(has_variance, col("kurtosis")).alias("kurtosis"),
    )


class DailyFeatureTable:
    """A table of features per machine, day and slot, updated incrementally from numbered batches of readings."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"machine_id BIGINT, work_date DATE, time_slot FLOAT, {MOMENTS_SCHEMA}, last_load INT"
        self.table = UpsertTable(
            spark, path, schema, ["work_date", "machine_id", "time_slot"]
        )

    def apply(self, readings: DataFrame, batch_no: int) -> bool:
        """Merge a batch, updating earlier days with late-arriving readings. Return ``False`` if already applied."""
        if self.table.has(batch_no):
            return False
        batch_df = _compute_daily_slot_moments(readings).withColumn(
            "last_load", lit(batch_no)
        )
        agg_exprs = [*moment_merge_aggregates(), F.max("last_load").alias("last_load")]
        return self.table.merge(batch_df, batch_no, agg_exprs)

    def read(self) -> DataFrame:
        """Return the features across all applied batches. ``last_load`` is the latest batch to update each row."""
        return self.table.read().select(
            *DAILY_SLOT_KEY, *feature_columns(), "last_load"
        )


def _compute_daily_slot_moments(readings: DataFrame) -> DataFrame:
    return (
        cast_readings(readings, "drop")
        .groupBy(*DAILY_SLOT_KEY)
        .agg(*moment_aggregates("reading"))
    )
