"""Time series analysis of recordings: rolling RMS, sampling gaps, resampling, cutting passes and spectra.

Readings can be heavily skewed towards one recording, so no step sends all of a recording's readings
to a single task. Window functions run either over short time buckets or over per-second aggregates,
of which there are at most 86,400 per day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    flatten,
    floor,
    greatest,
    isnan,
    lag,
    lead,
    least,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from gaugeboard.functions.moments import (
    moment_merge_aggregates,
    moment_aggregates,
    max_abs_value,
    root_mean_square,
)
from gaugeboard.functions.numbers import floor_to_multiple
from gaugeboard.functions.times import millis_of_day
from gaugeboard.operators.ordering import RunningAggregate, with_running_aggregates
from gaugeboard.operators.rows import with_columns_no_pushdown
from gaugeboard.session import runs_in_tasks, get_shuffle_partitions
from gaugeboard.signals.readings import filter_recorded_readings

_MILLIS_PER_MINUTE = 60_000
_BUCKETS_PER_GROUP = 16


def parse_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Return ``recording_id``, ``ms`` since midnight and ``reading`` for the rows where all three are valid."""
    timestamped_df = with_columns_no_pushdown(
        filter_recorded_readings(readings), ms=millis_of_day(col("stamp"))
    )
    return timestamped_df.filter(col("ms").isNotNull()).select(
        "recording_id", "ms", "reading"
    )


def aggregate_by_millisecond(readings: DataFrame) -> DataFrame:
    """Return one point per recording and millisecond, averaging readings with the same timestamp."""
    return (
        parse_timestamped_readings(readings)
        .groupBy("recording_id", "ms")
        .agg(avg("reading").alias("reading"))
    )


def compute_rolling_rms(readings: DataFrame, window_ms: int = 5000) -> DataFrame:
    """Compute the count, root mean square and peak over the trailing window ending at each point.

    Time is split into buckets of ``window_ms``. A point's window spans the start of its own bucket and the
    end of the previous one, so each point is replicated into the next bucket (``is_echo``) and two cumulative
    frames cover the window. Unlike a sliding frame, the cost per point does not grow with the sampling rate.

    Groups of adjacent buckets are assigned to partitions round-robin, and replicas are created after that
    shuffle, so only the points in a group's last bucket are shuffled twice.
    """
    ms, amplitude, is_replica, replica_square = map(
        col, ("ms", "size", "is_echo", "echo_square")
    )
    num_partitions = get_shuffle_partitions(readings.sparkSession)

    def get_partition_id(time_ms: Column) -> Column:
        bucket_group = floor(time_ms / (window_ms * _BUCKETS_PER_GROUP))
        return pmod(F.hash("recording_id") + bucket_group, lit(num_partitions)).cast(
            "int"
        )

    target_partitions = array_distinct(
        array(get_partition_id(ms), get_partition_id(ms + window_ms))
    )
    bucketed_df = (
        aggregate_by_millisecond(readings)
        .select(
            "recording_id",
            F.abs("reading").alias("size"),
            "ms",
            explode(target_partitions).alias("task"),
        )
        .repartitionById(num_partitions, "task")
        .withColumn("is_echo", explode(lit([False, True])))
        .withColumn("ms", ms + when(is_replica, window_ms).otherwise(0))
        .filter(get_partition_id(ms) == col("task"))
        .withColumn("stretch", floor_to_multiple(ms, window_ms))
    )
    bucket_window = Window.partitionBy("recording_id", "stretch", "task")

    def build_cumulative_stats(
        prefix: str, value: Column, square: Column, window_spec: WindowSpec
    ) -> dict[str, Column]:
        frame = window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {
            f"{prefix}_count": count(square).over(frame),
            f"{prefix}_squares": coalesce(F.sum(square).over(frame), lit(0.0)),
            f"{prefix}_peak": F.max(value).over(frame),
        }

    bucketed_df = bucketed_df.withColumn(
        "echo_square", when(is_replica, amplitude * amplitude)
    )
    # Negate original amplitudes so they cannot affect the replica peak and the sort needs only one column for both.
    # NaN from an overflowed mean would still be the maximum, so it is temporarily replaced with null.
    bucketed_df = bucketed_df.withColumn(
        "size", when(is_replica, amplitude).when(~isnan(amplitude), -amplitude)
    )
    original_amplitude = coalesce(-amplitude, lit(np.nan))
    # A replica with the same timestamp as a point is exactly one window old, so sort it after the point to exclude it.
    descending_window = bucket_window.orderBy(
        desc("ms"), replica_square.asc_nulls_first()
    )
    bucketed_df = bucketed_df.withColumns(
        build_cumulative_stats("echo", amplitude, replica_square, descending_window)
    ).filter(replica_square.isNull())
    bucketed_df = bucketed_df.withColumns(
        build_cumulative_stats(
            "own",
            original_amplitude,
            original_amplitude * original_amplitude,
            bucket_window.orderBy("ms"),
        )
    )
    point_count = col("own_count") + col("echo_count")
    peak = greatest("own_peak", "echo_peak")
    rms = sqrt((col("own_squares") + col("echo_squares")) / point_count)
    return bucketed_df.select(
        "recording_id",
        "ms",
        point_count.alias("point_count"),
        least(rms, peak).alias("rolling_rms"),
        peak.alias("rolling_peak"),
    )


def find_sampling_gaps(readings: DataFrame, max_interval_ms: int = 1000) -> DataFrame:
    """Return the gaps longer than ``max_interval_ms`` between a recording's consecutive readings.

    No such gap fits inside a bucket of that length, so only each bucket's first and last timestamps are compared.
    """
    buckets_df = (
        parse_timestamped_readings(readings)
        .groupBy("recording_id", floor_to_multiple(col("ms"), max_interval_ms))
        .agg(F.min("ms").alias("to_ms"), F.max("ms").alias("last_ms"))
    )
    previous_ms = lag("last_ms").over(
        Window.partitionBy("recording_id").orderBy("to_ms")
    )
    intervals_df = buckets_df.select(
        "recording_id", previous_ms.alias("from_ms"), "to_ms"
    )
    return intervals_df.withColumn("gap_ms", col("to_ms") - col("from_ms")).filter(
        col("gap_ms") > max_interval_ms
    )


def resample_seconds(readings: DataFrame) -> DataFrame:
    """Resample each recording to one RMS level per second, filling missing seconds by linear interpolation."""
    time_window = Window.partitionBy("recording_id").orderBy("second")
    rms_df = _compute_moments_per_second(readings).withColumn(
        "level", root_mean_square()
    )
    intervals_df = rms_df.withColumns(
        {
            "length": coalesce(
                lead("second").over(time_window) - col("second"), lit(1)
            ),
            "rise": coalesce(lead("level").over(time_window) - col("level"), lit(0.0)),
        }
    )
    step = col("step")
    return intervals_df.withColumn(
        "step", explode(sequence(lit(0), col("length") - 1))
    ).select(
        "recording_id",
        (col("second") + step).alias("second_of_day"),
        when(step == 0, col("value_count")).otherwise(0).alias("point_count"),
        (col("level") + col("rise") * step / col("length")).alias("rms_level"),
    )


def detect_cutting_passes(
    readings: DataFrame, rms_threshold: float = 0.75
) -> DataFrame:
    """Group consecutive seconds with RMS above ``rms_threshold`` into passes and return their features."""
    recording_window = Window.partitionBy("recording_id")
    active_df = _compute_moments_per_second(readings).filter(
        root_mean_square() > rms_threshold
    )
    runs_df = active_df.withColumn(
        "run", col("second") - row_number().over(recording_window.orderBy("second"))
    )
    passes_df = runs_df.groupBy("recording_id", "run").agg(
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        *moment_merge_aggregates(),
    )
    return passes_df.select(
        "recording_id",
        row_number().over(recording_window.orderBy("run")).alias("pass_no"),
        "first_second",
        "last_second",
        col("value_count").alias("point_count"),
        root_mean_square().alias("root_mean_square"),
        max_abs_value().alias("peak"),
    )


def compute_spectrum_bands(
    readings: DataFrame, block_points: int = 64, bands: int = 4
) -> DataFrame:
    """Compute each recording's power in equal-width frequency bands, excluding the DC component.

    Points are assumed to be evenly spaced and split into consecutive blocks for an FFT without tapering.
    Band power is averaged over the complete blocks, and values below 1e-12 are set to 0.
    """
    if block_points % (2 * bands):
        raise ValueError("the bands must share the frequency bins of a block equally")

    @arrow_udf("array<double>")
    def band_powers_udf(blocks: pa.Array) -> pa.Array:
        return _compute_band_powers(blocks, block_points, bands)

    # Blocks within one minute are transformed before the shuffle. Only blocks that span minutes shuffle their points.
    segments_df = _build_block_segments(readings, block_points).withColumn(
        "powers", band_powers_udf("piece")
    )
    blocks_df = (
        segments_df.withColumn(
            "piece", when(size("piece") < block_points, col("piece"))
        )
        .groupBy("recording_id", "block_start")
        .agg(
            first("powers").alias("powers"),
            flatten(_collect_sorted_list("minute", "piece")).alias("joined"),
        )
    )
    block_powers = coalesce("powers", band_powers_udf("joined"))
    powers_df = blocks_df.select(
        "recording_id", posexplode_outer(block_powers).alias("index", "power")
    )
    mean_power = avg("power")
    return powers_df.groupBy("recording_id", (col("index") + 1).alias("band")).agg(
        count("*").alias("block_count"),
        when(mean_power < 1e-12, 0.0).otherwise(mean_power).alias("band_power"),
    )


def _compute_moments_per_second(readings: DataFrame) -> DataFrame:
    """Repartition by recording and second, then compute the moments of each second (at most 1,000 points).

    The points start out spread across all partitions, so map-side aggregation would buffer nearly one wide row per point.
    """
    second = floor(col("ms") / 1000).cast("int").alias("second")
    repartitioned_df = (
        aggregate_by_millisecond(readings)
        .select("recording_id", second, "reading")
        .repartition("recording_id", "second")
    )
    return repartitioned_df.groupBy("recording_id", "second").agg(
        *moment_aggregates("reading")
    )


def _build_block_segments(readings: DataFrame, block_points: int) -> DataFrame:
    """Return the ordered values of each complete block, as one segment (``piece``) per minute that it spans.

    Points are not shuffled again after partitioning by minute. Only their counts are, to compute offsets in the recording.
    """
    keys = ["recording_id", "minute"]
    minute = floor_to_multiple(col("ms"), _MILLIS_PER_MINUTE)
    point_count = col("count")
    hour = floor_to_multiple(col("minute"), 60 * _MILLIS_PER_MINUTE)
    repartitioned_df = (
        aggregate_by_millisecond(readings)
        .select("recording_id", "reading", "ms")
        .repartition(
            get_shuffle_partitions(readings.sparkSession), "recording_id", minute
        )
        .withColumn("minute", minute)
    )
    # Count ``reading`` so that both plan branches project the same columns and reuse one scan and exchange.
    counts_df = repartitioned_df.groupBy(*keys).agg(count("reading").alias("count"))
    running_sums = {
        "so_far": RunningAggregate(F.sum, point_count),
        "total": RunningAggregate(F.sum, point_count, whole_group=True),
    }
    # The running sums read their input twice. A small extra shuffle avoids recomputing the counts.
    cumulative_counts_df = with_running_aggregates(
        counts_df.repartition("recording_id", hour),
        ["recording_id"],
        ["minute"],
        hour,
        **running_sums,
    )

    numbered_df = repartitioned_df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy("ms"))
    )
    block_start = floor_to_multiple(
        col("so_far") - point_count + col("place") - 1, block_points
    )
    # Every point has a matching minute, but an inner join would add a null filter to one branch and prevent exchange reuse.
    return (
        numbered_df.join(cumulative_counts_df.hint("merge"), keys, "left")
        .withColumn(
            "block_start", when(block_start + block_points <= col("total"), block_start)
        )
        .filter(col("block_start").isNotNull())
        .groupBy(*keys, "block_start")
        .agg(_collect_sorted_list("ms", "reading").alias("piece"))
    )


def _collect_sorted_list(order_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


@runs_in_tasks
def _compute_band_powers(blocks: pa.Array, block_points: int, bands: int) -> pa.Array:
    """Return the power per band for each complete block, and null for all other blocks."""
    is_complete = blocks.value_lengths().fill_null(0).to_numpy() == block_points
    samples = blocks.filter(is_complete).flatten().to_numpy().reshape(-1, block_points)
    fft_bins = np.fft.rfft(samples - samples[:, :1])[:, 1:] / block_points
    powers = (np.abs(fft_bins) ** 2).reshape(-1, block_points // 2 // bands).sum(axis=1)
    offsets = np.append(0, is_complete.cumsum() * bands).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, powers, mask=pa.array(~is_complete))
