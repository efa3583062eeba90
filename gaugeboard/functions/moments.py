"""The four signal features (mean, min, max and RMS), computed from mergeable partial aggregates.

``moment_aggregates`` aggregates raw values and ``moment_merge_aggregates`` merges the results. Features
for any union of groups can be derived from the per-group moments, so rollups, streams and
incremental loads do not need to rescan the readings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, sqrt, when

from gaugeboard.functions.numbers import clamp

# Aggregate function used to merge each moment column.
MERGE_FUNCTIONS = {
    "value_count": F.sum,
    "value_sum": F.sum,
    "square_sum": F.sum,
    "huge_square_sum": F.sum,
    "tiny_square_sum": F.sum,
    "min_value": F.min,
    "max_value": F.max,
}
MOMENTS_SCHEMA = ", ".join(
    f"{name} {'BIGINT' if name == 'value_count' else 'DOUBLE'}"
    for name in MERGE_FUNCTIONS
)

# Squaring a double overflows above 1e154 and underflows below 1e-154. Magnitudes above _EXTREME or below 1 / _EXTREME
# therefore also get a rescaled sum of squares (Blue, 1978), used when the peak makes all other terms negligible.
_EXTREME = 1e100
_DOMINANT = 1e140
_RESCALE = 1e200


def moment_aggregates(value_col: str) -> list[Column]:
    """Return the aggregate expressions that compute the moments of a non-null column."""
    magnitude = F.abs(value_col)
    return [
        count(value_col).alias("value_count"),
        F.sum(value_col).alias("value_sum"),
        F.sum(magnitude * magnitude).alias("square_sum"),
        F.sum(when(magnitude > _EXTREME, F.pow(magnitude / _RESCALE, 2))).alias(
            "huge_square_sum"
        ),
        F.sum(when(magnitude < 1 / _EXTREME, F.pow(magnitude * _RESCALE, 2))).alias(
            "tiny_square_sum"
        ),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
    ]


def moment_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge multiple rows of moments into one."""
    return [merge_fn(name).alias(name) for name, merge_fn in MERGE_FUNCTIONS.items()]


def clamped_mean() -> Column:
    """Return the mean clamped to [min, max], since floating-point error can push it outside that range."""
    return clamp(
        col("value_sum") / col("value_count"), col("min_value"), col("max_value")
    )


def max_abs_value() -> Column:
    """Return the maximum absolute value."""
    return greatest(F.abs("min_value"), F.abs("max_value"))


def root_mean_square() -> Column:
    """Return the uncentred root mean square with divisor n, which is exactly ``|v|`` for a constant signal ``v``."""
    huge_rms, tiny_rms, unscaled_rms = (
        sqrt(col(f"{prefix}square_sum") / col("value_count"))
        for prefix in ("huge_", "tiny_", "")
    )
    rms = (
        when(max_abs_value() > _DOMINANT, huge_rms * _RESCALE)
        .when(max_abs_value() < 1 / _DOMINANT, tiny_rms / _RESCALE)
        .otherwise(unscaled_rms)
    )
    return clamp(rms, F.abs(clamped_mean()), max_abs_value())


def feature_columns() -> list[Column]:
    """Return the count and the four feature columns derived from a row of moments."""
    return [
        col("value_count"),
        clamped_mean().alias("average_value"),
        col("min_value"),
        col("max_value"),
        root_mean_square().alias("root_mean_square"),
    ]
