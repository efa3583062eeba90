"""Exact quantiles for groups of any size.

The built-in ``percentile`` holds all of a group's distinct values in one task's memory. This module
first uses an approximate sketch to bracket each quantile. Values outside the brackets only need to be
counted, so just a few percent of the rows are shuffled, and ranking is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    percentile_approx,
    raise_error,
    when,
)

from gaugeboard.operators.joins import LookupTable
from gaugeboard.operators.ordering import RunningAggregate, with_running_aggregates

# Bracket half-width as a fraction of the rows: five times the sketch's guaranteed rank error. For groups
# of at least _MIN_BRACKETING_ROWS, the bracket also contains both values used for interpolation.
_BRACKET_FRACTION = 0.005
_SKETCH_ACCURACY = 1000
_MIN_BRACKETING_ROWS = 1000


def exact_quantiles(
    rows: DataFrame, groups: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``value_count`` and the named, linearly interpolated quantiles of a non-null column per group.

    ``rows`` is scanned twice. If a quantile falls outside its bracket, which can happen when the data
    changes between scans, the job fails instead of returning an incorrect value.
    """
    value_counts = (
        _coarsened(rows, groups, value, sorted(quantiles.values()))
        .groupBy(*groups, value)
        .agg(
            count("*").alias("count"),
            count_if(col("_exact") < col(value)).alias("_raised"),
            count_if(col("_exact") > col(value)).alias("_lowered"),
        )
    )
    frequency = col("count")
    ranked = with_running_aggregates(
        value_counts,
        groups,
        [value],
        _end=RunningAggregate(F.sum, frequency),
        _total=RunningAggregate(F.sum, frequency, whole_group=True),
    )

    def value_at_rank(rank: Column) -> Column:
        start = col("_end") - frequency
        end = col("_end")
        is_exact = (start + col("_raised") <= rank) & (rank < end - col("_lowered"))
        validated = when(is_exact, col(value)).otherwise(
            raise_error("a quantile lies outside its bracket")
        )
        return F.max(when((start <= rank) & (rank < end), validated))

    def interpolate_quantile(probability: float) -> Column:
        rank = (col("_total") - 1) * probability
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return ranked.groupBy(*groups).agg(
        F.max("_total").alias("value_count"),
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
    )


def _coarsened(
    rows: DataFrame, groups: Sequence[str], value: str, shares: Sequence[float]
) -> DataFrame:
    """Clamp values outside all brackets to a bracket bound. The mapping is monotonic, so ranks are preserved."""
    bound_quantiles = [
        min(max(q + sign * _BRACKET_FRACTION, 0.0), 1.0)
        for q in shares
        for sign in (-1, 1)
    ]
    sketch = percentile_approx(value, bound_quantiles, _SKETCH_ACCURACY)
    bound_cols = [f"_edge_{index}" for index in range(len(bound_quantiles))]
    bounds_df = rows.groupBy(*groups).agg(
        count("*").alias("_size"),
        *(sketch[index].alias(name) for index, name in enumerate(bound_cols)),
    )
    brackets = LookupTable(
        bounds_df.filter(col("_size") >= _MIN_BRACKETING_ROWS), groups
    )
    candidates = (
        when(col(value) >= col(low), least(value, high))
        for low, high in zip(bound_cols[::2], bound_cols[1::2])
    )
    clamped = coalesce(greatest(bound_cols[0], *candidates), value)
    return brackets.attach(rows, "left").select(
        *groups, clamped.alias(value), col(value).alias("_exact")
    )
