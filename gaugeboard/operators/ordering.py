"""Ranking and running aggregates that never require a whole group in one task.

A standard window function sends all rows of a window partition to a single task. These operators
produce the same results but scale to groups of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from gaugeboard.workspace import materialize

_BLOCK = "_block"
_IS_CARRY = "_is_carry"


def top_k(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    group_cols: Sequence[str] = (),
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1. Ties never produce more than ``k`` rows.

    Each task limits its rows to ``k`` per group before the shuffle. With ``group_cols``, Spark does so
    only for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    if not group_cols:
        rows = rows.orderBy(*order_by).limit(k)
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order.

    Rows are range-partitioned, sorted and numbered within each partition; only per-partition counts and
    maximum ids are collected. The checkpoint pins the sampled range bounds, so a recomputed task cannot
    number its rows differently.
    """
    id_cols = {_BLOCK: spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_rows = materialize(rows.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        sorted_rows.groupBy(_BLOCK).agg(count("*"), F.max("_id")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    running_count = 0
    for block, row_count, last_id in partition_stats:
        running_count += row_count
        offsets[block] = running_count - last_id
    offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), col(_BLOCK)
    )
    return sorted_rows.select((col("_id") + offset).alias(output_col), *rows.columns)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` up to and including the current row, or over the entire group if ``whole_group``.

    ``merge`` must give the same result when applied to its own partial aggregates, as ``F.sum``,
    ``F.min`` and ``F.max`` do.
    """

    merge: Callable[[Column | str], Column]
    value: Column
    whole_group: bool = False


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group, as columns named after the keyword arguments.

    Each group is split into consecutive blocks. The window runs within each block, starting from a
    carry row that holds the aggregate of all earlier blocks. Pass ``block`` if the sort key has a natural
    coarse bucket, such as a timestamp's minute; it must be non-decreasing in sort order. Otherwise the
    blocks are equal-sized range partitions, at the cost of a checkpoint. Rows that tie on ``order_by``
    share a block, so pre-aggregate duplicates into counts.
    """
    if block is None:
        blocks = materialize(
            rows.repartitionByRange(*group_cols, *order_by).withColumn(
                _BLOCK, spark_partition_id()
            )
        )
    else:
        blocks = rows.withColumn(_BLOCK, block)
    blocks = blocks.withColumns({name: spec.value for name, spec in aggregates.items()})

    block_totals = blocks.groupBy(*group_cols, _BLOCK).agg(
        *(spec.merge(name).alias(name) for name, spec in aggregates.items())
    )
    group_window = Window.partitionBy(*group_cols).orderBy(_BLOCK)
    carry_rows = block_totals.withColumns(
        _build_window_columns(aggregates, group_window, last_row=-1)
    )

    # The carry row already holds the whole-group totals, so null out the other rows to avoid double counting.
    nulled_cols = {
        name: lit(None) for name, spec in aggregates.items() if spec.whole_group
    }
    with_carry_rows = blocks.withColumns(
        {**nulled_cols, _IS_CARRY: lit(False)}
    ).unionByName(carry_rows.withColumn(_IS_CARRY, lit(True)), allowMissingColumns=True)
    block_window = Window.partitionBy(*group_cols, _BLOCK).orderBy(
        desc(_IS_CARRY), *order_by
    )
    aggregated = with_carry_rows.withColumns(
        _build_window_columns(aggregates, block_window, last_row=Window.currentRow)
    )
    return aggregated.filter(~col(_IS_CARRY)).drop(_BLOCK, _IS_CARRY)


def _build_window_columns(
    aggregates: dict[str, RunningAggregate], window: WindowSpec, last_row: int
) -> dict[str, Column]:
    running_frame = window.rowsBetween(Window.unboundedPreceding, last_row)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        name: spec.merge(name).over(full_frame if spec.whole_group else running_frame)
        for name, spec in aggregates.items()
    }
