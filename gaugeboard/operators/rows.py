"""Row-level DataFrame operators: projections, filters and bad-row handling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from gaugeboard.functions.text import is_not_blank
from gaugeboard.functions.times import (
    DATE_TIME_PATTERN,
    local_literal,
    parse_local_time,
)

BadRowPolicy = Literal["fail", "drop", "keep"]


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive computed columns and prevent predicate pushdown on them.

    Spark pushes a filter below an ordinary projection by inlining the projected expressions,
    so strings would be parsed twice. A single-row generator blocks that pushdown, while filters on
    the other columns are still pushed down to the scan.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(record)))


def apply_bad_row_policy(
    rows: DataFrame, on_bad: BadRowPolicy, input_cols: Sequence[str]
) -> DataFrame:
    """Apply the ``on_bad`` policy to rows with a non-null ``error`` column.

    ``keep`` retains the rows and the column. ``drop`` removes them. ``fail`` fails the job with the
    error and the row's ``input_cols`` values; the check is a filter, so column pruning cannot remove it.
    """
    is_valid = col("error").isNull()
    if on_bad == "keep":
        return rows
    if on_bad == "drop":
        return rows.filter(is_valid).drop("error")
    if on_bad == "fail":
        message = format_string(
            "bad row (%s): %s", "error", to_json(struct(*input_cols))
        )
        return rows.filter(when(is_valid, True).otherwise(raise_error(message))).drop(
            "error"
        )
    raise ValueError(f"on_bad must be 'fail', 'drop' or 'keep', not {on_bad!r}")


def is_bad_row() -> Column:
    """Return a predicate matching the bad rows retained by the ``keep`` policy."""
    return col("error").isNotNull()


def select_renamed(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the source columns in ``column_mapping`` and alias them to their target names."""
    return rows.select(
        *(col(source).alias(target) for source, target in column_mapping.items())
    )


def filter_strictly_between(
    rows: DataFrame, column: str, start: datetime, end: datetime
) -> DataFrame:
    """Keep rows whose local timestamp is strictly between ``start`` and ``end``. Nulls are excluded."""
    return rows.filter(
        (col(column) > local_literal(start)) & (col(column) < local_literal(end))
    )


def split_by_time(
    rows: DataFrame, column: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows at ``cutoffs`` into consecutive ``[start, end)`` local time ranges. Nulls are excluded."""
    timestamp = col(column)
    boundaries = [local_literal(cutoff) for cutoff in cutoffs]
    start_filters = [
        timestamp.isNotNull(),
        *(timestamp >= boundary for boundary in boundaries),
    ]
    end_filters = [*(timestamp < boundary for boundary in boundaries), lit(True)]
    return [
        rows.filter(start_filter & end_filter)
        for start_filter, end_filter in zip(start_filters, end_filters)
    ]


def filter_above_thresholds(
    rows: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Keep rows where every given column is strictly greater than its threshold. Nulls are excluded."""
    for column, threshold in thresholds.items():
        rows = rows.filter(col(column) > threshold)
    return rows


def drop_blank(rows: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or contains only spaces and control characters."""
    return rows.filter(is_not_blank(col(column)))


def parse_times(
    rows: DataFrame,
    source_col: str,
    target_col: str,
    pattern: str = DATE_TIME_PATTERN,
    on_bad: BadRowPolicy = "fail",
) -> DataFrame:
    """Parse ``source_col`` into a local timestamp in ``target_col``, applying ``on_bad`` to unparseable rows."""
    parsed = with_columns_no_pushdown(
        rows, **{target_col: parse_local_time(col(source_col), pattern)}
    )
    flagged = parsed.withColumn("error", when(col(target_col).isNull(), "bad_time"))
    return apply_bad_row_policy(flagged, on_bad, [source_col])
