"""Delivery metrics for message topics: ordering and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, shiftright

from gaugeboard.operators.ordering import RunningAggregate, with_running_aggregates

# Offsets are unique within a partition, so a block holds at most 2 ** 16 messages.
_BLOCK_BITS = 16


def build_lateness_report(
    messages: DataFrame, batch_interval_ms: int = 5000
) -> DataFrame:
    """Report message lateness and the number of missing offsets per topic partition.

    Lateness is the running maximum of ``sent_ms``, in offset order, minus the message's own ``sent_ms``.
    ``beyond_batch`` counts the messages whose lateness exceeds one batch interval.
    """
    partition_cols = ["topic", "topic_partition"]
    offset = col("topic_offset")
    running_max_df = with_running_aggregates(
        messages.select(*partition_cols, offset, "sent_ms"),
        partition_cols,
        [offset],
        shiftright(offset, _BLOCK_BITS),
        newest_ms=RunningAggregate(F.max, col("sent_ms")),
    )
    lateness_ms = col("newest_ms") - col("sent_ms")
    return running_max_df.groupBy(*partition_cols).agg(
        count("*").alias("message_count"),
        count_if(lateness_ms > 0).alias("late_count"),
        count_if(lateness_ms > batch_interval_ms).alias("beyond_batch"),
        F.max(lateness_ms).alias("max_lateness_ms"),
        (F.max(offset) - F.min(offset) - (count("*") - 1)).alias("missing_offsets"),
    )
