"""Event-time aggregation for message streams, with an optional watermark to bound state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis, unix_date, unix_millis

from gaugeboard.functions.times import MILLIS_PER_DAY, UTC, local_date


def with_event_time(
    messages: DataFrame, epoch_ms: Column, max_lateness: str | None
) -> DataFrame:
    """Add ``event_time``. A ``max_lateness`` such as ``"3 days"`` sets a watermark that drops older messages and state."""
    events = messages.withColumn("event_time", timestamp_millis(epoch_ms))
    return (
        events
        if max_lateness is None
        else events.withWatermark("event_time", max_lateness)
    )


def aggregate_by_window(
    messages: DataFrame,
    window_ms: int,
    slide_ms: int,
    max_lateness: str | None,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate messages by ``topic`` and event-time window on ``sent_ms``, identified by ``window_start_ms``."""
    window = F.window(
        "event_time", f"{window_ms} milliseconds", f"{slide_ms} milliseconds"
    )
    aggregated = (
        with_event_time(messages, col("sent_ms"), max_lateness)
        .groupBy("topic", window)
        .agg(*aggregates)
    )
    return aggregated.withColumn("window_start_ms", unix_millis("window.start")).drop(
        "window"
    )


def aggregate_by_day(
    messages: DataFrame, key: str, max_lateness: str | None, *aggregates: Column
) -> DataFrame:
    """Aggregate messages by ``topic``, ``key`` and local send date (``work_date``)."""
    day_ms = unix_date(local_date(col("sent_ms"))).cast("long") * MILLIS_PER_DAY
    grouped = with_event_time(messages, day_ms, max_lateness).groupBy(
        "topic", F.window("event_time", "1 day"), key
    )
    return (
        grouped.agg(*aggregates)
        .withColumn("work_date", local_date(unix_millis("window.start"), UTC))
        .drop("window")
    )
