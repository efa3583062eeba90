"""Materialized streaming results over signal messages.

By default there is no watermark, so state is never evicted. Where supported, setting ``max_lateness``
to a duration such as ``"3 days"`` bounds the state and drops messages older than the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    explode,
    expr,
    first,
    hypot,
    lag,
    left,
    length,
    lit,
    pmod,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeboard.functions.moments import (
    MOMENTS_SCHEMA,
    feature_columns,
    moment_merge_aggregates,
    moment_aggregates,
    max_abs_value,
    root_mean_square,
)
from gaugeboard.functions.numbers import floor_to_multiple, bucket_starts
from gaugeboard.functions.times import MILLIS_PER_DAY
from gaugeboard.signals.readings import (
    cast_readings,
    parse_message_readings,
    parse_readings,
)
from gaugeboard.sources.batch_table import BatchTable, UpsertTable
from gaugeboard.streaming.event_time import (
    aggregate_by_day,
    aggregate_by_window,
    with_event_time,
)
from gaugeboard.streaming.runner import LiveResult, StreamOptions, write_batches

WINDOW_KEY = ("topic", "window_start_ms")
_WINDOW_SCHEMA = f"topic STRING, window_start_ms BIGINT, {MOMENTS_SCHEMA}"


class LiveSlotFeatures(LiveResult):
    """Cumulative features per time slot since the stream started. State holds one row per slot."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(
            spark, path, f"time_slot FLOAT, {MOMENTS_SCHEMA}", ["time_slot"]
        )

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        readings = cast_readings(parse_readings(messages, "drop"), "drop")
        return write_batches(
            readings.groupBy("time_slot").agg(*moment_aggregates("reading")),
            self.table,
            options,
        )

    def read(self) -> DataFrame:
        return self.table.read().select("time_slot", *feature_columns())


class LiveWindowFeatures(LiveResult):
    """Features per topic over tumbling windows on send time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_ms: int = 5000,
        max_lateness: str | None = None,
    ):
        self.table = UpsertTable(spark, path, _WINDOW_SCHEMA, WINDOW_KEY)
        self.window_ms = window_ms
        self.max_lateness = max_lateness

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        readings = parse_message_readings(messages)
        windows = aggregate_by_window(
            readings,
            self.window_ms,
            self.window_ms,
            self.max_lateness,
            *moment_aggregates("reading"),
        )
        return write_batches(windows, self.table, options)

    def read(self) -> DataFrame:
        return self.table.read().select(*WINDOW_KEY, *feature_columns())


class LiveAlarms(LiveResult):
    """Sliding windows in which a topic has at least ``min_values`` readings and an RMS above ``limit``.

    Every window with enough readings is stored regardless of its RMS, so later readings can clear its alarm.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limit: float = 1.75,
        min_values: int = 20,
        window_ms: int = 30_000,
        slide_ms: int = 10_000,
        max_lateness: str | None = None,
    ):
        self.table = UpsertTable(spark, path, _WINDOW_SCHEMA, WINDOW_KEY)
        self.limit, self.min_values = limit, min_values
        self.window_ms = window_ms
        self.slide_ms = slide_ms
        self.max_lateness = max_lateness

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        readings = parse_message_readings(messages)
        windows = aggregate_by_window(
            readings,
            self.window_ms,
            self.slide_ms,
            self.max_lateness,
            *moment_aggregates("reading"),
        )
        return write_batches(
            windows.filter(col("value_count") >= self.min_values), self.table, options
        )

    def read(self) -> DataFrame:
        window_stats = self.table.read().select(
            *WINDOW_KEY,
            "value_count",
            root_mean_square().alias("root_mean_square"),
            max_abs_value().alias("peak"),
        )
        return window_stats.filter(col("root_mean_square") > self.limit)


class LiveSessions(LiveResult):
    """Recording sessions per topic, with a gap of at most ``max_step_ms`` between consecutive readings.

    ``session_window`` would not emit open sessions and would shuffle a whole topic to one task. Instead,
    the stream pre-aggregates into ``max_step_ms`` buckets, whose readings always share a session, and
    ``read`` merges them into sessions. Late readings that bridge two sessions need no special handling.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_step_ms: int = 10_000,
        max_lateness: str | None = None,
    ):
        self.table = UpsertTable(
            spark,
            path,
            f"{_WINDOW_SCHEMA}, first_ms BIGINT, last_ms BIGINT",
            WINDOW_KEY,
        )
        self.max_step_ms = max_step_ms
        self.max_lateness = max_lateness

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        gap_ms = self.max_step_ms
        aggregates = [
            *moment_aggregates("reading"),
            F.min("sent_ms").alias("first_ms"),
            F.max("sent_ms").alias("last_ms"),
        ]
        buckets = aggregate_by_window(
            parse_message_readings(messages),
            gap_ms,
            gap_ms,
            self.max_lateness,
            *aggregates,
        )
        return write_batches(buckets, self.table, options)

    def read(self) -> DataFrame:
        first_ms = col("first_ms")
        last_ms = col("last_ms")
        gap_ms = self.max_step_ms
        day_start_ms = floor_to_multiple(first_ms, MILLIS_PER_DAY)
        # Sessionize within each day first. Only sessions near midnight are then merged across days.
        is_complete = (first_ms >= day_start_ms + 2 * gap_ms) & (
            last_ms + gap_ms < day_start_ms + MILLIS_PER_DAY
        )
        sessions = self._chained(
            self._chained(self.table.read(), day_start_ms),
            when(is_complete, day_start_ms),
        )
        return sessions.select(
            "topic",
            first_ms,
            last_ms,
            "value_count",
            root_mean_square().alias("root_mean_square"),
        )

    def _chained(self, intervals: DataFrame, partition_key: Column) -> DataFrame:
        window_spec = Window.partitionBy("topic", "part").orderBy("first_ms")
        is_new_session = (
            col("first_ms") - lag("last_ms").over(window_spec) > self.max_step_ms
        )
        sessionized = intervals.withColumn("part", partition_key).withColumn(
            "session", count_if(is_new_session).over(window_spec)
        )
        return sessionized.groupBy("topic", "part", "session").agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            *moment_merge_aggregates(),
        )


class FirstCopies(LiveResult):
    """Payloads deduplicated per topic and day, regardless of how often or how late they are resent.

    ``dropDuplicates`` would shuffle every duplicate, so a producer stuck in a retry loop would create a hot key.
    Partial aggregation removes duplicates before the shuffle, and a payload is emitted only in its first batch.
    """

    def __init__(self, spark: SparkSession, path: str, max_lateness: str | None = None):
        schema = "topic STRING, work_date DATE, payload STRING, topic_partition BIGINT, topic_offset BIGINT"
        self.table = BatchTable(spark, path, schema)
        self.max_lateness = max_lateness

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
        timestamped = messages.filter(col("payload").isNotNull()).withColumn(
            "seen_at", current_timestamp()
        )
        deduplicated = aggregate_by_day(
            timestamped,
            "payload",
            self.max_lateness,
            first("topic_partition").alias("topic_partition"),
            first("topic_offset").alias("topic_offset"),
            (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
        )
        return write_batches(deduplicated.filter("is_new"), self.table, options)


class AxisPairs(LiveResult):
    """Stream-stream join of a machine's x and y messages with equal stamps, sent at most ``max_apart_ms`` apart.

    The join key is the machine, the stamp and, since stamps repeat daily, a send-time bucket (``stretch``).
    A y message near a bucket boundary is replicated to both buckets. This distributes a high-volume machine
    across all tasks, so only a burst of identical stamps creates a hot key. To reduce that skew, each axis
    hashes its messages to one of ``salts`` salt values and replicates them for every salt of the other axis.
    This splits a hot key's pairs across ``salts ** 2`` keys and multiplies the state size by ``salts``.
    """

    _JOIN_KEY = ("machine", "stamp", "stretch", "x_salt", "y_salt")
    _STRETCH_FACTOR = 60

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_apart_ms: int = 60_000,
        salts: int = 2,
        max_lateness: str | None = None,
    ):
        schema = "machine STRING, stamp STRING, x_sent_ms BIGINT, y_sent_ms BIGINT, x_reading DOUBLE, y_reading DOUBLE"
        self.table = BatchTable(spark, path, schema)
        self.max_apart_ms = max_apart_ms
        self.salts = salts
        self.max_lateness = max_lateness

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        x_stream = self._axis(messages, "x", "y", reach_ms=0)
        y_stream = self._axis(messages, "y", "x", self.max_apart_ms)
        tolerance = expr(f"INTERVAL {self.max_apart_ms} MILLISECONDS")
        time_condition = col("x_time").between(
            col("y_time") - tolerance, col("y_time") + tolerance
        )
        key_conditions = [col(f"x_{key}") == col(f"y_{key}") for key in self._JOIN_KEY]
        pairs = x_stream.join(
            y_stream, [*key_conditions, time_condition]
        ).withColumnsRenamed({"x_machine": "machine", "x_stamp": "stamp"})
        return write_batches(pairs, self.table, options, output_mode="append")

    def read(self) -> DataFrame:
        return self.table.read().withColumn(
            "magnitude", hypot("x_reading", "y_reading")
        )

    def _axis(
        self, messages: DataFrame, axis: str, other_axis: str, reach_ms: int
    ) -> DataFrame:
        topic_suffix = f".{axis}"
        sent_ms = col("sent_ms")
        bucket_width_ms = max(self.max_apart_ms, 1) * self._STRETCH_FACTOR
        columns = {
            "machine": left("topic", length("topic") - len(topic_suffix)),
            "stamp": col("stamp"),
            "stretch": explode(
                bucket_starts(sent_ms - reach_ms, sent_ms + reach_ms, bucket_width_ms)
            ),
            f"{axis}_salt": pmod(
                F.hash("topic_partition", "topic_offset"), lit(self.salts)
            ),
            f"{other_axis}_salt": explode(lit(list(range(self.salts)))),
            "sent_ms": sent_ms,
            "reading": col("reading"),
            "time": col("event_time"),
        }
        readings = parse_message_readings(
            messages.filter(col("topic").endswith(topic_suffix))
        )
        events = with_event_time(readings, sent_ms, self.max_lateness)
        return events.select(
            *(column.alias(f"{axis}_{name}") for name, column in columns.items())
        )
