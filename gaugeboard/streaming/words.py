"""Streaming word counts for the text topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, trim
from pyspark.sql.streaming import StreamingQuery

from gaugeboard.notes.words import INTERVAL_MS, count_words_per_interval, explode_words
from gaugeboard.operators.ordering import top_k
from gaugeboard.sources.batch_table import UpsertTable, AdditiveTable
from gaugeboard.streaming.event_time import aggregate_by_day
from gaugeboard.streaming.intake import Intake, for_each_portion
from gaugeboard.streaming.runner import LiveResult, StreamOptions, write_batches


def deliver_word_counts(
    messages: DataFrame,
    sink: Callable[[DataFrame, int], object],
    options: StreamOptions,
    interval_ms: int = INTERVAL_MS,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Call ``sink`` with each micro-batch's word counts and batch ID, skipping batches with no words."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.filter(trim("payload") != "").isEmpty():
            sink(count_words_per_interval(batch_df, interval_ms), batch_id)

    return for_each_portion(messages, process_batch, options, intake)


class IntervalWordCounts(LiveResult):
    """Non-cumulative word counts per short event-time interval, based on when each message was sent.

    The query is stateless. Each micro-batch writes partial counts and the table sums them per interval,
    so a late message is counted in its original interval no matter how late it arrives.
    """

    def __init__(self, spark: SparkSession, path: str, interval_ms: int = INTERVAL_MS):
        schema = "interval_start_ms BIGINT, word STRING, occurrences BIGINT"
        self.table = AdditiveTable(spark, path, schema, ["interval_start_ms", "word"])
        self.interval_ms = interval_ms

    def start(
        self, messages: DataFrame, options: StreamOptions, intake: Intake = Intake()
    ) -> StreamingQuery:
        self.table.claim(options.stream_id(messages.sparkSession))
        return deliver_word_counts(
            messages, self.table.write, options, self.interval_ms, intake
        )


class DailyTopWords(LiveResult):
    """The ``k`` most frequent words per topic and day, with exact counts.

    Every word's count is kept in state. If ``max_lateness`` is set, state for days older than that is evicted.
    Counts only increase, so a day's new top k can be computed from its previous top k and the words updated
    in the micro-batch, without reading any other word or day.
    """

    _DAY = ("work_date", "topic")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        k: int = 10,
        max_lateness: str | None = None,
    ):
        schema = (
            "topic STRING, work_date DATE, place INT, word STRING, occurrences BIGINT"
        )
        self.table = UpsertTable(spark, path, schema, [*self._DAY, "place"])
        self.k, self.max_lateness = k, max_lateness

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        counts = aggregate_by_day(
            explode_words(messages),
            "word",
            self.max_lateness,
            count("*").alias("occurrences"),
        )
        return write_batches(counts, self.table, options, self._changed_lists)

    def _changed_lists(self, updated_counts: DataFrame) -> DataFrame:
        existing_entries = (
            self.table.touched_by(updated_counts)
            .drop("place")
            .withColumn("is_changed", lit(False))
        )
        candidates = (
            existing_entries.unionByName(
                updated_counts.withColumn("is_changed", lit(True))
            )
            .groupBy(*self._DAY, "word")
            .agg(
                F.max("occurrences").alias("occurrences"),
                F.max("is_changed").alias("is_changed"),
            )
        )
        top_words = top_k(candidates, [desc("occurrences"), "word"], self.k, self._DAY)
        list_changed = F.max("is_changed").over(Window.partitionBy(*self._DAY))
        return top_words.withColumn("list_changed", list_changed).filter("list_changed")
