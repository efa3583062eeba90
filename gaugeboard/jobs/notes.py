"""Streaming word count job for text topics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from gaugeboard.sources.topics import Broker
from gaugeboard.streaming.intake import Intake
from gaugeboard.streaming.runner import StreamOptions, await_termination
from gaugeboard.streaming.words import IntervalWordCounts, deliver_word_counts


def count_topic_words(
    broker: Broker,
    topics: Sequence[str],
    consumer: str,
    sink: Callable[[DataFrame, int], object] | IntervalWordCounts,
    options: StreamOptions,
    *,
    rate: float | None = None,
    per_partition: bool = False,
) -> None:
    """Send each micro-batch's word counts to a callback or persistent sink, blocking until the stream terminates.

    Each ``consumer`` has its own checkpoint subdirectory, so multiple consumers can read the same
    topics independently. ``rate`` limits messages per second, either overall or ``per_partition``.
    """
    intake = Intake(options.intake_limit(rate), per_partition)
    options = options.named(consumer)
    messages = intake.subscribe(broker, topics, consumer)
    if isinstance(sink, IntervalWordCounts):
        await_termination(sink.start(messages, options, intake))
    else:
        await_termination(deliver_word_counts(messages, sink, options, intake=intake))
