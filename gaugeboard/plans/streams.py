"""Streaming queries that replay the stored tables and return results once all rows are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeboard.sources.tables import load_table
from gaugeboard.streaming import signals, sports, words
from gaugeboard.streaming.backfill import Backfill
from gaugeboard.streaming.runner import LiveResult
from gaugeboard.workspace import Workspace


def stream_slot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the slot features directly from the message stream."""
    return _run_backfill(spark, data_dir, "topic_messages", signals.LiveSlotFeatures)


def stream_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal features per topic over five-second tumbling windows."""
    return _run_backfill(spark, data_dir, "topic_messages", signals.LiveWindowFeatures)


def stream_rms_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alarm when a sensor's RMS over a 30-second sliding window exceeds the threshold."""
    return _run_backfill(spark, data_dir, "topic_messages", signals.LiveAlarms)


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries so that each line is emitted once."""
    return _run_backfill(spark, data_dir, "topic_messages", signals.FirstCopies)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's readings into sessions separated by inactivity gaps."""
    return _run_backfill(spark, data_dir, "topic_messages", signals.LiveSessions)


def stream_axis_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each machine's x- and y-axis readings on ``stamp`` and compute the vibration magnitude."""
    return _run_backfill(spark, data_dir, "topic_messages", signals.AxisPairs)


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all-time win rates as game rows arrive."""
    return _run_backfill(spark, data_dir, "games", sports.LiveStandings)


def stream_player_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each league's leaderboards as player rows arrive."""
    return _run_backfill(spark, data_dir, "players", sports.LiveLeaderboards)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the text topics over two-second tumbling windows."""
    return _run_backfill(spark, data_dir, "note_messages", words.IntervalWordCounts)


def stream_daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten most frequent words per text topic and day."""
    return _run_backfill(spark, data_dir, "note_messages", words.DailyTopWords)


def _run_backfill(
    spark: SparkSession, data_dir: str, table: str, kind: type[LiveResult]
) -> DataFrame:
    workspace = Workspace(spark)
    result = kind(spark, workspace.path("result"))
    Backfill(load_table(spark, data_dir, table), workspace.path("stream")).run(
        result.start
    )
    return result.read()
