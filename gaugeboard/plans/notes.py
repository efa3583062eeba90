"""Sketch-based word statistics for the stored notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeboard.notes import words
from gaugeboard.sources import catalog
from gaugeboard.sources.tables import load_table
from gaugeboard.workspace import Workspace


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily word sketches and use them to estimate distinct word counts per day and overall."""
    table = Workspace(spark).table("daily_vocabulary")
    catalog.save_table(
        words.build_vocabulary_sketches(load_table(spark, data_dir, "note_messages")),
        table,
    )
    return words.estimate_vocabulary_sizes(catalog.read_table(spark, table))


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words (heavy hitters) in the notes without keeping a count for every rare word."""
    return words.find_frequent_words(load_table(spark, data_dir, "note_messages"))
