"""Tests for streaming guarantees across batch boundaries, late messages, interruptions and replayed batches."""

import itertools
import logging
import time
from datetime import date

import pytest
from pyspark.sql.functions import input_file_name, regexp_extract

from gaugeboard.jobs.notes import count_topic_words
from gaugeboard.plans.ingest import stream_bounded_intake
from gaugeboard.plans.streams import stream_axis_pairs
from gaugeboard.sources import catalog
from gaugeboard.sources.tables import load_table
from gaugeboard.streaming.runner import StreamOptions
from gaugeboard.streaming.words import DailyTopWords, IntervalWordCounts
from tests.odd_tables import write_table
from tests.support import table

DAY_MS = 86_400_000


def test_backlog_is_processed_in_batches_within_intake_limit(spark, odd_dir):
    batches = stream_bounded_intake(spark, odd_dir, intake_limit=100).collect()
    assert len(batches) >= 3
    assert all(batch.message_count <= batch.intake_limit == 100 for batch in batches)
    assert (
        sum(batch.message_count for batch in batches)
        == load_table(spark, odd_dir, "topic_messages").count()
    )


def test_intake_limit_converts_rate_to_max_batch_size():
    assert [
        StreamOptions("unused").intake_limit(rate) for rate in (None, 0.01, 1, 1267 / 5)
    ] == [None, 1, 5, 1267]


def test_axis_pairs_distribute_skewed_timestamp_across_tasks(spark, tmp_path):
    write_table(
        tmp_path,
        "topic_messages",
        [(f"m1.{axis}", 0, n, 0, "s\t1") for axis in "xy" for n in range(100)],
    )
    pairs_df = stream_axis_pairs(spark, str(tmp_path))
    rows_per_task = (
        pairs_df.groupBy(regexp_extract(input_file_name(), r"part-(\d+)", 1))
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in rows_per_task)
        == 100**2
        > 1.5 * max(count for _, count in rows_per_task)
    )
