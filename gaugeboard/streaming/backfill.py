"""Backfill a streaming query from a stored table."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, xxhash64
from pyspark.sql.streaming import StreamingQuery

from gaugeboard.session import estimate_partition_count, get_shuffle_partitions
from gaugeboard.sources.inbox import Inbox
from gaugeboard.streaming.runner import StreamOptions, await_termination

INTAKE_ROWS = 50_000_000
ROWS_PER_STATE_PARTITION = 25_000

_FIRST_RUN_FRACTION = 2 / 3
_BATCH_FRACTION = 0.4


class Backfill:
    """Replays all rows of a table, unchanged, as a stream over two runs and several micro-batches.

    The query terminates after the first run and resumes from its checkpoint for the second, like a
    scheduled job. Rows are assigned to runs by hash, so they arrive heavily out of order.
    Micro-batches have at most ``max_rows`` rows, or fewer if the table is too small to fill several.
    """

    def __init__(self, table: DataFrame, path: str, max_rows: int = INTAKE_ROWS):
        spark = table.sparkSession
        partition_sizes = (
            table.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        num_partitions, max_partition_rows, total_rows = partition_sizes.agg(
            count("*"), F.max("count"), F.sum("count")
        ).first()
        self.table = table
        files_per_batch = min(
            num_partitions or 1, get_shuffle_partitions(spark), max_rows
        )
        rows_per_file = min(
            math.ceil((max_partition_rows or 1) * _BATCH_FRACTION),
            max_rows // files_per_batch,
        )
        self.inbox = Inbox(spark, f"{path}/inbox", table.schema, rows_per_file)
        self.batch_rows = files_per_batch * rows_per_file
        state_partitions = estimate_partition_count(
            spark, total_rows or 0, ROWS_PER_STATE_PARTITION
        )
        self.options = StreamOptions(
            f"{path}/checkpoint", drain=True, state_partitions=state_partitions
        )

    def instalments(self) -> Iterator[int]:
        """Write each run's rows to ``inbox``, then yield the run number so the caller can process them."""
        in_first_run = (
            xxhash64(*self.table.columns) / 2.0**64 + 0.5 < _FIRST_RUN_FRACTION
        )
        for run_no, run_filter in enumerate([in_first_run, ~in_first_run], start=1):
            self.inbox.deliver(self.table.filter(run_filter), str(run_no))
            yield run_no

    def run(self, start: Callable[[DataFrame, StreamOptions], StreamingQuery]) -> None:
        """Replay the whole table through the streaming query created by ``start``."""
        for _ in self.instalments():
            await_termination(start(self.inbox.stream(self.batch_rows), self.options))
