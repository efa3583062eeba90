"""Start streaming queries and write their micro-batches to tables."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeboard.session import SHUFFLE_PARTITIONS, scoped_settings
from gaugeboard.sources.batch_table import BatchTable
from gaugeboard.sources.folders import Folder
from gaugeboard.workspace import cached

DEFAULT_INTERVAL_SECONDS = 5.0

# Defaults that the session can override. RocksDB lets state exceed executor memory, changelog
# checkpointing saves only each batch's changes, and disabling the row count metric avoids a key
# lookup per write. Cache compression is off because batches are only cached briefly.
STREAM_DEFAULTS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and state partitioning options for a streaming query.

    Progress and state are stored in ``checkpoint``, a directory on shared storage, and a query restarted
    with the same directory resumes where it stopped. A micro-batch triggers every ``interval_seconds``,
    unless ``drain`` is set, which processes all available data and then stops. ``state_partitions`` is
    fixed on the first run and defaults to the session's number of shuffle partitions.
    """

    checkpoint: str
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS
    drain: bool = False
    state_partitions: int | None = None

    def named(self, name: str) -> StreamOptions:
        """Return a copy that checkpoints to the ``name`` subdirectory, for queries sharing a checkpoint root."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def stream_id(self, spark: SparkSession) -> str:
        """Return an ID that is stable for the lifetime of the checkpoint, and therefore of its batch ID sequence."""
        return Folder(spark, self.checkpoint).keep_first("identity", uuid.uuid4().hex)

    def intake_limit(self, rate: float | None) -> int | None:
        """Convert a rate in messages per second to a limit per micro-batch."""
        return (
            None if rate is None else max(1, int(rate * self.interval_seconds + 1e-6))
        )


class LiveResult(ABC):
    """A materialized result maintained by a streaming query. Subclass constructors take ``(spark, path)``."""

    table: BatchTable

    @abstractmethod
    def start(self, stream: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start the query that updates the result from an input stream."""

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch. Safe to call while the query runs in any process."""
        return self.table.read()


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its batch ID.

    Delivery is at-least-once: progress is committed after the handler returns, so a restart may replay the last batch.
    """
    writer = (
        _configure_writer(stream.writeStream, options)
        .outputMode(output_mode)
        .foreachBatch(batch_handler)
    )
    with scoped_settings(
        stream.sparkSession, _build_query_conf(stream.sparkSession, options)
    ):
        return writer.start()


def write_batches(
    stream: DataFrame,
    table: BatchTable,
    options: StreamOptions,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Write each micro-batch's new or updated rows to ``table`` exactly once.

    ``transform`` is applied before writing and may read the cached batch several times. A table already
    written by a stream with a different checkpoint is rejected.
    """
    table.claim(options.stream_id(stream.sparkSession))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch must still be evaluated, or the state store would not be updated.
            batch.write.save(format="noop", mode="append")
        elif transform is None:
            table.write(batch, batch_id)
        else:
            with cached(batch):
                table.write(transform(batch), batch_id)

    return for_each_batch(stream, write_batch, options, output_mode)


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, raising its error if it failed. Stop the query if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _configure_writer(
    writer: DataStreamWriter, options: StreamOptions
) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", options.checkpoint)
    if options.drain:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{int(options.interval_seconds * 1000)} milliseconds"
    )


def _build_query_conf(spark: SparkSession, options: StreamOptions) -> dict[str, object]:
    """Return the Spark settings to apply when starting a query. The query keeps its own copy of them."""
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in STREAM_DEFAULTS.items()
    }
    if options.state_partitions is not None:
        settings[SHUFFLE_PARTITIONS] = options.state_partitions
    return settings
