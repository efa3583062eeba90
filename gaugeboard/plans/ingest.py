"""Ingestion queries that publish logger files to topics and load the messages into readings tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gaugeboard.jobs.signals import land_topics, publish_files, run_signal_chain
from gaugeboard.signals import lines
from gaugeboard.signals.delivery import build_lateness_report
from gaugeboard.signals.readings import TEXT_COLUMNS, parse_readings
from gaugeboard.sources.batch_table import BatchTable
from gaugeboard.sources.scratch_database import scratch_table
from gaugeboard.sources.tables import MESSAGE_SCHEMA, load_table
from gaugeboard.sources.text_tree import write_text_tree
from gaugeboard.sources.topics import FolderBroker
from gaugeboard.streaming.backfill import INTAKE_ROWS, Backfill
from gaugeboard.streaming.intake import Intake, for_each_portion
from gaugeboard.streaming.landing import ReadingsLanding
from gaugeboard.streaming.runner import StreamOptions, write_batches, await_termination
from gaugeboard.workspace import Workspace

TOPIC = "samples"
MAX_LINES_PER_FILE = 100_000
SMALL_BATCH_ROWS = 10_000
READ_AHEAD_ROWS = 5_000_000


def scan_text_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``sample_lines`` to a directory tree of text files, scan it, and return per-file line statistics."""
    logger_dir = _prepare_logger_dir(spark, data_dir, Workspace(spark))
    return lines.file_report(spark, logger_dir, rolled=True)


def filter_line_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logger lines that start with the data prefix."""
    return lines.data_lines(load_table(spark, data_dir, "sample_lines"))


def truncate_at_empty_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each logger file at its first empty line."""
    return lines.truncate_at_empty_line(load_table(spark, data_dir, "sample_lines"))


def order_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each logger line a sequence number, ordered by file name and line number."""
    return lines.in_sending_order(load_table(spark, data_dir, "sample_lines"))


def files_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the logger files' data lines to a topic and return them in publish order."""
    workspace = Workspace(spark)
    broker = FolderBroker(spark, workspace.path("topics"))
    return publish_files(
        spark,
        _prepare_logger_dir(spark, data_dir, workspace),
        broker,
        TOPIC,
        rolled=True,
    ).messages


def sink_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every logger line to a topic and read the messages back."""
    broker = FolderBroker(spark, Workspace(spark).path("topics"))
    broker.publish(
        order_by_file(spark, data_dir).withColumnRenamed("line", "payload"), TOPIC
    )
    return broker.read([TOPIC]).drop("sent_ms")


def source_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to all signal topics from their earliest offsets, and archive the messages unchanged."""
    workspace = Workspace(spark)
    broker = FolderBroker(spark, workspace.path("topics"))
    broker.inbox.deliver(load_table(spark, data_dir, "topic_messages"))
    archive = BatchTable(spark, workspace.path("archive"), MESSAGE_SCHEMA)
    await_termination(
        write_batches(
            broker.stream(),
            archive,
            StreamOptions(workspace.path("checkpoint"), drain=True),
        )
    )
    return archive.read()


def stream_micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the message stream and write each micro-batch of readings separately."""
    workspace = Workspace(spark)
    schema = "topic STRING, slot_id STRING, stamp STRING, raw_value STRING"
    table = BatchTable(spark, workspace.path("readings"), schema)
    backfill = Backfill(
        load_table(spark, data_dir, "topic_messages"), workspace.path("stream")
    )
    backfill.run(
        lambda messages, options: write_batches(
            parse_readings(messages, "drop"), table, options
        )
    )
    return table.read()


def stream_bounded_intake(
    spark: SparkSession, data_dir: str, intake_limit: int = SMALL_BATCH_ROWS
) -> DataFrame:
    """Consume the message backlog in batches of at most ``intake_limit`` rows and return each batch's size."""
    workspace = Workspace(spark)
    intake = Intake(intake_limit, read_ahead=READ_AHEAD_ROWS)
    broker = FolderBroker(spark, workspace.path("topics"))
    broker.inbox.deliver(load_table(spark, data_dir, "topic_messages"))
    batch_log = BatchTable(
        spark,
        workspace.path("intake"),
        "message_count BIGINT, intake_limit BIGINT, portion_no BIGINT",
    )
    batch_sizes = {}

    def record_batch_size(batch_df: DataFrame, batch_id: int) -> None:
        batch_sizes[batch_id] = batch_df.count()

    def flush_batch_sizes() -> None:
        entries = [
            (size, intake_limit, batch_id) for batch_id, size in batch_sizes.items()
        ]
        batch_log.write(
            spark.createDataFrame(entries, batch_log.schema), min(batch_sizes)
        )
        batch_sizes.clear()

    options = StreamOptions(workspace.path("checkpoint"), drain=True)
    await_termination(
        for_each_portion(
            intake.subscribe(broker, []),
            record_batch_size,
            options,
            intake,
            flush=flush_batch_sizes,
        )
    )
    return batch_log.read().withColumnRenamed("portion_no", "batch_no")


def topic_to_table(
    spark: SparkSession, data_dir: str, intake_limit: int = INTAKE_ROWS
) -> DataFrame:
    """Stream the signal messages into a readings table, and return that table."""
    return (
        _ingest_messages(spark, data_dir, intake_limit).readings().select(*TEXT_COLUMNS)
    )


def topic_to_daily_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the signal messages into a date-partitioned table and aggregate by date and slot."""
    return (
        _ingest_messages(spark, data_dir, by_day=True)
        .readings()
        .groupBy("work_date", "slot_id")
        .agg(
            count("*").alias("row_count"),
            F.min("stamp").alias("first_stamp"),
            F.max("stamp").alias("last_stamp"),
        )
    )


def stream_resume(
    spark: SparkSession, data_dir: str, intake_limit: int = INTAKE_ROWS
) -> DataFrame:
    """Ingest the messages across two checkpoint restarts, the last with no new data, and count the stored rows."""
    return _ingest_messages(spark, data_dir, intake_limit, restart_idle=True).progress()


def files_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from logger files to slot features in a relational database."""
    workspace = Workspace(spark)
    broker = FolderBroker(spark, workspace.path("topics"))
    options = StreamOptions(workspace.path("checkpoint"))
    with scratch_table(spark) as (database, target_table):
        logger_dir = _prepare_logger_dir(spark, data_dir, workspace)
        readings_table = workspace.table("readings")
        return run_signal_chain(
            spark,
            logger_dir,
            broker,
            TOPIC,
            readings_table,
            database,
            target_table,
            options,
            rolled=True,
        )


def reconcile_files_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the logger files with the topics, reporting missing, duplicated and unexpected lines."""
    return lines.reconcile(
        load_table(spark, data_dir, "sample_lines"),
        load_table(spark, data_dir, "topic_messages"),
    )


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order messages and missing offsets for each topic partition."""
    return build_lateness_report(load_table(spark, data_dir, "topic_messages"))


def _prepare_logger_dir(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> str:
    logger_dir = workspace.path("loggers")
    write_text_tree(
        load_table(spark, data_dir, "sample_lines"), logger_dir, MAX_LINES_PER_FILE
    )
    return logger_dir


def _ingest_messages(
    spark: SparkSession,
    data_dir: str,
    limit: int = INTAKE_ROWS,
    by_day: bool = False,
    restart_idle: bool = False,
) -> ReadingsLanding:
    workspace = Workspace(spark)
    backfill = Backfill(
        load_table(spark, data_dir, "topic_messages"), workspace.path("stream"), limit
    )
    broker = FolderBroker(spark, backfill.inbox.folder.uri, backfill.inbox.file_rows)
    rows_per_second = backfill.batch_rows / backfill.options.interval_seconds
    run_ingestion = partial(
        land_topics,
        spark,
        broker,
        [],
        workspace.database,
        "readings",
        backfill.options,
        rate=rows_per_second,
        by_day=by_day,
    )
    for _ in backfill.instalments():
        sink = run_ingestion()
    return run_ingestion() if restart_idle else sink
