"""Row-level parsing, casting and filtering queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeboard.functions import times
from gaugeboard.operators.rows import drop_blank, is_bad_row, parse_times
from gaugeboard.signals import readings
from gaugeboard.signals.controller import with_composite_key
from gaugeboard.signals.readings import MESSAGE_KEY, TEXT_COLUMNS
from gaugeboard.sources.tables import load_table


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored signal messages, keeping malformed ones with their error reason."""
    parsed = readings.parse_readings(
        load_table(spark, data_dir, "topic_messages"), "keep"
    )
    return parsed.select(*MESSAGE_KEY, *TEXT_COLUMNS, "error")


def cast_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the readings' string columns to numbers, keeping bad rows with the name of their first invalid field."""
    typed = readings.cast_readings(load_table(spark, data_dir, "readings"), "keep")
    return typed.select(
        "machine_id", "recording_id", "time_slot", "stamp_number", "reading", "error"
    )


def derive_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's stored slot ID alongside the one derived from its ``stamp``."""
    derived_slot = readings.extract_slot_id(col("stamp")).alias("derived_slot")
    return load_table(spark, data_dir, "readings").select(
        "stamp", "slot_id", derived_slot
    )


def filter_slot(spark: SparkSession, data_dir: str, slot: float = 8) -> DataFrame:
    """Return all readings for the given time slot."""
    return readings.filter_by_slot(
        load_table(spark, data_dir, "readings"), slot
    ).select(*TEXT_COLUMNS)


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid readings, slot mismatches and late arrivals per machine and day."""
    return readings.build_quality_report(load_table(spark, data_dir, "readings"))


def parse_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each recording's ``started_text`` into a timestamp, flagging values that do not match the pattern."""
    parsed = parse_times(
        load_table(spark, data_dir, "recordings"),
        "started_text",
        "started_at",
        on_bad="keep",
    )
    epoch_ms = times.local_to_epoch_millis(col("started_at"))
    return parsed.select(
        "recording_id",
        "started_at",
        epoch_ms.alias("epoch_ms"),
        is_bad_row().alias("is_bad"),
    )


def format_epoch_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each message's send time as local timestamp and date strings."""
    sent_ms = col("sent_ms")
    return load_table(spark, data_dir, "topic_messages").select(
        *MESSAGE_KEY,
        times.format_epoch_millis(sent_ms).alias("sent_text"),
        times.format_epoch_millis(sent_ms, times.DATE_PATTERN).alias("sent_day"),
    )


def local_time_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each game's local timestamp to epoch seconds and back."""
    seconds = times.local_to_epoch_seconds(col("played_at"))
    return load_table(spark, data_dir, "games").select(
        "team",
        "played_at",
        seconds.alias("epoch_seconds"),
        times.epoch_seconds_to_local(seconds).alias("local_again"),
    )


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop notes whose payload is null or blank."""
    return drop_blank(load_table(spark, data_dir, "note_messages"), "payload").select(
        *MESSAGE_KEY, "payload"
    )


def derive_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a composite key from the date and machine of each controller line."""
    keyed = with_composite_key(load_table(spark, data_dir, "controller_lines"), "keep")
    return keyed.select("line", "composite_key", is_bad_row().alias("is_bad"))
