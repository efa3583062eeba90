"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = "topic STRING, topic_partition BIGINT, topic_offset BIGINT, sent_ms BIGINT, payload STRING"

SCHEMAS = {
    "sample_lines": "file_path STRING, line_no BIGINT, line STRING",
    "topic_messages": MESSAGE_SCHEMA,
    "note_messages": MESSAGE_SCHEMA,
    "readings": (
        "machine_id BIGINT, recording_id BIGINT, work_date DATE, slot_id STRING, stamp STRING, "
        "raw_value STRING, loaded_at TIMESTAMP_NTZ"
    ),
    "recordings": "recording_id BIGINT, machine_id BIGINT, tool_id BIGINT, started_text STRING, wear_um DOUBLE",
    "tool_changes": (
        "tool_id BIGINT, machine_id BIGINT, fitted_at TIMESTAMP_NTZ, changed_at TIMESTAMP_NTZ, reason STRING"
    ),
    "controller_lines": "line STRING",
    "games": "team STRING, played_at TIMESTAMP_NTZ, outcome STRING, venue STRING, game STRING, league_id BIGINT",
    "players": (
        "team STRING, player STRING, appearances BIGINT, starts BIGINT, mins DOUBLE, points DOUBLE, "
        "fouls DOUBLE, turnovers DOUBLE, blocks DOUBLE, steals DOUBLE, assists DOUBLE, rebounds DOUBLE, "
        "league_id BIGINT"
    ),
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path to an input table's Parquet file or folder."""
    return f"{data_dir}/{table}.parquet"


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))
