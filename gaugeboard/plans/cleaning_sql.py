"""DuckDB reference SQL for the ``cleaning`` queries."""

from gaugeboard.plans.shared_sql import (
    PARSED_MESSAGES,
    SENT_AT,
    TYPED_READINGS,
    parse_number_sql,
    parse_timestamp_sql,
)

MESSAGES_WITH_FIELDS = f"""
SELECT topic, topic_partition, topic_offset, slot_id, stamp, raw_value, error FROM {PARSED_MESSAGES}"""

READINGS_WITH_NUMBERS = f"""
SELECT machine_id, recording_id, time_slot, stamp_number, reading,
       CASE WHEN time_slot IS NULL THEN 'slot_id' WHEN stamp_number IS NULL THEN 'stamp'
            WHEN reading IS NULL THEN 'raw_value' END AS error
FROM {TYPED_READINGS}"""

DERIVED_SLOTS = "SELECT stamp, slot_id, nullif(substr(stamp, 4, 1), '') AS derived_slot FROM readings"

READINGS_OF_SLOT_EIGHT = f"SELECT slot_id, stamp, raw_value FROM readings WHERE {parse_number_sql('slot_id')} = 8"

QUALITY_PER_MACHINE_DAY = f"""
WITH checked AS (
    SELECT *, {parse_number_sql("slot_id")} AS slot,
           slot IS NOT NULL AND stamp_number IS NOT NULL AND reading IS NOT NULL AS is_good
    FROM {TYPED_READINGS})
SELECT machine_id, work_date, count(*) AS row_count, count(*) FILTER (is_good) AS good_rows,
       count(*) - count(slot) AS bad_slots, count(*) - count(stamp_number) AS bad_stamps,
       count(*) - count(reading) AS bad_values,
       count(*) FILTER (is_good AND {parse_number_sql("substr(stamp, 4, 1)")} <> slot) AS wrong_slots,
       count(*) FILTER (CAST(loaded_at AS DATE) > work_date) AS late_rows
FROM checked GROUP BY ALL"""

RECORDING_STARTS = f"""
SELECT recording_id, {parse_timestamp_sql("started_text")} AS started_at,
       epoch_ms(started_at - INTERVAL 8 HOUR) AS epoch_ms, started_at IS NULL AS is_bad
FROM recordings"""

SENDING_TIME_TEXTS = f"""
SELECT topic, topic_partition, topic_offset, strftime({SENT_AT}, '%Y-%m-%d %H:%M:%S') AS sent_text,
       strftime({SENT_AT}, '%Y-%m-%d') AS sent_day
FROM topic_messages"""

GAME_EPOCH_SECONDS = """
SELECT team, played_at, epoch_ms(date_trunc('second', played_at) - INTERVAL 8 HOUR) // 1000 AS epoch_seconds,
       date_trunc('second', played_at) AS local_again
FROM games"""

NOTES_WITH_TEXT = r"""
SELECT topic, topic_partition, topic_offset, payload FROM note_messages WHERE regexp_matches(payload, '[^\x00-\x20]')"""

KEYED_CONTROLLER_LINES = """
SELECT line, CASE WHEN length(fields[1]) >= 10 THEN substr(fields[1], 1, 10) || '-' || fields[27] END AS composite_key,
       composite_key IS NULL AS is_bad
FROM (SELECT line, string_split(rtrim(line, ','), ',') AS fields FROM controller_lines)"""
