"""DuckDB reference SQL for the ``ingest`` queries."""

from gaugeboard.plans.shared_sql import (
    FEATURES,
    PARSED_MESSAGES,
    WORK_DATE,
    parse_number_sql,
)

_FILE_NAME = "string_split(file_path, '/')[-1]"
_SEND_NO = f"row_number() OVER (ORDER BY {_FILE_NAME}, file_path, line_no)"
_WITH_FIRST_EMPTY_LINE_NO = """(
    SELECT *, min(line_no) FILTER (line = '') OVER (PARTITION BY file_path) AS first_empty FROM sample_lines)"""

FILE_REPORT = f"""
SELECT file_path, {_FILE_NAME} AS file_name, count(*) AS line_count,
       count(*) FILTER (line = '') AS empty_lines,
       count(*) FILTER (starts_with(line, '1')) AS data_lines,
       count(*) FILTER (starts_with(line, '1') AND line_no > first_empty) AS data_after_empty,
       max(length(line)) AS longest_line
FROM {_WITH_FIRST_EMPTY_LINE_NO} GROUP BY file_path"""

DATA_LINES = "SELECT * FROM sample_lines WHERE starts_with(line, '1')"

LINES_BEFORE_FIRST_EMPTY = f"""
SELECT file_path, line_no, line FROM {_WITH_FIRST_EMPTY_LINE_NO} WHERE first_empty IS NULL OR line_no < first_empty"""

NUMBERED_LINES = f"SELECT {_SEND_NO} AS send_no, * FROM sample_lines"

PUBLISHED_DATA_LINES = (
    f"SELECT {_SEND_NO} AS send_no, file_path, line AS payload FROM ({DATA_LINES})"
)

ALL_LINES_AS_MESSAGES = f"""
SELECT 'samples' AS topic, CAST(0 AS BIGINT) AS topic_partition, {_SEND_NO} - 1 AS topic_offset, line AS payload
FROM sample_lines"""

ALL_MESSAGES = "SELECT * FROM topic_messages"

READINGS_WITH_TOPIC = f"SELECT topic, slot_id, stamp, raw_value FROM {PARSED_MESSAGES} WHERE error IS NULL"

INGESTED_READINGS = (
    f"SELECT slot_id, stamp, raw_value FROM {PARSED_MESSAGES} WHERE error IS NULL"
)

INGESTED_PER_DAY_AND_SLOT = f"""
SELECT {WORK_DATE} AS work_date, slot_id, count(*) AS row_count, min(stamp) AS first_stamp, max(stamp) AS last_stamp
FROM {PARSED_MESSAGES} WHERE error IS NULL GROUP BY ALL"""

INGEST_COUNTS_PER_PARTITION = f"""
SELECT topic, topic_partition, count(*) - count(error) AS landed, count(error) AS quarantined,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM {PARSED_MESSAGES} GROUP BY ALL"""

SLOT_FEATURES_FROM_FILES = f"""
WITH split AS (SELECT string_split(line, chr(9)) AS fields FROM ({DATA_LINES})),
typed AS (
    SELECT {parse_number_sql("substr(fields[1], 4, 1)", "FLOAT")} AS time_slot, {parse_number_sql("fields[1]")} AS stamp,
           {parse_number_sql("fields[2]")} AS reading
    FROM split)
SELECT time_slot, {FEATURES} FROM typed
WHERE time_slot IS NOT NULL AND stamp IS NOT NULL AND reading IS NOT NULL GROUP BY time_slot"""

UNRECONCILED_LINES = f"""
WITH in_files AS (SELECT line, count(*) AS copies FROM ({DATA_LINES}) GROUP BY line),
in_topics AS (SELECT payload AS line, count(*) AS copies FROM topic_messages WHERE payload IS NOT NULL GROUP BY 1)
SELECT line, coalesce(in_files.copies, 0) AS file_count, coalesce(in_topics.copies, 0) AS topic_count,
       CASE WHEN topic_count < file_count THEN 'lost' WHEN file_count = 0 THEN 'foreign' ELSE 'repeated' END AS status
FROM in_files FULL JOIN in_topics USING (line) WHERE file_count <> topic_count"""

LATENESS_PER_PARTITION = """
WITH arrivals AS (
    SELECT *, max(sent_ms) OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) - sent_ms AS lateness
    FROM topic_messages)
SELECT topic, topic_partition, count(*) AS message_count, count(*) FILTER (lateness > 0) AS late_count,
       count(*) FILTER (lateness > 5000) AS beyond_batch, max(lateness) AS max_lateness_ms,
       max(topic_offset) - min(topic_offset) + 1 - count(*) AS missing_offsets
FROM arrivals GROUP BY ALL"""
