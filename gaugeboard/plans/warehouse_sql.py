"""DuckDB reference SQL for the queries in ``warehouse``."""

from gaugeboard.plans.shared_sql import (
    FEATURES,
    VALID_READINGS,
    PARSED_MESSAGES,
    SEASON_YEAR,
    GAME_SIDES,
    WIN_AGGREGATES,
    WORK_DATE,
    parse_number_sql,
    parse_timestamp_sql,
)

RAW_READINGS = "SELECT slot_id, stamp, raw_value FROM readings"

SLOT_FEATURES = f"""
SELECT * EXCLUDE (value_count) FROM (SELECT time_slot, {FEATURES} FROM {VALID_READINGS} GROUP BY time_slot)"""

READINGS_BY_PARTITION = """
SELECT CASE WHEN loaded_at < TIMESTAMP '2020-03-16' THEN strftime(work_date, '%Y-%m-%d') ELSE '2015-04-03' END AS dt,
       slot_id, stamp, raw_value
FROM readings"""

READINGS_PER_DAY_PARTITION = """
SELECT strftime(work_date, '%Y%m') AS work_month, strftime(work_date, '%d') AS work_day, count(*) AS row_count,
       count(DISTINCT machine_id) AS machine_count, max(loaded_at) AS last_loaded_at
FROM readings GROUP BY ALL"""

DISTINCT_READINGS = """
SELECT machine_id, recording_id, work_date, slot_id, stamp, raw_value, min(loaded_at) AS first_loaded_at,
       count(*) AS copies
FROM readings GROUP BY ALL"""

CONTROLLER_LOG = f"""
SELECT {parse_timestamp_sql("fields[1]")} AS logged_at, TRY_CAST(substr(fields[27], 2) AS BIGINT) AS machine_id,
       fields[2] AS state, fields[3] AS program, {parse_number_sql("fields[4]")} AS spindle_speed,
       {parse_number_sql("fields[5]")} AS feed_rate, {parse_number_sql("fields[6]")} AS spindle_load
FROM (SELECT string_split(line, ',') AS fields FROM controller_lines)
WHERE logged_at IS NOT NULL AND regexp_full_match(fields[27], 'm[0-9]{{1,18}}')"""

DAILY_FEATURES = f"""
SELECT machine_id, work_date, time_slot, {FEATURES},
       max(CASE WHEN loaded_at < TIMESTAMP '2020-03-12' THEN 1 WHEN loaded_at < TIMESTAMP '2020-03-22' THEN 2
                ELSE 3 END) AS last_load
FROM {VALID_READINGS} GROUP BY machine_id, work_date, time_slot"""

WIN_STATS_PER_SEASON = f"""
SELECT {SEASON_YEAR} AS season, team, {WIN_AGGREGATES},
       max(CASE WHEN year(played_at) < 2020 THEN 1 WHEN year(played_at) = 2020 THEN 2 ELSE 3 END) AS last_load
FROM {GAME_SIDES} WHERE scored <> conceded AND played_at IS NOT NULL GROUP BY season, team"""

FEATURES_PER_ORIGIN_AND_DAY = f"""
WITH stored AS (
    SELECT 'history' AS origin, work_date, slot_id, stamp, raw_value FROM readings
    UNION ALL
    SELECT if(ends_with(topic, '.x'), 'x', 'other'), {WORK_DATE}, slot_id, stamp, raw_value
    FROM {PARSED_MESSAGES} WHERE error IS NULL),
typed AS (
    SELECT *, CASE WHEN {parse_number_sql("slot_id")} IS NOT NULL AND {parse_number_sql("stamp")} IS NOT NULL
                   THEN {parse_number_sql("raw_value")} END AS reading
    FROM stored)
SELECT origin, work_date, count(*) AS row_count, {FEATURES.replace("count(*)", "count(reading)")}
FROM typed GROUP BY origin, work_date"""

READINGS_PER_DAY = """
SELECT work_date, count(*) AS row_count, count(*) - count(raw_value) AS null_values,
       CAST(sum(length(concat(slot_id, stamp, raw_value))) AS BIGINT) AS text_length, max(loaded_at) AS last_loaded_at
FROM readings GROUP BY work_date"""
