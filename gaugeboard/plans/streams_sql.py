"""DuckDB reference SQL for the queries in ``streams``."""

from gaugeboard.plans.shared_sql import (
    FEATURES,
    RMS,
    GAME_SIDES,
    WIN_AGGREGATES,
    WORDS,
    WORK_DATE,
    boards,
    floor_to_multiple_sql,
    parse_number_sql,
)

_MESSAGE_READINGS = f"""(
    SELECT topic, sent_ms, fields[1] AS stamp, {parse_number_sql("fields[2]")} AS reading
    FROM (SELECT *, string_split(payload, chr(9)) AS fields FROM topic_messages) WHERE reading IS NOT NULL)"""

SLOT_FEATURES_FROM_MESSAGES = f"""
SELECT {parse_number_sql("substr(stamp, 4, 1)", "FLOAT")} AS time_slot, {FEATURES}
FROM {_MESSAGE_READINGS} WHERE time_slot IS NOT NULL AND {parse_number_sql("stamp")} IS NOT NULL GROUP BY 1"""

WINDOW_FEATURES = f"""
SELECT topic, {floor_to_multiple_sql("sent_ms", 5000)} AS window_start_ms, {FEATURES} FROM {_MESSAGE_READINGS} GROUP BY 1, 2"""

ALARMS = f"""
SELECT topic, window_start_ms, count(*) AS value_count, {RMS} AS root_mean_square, max(abs(reading)) AS peak
FROM (SELECT *, {floor_to_multiple_sql("sent_ms", 10000)} - unnest([0, 10000, 20000]) AS window_start_ms FROM {_MESSAGE_READINGS})
GROUP BY 1, 2 HAVING value_count >= 20 AND root_mean_square > 1.75"""

SESSIONS = f"""
WITH steps AS (SELECT *, sent_ms - lag(sent_ms) OVER (PARTITION BY topic ORDER BY sent_ms) AS step FROM {_MESSAGE_READINGS}),
numbered AS (SELECT *, count(*) FILTER (step > 10000) OVER (PARTITION BY topic ORDER BY sent_ms) AS n FROM steps)
SELECT topic, min(sent_ms) AS first_ms, max(sent_ms) AS last_ms, count(*) AS value_count, {RMS} AS root_mean_square
FROM numbered GROUP BY topic, n"""

AXIS_PAIRS = f"""
WITH axes AS (SELECT *, left(topic, -2) AS machine, right(topic, 2) AS axis FROM {_MESSAGE_READINGS})
SELECT machine, stamp, x.sent_ms AS x_sent_ms, y.sent_ms AS y_sent_ms, x.reading AS x_reading, y.reading AS y_reading,
       sqrt(x.reading * x.reading + y.reading * y.reading) AS magnitude
FROM axes x JOIN axes y USING (machine, stamp)
WHERE x.axis = '.x' AND y.axis = '.y' AND abs(x.sent_ms - y.sent_ms) <= 60000"""

ALL_TIME_STANDINGS = f"""
SELECT team, {WIN_AGGREGATES}, max(played_at) AS last_played_at FROM {GAME_SIDES} WHERE scored <> conceded GROUP BY team"""

LEAGUE_LEADERBOARDS = f"SELECT league_id, board_no, place, team, player, metric_value FROM {boards('league_id')}"

WORDS_PER_INTERVAL = f"""
SELECT {floor_to_multiple_sql("sent_ms", 2000)} AS interval_start_ms, word, count(*) AS occurrences FROM {WORDS} GROUP BY 1, 2"""

DAILY_TOP_WORDS = f"""
SELECT topic, work_date,
       CAST(row_number() OVER (PARTITION BY topic, work_date ORDER BY occurrences DESC, word) AS INTEGER) AS place,
       word, occurrences
FROM (SELECT topic, {WORK_DATE} AS work_date, word, count(*) AS occurrences FROM {WORDS} GROUP BY ALL)
QUALIFY place <= 10"""
