"""DuckDB reference SQL for the queries in ``signals``."""

from gaugeboard.plans.shared_sql import (
    FEATURES,
    VALID_READINGS,
    NUMERIC_READINGS,
    RMS,
    parse_timestamp_sql,
)
from gaugeboard.plans.warehouse_sql import CONTROLLER_LOG

_TIMESTAMPED_READINGS = rf"""(
    SELECT *, TRY_CAST(stamp[1:2] AS BIGINT) * 3600000 + TRY_CAST(stamp[3:4] AS BIGINT) * 60000
              + TRY_CAST(stamp[5:6] AS BIGINT) * 1000 + TRY_CAST(stamp[8:10] AS BIGINT) AS ms
    FROM {NUMERIC_READINGS}
    WHERE regexp_full_match(stamp, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\.[0-9][0-9][0-9]'))"""
_POINTS = f"""(
    SELECT recording_id, ms, CAST(ms // 1000 AS INTEGER) AS sec, avg(reading) AS reading
    FROM {_TIMESTAMPED_READINGS} WHERE recording_id IS NOT NULL GROUP BY recording_id, ms)"""
_PER_SECOND_STATS = f"(SELECT recording_id, sec, count(*) AS points, {RMS} AS level FROM {_POINTS} GROUP BY ALL)"

DISTINCT_SLOTS = "SELECT DISTINCT slot_id FROM readings"
SLOT_MEANS = f"SELECT time_slot, avg(reading) AS average_value FROM {VALID_READINGS} GROUP BY time_slot"
SLOT_MINIMA = f"SELECT time_slot, min(reading) AS min_value FROM {VALID_READINGS} GROUP BY time_slot"
SLOT_MAXIMA = f"SELECT time_slot, max(reading) AS max_value FROM {VALID_READINGS} GROUP BY time_slot"
SLOT_RMS = f"SELECT time_slot, {RMS} AS root_mean_square FROM {VALID_READINGS} GROUP BY time_slot"

MINUTE_FEATURES = f"""
SELECT machine_id, work_date, stamp[1:4] AS minute_slot, {FEATURES}
FROM {NUMERIC_READINGS} WHERE regexp_full_match(stamp[1:4], '([01][0-9]|2[0-3])[0-5][0-9]') GROUP BY ALL"""

FEATURE_ROLLUP = f"""
SELECT CASE grouping(machine_id, work_date, time_slot) WHEN 0 THEN 'slot' WHEN 1 THEN 'day' WHEN 3 THEN 'machine'
            ELSE 'all' END AS grain,
       machine_id, work_date, time_slot, {FEATURES}
FROM {VALID_READINGS} GROUP BY ROLLUP (machine_id, work_date, time_slot) HAVING count(*) > 0"""

RECORDING_SHAPE_FEATURES = f"""
WITH centred AS (
    SELECT recording_id, reading, reading - avg(reading) OVER (PARTITION BY recording_id) AS gap
    FROM {NUMERIC_READINGS} WHERE recording_id IS NOT NULL),
central AS (
    SELECT recording_id, count(*) AS value_count, max(reading) - min(reading) AS peak_to_peak,
           max(abs(reading)) / nullif({RMS}, 0) AS crest_factor,
           CASE WHEN peak_to_peak > 0 THEN avg(pow(gap, 2)) END AS m2, avg(pow(gap, 3)) AS m3, avg(pow(gap, 4)) AS m4
    FROM centred GROUP BY recording_id)
SELECT recording_id, value_count, coalesce(sqrt(m2), 0) AS std_dev, peak_to_peak, crest_factor,
       CASE WHEN abs(m3 / pow(m2, 1.5)) <= 1e-9 THEN 0 ELSE m3 / pow(m2, 1.5) END AS skewness,
       m4 / (m2 * m2) AS kurtosis
FROM central"""

FEATURES_PER_STATE = f"""
WITH states AS (
    SELECT fields[27] AS machine, {parse_timestamp_sql("fields[1]")} AS logged_at, max(fields[2]) AS logged_state
    FROM (SELECT string_split(line, ',') AS fields FROM controller_lines) WHERE logged_at IS NOT NULL GROUP BY 1, 2),
dated AS (SELECT *, CAST(work_date AS TIMESTAMP) + to_milliseconds(ms) AS read_at FROM {_TIMESTAMPED_READINGS})
SELECT machine_id,
       CASE WHEN read_at <= logged_at + INTERVAL 60 SECOND THEN logged_state ELSE 'UNKNOWN' END AS state, {FEATURES}
FROM dated ASOF LEFT JOIN states ON 'm' || machine_id = machine AND read_at >= logged_at
GROUP BY 1, 2"""

MACHINE_QUANTILES = f"""
SELECT machine_id, count(*) AS value_count, quantile_cont(reading, 0.01) AS p01, quantile_cont(reading, 0.5) AS p50,
       quantile_cont(reading, 0.99) AS p99, quantile_cont(abs(reading - middle), 0.5) AS median_deviation
FROM (SELECT *, quantile_cont(reading, 0.5) OVER (PARTITION BY machine_id) AS middle FROM {NUMERIC_READINGS})
GROUP BY machine_id"""

DAILY_PEAKS = f"""
SELECT machine_id, work_date, CAST(row_number() OVER (
           PARTITION BY machine_id, work_date ORDER BY abs(reading) DESC, reading DESC, stamp NULLS LAST
       ) AS INTEGER) AS place, stamp, reading
FROM {NUMERIC_READINGS} QUALIFY place <= 10"""

OUTLIERS = f"""
SELECT machine_id, recording_id, work_date, stamp, reading,
       (reading - avg(reading) OVER machine) / nullif(stddev_pop(reading) OVER machine, 0) AS z_score
FROM {NUMERIC_READINGS} WINDOW machine AS (PARTITION BY machine_id)
QUALIFY abs(z_score) > 4 AND max(reading) OVER machine > min(reading) OVER machine"""

DAILY_DRIFT = f"""
WITH numbers AS {NUMERIC_READINGS},
days AS (SELECT machine_id, work_date, count(*) AS value_count, {RMS} AS root_mean_square FROM numbers GROUP BY ALL)
SELECT days.machine_id, days.work_date, value_count, root_mean_square,
       CAST(count(DISTINCT numbers.work_date) AS INTEGER) AS baseline_days, {RMS} AS baseline_rms,
       root_mean_square / nullif({RMS}, 0) AS drift_ratio
FROM days LEFT JOIN numbers
  ON numbers.machine_id = days.machine_id AND numbers.work_date BETWEEN days.work_date - 7 AND days.work_date - 1
GROUP BY 1, 2, 3, 4"""

TOOL_TRENDS = f"""
WITH levels AS (SELECT recording_id, {RMS} AS level FROM {NUMERIC_READINGS} GROUP BY recording_id),
history AS (
    SELECT tool_id, recording_id, level, epoch({parse_timestamp_sql("started_text")}) AS started
    FROM recordings JOIN levels USING (recording_id) WHERE tool_id IS NOT NULL AND started IS NOT NULL)
SELECT tool_id, count(*) AS recording_count, first(level ORDER BY started, recording_id) AS first_rms,
       last(level ORDER BY started, recording_id) AS last_rms,
       CASE WHEN min(started) = max(started) THEN NULL WHEN min(level) = max(level) THEN 0
            ELSE regr_slope(level, started) * 86400 END AS rms_per_day
FROM history GROUP BY tool_id"""

ROLLING_RMS = f"""
SELECT recording_id, ms, count(*) OVER recent AS point_count, sqrt(avg(reading * reading) OVER recent) AS rolling_rms,
       max(abs(reading)) OVER recent AS rolling_peak
FROM {_POINTS}
WINDOW recent AS (PARTITION BY recording_id ORDER BY ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)"""

SAMPLING_GAPS = f"""
SELECT recording_id, from_ms, ms AS to_ms, ms - from_ms AS gap_ms
FROM (SELECT *, lag(ms) OVER (PARTITION BY recording_id ORDER BY ms) AS from_ms FROM {_POINTS})
WHERE ms - from_ms > 1000"""

RMS_PER_SECOND = f"""
WITH known AS {_PER_SECOND_STATS},
grid AS (SELECT recording_id, unnest(range(min(sec), max(sec) + 1)) AS sec FROM known GROUP BY recording_id)
SELECT grid.recording_id, CAST(grid.sec AS INTEGER) AS second_of_day,
       CASE WHEN earlier.sec = grid.sec THEN earlier.points ELSE 0 END AS point_count,
       earlier.level + (later.level - earlier.level) * (grid.sec - earlier.sec)
                       / greatest(later.sec - earlier.sec, 1) AS rms_level
FROM grid
ASOF JOIN known earlier ON grid.recording_id = earlier.recording_id AND grid.sec >= earlier.sec
ASOF JOIN known later ON grid.recording_id = later.recording_id AND grid.sec <= later.sec"""

CUTTING_PASSES = f"""
WITH active AS (
    SELECT *, lag(sec) OVER (PARTITION BY recording_id ORDER BY sec) IS DISTINCT FROM sec - 1 AS opens
    FROM {_PER_SECOND_STATS} WHERE level > 0.75),
numbered AS (
    SELECT recording_id, sec,
           CAST(count(*) FILTER (opens) OVER (PARTITION BY recording_id ORDER BY sec) AS INTEGER) AS pass_no
    FROM active)
SELECT recording_id, pass_no, min(sec) AS first_second, max(sec) AS last_second, count(*) AS point_count,
       {RMS} AS root_mean_square, max(abs(reading)) AS peak
FROM numbered JOIN {_POINTS} USING (recording_id, sec) GROUP BY ALL"""

BAND_POWERS = f"""
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY ms) - 1 AS n FROM {_POINTS}),
terms AS (SELECT recording_id, n // 64 AS block, n % 64 AS step, reading, unnest(range(1, 33)) AS bin FROM numbered),
bins AS (
    SELECT recording_id, block, bin,
           (pow(sum(reading * cos(2 * pi() * bin * step / 64)), 2)
            + pow(sum(reading * sin(2 * pi() * bin * step / 64)), 2)) / 4096 AS energy
    FROM terms GROUP BY recording_id, block, bin HAVING count(*) = 64)
SELECT recording_id, CAST((bin + 7) // 8 AS INTEGER) AS band, count(DISTINCT block) AS block_count,
       CASE WHEN 8 * avg(energy) < 1e-12 THEN 0 ELSE 8 * avg(energy) END AS band_power
FROM bins GROUP BY 1, 2"""

STATE_DURATIONS_PER_DAY = f"""
WITH states AS (SELECT machine_id, logged_at, max(state) AS state FROM ({CONTROLLER_LOG}) GROUP BY ALL),
seconds AS (
    SELECT machine_id, logged_at + to_seconds(step) AS moment, arg_max(state, logged_at) AS state
    FROM (SELECT *, unnest(range(60)) AS step FROM states) GROUP BY 1, 2),
totals AS (
    SELECT machine_id, CAST(moment AS DATE) AS work_date, state, count(*) AS state_seconds FROM seconds GROUP BY ALL)
SELECT *, state_seconds / sum(state_seconds) OVER (PARTITION BY machine_id, work_date) AS time_share FROM totals"""

SURVIVAL_CURVES = """
WITH logged AS (
    SELECT *, least(min(changed_at) OVER (PARTITION BY tool_id, machine_id, fitted_at), TIMESTAMP '2020-03-30') AS ended
    FROM tool_changes WHERE fitted_at < TIMESTAMP '2020-03-30' AND (changed_at IS NULL OR changed_at >= fitted_at)),
lives AS (
    SELECT machine_id, (epoch_us(ended) - epoch_us(fitted_at) + 3599999999) // 3600000000 AS life_hours,
           coalesce(bool_or(changed_at = ended AND reason IN ('worn', 'broken')), false) AS failed
    FROM logged GROUP BY tool_id, machine_id, fitted_at, ended),
counts AS (
    SELECT machine_id, life_hours,
           CAST(sum(count(*)) OVER (PARTITION BY machine_id ORDER BY life_hours DESC) AS BIGINT) AS at_risk,
           count(*) FILTER (failed) AS failures, count(*) FILTER (NOT failed) AS censored
    FROM (SELECT * FROM lives UNION ALL SELECT NULL, life_hours, failed FROM lives) GROUP BY machine_id, life_hours)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY machine_id ORDER BY life_hours) AS survival FROM counts"""
