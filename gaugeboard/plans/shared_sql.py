"""DuckDB SQL fragments shared by the reference queries."""


def parse_number_sql(expr: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that parses ``expr`` as a finite ASCII decimal, yielding null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({expr}) AS {sql_type})"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that strictly parses ``expr`` as ``yyyy-MM-dd HH:mm:ss``, yielding null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMP) END"


def floor_to_multiple_sql(expr: str, step: int) -> str:
    """Return SQL that rounds an integer expression down to the nearest multiple of ``step``."""
    return f"({expr} - ({expr} % {step} + {step}) % {step})"


SENT_AT = "(epoch_ms(sent_ms) + INTERVAL 8 HOUR)"
WORK_DATE = f"CAST({SENT_AT} AS DATE)"
RMS = "sqrt(avg(reading * reading))"
FEATURES = f"""
    count(*) AS value_count, avg(reading) AS average_value, min(reading) AS min_value,
    max(reading) AS max_value, {RMS} AS root_mean_square"""

TYPED_READINGS = f"""(
    SELECT *, {parse_number_sql("slot_id", "FLOAT")} AS time_slot, {parse_number_sql("stamp")} AS stamp_number,
           {parse_number_sql("raw_value")} AS reading
    FROM readings)"""
VALID_READINGS = f"""(
    SELECT * FROM {TYPED_READINGS}
    WHERE time_slot IS NOT NULL AND stamp_number IS NOT NULL AND reading IS NOT NULL)"""
NUMERIC_READINGS = f"(SELECT * FROM {TYPED_READINGS} WHERE reading IS NOT NULL)"

PARSED_MESSAGES = """(
    SELECT topic, topic_partition, topic_offset, sent_ms,
           CASE WHEN payload IS NULL THEN 'null_payload'
                WHEN len(fields) < 2 THEN 'no_value'
                WHEN length(fields[1]) < 4 THEN 'short_stamp' END AS error,
           CASE WHEN error IS NULL THEN substr(fields[1], 4, 1) END AS slot_id,
           CASE WHEN error IS NULL THEN fields[1] END AS stamp,
           CASE WHEN error IS NULL THEN fields[2] END AS raw_value
    FROM (SELECT *, string_split(rtrim(payload, chr(9)), chr(9)) AS fields FROM topic_messages))"""

WORDS = """(
    SELECT * FROM (SELECT topic, sent_ms, unnest(string_split(payload, ' ')) AS word FROM note_messages)
    WHERE word <> '')"""

IN_SEASON = "played_at > TIMESTAMP '2019-10-01' AND played_at < TIMESTAMP '2020-04-01'"
SEASON_YEAR = "CAST(year(played_at - INTERVAL 6 MONTH) AS INTEGER)"
PARSED_GAMES = r"""(
    SELECT * EXCLUDE (sides),
           nullif(regexp_extract(sides[1], '[\x{4E00}-\x{9FFF}]+'), '') AS team1,
           TRY_CAST(regexp_extract(sides[1], '[0-9]+') AS BIGINT) AS score1,
           nullif(regexp_extract(sides[2], '[\x{4E00}-\x{9FFF}]+'), '') AS team2,
           TRY_CAST(regexp_extract(sides[2], '[0-9]+') AS BIGINT) AS score2,
           team1 IS NULL OR score1 IS NULL OR team2 IS NULL OR score2 IS NULL AS is_bad
    FROM (SELECT *, string_split(replace(game, '76人', '七六人'), '-') AS sides FROM games))"""
SCORELINES = f"(SELECT * FROM {PARSED_GAMES} WHERE NOT is_bad)"
GAME_SIDES = f"""(
    SELECT played_at, league_id, team1 AS team, score1 AS scored, team2 AS opponent, score2 AS conceded
    FROM {SCORELINES}
    UNION ALL
    SELECT played_at, league_id, team2, score2, team1, score1 FROM {SCORELINES})"""
WIN_AGGREGATES = "count(*) FILTER (scored > conceded) AS wins, count(*) AS games, wins / count(*) AS win_rate"
SEASON_WIN_STATS = f"(SELECT team, {WIN_AGGREGATES} FROM {GAME_SIDES} WHERE scored <> conceded AND {IN_SEASON} GROUP BY team)"

ELIGIBILITY_PREDICATE = "appearances > 4 AND starts > 4 AND mins > 10"
ELIGIBLE_PLAYERS = f"(SELECT * FROM players WHERE {ELIGIBILITY_PREDICATE} AND team IS NOT NULL AND player IS NOT NULL)"
LEADERBOARD_ENTRIES = f"""(
    SELECT league_id, team, player,
           unnest([1, 2, 3, 4, 5, 6, 7]) AS board_no,
           unnest(['points', 'fouls', 'turnovers', 'blocks', 'steals', 'assists', 'rebounds']) AS metric,
           unnest([points, fouls, turnovers, blocks, steals, assists, rebounds]) AS metric_value,
           unnest([-points, fouls, turnovers, -blocks, -steals, -assists, -rebounds]) AS badness,
           unnest([50, 5, 5, 10, 11, 10, 10]) AS size
    FROM {ELIGIBLE_PLAYERS})"""


def boards(group_key: str) -> str:
    """Return SQL that builds the seven leaderboards for each non-null value of the ``group_key`` expression."""
    return f"""(
    SELECT *, {group_key} AS field, CAST(row_number() OVER (
               PARTITION BY {group_key}, board_no
               ORDER BY (metric_value IS NULL) <> (board_no IN (2, 3)), badness, player, team) AS INTEGER) AS place
    FROM {LEADERBOARD_ENTRIES} WHERE {group_key} IS NOT NULL
    QUALIFY place <= size)"""
