"""DuckDB reference SQL for the ``games`` queries."""

from gaugeboard.plans.shared_sql import (
    ELIGIBILITY_PREDICATE,
    IN_SEASON,
    PARSED_GAMES,
    SCORELINES,
    SEASON_WIN_STATS,
    SEASON_YEAR,
    GAME_SIDES,
    WIN_AGGREGATES,
)

_IS_FIXTURE = "played_at IS NOT NULL AND team <> opponent"
_FIXTURE_SIDES = (
    f"(SELECT DISTINCT * EXCLUDE (league_id) FROM {GAME_SIDES} WHERE {_IS_FIXTURE})"
)
_GAMES_WITH_TEAM_MARGIN = f"""(
    SELECT *, replace(team, '76人', '七六人') AS own_name,
           CASE WHEN team1 = team2 THEN NULL WHEN own_name = team1 THEN score1 - score2
                WHEN own_name = team2 THEN score2 - score1 END AS margin
    FROM {SCORELINES})"""
_GAME_COLUMN_ALIASES = (
    'team AS name, played_at AS "time", outcome AS result, venue AS hosts, game'
)

STANDINGS = f"SELECT row_number() OVER (ORDER BY win_rate DESC, team) AS place, * FROM {SEASON_WIN_STATS}"
SEASON_GAMES = f"SELECT * FROM games WHERE {IN_SEASON}"
RENAMED_GAMES = f"SELECT {_GAME_COLUMN_ALIASES} FROM games"
RENAMED_SEASON_GAMES = f"{RENAMED_GAMES} WHERE {IN_SEASON}"
SEASON_ROW_COUNT = f"SELECT count(*) AS row_count FROM games WHERE {IN_SEASON}"
NORMALIZED_SCORE_TEXTS = (
    "SELECT game, replace(game, '76人', '七六人') AS respelled FROM games"
)
WIN_COUNTS = f"SELECT team, wins, games FROM {SEASON_WIN_STATS}"
WIN_RATES = f"SELECT team, win_rate FROM {SEASON_WIN_STATS}"

GAMES_WITH_SCORELINES = f"""
SELECT played_at, game, if(is_bad, NULL, team1) AS team1, if(is_bad, NULL, score1) AS score1,
       if(is_bad, NULL, team2) AS team2, if(is_bad, NULL, score2) AS score2, is_bad
FROM {PARSED_GAMES}"""

OUTCOME_VALIDATION_ERRORS = f"""
SELECT team, played_at, outcome, game,
       CASE WHEN margin IS NULL THEN 'no_side'
            WHEN coalesce(outcome, '') NOT IN ('胜', '负', '平') THEN 'unknown_outcome'
            WHEN outcome <> ['负', '平', '胜'][sign(margin) + 2] THEN 'wrong_outcome' END AS problem
FROM {_GAMES_WITH_TEAM_MARGIN} WHERE problem IS NOT NULL"""

HOME_AND_AWAY_RECORDS = f"""
SELECT own_name AS team,
       count(*) FILTER (venue = '主' AND margin > 0) AS home_wins, count(*) FILTER (venue = '主') AS home_games,
       home_wins / nullif(home_games, 0) AS home_rate,
       count(*) FILTER (venue = '客' AND margin > 0) AS away_wins, count(*) FILTER (venue = '客') AS away_games,
       away_wins / nullif(away_games, 0) AS away_rate
FROM {_GAMES_WITH_TEAM_MARGIN} WHERE margin <> 0 AND venue IN ('主', '客') GROUP BY own_name"""

FIXTURES = f"""
SELECT played_at, team AS team_a, opponent AS team_b, scored AS score_a, conceded AS score_b,
       count(*) AS source_rows, count(*) OVER (PARTITION BY played_at, team, opponent) > 1 AS disputed
FROM {GAME_SIDES} WHERE played_at IS NOT NULL AND team < opponent GROUP BY played_at, team, opponent, scored, conceded"""

LEAGUE_TABLES = f"""
WITH records AS (
    SELECT league_id, {SEASON_YEAR} AS season, team, count(*) FILTER (scored > conceded) AS wins,
           count(*) FILTER (scored < conceded) AS losses, count(*) FILTER (scored = conceded) AS draws,
           TRY_CAST(sum(scored) AS BIGINT) AS points_for, TRY_CAST(sum(conceded) AS BIGINT) AS points_against,
           wins / nullif(wins + losses, 0) AS win_rate
    FROM (SELECT DISTINCT * FROM {GAME_SIDES} WHERE {_IS_FIXTURE} AND league_id IS NOT NULL) GROUP BY 1, 2, 3)
SELECT league_id, season, team, CAST(row_number() OVER (
           PARTITION BY league_id, season ORDER BY win_rate DESC NULLS LAST, team) AS INTEGER) AS place,
       wins, losses, draws, points_for, points_against, win_rate
FROM records"""

HEAD_TO_HEAD_RECORDS = f"""
SELECT team AS team_a, opponent AS team_b, count(*) FILTER (scored > conceded) AS wins_a,
       count(*) FILTER (scored < conceded) AS wins_b, count(*) FILTER (scored = conceded) AS draws,
       TRY_CAST(sum(scored - conceded) AS BIGINT) AS margin_a, max(played_at) AS last_played_at
FROM {_FIXTURE_SIDES} WHERE team < opponent GROUP BY team, opponent"""

STREAKS = f"""
WITH numbered AS (
    SELECT team, CAST(sign(scored - conceded) AS BIGINT) AS result,
           row_number() OVER (PARTITION BY team ORDER BY played_at, opponent, scored, conceded) AS n
    FROM {_FIXTURE_SIDES}),
islands AS (SELECT *, n - row_number() OVER (PARTITION BY team, result ORDER BY n) AS island FROM numbered),
runs AS (SELECT team, result, count(*) AS size, max(n) AS last_n FROM islands GROUP BY team, result, island)
SELECT team, max(last_n) AS fixture_count, coalesce(max(size) FILTER (result = 1), 0) AS longest_wins,
       coalesce(max(size) FILTER (result = -1), 0) AS longest_losses, arg_max(result * size, last_n) AS current_streak
FROM runs GROUP BY team"""

RUNNING_WIN_RATES = f"""
WITH results AS (
    SELECT team, CAST(played_at AS DATE) AS game_date, {SEASON_YEAR} AS season, scored > conceded AS won
    FROM {_FIXTURE_SIDES} WHERE scored <> conceded)
SELECT today.team, today.game_date, count(*) FILTER (past.season = today.season AND won) AS wins,
       count(*) FILTER (past.season = today.season) AS games,
       avg(CAST(won AS DOUBLE)) FILTER (past.season = today.season) AS win_rate,
       avg(CAST(won AS DOUBLE)) FILTER (past.game_date > today.game_date - 30) AS form_rate
FROM (SELECT DISTINCT team, game_date, season FROM results) today
JOIN results past ON past.team = today.team AND past.game_date <= today.game_date
GROUP BY 1, 2"""

SCHEDULE_STRENGTHS = f"""
WITH results AS (SELECT * FROM {_FIXTURE_SIDES} WHERE scored <> conceded AND {IN_SEASON}),
own AS (SELECT team, {WIN_AGGREGATES} FROM results GROUP BY team),
faced AS (
    SELECT results.team, avg(win_rate) AS opponent_rate FROM results JOIN own ON own.team = opponent GROUP BY 1),
faced_next AS (
    SELECT results.team, avg(opponent_rate) AS second_rate FROM results JOIN faced ON faced.team = opponent GROUP BY 1)
SELECT team, games, win_rate, opponent_rate, second_rate
FROM own JOIN faced USING (team) JOIN faced_next USING (team)"""


def _build_config_report_sql(
    name: str,
    season_predicate: str,
    alias: str,
    eligibility_predicate: str,
    leaderboards: list[tuple[str, int]],
) -> str:
    leaderboards_sql = " UNION ALL ".join(
        f"""(SELECT team, player, {index} AS board_no, row_number() OVER (ORDER BY {order_by}, player, team) AS place
             FROM eligible QUALIFY place <= {top_n})"""
        for index, (order_by, top_n) in enumerate(leaderboards)
    )
    return f"""(
    WITH eligible AS (SELECT * FROM players WHERE {eligibility_predicate} AND team IS NOT NULL AND player IS NOT NULL),
    credited AS (SELECT first(team ORDER BY board_no, place) AS team FROM ({leaderboards_sql}) GROUP BY player),
    starred AS (SELECT replace(team, '76人', '{alias}') AS team, count(*) AS stars FROM credited GROUP BY 1),
    tally AS (
        SELECT team, {WIN_AGGREGATES} FROM {GAME_SIDES.replace("七六人", alias)}
        WHERE scored <> conceded AND {season_predicate} GROUP BY team),
    placed AS (SELECT *, row_number() OVER (ORDER BY win_rate DESC, team) AS place FROM tally)
    SELECT '{name}' AS setup, team, place, coalesce(wins, 0) AS wins, coalesce(games, 0) AS games, win_rate,
           coalesce(stars, 0) AS stars
    FROM placed FULL JOIN starred USING (team))"""


_STANDARD_LEADERBOARDS = [
    ("points DESC", 50),
    ("fouls NULLS FIRST", 5),
    ("turnovers NULLS FIRST", 5),
    ("blocks DESC", 10),
]
_STANDARD_LEADERBOARDS += [
    ("steals DESC", 11),
    ("assists DESC", 10),
    ("rebounds DESC", 10),
]
_SPRING_LEADERBOARDS = [
    ("assists DESC", 200),
    ("turnovers NULLS FIRST", 20),
    ("points DESC", 100),
]
_IN_SPRING = "played_at > TIMESTAMP '2020-01-01' AND played_at < TIMESTAMP '2020-05-01'"

REPORT_PER_CONFIG = f"""
{_build_config_report_sql("standard", IN_SEASON, "七六人", ELIGIBILITY_PREDICATE, _STANDARD_LEADERBOARDS)}
UNION ALL
{_build_config_report_sql("spring", _IN_SPRING, "七十六人", "appearances > 9 AND starts > 0 AND mins > 20", _SPRING_LEADERBOARDS)}"""
