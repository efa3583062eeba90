"""DuckDB reference SQL for the queries in ``players``."""

from gaugeboard.plans.shared_sql import (
    ELIGIBILITY_PREDICATE,
    LEADERBOARD_ENTRIES,
    SEASON_WIN_STATS,
    boards,
)


def _credited_players_sql(group_key: str) -> str:
    return f"""(
    SELECT field, player, team, board_no, place,
           CAST(count(DISTINCT board_no) OVER (PARTITION BY field, player) AS INTEGER) AS board_count
    FROM {boards(group_key)}
    QUALIFY row_number() OVER (PARTITION BY field, player ORDER BY board_no, place) = 1)"""


def _team_star_ranking_sql(group_key: str) -> str:
    return f"""(
    SELECT field, team, count(*) AS stars,
           CAST(row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, team) AS INTEGER) AS place
    FROM {_credited_players_sql(group_key)} GROUP BY field, team)"""


_GLOBAL_GROUP_KEY = "true"
_WEIGHTED_MEANS = ", ".join(
    f"sum({metric} * appearances) / sum(appearances) FILTER ({metric} IS NOT NULL) AS {metric}"
    for metric in (
        "mins",
        "points",
        "fouls",
        "turnovers",
        "blocks",
        "steals",
        "assists",
        "rebounds",
    )
)

PLAYERS_ABOVE_THRESHOLDS = f"SELECT * FROM players WHERE {ELIGIBILITY_PREDICATE}"
EXTRACTED_PLAYERS = (
    f"SELECT * EXCLUDE (league_id) FROM players WHERE {ELIGIBILITY_PREDICATE}"
)
TOP_SCORERS = f"SELECT place, team, player, metric_value AS points FROM {boards(_GLOBAL_GROUP_KEY)} WHERE board_no = 1"
FEWEST_FOULS = f"SELECT place, team, player, metric_value AS fouls FROM {boards(_GLOBAL_GROUP_KEY)} WHERE board_no = 2"
LEADERBOARDS = f"SELECT board_no, place, metric, team, player, metric_value FROM {boards(_GLOBAL_GROUP_KEY)}"
CREDITED_PLAYERS = (
    f"SELECT * EXCLUDE (field) FROM {_credited_players_sql(_GLOBAL_GROUP_KEY)}"
)
STARS_PER_TEAM = f"SELECT team, stars FROM {_team_star_ranking_sql(_GLOBAL_GROUP_KEY)}"
STAR_TEAM_COUNT = (
    f"SELECT count(*) AS team_count FROM {_team_star_ranking_sql(_GLOBAL_GROUP_KEY)}"
)
TOP_STAR_TEAMS = f"SELECT place, team, stars FROM {_team_star_ranking_sql(_GLOBAL_GROUP_KEY)} WHERE place <= 10"

TOP_STAR_TEAMS_PER_LEAGUE = f"""
SELECT field AS league_id, team, place, stars FROM {_team_star_ranking_sql("league_id")} WHERE place <= 10"""

WIN_RATES_BY_STARS = f"""
WITH named AS (SELECT replace(team, '76人', '七六人') AS team, count(*) AS credits FROM {_credited_players_sql(_GLOBAL_GROUP_KEY)} GROUP BY 1)
SELECT coalesce(credits, 0) AS stars, count(*) AS team_count, CAST(sum(wins) AS BIGINT) AS wins,
       CAST(sum(games) AS BIGINT) AS games, avg(win_rate) AS mean_win_rate
FROM {SEASON_WIN_STATS} LEFT JOIN named USING (team) GROUP BY 1"""

TEAM_LEADERS = f"""
SELECT DISTINCT team, metric, player, metric_value FROM {LEADERBOARD_ENTRIES}
QUALIFY badness = min(badness) OVER (PARTITION BY team, metric)"""

PERCENTILES = f"""
SELECT DISTINCT team, player, metric, metric_value, rank() OVER (PARTITION BY metric ORDER BY badness) AS place,
       (rank() OVER (PARTITION BY metric ORDER BY badness DESC) - 1)
       / count(*) OVER (PARTITION BY metric) AS beaten_share
FROM {LEADERBOARD_ENTRIES} WHERE metric_value IS NOT NULL"""

SEASON_TOTALS = f"""
WITH stints AS (
    SELECT *, sum(appearances) OVER (PARTITION BY player, team) AS for_team
    FROM (SELECT DISTINCT * FROM players WHERE player IS NOT NULL AND team IS NOT NULL AND appearances > 0))
SELECT player, first(team ORDER BY for_team DESC, team) AS main_team, count(DISTINCT team) AS team_count,
       CAST(sum(appearances) AS BIGINT) AS appearances, {_WEIGHTED_MEANS}
FROM stints GROUP BY player"""
