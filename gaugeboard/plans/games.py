"""Standings, records and ratings from the games table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gaugeboard.jobs.sports import (
    SourceTable,
    extract_games,
    rank_teams,
    store_season_report,
)
from gaugeboard.operators.rows import is_bad_row, select_renamed
from gaugeboard.sources import catalog
from gaugeboard.sources.scratch_database import scratch_table
from gaugeboard.sources.tables import load_table
from gaugeboard.sports import fixtures, ratings, scorelines, standings, title_race
from gaugeboard.sports.leaderboards import LeaderboardSpec
from gaugeboard.sports.setups import Setup
from gaugeboard.sports.standings import DEFAULT_SEASON, INTERNAL_COLUMN_NAMES, Season
from gaugeboard.workspace import Workspace

MID_SEASON_DATE = datetime(2020, 2, 1)
SPRING_SETUP = Setup(
    "spring",
    Season(datetime(2020, 1, 1), datetime(2020, 5, 1)),
    aliases={"76人": "七十六人"},
    limits={"appearances": 9, "starts": 0, "mins": 20},
    boards=(
        LeaderboardSpec("assists", 200),
        LeaderboardSpec("turnovers", 20, lowest=True),
        LeaderboardSpec("points", 100),
    ),
)


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all teams by season win rate, reading the games from a relational database."""
    with scratch_table(spark, _games(spark, data_dir)) as (database, table):
        source = SourceTable(
            database, table, slices=spark.sparkContext.defaultParallelism
        )
        return rank_teams(spark, source, Workspace(spark).table("bad_games")).teams


def extract_season_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the season's games from a relational database and apply the internal column names."""
    with scratch_table(spark, _games(spark, data_dir)) as (database, table):
        return select_renamed(
            extract_games(spark, SourceTable(database, table)).rows,
            INTERNAL_COLUMN_NAMES,
        )


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games played strictly between the season's start and end."""
    return DEFAULT_SEASON.games(_games(spark, data_dir))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the game columns and alias them to their internal names."""
    return select_renamed(_games(spark, data_dir), INTERNAL_COLUMN_NAMES)


def count_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the season's rows, including draws and duplicates."""
    return filter_time_range(spark, data_dir).agg(count("*").alias("row_count"))


def replace_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize team names that contain digits in each scoreline."""
    return _games(spark, data_dir).select(
        "game", scorelines.normalize_team_names(col("game")).alias("respelled")
    )


def parse_scorelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scoreline into two teams and two scores, flagging invalid rows."""
    parsed = scorelines.parse_scorelines(_games(spark, data_dir), "keep")
    return parsed.select(
        "played_at", "game", *scorelines.SCORELINE_COLUMNS, is_bad_row().alias("is_bad")
    )


def win_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's wins and games in the season, excluding draws."""
    return standings.count_wins(filter_time_range(spark, data_dir))


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season win rate, excluding draws."""
    return win_tally(spark, data_dir).select("team", standings.win_rate())


def rank_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all teams by season win rate, reading directly from the Parquet table."""
    return standings.compute_standings(filter_time_range(spark, data_dir))


def outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose recorded team or outcome does not match their scoreline."""
    return scorelines.find_outcome_mismatches(
        _games(spark, data_dir).select("team", "played_at", "outcome", "game")
    )


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's home and away win rates."""
    return standings.compute_home_away_splits(_games(spark, data_dir))


def deduplicate_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate game rows into fixtures, flagging games with conflicting scores."""
    return fixtures.flag_disputed_fixtures(_games(spark, data_dir))


def league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standings for each league and season from deduplicated games."""
    return fixtures.build_league_tables(_games(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time head-to-head record for each pair of teams that have played each other."""
    return fixtures.compute_head_to_head(_games(spark, data_dir))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest winning and losing streaks and its current streak."""
    return fixtures.compute_win_streaks(_games(spark, data_dir))


def running_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season-to-date and rolling 30-day win rates."""
    return fixtures.compute_running_win_rates(_games(spark, data_dir))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average season win rate of each team's opponents and of their opponents."""
    return fixtures.compute_strength_of_schedule(filter_time_range(spark, data_dir))


def connected_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of teams linked by games; records are only comparable within a component."""
    return ratings.find_connected_teams(_games(spark, data_dir))


def team_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams with PageRank, using edges directed from loser to winner."""
    return ratings.prestige(_games(spark, data_dir))


def adjusted_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Colley rating: its season win rate adjusted for opponent strength."""
    return ratings.compute_colley_ratings(filter_time_range(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Elo ratings for each team."""
    return ratings.compute_elo_ratings(_games(spark, data_dir))


def title_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's probability of finishing first in its league, as of mid-season."""
    return title_race.simulate_title_chances(
        _games(spark, data_dir), 2019, MID_SEASON_DATE
    )


def season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of team standings and star player counts for the standard and spring configs."""
    table = Workspace(spark).table("season_report")
    store_season_report(
        _games(spark, data_dir),
        load_table(spark, data_dir, "players"),
        [Setup(), SPRING_SETUP],
        table,
    )
    return catalog.read_table(spark, table)


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "games")
