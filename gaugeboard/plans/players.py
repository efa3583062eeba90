"""Leaderboards and comparisons from the players table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gaugeboard.jobs.sports import SourceTable, extract_players, find_star_teams
from gaugeboard.operators.rows import filter_above_thresholds
from gaugeboard.sources.scratch_database import scratch_table
from gaugeboard.sources.tables import load_table
from gaugeboard.sports import leaderboards, players
from gaugeboard.sports.standings import DEFAULT_SEASON, count_wins
from gaugeboard.workspace import Workspace


def star_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten teams with the most players on the leaderboards, reading from a relational database."""
    with scratch_table(spark, _load_players(spark, data_dir)) as (database, table):
        source = SourceTable(
            database, table, slices=spark.sparkContext.defaultParallelism
        )
        return find_star_teams(
            spark, source, Workspace(spark).table("nameless_players")
        ).top


def extract_eligible_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract players above the games, starts and minutes thresholds from a relational database."""
    with scratch_table(spark, _load_players(spark, data_dir)) as (database, table):
        return extract_players(spark, SourceTable(database, table)).rows


def filter_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the Parquet table to players above the games, starts and minutes thresholds."""
    return filter_above_thresholds(
        _load_players(spark, data_dir), leaderboards.ELIGIBILITY_THRESHOLDS
    )


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fifty eligible rows with the most points."""
    return leaderboards.build_single_leaderboard(
        _load_eligible_players(spark, data_dir), leaderboards.LEADERBOARD_SPECS[0]
    )


def fewest_fouls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five eligible rows with the fewest fouls."""
    return leaderboards.build_single_leaderboard(
        _load_eligible_players(spark, data_dir), leaderboards.LEADERBOARD_SPECS[1]
    )


def player_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all seven leaderboards in one DataFrame."""
    return leaderboards.build_leaderboards(_load_eligible_players(spark, data_dir))


def credited_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate leaderboard entries to one row per player, with the credited team and rank."""
    return leaderboards.get_credited_players(player_boards(spark, data_dir))


def count_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count credited players per team, omitting teams with none."""
    return leaderboards.count_stars_by_team(_load_eligible_players(spark, data_dir))


def count_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the teams that have a credited player."""
    return count_by_team(spark, data_dir).agg(count("*").alias("team_count"))


def top_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten teams with the most credited players, reading directly from the Parquet table."""
    return leaderboards.get_top_teams(count_by_team(spark, data_dir)).select(
        "place", "team", "stars"
    )


def league_star_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build leaderboards per league and rank each league's teams by credited player count."""
    group_cols = ["league_id"]
    star_counts_df = leaderboards.count_stars_by_team(
        _load_eligible_players(spark, data_dir).filter(col("league_id").isNotNull()),
        group_cols,
    )
    return leaderboards.get_top_teams(star_counts_df, group_cols).select(
        *group_cols, "team", "place", "stars"
    )


def stars_vs_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate team win rates by number of star players."""
    win_stats_df = count_wins(
        DEFAULT_SEASON.games(load_table(spark, data_dir, "games"))
    )
    return leaderboards.compute_win_rates_by_stars(
        win_stats_df, _load_eligible_players(spark, data_dir)
    )


def team_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every team's top players in each of the seven metrics."""
    return players.find_team_leaders(_load_eligible_players(spark, data_dir))


def player_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every eligible player's percentile rank in each of the seven metrics."""
    return players.compute_percentiles(_load_eligible_players(spark, data_dir))


def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate season statistics across teams into one row per player."""
    return players.compute_season_totals(_load_players(spark, data_dir))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each eligible player's five nearest neighbours by player statistics."""
    return players.find_similar_players(_load_eligible_players(spark, data_dir))


def _load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "players")


def _load_eligible_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.filter_eligible_players(_load_players(spark, data_dir))
