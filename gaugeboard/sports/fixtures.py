"""Reports built on deduplicated games.

The games table usually has a row for each side of a game, in either team order and sometimes duplicated.
A fixture is the deduplicated record: a distinct timestamp and scoreline between two different teams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    least,
    lit,
    max_by,
    try_divide,
    try_sum,
    unix_date,
    when,
)

from gaugeboard.operators.joins import LookupTable
from gaugeboard.operators.ordering import RunningAggregate, with_running_aggregates
from gaugeboard.sports.scorelines import parse_scorelines, explode_team_sides
from gaugeboard.sports.standings import season_year, win_count_aggregates, win_rate
from gaugeboard.workspace import materialize

MATCHUP_KEY = ("played_at", "team_a", "team_b")
FIXTURE_KEY = (*MATCHUP_KEY, "score_a", "score_b")


def build_fixtures(games_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate games into fixtures with a ``source_rows`` count. ``team_a`` is the name that sorts first."""
    dated_df = games_df.filter(col("played_at").isNotNull())
    scorelines_df = parse_scorelines(dated_df, "drop").filter(
        col("team1") != col("team2")
    )
    in_order = col("team1") < col("team2")
    return scorelines_df.groupBy(
        *group_cols,
        "played_at",
        least("team1", "team2").alias("team_a"),
        greatest("team1", "team2").alias("team_b"),
        when(in_order, col("score1")).otherwise(col("score2")).alias("score_a"),
        when(in_order, col("score2")).otherwise(col("score1")).alias("score_b"),
    ).agg(count("*").alias("source_rows"))


def explode_fixture_sides(fixtures_df: DataFrame) -> DataFrame:
    """Explode each fixture into two rows of ``team``, ``scored``, ``opponent`` and ``conceded``."""
    return explode_team_sides(fixtures_df, ("team_a", "score_a", "team_b", "score_b"))


def exclude_draws(fixtures_df: DataFrame) -> DataFrame:
    """Filter out drawn fixtures."""
    return fixtures_df.filter(col("score_a") != col("score_b"))


def count_wins_by_opponent(games_df: DataFrame) -> DataFrame:
    """Return materialized ``wins`` and ``games`` counts per ``team`` and ``opponent``, excluding draws."""
    return materialize(
        explode_fixture_sides(exclude_draws(build_fixtures(games_df)))
        .groupBy("team", "opponent")
        .agg(*win_count_aggregates())
    )


def flag_disputed_fixtures(games_df: DataFrame) -> DataFrame:
    """Return the fixtures, flagging as ``disputed`` all versions of a game reported with conflicting scores."""
    fixtures_df = materialize(build_fixtures(games_df))
    disputes_df = (
        fixtures_df.groupBy(*MATCHUP_KEY)
        .agg((count("*") > 1).alias("disputed"))
        .filter("disputed")
    )
    return (
        LookupTable(disputes_df, MATCHUP_KEY)
        .attach(fixtures_df, "left")
        .fillna({"disputed": False})
    )


def compute_head_to_head(games_df: DataFrame) -> DataFrame:
    """Return the all-time head-to-head record for each pair of teams that have played each other."""
    margin = col("score_a") - col("score_b")
    return (
        build_fixtures(games_df)
        .groupBy("team_a", "team_b")
        .agg(
            count_if(margin > 0).alias("wins_a"),
            count_if(margin < 0).alias("wins_b"),
            count_if(margin == 0).alias("draws"),
            try_sum(margin).alias("margin_a"),
            F.max("played_at").alias("last_played_at"),
        )
    )


def build_league_tables(games_df: DataFrame) -> DataFrame:
    """Build the standings for each league and season, ranked by win rate excluding draws."""
    group_cols = ["league_id", "season"]
    sides_df = explode_fixture_sides(
        build_fixtures(games_df.filter(col("league_id").isNotNull()), ["league_id"])
    )
    scored = col("scored")
    conceded = col("conceded")
    wins = count_if(scored > conceded)
    losses = count_if(scored < conceded)
    aggregates = {
        "wins": wins,
        "losses": losses,
        "draws": count_if(scored == conceded),
        "points_for": try_sum(scored),
        "points_against": try_sum(conceded),
        "win_rate": try_divide(wins, wins + losses),
    }
    team_stats_df = (
        sides_df.withColumn("season", season_year(col("played_at")))
        .groupBy(*group_cols, "team")
        .agg(*(column.alias(name) for name, column in aggregates.items()))
    )
    ranked_df = with_running_aggregates(
        team_stats_df,
        group_cols,
        [desc_nulls_last("win_rate"), "team"],
        place=RunningAggregate(F.sum, lit(1)),
    )
    return ranked_df.select(*group_cols, "team", col("place").cast("int"), *aggregates)


def compute_win_streaks(games_df: DataFrame) -> DataFrame:
    """Compute each team's longest win and loss streaks, and its current streak (negative if losing, 0 after a draw).

    This is a gaps-and-islands problem: fixtures in one winning streak share the same running count of
    non-wins, and likewise for losing streaks and non-losses, so these counts serve as streak IDs.
    """
    sides_df = explode_fixture_sides(build_fixtures(games_df).drop("source_rows"))
    is_win = col("scored") > col("conceded")
    is_loss = col("scored") < col("conceded")
    running_counts_df = with_running_aggregates(
        sides_df,
        ["team"],
        ["played_at", "opponent", "scored", "conceded"],
        played=RunningAggregate(F.sum, lit(1)),
        not_won=RunningAggregate(F.sum, (~is_win).cast("int")),
        not_lost=RunningAggregate(F.sum, (~is_loss).cast("int")),
    )
    streaks_df = running_counts_df.groupBy(
        "team",
        when(is_win, 1).when(is_loss, -1).otherwise(0).alias("sign"),
        when(is_win, col("not_won")).when(is_loss, col("not_lost")).alias("run"),
    ).agg(count("*").alias("length"), F.max("played").alias("end"))
    signed_length = col("sign") * col("length")
    return streaks_df.groupBy("team").agg(
        F.sum("length").alias("fixture_count"),
        greatest(F.max(signed_length), lit(0)).alias("longest_wins"),
        greatest(F.max(-signed_length), lit(0)).alias("longest_losses"),
        max_by(signed_length, "end").alias("current_streak"),
    )


def compute_running_win_rates(games_df: DataFrame, form_days: int = 30) -> DataFrame:
    """Compute each team's season-to-date record by date, with a rolling ``form_rate`` over ``form_days`` days.

    Games are pre-aggregated, so the windows process one row per team and date regardless of game volume.
    """
    sides_df = explode_fixture_sides(exclude_draws(build_fixtures(games_df)))
    daily_df = sides_df.groupBy(
        "team", col("played_at").cast("date").alias("game_date")
    ).agg(*win_count_aggregates())
    with_season_df = daily_df.withColumns(
        {"season": season_year(col("game_date")), "day": unix_date("game_date")}
    )
    rolling_window = (
        Window.partitionBy("team").orderBy("day").rangeBetween(1 - form_days, 0)
    )
    season_window = Window.partitionBy("team", "season").orderBy("day")
    running_df = with_season_df.withColumn(
        "form_rate",
        F.sum("wins").over(rolling_window) / F.sum("games").over(rolling_window),
    ).withColumns(
        {
            "wins": F.sum("wins").over(season_window),
            "games": F.sum("games").over(season_window),
        }
    )
    return running_df.select(
        "team", "game_date", "wins", "games", win_rate(), "form_rate"
    )


def compute_strength_of_schedule(games_df: DataFrame) -> DataFrame:
    """Compute each team's win rate and the game-weighted mean rates of its opponents and their opponents."""
    win_counts_df = count_wins_by_opponent(games_df)
    total_games = F.sum("games")

    def join_opponent_rates(rates_df: DataFrame) -> DataFrame:
        return LookupTable(rates_df, ["team"]).attach(win_counts_df, team="opponent")

    def weighted_mean(rate_col: str) -> Column:
        return F.sum(col("games") * col(rate_col)) / total_games

    team_rate = (F.sum("wins") / total_games).alias("win_rate")
    opponent_rate = weighted_mean("win_rate").alias("opponent_rate")
    team_rates_df = win_counts_df.groupBy("team").agg(team_rate)
    opponent_rates_df = (
        join_opponent_rates(team_rates_df).groupBy("team").agg(team_rate, opponent_rate)
    )
    return (
        join_opponent_rates(opponent_rates_df)
        .groupBy("team")
        .agg(
            total_games.alias("games"),
            team_rate,
            opponent_rate,
            weighted_mean("opponent_rate").alias("second_rate"),
        )
    )
