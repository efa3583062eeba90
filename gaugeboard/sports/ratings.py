"""Opponent-adjusted team ratings: PageRank, Colley and Elo."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    signum,
    sort_array,
    stack,
    trunc,
)

from gaugeboard.operators.components import connected_components
from gaugeboard.operators.joins import LookupTable, compute_skew_splits, salted_join
from gaugeboard.operators.linear_system import solve_fixed_point
from gaugeboard.session import (
    rebind_to_session,
    create_iterative_session,
    estimate_partition_count,
)
from gaugeboard.sources.catalog import write_partition_folders
from gaugeboard.sports.fixtures import build_fixtures, count_wins_by_opponent
from gaugeboard.sports.scorelines import parse_scorelines
from gaugeboard.workspace import Workspace, materialize

DAMPING = 0.85

ELO_START = 1500.0
ELO_SCALE = 400.0
ELO_MONTHLY_GAIN = 100.0

_TEAMS_PER_PARTITION = 10_000


def find_connected_teams(games: DataFrame) -> DataFrame:
    """Find the connected components of teams linked by games, labelling each with its minimum team name."""
    edges = parse_scorelines(games, "drop").select(
        col("team1").alias("a"), col("team2").alias("b")
    )
    return connected_components(edges).toDF("team", "group_name", "group_size")


def prestige(games: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Return each team's PageRank, normalized to a mean of 1. Each loss is an edge from loser to winner.

    Unbeaten teams are dangling nodes whose rank is redistributed uniformly. This only rescales the
    solution, so the system is solved without that term and normalized afterwards.
    """
    head_to_head = count_wins_by_opponent(games).withColumn(
        "lost", col("games") - col("wins")
    )
    teams = materialize(head_to_head.groupBy("team").agg(F.sum("lost").alias("losses")))
    edges = salted_join(head_to_head.filter(col("lost") > 0), teams, ["team"]).select(
        col("team").alias("source"),
        col("opponent").alias("target"),
        (damping * col("lost") / col("losses")).alias("weight"),
    )
    nodes = teams.select(
        col("team").alias("node"), lit(1.0).alias("base"), lit(1.0).alias("slack")
    )
    solution = solve_fixed_point(nodes, edges).withColumnRenamed("node", "team")
    mean = solution.agg(avg("value")).first()[0] or 1.0
    normalized_rank = greatest(col("value") / mean, lit(1 - damping))
    return _join_team_records(solution, teams).select(
        "team", "losses", normalized_rank.alias("prestige")
    )


def compute_colley_ratings(games: DataFrame) -> DataFrame:
    """Return each team's opponent-adjusted win rate using the Colley matrix method. The mean is 0.5.

    Solves, for all teams, (2 + games) * rating = 1 + (wins - losses) / 2 + sum(opponent ratings).
    """
    head_to_head = count_wins_by_opponent(games)
    record_aggregates = [
        F.sum("wins").alias("wins"),
        F.sum(col("games") - col("wins")).alias("losses"),
    ]
    teams = materialize(head_to_head.groupBy("team").agg(*record_aggregates))
    diagonal = 2 + col("wins") + col("losses")
    edges = salted_join(head_to_head.drop("wins"), teams, ["team"]).select(
        col("opponent").alias("source"),
        col("team").alias("target"),
        (col("games") / diagonal).alias("weight"),
    )
    # Solve for the offset from 0.5. With this slack, the solver tolerance bounds each rating's error.
    nodes = teams.select(
        col("team").alias("node"),
        ((col("wins") - col("losses")) / 2 / diagonal).alias("base"),
        (2 / diagonal).alias("slack"),
    )
    solution = solve_fixed_point(nodes, edges).withColumnRenamed("node", "team")
    return _join_team_records(solution, teams).select(
        "team", "wins", "losses", (col("value") + 0.5).alias("rating")
    )


def _join_team_records(solution: DataFrame, teams: DataFrame) -> DataFrame:
    """Sort-merge join on team. Both sides have one row per team, so a broadcast would needlessly collect every team."""
    return solution.join(teams.hint("merge"), "team")


def compute_elo_ratings(
    games: DataFrame, monthly_gain: float = ELO_MONTHLY_GAIN
) -> DataFrame:
    """Return each team's Elo rating after every calendar month in which it played.

    Expected scores use start-of-month ratings, and each rating changes by ``monthly_gain`` times the mean
    residual (actual minus expected score). Months run sequentially; games within a month run in parallel.
    """
    spark = games.sparkSession
    schedule = _aggregate_monthly_matchups(games)
    months = schedule.agg(sort_array(collect_set("month_start"))).first()[0]
    initial_ratings = schedule.select(
        explode(array("team_a", "team_b")).alias("team"),
        lit(None).cast("date").alias("month_start"),
        lit(None).cast("long").alias("fixture_count"),
        lit(ELO_START).alias("rating"),
    )
    teams = LookupTable(initial_ratings.distinct(), ["team"])
    iterative_spark = create_iterative_session(
        spark, estimate_partition_count(spark, teams.row_count, _TEAMS_PER_PARTITION)
    )
    splits = (
        None
        if teams.fits_broadcast
        else rebind_to_session(
            iterative_spark, compute_skew_splits(initial_ratings, ["team"])
        )
    )
    schedule = rebind_to_session(iterative_spark, schedule)
    history = [
        LookupTable(
            rebind_to_session(iterative_spark, teams.rows), ["team"], same_keys_as=teams
        )
    ]
    for month in months:
        matchups = schedule.filter(col("month_start") == month)
        history.append(
            _apply_monthly_elo_update(history[-1], matchups, monthly_gain, splits)
        )
    monthly_ratings = reduce(DataFrame.union, (ratings.rows for ratings in history))
    return rebind_to_session(
        spark, materialize(monthly_ratings.filter(col("fixture_count") > 0))
    )


def _apply_monthly_elo_update(
    ratings: LookupTable, matchups: DataFrame, gain: float, splits: DataFrame | None
) -> LookupTable:
    """Return all ratings after one month's matchups. Teams that did not play have a null ``fixture_count``."""
    for side in "ab":
        column_mapping = {"team": f"team_{side}", "rating": f"rating_{side}"}
        matchups = ratings.select("rating").attach(
            matchups, splits=splits, **column_mapping
        )
    expected_a = col("fixture_count") / (
        1 + F.pow(10.0, (col("rating_b") - col("rating_a")) / ELO_SCALE)
    )
    residual_a = col("earned_a") - expected_a
    team_residuals = stack(lit(2), "team_a", residual_a, "team_b", -residual_a).alias(
        "team", "surprise"
    )
    residuals_and_ratings = matchups.select(
        "month_start", "fixture_count", team_residuals
    ).unionByName(ratings.rows.select("team", "rating"), allowMissingColumns=True)
    rating_delta = coalesce(gain * F.sum("surprise") / F.sum("fixture_count"), lit(0.0))
    updated = residuals_and_ratings.groupBy("team").agg(
        F.max("month_start").alias("month_start"),
        F.sum("fixture_count").alias("fixture_count"),
        (F.max("rating") + rating_delta).alias("rating"),
    )
    return LookupTable(updated, ["team"], same_keys_as=ratings)


def _aggregate_monthly_matchups(games: DataFrame) -> DataFrame:
    """Aggregate fixtures by month and team pair, stored partitioned by month so each iteration reads one partition."""
    actual_a = (signum(col("score_a") - col("score_b")) + 1) / 2
    month_start = trunc(col("played_at").cast("date"), "month").alias("month_start")
    schedule = (
        build_fixtures(games)
        .groupBy(month_start, "team_a", "team_b")
        .agg(count("*").alias("fixture_count"), F.sum(actual_a).alias("earned_a"))
    )
    path = Workspace(games.sparkSession).path("schedule")
    write_partition_folders(schedule, path, ["month_start"])
    return games.sparkSession.read.schema(schedule.schema).parquet(path)
