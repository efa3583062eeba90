"""Estimate each team's probability of winning its league with a Monte Carlo simulation of the remaining season."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from gaugeboard.functions.times import local_literal
from gaugeboard.operators.joins import LookupTable
from gaugeboard.session import get_shuffle_partitions
from gaugeboard.sports.fixtures import explode_fixture_sides, build_fixtures
from gaugeboard.sports.standings import season_year
from gaugeboard.workspace import materialize

# The standard error of an estimated probability is at most 0.5 / sqrt(trials), or 0.008 with this default.
DEFAULT_TRIALS = 4096

_TEAM_KEY = ["league_id", "team"]
_RACE_KEY = ["league_id", "bundle"]
_TRIALS_PER_ROW = 32

# Target size of a task: the number of final win total rows it holds and the number of game rows it simulates.
_FINALS_PER_TASK = 250_000
_GAMES_PER_TASK = 10_000_000

# Computed in order for each league and trial: the maximum win total, then the number of teams tied at that total.
_RACE_AGGREGATES = {
    "most_{0}": "max(wins_{0})",
    "level_{0}": "count_if(wins_{0} = most_{0})",
}


def simulate_title_chances(
    games: DataFrame,
    season: int,
    cutoff: datetime,
    trials: int = DEFAULT_TRIALS,
    seed: int = 0,
) -> DataFrame:
    """Return each team's ``wins`` and ``losses`` before ``cutoff``, its ``remaining`` games and its ``title_chance``.

    A team's strength is (wins + 1) / (losses + 1), and its probability of winning a remaining game is proportional
    to that strength. Teams tied for the most wins share the title. Outcomes are derived from a hash of the game and
    the trial, so both teams get the same outcome regardless of partitioning, and reruns are deterministic.

    A league that fits in one task is simulated and ranked within a single partition, so its trials are never
    shuffled. Only larger leagues are split across partitions. Both paths produce the same probabilities.
    """
    season_games = games.filter(
        col("league_id").isNotNull() & (season_year(col("played_at")) == season)
    )
    team_games = materialize(
        explode_fixture_sides(build_fixtures(season_games, ["league_id"]))
    )
    is_played = col("played_at") < local_literal(cutoff)
    margin = col("scored") - col("conceded")
    remaining_games = (
        team_games.filter(~is_played)
        .select(*_TEAM_KEY, "opponent", "played_at")
        .distinct()
    )
    team_records = team_games.groupBy(*_TEAM_KEY).agg(
        count_if(is_played & (margin > 0)).alias("wins"),
        count_if(is_played & (margin < 0)).alias("losses"),
        count_distinct("opponent", when(~is_played, col("played_at"))).alias(
            "remaining"
        ),
    )
    team_lookup = LookupTable(team_records, _TEAM_KEY)

    num_bundles = math.ceil(trials / _TRIALS_PER_ROW)
    task_load = (
        greatest(count("*") / _FINALS_PER_TASK, F.sum("remaining") / _GAMES_PER_TASK)
        * num_bundles
    )
    league_stats = team_lookup.rows.groupBy("league_id").agg(
        F.max("wins").alias("lead"), task_load.alias("load")
    )
    league_lookup = LookupTable(league_stats, ["league_id"])
    is_small_league = col("load") <= 1
    small_league_load, num_large_leagues = league_lookup.rows.agg(
        F.sum(when(is_small_league, col("load"))), count_if(~is_small_league)
    ).first()

    spark = games.sparkSession
    schedule = _build_remaining_schedule(
        team_lookup, league_lookup, remaining_games, seed
    )
    num_partitions = max(
        math.ceil(small_league_load or 0), spark.sparkContext.defaultParallelism
    )
    title_chances = _average_title_shares(
        _with_race_aggregates(
            _simulate_final_wins(
                schedule.filter(is_small_league).repartition(
                    num_partitions, "league_id"
                ),
                num_bundles,
            )
        )
    )
    if num_large_leagues:
        large_league_schedule = schedule.filter(~is_small_league).repartitionByRange(
            get_shuffle_partitions(spark), *_TEAM_KEY, "game"
        )
        title_chances = title_chances.union(
            _average_title_shares(
                _ranked_by_joins(
                    materialize(
                        _simulate_final_wins(large_league_schedule, num_bundles)
                    )
                )
            )
        )
    return team_lookup.rows.join(title_chances, _TEAM_KEY, "left").fillna(
        {"title_chance": 0.0}
    )


def _build_remaining_schedule(
    team_lookup: LookupTable,
    league_lookup: LookupTable,
    remaining_games: DataFrame,
    seed: int,
) -> DataFrame:
    """Return one row per remaining game for each team still in contention, or a placeholder row if it has none."""
    strength = (col("wins") + 1) / (col("losses") + 1)
    is_contender = col("wins") + col("remaining") >= col("lead")
    contenders = (
        league_lookup.attach(team_lookup.rows)
        .filter(is_contender)
        .select(*_TEAM_KEY, "load", "wins", strength.alias("own"))
    )
    opponent_strengths = team_lookup.attach(remaining_games, team="opponent").select(
        *remaining_games.columns, strength.alias("other")
    )

    # The team whose name sorts first wins if the game's hash is below the threshold; otherwise its opponent wins.
    is_first = col("team") < col("opponent")
    first_win_probability = when(is_first, col("own")).otherwise(col("other")) / (
        col("own") + col("other")
    )
    game_hash = xxhash64(
        lit(seed), "league_id", "played_at", sort_array(array("team", "opponent"))
    )
    win_threshold = ((first_win_probability - 0.5) * 2.0**64).cast("long")
    return contenders.join(opponent_strengths, _TEAM_KEY, "left").select(
        *_TEAM_KEY,
        "load",
        "wins",
        is_first.alias("is_first"),
        game_hash.alias("game"),
        win_threshold.alias("bar"),
    )


def _simulate_final_wins(schedule: DataFrame, num_bundles: int) -> DataFrame:
    """Return simulated final win totals, with one row per team and ``bundle`` of trials and one column per trial."""
    win_columns = _per_trial_columns(
        "wins + count_if((xxhash64(game, bundle, {0}) < bar) = is_first)", "wins_{0}"
    )
    exploded_schedule = schedule.withColumn(
        "bundle", explode(sequence(lit(1), lit(num_bundles)))
    )
    return exploded_schedule.groupBy(*_TEAM_KEY, "bundle", "wins").agg(*win_columns)


def _with_race_aggregates(finals: DataFrame) -> DataFrame:
    """Add each trial's maximum wins and tie count using window functions, for leagues that each fit in one task."""
    for name, agg_expr in _RACE_AGGREGATES.items():
        finals = finals.select(
            "*",
            *_per_trial_columns(
                f"{agg_expr} OVER (PARTITION BY {', '.join(_RACE_KEY)})", name
            ),
        )
    return finals


def _ranked_by_joins(finals: DataFrame) -> DataFrame:
    """Add each trial's maximum wins and tie count using joins, to avoid shuffling a league's teams into one partition."""
    for name, agg_expr in _RACE_AGGREGATES.items():
        finals = LookupTable(
            finals.groupBy(*_RACE_KEY).agg(*_per_trial_columns(agg_expr, name)),
            _RACE_KEY,
        ).attach(finals)
    return finals


def _average_title_shares(ranked_df: DataFrame) -> DataFrame:
    """Return each team's share of the title, averaged over all trials."""
    bundle_share_sum = expr(
        " + ".join(
            f"if(wins_{n} = most_{n}, 1 / level_{n}, 0)" for n in range(_TRIALS_PER_ROW)
        )
    )
    return ranked_df.groupBy(*_TEAM_KEY).agg(
        (avg(bundle_share_sum) / _TRIALS_PER_ROW).alias("title_chance")
    )


def _per_trial_columns(expression: str, name: str) -> list[Column]:
    return [
        expr(f"{expression} AS {name}".format(trial))
        for trial in range(_TRIALS_PER_ROW)
    ]
