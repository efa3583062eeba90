"""Player analytics beyond the top-N leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when

from gaugeboard.operators.clustering import KMeansModel, fit_kmeans
from gaugeboard.operators.joins import LookupTable
from gaugeboard.operators.neighbours import find_nearest_neighbours
from gaugeboard.operators.ordering import RunningAggregate, with_running_aggregates
from gaugeboard.operators.scaling import fit_scaling, standardize
from gaugeboard.sports.leaderboards import LEADERBOARD_SPECS, METRICS, LeaderboardSpec
from gaugeboard.workspace import materialize

PROFILE_KEY = ("team", "player")
RATE_COLUMNS = tuple(f"{metric}_per_min" for metric in METRICS)


def find_team_leaders(
    eligible: DataFrame, specs: Sequence[LeaderboardSpec] = LEADERBOARD_SPECS
) -> DataFrame:
    """Return the top player for each team and metric, including ties."""
    metric_values = _unpivot_metrics(eligible, specs)
    best_by_team = LookupTable(
        metric_values.groupBy("team", "metric").agg(F.min("badness").alias("best")),
        ["team", "metric"],
    )
    leaders = best_by_team.attach(metric_values).filter(col("badness") <= col("best"))
    return leaders.select("team", "metric", "player", "metric_value").distinct()


def compute_percentiles(
    eligible: DataFrame, specs: Sequence[LeaderboardSpec] = LEADERBOARD_SPECS
) -> DataFrame:
    """Return the exact rank (``place``) of each player's metric values and the fraction of rows ranked worse.

    Only distinct values and their counts are ranked; the ranks are then joined back to the players.
    """
    metric_values = _unpivot_metrics(eligible, specs)
    tie_count = col("ties")
    value_counts = metric_values.groupBy("metric", "badness").agg(
        count("*").alias("ties")
    )
    cumulative_counts = with_running_aggregates(
        value_counts,
        ["metric"],
        ["badness"],
        no_worse=RunningAggregate(F.sum, tie_count),
        field=RunningAggregate(F.sum, tie_count, whole_group=True),
    )
    ranks = cumulative_counts.select(
        "metric",
        "badness",
        (col("no_worse") - tie_count + 1).alias("place"),
        ((col("field") - col("no_worse")) / col("field")).alias("beaten_share"),
    )
    ranked = LookupTable(ranks, ["metric", "badness"]).attach(metric_values.distinct())
    return ranked.select(
        *PROFILE_KEY, "metric", "metric_value", "place", "beaten_share"
    )


def compute_season_totals(players: DataFrame) -> DataFrame:
    """Aggregate season totals per player name, weighting averages by appearances.

    Exact duplicate rows are dropped. ``main_team`` is the team for which the player has the most appearances.
    """
    average_columns = ("mins", *METRICS)
    appearances = col("appearances")
    valid_rows = (
        players.dropna(subset=list(PROFILE_KEY)).filter(appearances > 0).distinct()
    )
    player_team_totals = valid_rows.groupBy("player", "team").agg(
        F.sum(appearances).alias("appearances"),
        *(
            F.sum(col(name) * appearances).alias(f"{name}_total")
            for name in average_columns
        ),
        *(
            F.sum(when(col(name).isNotNull(), appearances)).alias(f"{name}_games")
            for name in average_columns
        ),
        *(F.max(name).alias(f"{name}_max") for name in average_columns),
        count("*").alias("row_count"),
    )

    def weighted_mean(name: str) -> Column:
        # Use a single row's value as is: multiplying and dividing by its weight could add floating-point error.
        mean = F.sum(f"{name}_total") / F.sum(f"{name}_games")
        return (
            when(F.sum("row_count") == 1, F.max(f"{name}_max"))
            .otherwise(mean)
            .alias(name)
        )

    return player_team_totals.groupBy("player").agg(
        F.min(struct(-appearances, "team"))["team"].alias("main_team"),
        count("*").alias("team_count"),
        F.sum(appearances).alias("appearances"),
        *map(weighted_mean, average_columns),
    )


def find_similar_players(eligible: DataFrame, k: int = 5) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each (team, player) profile, excluding players with the same name.

    A profile is the mean of each metric over rows with no missing metrics, standardized across all profiles.
    """
    means = (avg(metric).alias(metric) for metric in METRICS)
    profiles = materialize(
        eligible.dropna(subset=list(METRICS)).groupBy(*PROFILE_KEY).agg(*means)
    )
    scaled_columns = standardize(fit_scaling(profiles, METRICS))
    return find_nearest_neighbours(
        profiles.withColumns(scaled_columns),
        PROFILE_KEY,
        list(scaled_columns),
        k,
        differing_in="player",
    )


def compute_rates_per_minute(eligible: DataFrame) -> DataFrame:
    """Compute the per-minute ``RATE_COLUMNS`` for each (team, player), ignoring rows with missing metrics."""
    rates = (
        (F.sum(metric) / F.sum("mins")).alias(rate_column)
        for metric, rate_column in zip(METRICS, RATE_COLUMNS)
    )
    return eligible.dropna(subset=list(METRICS)).groupBy(*PROFILE_KEY).agg(*rates)


def fit_archetypes(rates: DataFrame, num_clusters: int = 4) -> KMeansModel:
    """Fit a k-means model that clusters the output of ``compute_rates_per_minute`` into playing styles."""
    return fit_kmeans(rates, RATE_COLUMNS, num_clusters, band_by="points_per_min")


def _unpivot_metrics(
    eligible: DataFrame, specs: Sequence[LeaderboardSpec]
) -> DataFrame:
    metric_structs = [
        struct(
            lit(spec.metric).alias("metric"),
            col(spec.metric).alias("metric_value"),
            spec.badness().alias("badness"),
        )
        for spec in specs
    ]
    return eligible.select(*PROFILE_KEY, inline(array(*metric_structs))).filter(
        col("metric_value").isNotNull()
    )
