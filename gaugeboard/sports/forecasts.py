"""Models that predict game outcomes and season win rates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from gaugeboard.functions.numbers import clamp
from gaugeboard.operators.joins import LookupTable
from gaugeboard.operators.regression import LinearModel, fit_linear, fit_logistic
from gaugeboard.sources.model_store import load_model, save_model
from gaugeboard.sports.fixtures import exclude_draws, explode_fixture_sides
from gaugeboard.sports.leaderboards import METRICS
from gaugeboard.sports.players import RATE_COLUMNS
from gaugeboard.sports.scorelines import normalize_team_names
from gaugeboard.sports.standings import win_rate
from gaugeboard.workspace import materialize

# Default cap on a game's margin, so that blowouts do not dominate strength estimates.
MAX_MARGIN = 40
# Zero-margin pseudo-games added per team, to shrink estimates from small samples toward zero.
PRIOR_GAMES = 4
MIN_SEASON_GAMES = 10


@dataclass(frozen=True)
class StrengthEstimator:
    """Estimates team strength as the mean margin, smoothed with ``prior_games`` zero-margin games.

    Each margin is clipped to ``max_margin`` in either direction, if set.
    """

    max_margin: int | None = MAX_MARGIN
    prior_games: int = PRIOR_GAMES

    def margin(self, scored_col: str, conceded_col: str) -> Column:
        """Return a game's score margin, clipped to ``max_margin`` if set."""
        margin = (col(scored_col) - col(conceded_col)).cast("double")
        return (
            margin
            if self.max_margin is None
            else clamp(margin, -self.max_margin, self.max_margin)
        )

    def with_gap(
        self,
        matchups_df: DataFrame,
        team_lookup: LookupTable,
        own_margin: Column,
        own_games: int,
    ) -> DataFrame:
        """Add ``strength_gap``, the strength of ``team_a`` minus that of ``team_b``.

        ``own_games`` and their ``own_margin``, from team_a's perspective, are excluded from both teams' totals.
        """
        strengths = []
        for side, sign in (("a", 1), ("b", -1)):
            margin_col = f"margin_{side}"
            games_col = f"games_{side}"
            matchups_df = team_lookup.attach(
                matchups_df,
                "left",
                team=f"team_{side}",
                margin=margin_col,
                games=games_col,
            )
            mean_margin = try_divide(
                col(margin_col) - sign * own_margin,
                col(games_col) - own_games + self.prior_games,
            )
            strengths.append(coalesce(mean_margin, lit(0.0)))
        return matchups_df.withColumn("strength_gap", strengths[0] - strengths[1])


@dataclass(frozen=True)
class OutcomeModel:
    """Per-team ``margin`` and ``games`` totals, and a logistic model mapping strength gap to win probability."""

    teams: LookupTable
    curve: LinearModel
    strength: StrengthEstimator

    @classmethod
    def fit(
        cls, fixtures_df: DataFrame, strength: StrengthEstimator = StrengthEstimator()
    ) -> OutcomeModel:
        """Fit on fixtures. The logistic model uses leave-one-out strengths, excluding each fixture's own margin."""
        margin = strength.margin("scored", "conceded")
        team_totals_df = (
            explode_fixture_sides(fixtures_df)
            .groupBy("team")
            .agg(F.sum(margin).alias("margin"), count("*").alias("games"))
        )
        team_lookup = LookupTable(team_totals_df, ["team"])
        own_margin = strength.margin("score_a", "score_b")
        features_df = strength.with_gap(
            exclude_draws(fixtures_df), team_lookup, own_margin, own_games=1
        )
        train_df = materialize(
            features_df.select("strength_gap", (own_margin > 0).alias("a_won"))
        )
        return cls(
            team_lookup,
            fit_logistic(train_df, ["strength_gap"], col("a_won")),
            strength,
        )

    def predict(self, matchups_df: DataFrame) -> DataFrame:
        """Add ``chance_a``, the probability that ``team_a`` beats ``team_b``. Unseen teams are treated as average."""
        features_df = self.strength.with_gap(
            matchups_df, self.teams, lit(0), own_games=0
        )
        return features_df.select(
            *matchups_df.columns, self.curve.prediction().alias("chance_a")
        )

    def save(self, path: str) -> None:
        """Save the model in the new folder ``path``."""
        self.teams.rows.write.parquet(f"{path}/teams")
        save_model(self.teams.rows.sparkSession, self.curve, f"{path}/curve")
        save_model(self.teams.rows.sparkSession, self.strength, f"{path}/strength")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OutcomeModel:
        """Load a saved model."""
        team_lookup = LookupTable(spark.read.parquet(f"{path}/teams"), ["team"])
        logistic_model = load_model(spark, LinearModel, f"{path}/curve")
        return cls(
            team_lookup,
            logistic_model,
            load_model(spark, StrengthEstimator, f"{path}/strength"),
        )


def evaluate_outcome_predictions(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the number of predicted fixtures and their Brier score; always predicting 0.5 scores 0.25."""
    error = col("chance_a") - (col("score_a") > col("score_b")).cast("double")
    return (
        predictions_df.agg(
            count("*").alias("rows"), avg(error * error).alias("brier_score")
        )
        .first()
        .asDict()
    )


def build_roster_features(players_df: DataFrame) -> DataFrame:
    """Return the minimum ``league_id`` and the per-minute ``RATE_COLUMNS`` for each normalized team name."""
    games = col("appearances")
    minutes = col("mins")

    def per_minute_rate(metric: Column) -> Column:
        is_valid = (games > 0) & (minutes > 0) & metric.isNotNull()
        return try_divide(
            F.sum(when(is_valid, metric * games)),
            F.sum(when(is_valid, minutes * games)),
        )

    return players_df.groupBy(normalize_team_names(col("team")).alias("team")).agg(
        F.min("league_id").alias("league_id"),
        *(
            per_minute_rate(col(metric)).alias(rate_col)
            for metric, rate_col in zip(METRICS, RATE_COLUMNS)
        ),
    )


def build_roster_dataset(
    win_counts_df: DataFrame, players_df: DataFrame, min_games: int = MIN_SEASON_GAMES
) -> DataFrame:
    """Join ``count_wins`` output with roster features. Every fourth league is fully held out as the test ``split``."""
    win_rates_df = win_counts_df.filter(col("games") >= min_games).select(
        "team", win_rate()
    )
    split = when(col("league_id") % 4 == 0, "test").otherwise("train")
    return materialize(
        win_rates_df.join(build_roster_features(players_df), "team").withColumn(
            "split", split
        )
    )


def fit_roster_model(dataset_df: DataFrame) -> LinearModel:
    """Fit a linear regression of season win rate on roster features, using the training split."""
    return fit_linear(
        dataset_df.filter(col("split") == "train"), RATE_COLUMNS, col("win_rate")
    )


def predict_win_rates(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_rate``, clipped to [0, 1], to the output of ``build_roster_features``."""
    return features_df.withColumn("predicted_rate", clamp(model.prediction(), 0.0, 1.0))


def evaluate_roster_predictions(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the number of test teams and the Pearson correlation of their predicted and actual win rates."""
    stddev_product = stddev_pop("predicted_rate") * stddev_pop("win_rate")
    correlation = try_divide(covar_pop("predicted_rate", "win_rate"), stddev_product)
    test_df = predictions_df.filter(col("split") == "test")
    return (
        test_df.agg(count("*").alias("rows"), correlation.alias("correlation"))
        .first()
        .asDict()
    )
