"""Queries that train a model, save it and run inference.

Models are saved to ``model_path`` if provided, otherwise to a new workspace. The model path and
evaluation metrics on held-out data are logged.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeboard.operators.rows import split_by_time
from gaugeboard.signals import regimes, wear
from gaugeboard.signals.features import compute_recording_features
from gaugeboard.sources.model_store import save_model
from gaugeboard.sources.tables import load_table
from gaugeboard.sports import forecasts, players
from gaugeboard.sports.fixtures import FIXTURE_KEY, exclude_draws, build_fixtures
from gaugeboard.sports.leaderboards import filter_eligible_players
from gaugeboard.sports.standings import DEFAULT_SEASON, count_wins
from gaugeboard.workspace import Workspace, materialize

logger = logging.getLogger(__name__)

LATEST_SEASON_START = datetime(2020, 7, 1)


def wear_regression(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Estimate tool wear from each recording's vibration, including recordings with no wear measurement."""
    return _compute_wear_estimates(spark, data_dir, model_path).select(
        "recording_id", "split", "wear_um", "predicted_um"
    )


def remaining_tool_life(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Forecast each tool's remaining useful life from its vibration history."""
    return wear.forecast_remaining_life(
        _compute_wear_estimates(spark, data_dir, model_path)
    )


def worn_tool_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the probability that each recording was made with a tool that is due for replacement."""
    dataset_df = _load_wear_dataset(spark, data_dir)
    model = wear.fit_worn_model(dataset_df)
    save_model(spark, model, _resolve_model_path(spark, model_path))
    predictions_df = wear.predict_worn_probability(dataset_df, model)
    logger.info(
        "worn-tool model on the test tools: %s",
        wear.evaluate_worn_classifier(predictions_df),
    )
    return predictions_df.select("recording_id", "split", "worn", "worn_chance")


def signal_regimes(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster the recordings into four operating regimes."""
    features_df = materialize(
        compute_recording_features(load_table(spark, data_dir, "readings"))
    )
    model = regimes.fit_regimes(features_df)
    save_model(spark, model, _resolve_model_path(spark, model_path))
    return model.assign(features_df, "regime").select(
        "recording_id", "root_mean_square", "regime"
    )


def recording_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag recordings with anomalous feature combinations, such as those caused by stuck sensors or shocks."""
    features_df = materialize(
        compute_recording_features(load_table(spark, data_dir, "readings"))
    )
    scored_df = regimes.with_anomaly_scores(features_df)
    return scored_df.select(
        "recording_id", "root_mean_square", "anomaly_score", "is_anomaly"
    )


def game_outcome_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on earlier seasons and predict the winners of the latest season's games."""
    fixtures_df = materialize(
        build_fixtures(load_table(spark, data_dir, "games")).select(*FIXTURE_KEY)
    )
    train_df, test_df = split_by_time(fixtures_df, "played_at", [LATEST_SEASON_START])
    model = forecasts.OutcomeModel.fit(train_df)
    model.save(_resolve_model_path(spark, model_path))
    predictions_df = model.predict(exclude_draws(test_df))
    logger.info(
        "outcome model on the latest season: %s",
        forecasts.evaluate_outcome_predictions(predictions_df),
    )
    return predictions_df


def win_rate_from_rosters(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each team's season win rate from its players' statistics."""
    win_stats_df = count_wins(
        DEFAULT_SEASON.games(load_table(spark, data_dir, "games"))
    )
    dataset_df = forecasts.build_roster_dataset(
        win_stats_df, load_table(spark, data_dir, "players")
    )
    model = forecasts.fit_roster_model(dataset_df)
    save_model(spark, model, _resolve_model_path(spark, model_path))
    predictions_df = forecasts.predict_win_rates(dataset_df, model)
    logger.info(
        "roster model on the test leagues: %s",
        forecasts.evaluate_roster_predictions(predictions_df),
    )
    return predictions_df.select("team", "split", "win_rate", "predicted_rate")


def player_archetypes(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster the eligible players into four playing styles by their per-minute statistics."""
    rates_df = materialize(
        players.compute_rates_per_minute(
            filter_eligible_players(load_table(spark, data_dir, "players"))
        )
    )
    model = players.fit_archetypes(rates_df)
    save_model(spark, model, _resolve_model_path(spark, model_path))
    return model.assign(rates_df, "archetype").select(
        "team", "player", "points_per_min", "archetype"
    )


def _load_wear_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return wear.build_wear_dataset(
        load_table(spark, data_dir, "readings"),
        load_table(spark, data_dir, "recordings"),
    )


def _compute_wear_estimates(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> DataFrame:
    dataset_df = _load_wear_dataset(spark, data_dir)
    model = wear.fit_wear_model(dataset_df)
    save_model(spark, model, _resolve_model_path(spark, model_path))
    estimates_df = wear.estimate_wear(dataset_df, model)
    logger.info(
        "wear model on the test tools: %s", wear.evaluate_wear_estimates(estimates_df)
    )
    return estimates_df


def _resolve_model_path(spark: SparkSession, model_path: str | None) -> str:
    path = model_path or Workspace(spark).path("model")
    logger.info("saving the model to %s", path)
    return path
