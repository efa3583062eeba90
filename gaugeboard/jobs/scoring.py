"""Batch scoring jobs that apply saved models to new tables without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeboard.operators.clustering import KMeansModel
from gaugeboard.operators.regression import LinearModel
from gaugeboard.signals import wear
from gaugeboard.signals.features import compute_recording_features
from gaugeboard.sources.model_store import load_model
from gaugeboard.sports import forecasts
from gaugeboard.sports.fixtures import FIXTURE_KEY, build_fixtures
from gaugeboard.sports.leaderboards import filter_eligible_players
from gaugeboard.sports.players import PROFILE_KEY, compute_rates_per_minute


def score_wear(readings: DataFrame, model_path: str) -> DataFrame:
    """Estimate the tool wear of each recording."""
    model = load_model(readings.sparkSession, LinearModel, model_path)
    return wear.estimate_wear(wear.compute_wear_features(readings), model).select(
        "recording_id", "predicted_um"
    )


def score_worn_chance(readings: DataFrame, model_path: str) -> DataFrame:
    """Predict the probability that each recording was made with a worn tool."""
    model = load_model(readings.sparkSession, LinearModel, model_path)
    return wear.predict_worn_probability(
        wear.compute_wear_features(readings), model
    ).select("recording_id", "worn_chance")


def score_regimes(readings: DataFrame, model_path: str) -> DataFrame:
    """Assign each recording to an operating regime."""
    model = load_model(readings.sparkSession, KMeansModel, model_path)
    return model.assign(compute_recording_features(readings), "regime").select(
        "recording_id", "regime"
    )


def score_games(games: DataFrame, model_path: str) -> DataFrame:
    """Predict the win probability of the first team in each fixture."""
    return forecasts.OutcomeModel.load(games.sparkSession, model_path).predict(
        build_fixtures(games).select(*FIXTURE_KEY)
    )


def score_rosters(players: DataFrame, model_path: str) -> DataFrame:
    """Predict each team's win rate from its roster."""
    model = load_model(players.sparkSession, LinearModel, model_path)
    return forecasts.predict_win_rates(
        forecasts.build_roster_features(players), model
    ).select("team", "predicted_rate")


def score_archetypes(players: DataFrame, model_path: str) -> DataFrame:
    """Assign each eligible player to a playing-style cluster."""
    model = load_model(players.sparkSession, KMeansModel, model_path)
    return model.assign(
        compute_rates_per_minute(filter_eligible_players(players)), "archetype"
    ).select(*PROFILE_KEY, "archetype")
