"""Tests for ML queries: holdout accuracy, data leakage, and consistent scoring with saved models."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from gaugeboard.functions.numbers import to_number
from gaugeboard.jobs import scoring
from gaugeboard.plans import models
from gaugeboard.plans.shared_sql import (
    ELIGIBLE_PLAYERS,
    FEATURES,
    NUMERIC_READINGS,
    SEASON_WIN_STATS,
    GAME_SIDES,
    parse_timestamp_sql,
)
from gaugeboard.signals import wear
from gaugeboard.sources.tables import load_table
from gaugeboard.sports.forecasts import OutcomeModel, StrengthEstimator
from gaugeboard.sports.leaderboards import METRICS
from tests.brute_force import standardize
from tests.odd_tables import MALFORMED_RECORDING_IDS, write_table
from tests.support import assert_same_rows, collect_rows, run_duckdb_query, table

RECORDING_FEATURES_SQL = f"""
SELECT recording_id, {FEATURES} FROM {NUMERIC_READINGS}
WHERE recording_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 30"""
MODELLED_RECORDINGS_SQL = f"""(
SELECT *, CASE WHEN wear_um IS NULL OR tool_id IS NULL THEN 'score' WHEN tool_id % 4 = 0 THEN 'test' ELSE 'train' END
          AS split
FROM recordings JOIN ({RECORDING_FEATURES_SQL}) USING (recording_id))"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def unpredictable(folder, odd_dir):
    return MALFORMED_RECORDING_IDS if folder == odd_dir else ()


@pytest.fixture
def model_path(workspace):
    return workspace.path("model")


def assert_scores_match(result, scored):
    join_keys = scored.columns[:-1]
    assert_same_rows(
        scored.join(result, join_keys, "left_semi"),
        collect_rows(result.select(*scored.columns)),
    )


def assert_good_clusters(features, labels, band_column):
    points, labels = standardize(features), np.array(labels)

    def compute_squared_distances(assignments):
        centroids = np.array(
            [points[assignments == cluster].mean(axis=0) for cluster in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    quartiles = (
        np.argsort(np.argsort([row[band_column] for row in features]))
        * 4
        // len(points)
    )
    model_costs, baseline_costs = (
        compute_squared_distances(assignments)[np.arange(len(points)), assignments]
        for assignments in (labels, quartiles)
    )
    assert set(labels) == {0, 1, 2, 3}
    assert np.mean(model_costs <= compute_squared_distances(labels).min(axis=1)) >= 0.97
    assert model_costs.sum() <= baseline_costs.sum()


def test_wear_regression_beats_mean_baseline(spark, folder, unpredictable, model_path):
    result = models.wear_regression(spark, folder, model_path)
    expected = run_duckdb_query(
        folder, f"SELECT recording_id, split, wear_um FROM {MODELLED_RECORDINGS_SQL}"
    )
    assert_same_rows(result.drop("predicted_um"), expected)
    predictions = result.toPandas()
    holdout = predictions[
        (predictions.split == "test") & ~predictions.recording_id.isin(unpredictable)
    ]
    baseline_mae = (
        (predictions[predictions.split == "train"].wear_um.mean() - holdout.wear_um)
        .abs()
        .mean()
    )
    assert np.isfinite(predictions.predicted_um).all()
    assert (holdout.predicted_um - holdout.wear_um).abs().mean() <= 0.5 * baseline_mae
    assert_scores_match(
        result, scoring.score_wear(load_table(spark, folder, "readings"), model_path)
    )


def test_classifier_assigns_higher_probability_to_worn_tools(
    spark, folder, unpredictable, model_path
):
    result = models.worn_tool_classifier(spark, folder, model_path)
    expected = run_duckdb_query(
        folder,
        f"SELECT recording_id, split, wear_um >= 200 FROM {MODELLED_RECORDINGS_SQL}",
    )
    assert_same_rows(result.drop("worn_chance"), expected)
    predictions = result.collect()
    holdout = [
        row
        for row in predictions
        if row.split == "test" and row.recording_id not in unpredictable
    ]
    positive_scores, negative_scores = (
        [row.worn_chance for row in holdout if row.worn is label]
        for label in (True, False)
    )
    assert all(0 <= row.worn_chance <= 1 for row in predictions)
    assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.9
    assert_scores_match(
        result,
        scoring.score_worn_chance(load_table(spark, folder, "readings"), model_path),
    )


@pytest.mark.parametrize("unit", [1, 10, 1000])
def test_wear_models_are_accurate_on_full_test_set_across_input_scales(
    spark, folder, unit
):
    scaled = (to_number(col("raw_value")) * unit).cast("string")
    readings = load_table(spark, folder, "readings").withColumn("raw_value", scaled)
    dataset = wear.build_wear_dataset(readings, load_table(spark, folder, "recordings"))
    estimates = wear.estimate_wear(dataset, wear.fit_wear_model(dataset))
    predictions = wear.predict_worn_probability(
        estimates, wear.fit_worn_model(dataset)
    ).toPandas()
    holdout = predictions[predictions.split == "test"]
    baseline_mae = (
        (predictions[predictions.split == "train"].wear_um.mean() - holdout.wear_um)
        .abs()
        .mean()
    )
    assert (holdout.predicted_um - holdout.wear_um).abs().mean() <= 0.7 * baseline_mae
    positive_scores, negative_scores = (
        holdout.worn_chance[holdout.worn == label].to_numpy() for label in (True, False)
    )
    assert (
        min(len(positive_scores), len(negative_scores)) < 10
        or np.greater.outer(positive_scores, negative_scores).mean() >= 0.85
    )


@pytest.mark.parametrize("fit", [wear.fit_wear_model, wear.fit_worn_model])
def test_holdout_labels_do_not_leak_into_wear_models(spark, odd_dir, fit):
    readings = load_table(spark, odd_dir, "readings")
    recordings = load_table(spark, odd_dir, "recordings")
    relabelled = recordings.withColumn(
        "wear_um", when(col("tool_id") % 4 == 0, 999.0).otherwise(col("wear_um"))
    )
    original_model, relabelled_model = (
        fit(wear.build_wear_dataset(readings, df)) for df in (recordings, relabelled)
    )
    assert [original_model.intercept, *original_model.weights] == pytest.approx(
        [relabelled_model.intercept, *relabelled_model.weights], rel=1e-9
    )


def test_remaining_life_follows_each_tools_trend(spark):
    histories = {
        1: [20, 40, 60, 80, 100],
        2: [150, 170, 190, 210],
        3: [120],
        4: [90, 90],
    }
    start = datetime(2020, 3, 2, 10)
    rows = [
        (tool_id, str(start + timedelta(days=day * (tool_id != 4))), float(estimate))
        for tool_id, history in histories.items()
        for day, estimate in enumerate(history)
    ]
    estimates = table(
        spark,
        "tool_id BIGINT, started_text STRING, predicted_um DOUBLE",
        [*rows, (1, "soon", 0.0)],
    )
    forecast = wear.forecast_remaining_life(estimates)
    expected = [(1, 100.0, 5.0), (2, 210.0, 0.0), (3, 120.0, 4.0), (4, 90.0, 5.5)]
    assert_same_rows(
        forecast.select("tool_id", "current_wear_um", "remaining_days"), expected
    )
    assert abs(
        forecast.where("tool_id = 1").first().change_at - (start + timedelta(days=9))
    ) <= timedelta(seconds=1)
    assert collect_rows(
        wear.forecast_remaining_life(estimates.where("tool_id = 3")).select(
            "remaining_days"
        )
    ) == [(None,)]


def test_forecast_keeps_remaining_days_on_timestamp_overflow(spark):
    rows = [(1, "2020-03-02 10:00:00", 0.0), (1, "2020-03-03 10:00:00", 1e-9)]
    forecast = wear.forecast_remaining_life(
        table(spark, "tool_id BIGINT, started_text STRING, predicted_um DOUBLE", rows)
    )
    assert_same_rows(forecast.select("remaining_days", "change_at"), [(2e11, None)])


def test_wear_forecasts_beat_naive_baseline_on_holdout_tools_and_recordings(
    spark, sample_dir
):
    holdout_sql = f"""
        SELECT recording_id, tool_id, {parse_timestamp_sql("started_text")} AS started, wear_um FROM {MODELLED_RECORDINGS_SQL}
        WHERE started IS NOT NULL AND tool_id % 4 = 0
        QUALIFY row_number() OVER (PARTITION BY tool_id ORDER BY started DESC) <= 2"""
    holdout = run_duckdb_query(sample_dir, holdout_sql)
    history = load_table(spark, sample_dir, "recordings").where(
        ~col("recording_id").isin([row[0] for row in holdout])
    )
    dataset = wear.build_wear_dataset(
        load_table(spark, sample_dir, "readings"), history
    )
    forecasts = wear.forecast_remaining_life(
        wear.estimate_wear(dataset, wear.fit_wear_model(dataset))
    ).collect()
    wear_deltas = [
        (
            measured - forecast.current_wear_um,
            forecast.wear_um_per_day
            * ((started_at - forecast.last_started_at) / timedelta(days=1)),
        )
        for forecast in forecasts
        for _, tool_id, started_at, measured in holdout
        if tool_id == forecast.tool_id and measured is not None
    ]
    assert len(wear_deltas) >= 15
    assert sum(
        abs(actual - predicted) for actual, predicted in wear_deltas
    ) < 0.8 * sum(abs(actual) for actual, _ in wear_deltas)


def test_every_modelled_tool_gets_a_forecast(spark, folder):
    tool_counts_sql = f"""
        SELECT tool_id, count(*) FROM {MODELLED_RECORDINGS_SQL}
        WHERE tool_id IS NOT NULL AND {parse_timestamp_sql("started_text")} IS NOT NULL GROUP BY 1"""
    forecasts = models.remaining_tool_life(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in forecasts], run_duckdb_query(folder, tool_counts_sql)
    )
    assert all(
        row.remaining_days >= 0 and row.change_at >= row.last_started_at
        for row in forecasts
    )


def test_signal_regimes(spark, folder, model_path):
    features = sorted(run_duckdb_query(folder, RECORDING_FEATURES_SQL))
    result = models.signal_regimes(spark, folder, model_path)
    assert_same_rows(result.drop("regime"), [(row[0], row[-1]) for row in features])
    assert_good_clusters(
        [row[2:] for row in features],
        [row[-1] for row in sorted(collect_rows(result))],
        band_column=3,
    )
    assert_scores_match(
        result, scoring.score_regimes(load_table(spark, folder, "readings"), model_path)
    )


def test_player_archetypes(spark, folder, model_path):
    sql = f"""
        SELECT team, player, {", ".join(f"sum({name}) / sum(mins)" for name in METRICS)}
        FROM {ELIGIBLE_PLAYERS} WHERE {" + ".join(METRICS)} IS NOT NULL GROUP BY team, player"""
    rates = sorted(run_duckdb_query(folder, sql))
    result = models.player_archetypes(spark, folder, model_path)
    assert_same_rows(result.drop("archetype"), [row[:3] for row in rates])
    assert_good_clusters(
        [row[2:] for row in rates],
        [row[-1] for row in sorted(collect_rows(result))],
        band_column=0,
    )
    assert_scores_match(
        result,
        scoring.score_archetypes(load_table(spark, folder, "players"), model_path),
    )


def test_anomaly_scores_match_numpy(spark, folder):
    features = run_duckdb_query(folder, RECORDING_FEATURES_SQL)
    points = standardize([row[2:] for row in features])
    scores = np.einsum(
        "ij,jk,ik->i", points, np.linalg.pinv(np.cov(points.T, bias=True)), points
    ).tolist()
    expected = [
        (row[0], row[-1], score, score > 16) for row, score in zip(features, scores)
    ]
    assert_same_rows(models.recording_anomalies(spark, folder), expected, 1e-8)


def test_game_forecast_brier_score_beats_chance_baseline(spark, sample_dir, model_path):
    result = models.game_outcome_model(spark, sample_dir, model_path)
    holdout_sql = f"""
        SELECT DISTINCT played_at, team, opponent, scored, conceded FROM {GAME_SIDES}
        WHERE played_at >= TIMESTAMP '2020-07-01' AND team < opponent AND scored <> conceded"""
    assert_same_rows(result.drop("chance_a"), run_duckdb_query(sample_dir, holdout_sql))
    assert (
        np.mean(
            [
                (row.chance_a - (row.score_a > row.score_b)) ** 2
                for row in result.collect()
            ]
        )
        <= 0.2
    )
    assert_scores_match(
        result, scoring.score_games(load_table(spark, sample_dir, "games"), model_path)
    )


def test_future_scores_do_not_leak_into_game_forecasts(spark, tmp_path):
    training_games = [
        (datetime(2020, 6, day), scoreline)
        for day in range(1, 31)
        for scoreline in (f"强队{day + 8}-10弱队", "中队2-1弱队")
    ]
    probabilities = []
    for scenario, holdout_scoreline in {
        "expected": "强队9-0弱队",
        "upset": "强队0-99弱队",
    }.items():
        games = [*training_games, (datetime(2020, 7, 1), holdout_scoreline)]
        write_table(
            tmp_path / scenario,
            "games",
            [
                (None, played_at, None, None, scoreline, None)
                for played_at, scoreline in games
            ],
        )
        probabilities.append(
            models.game_outcome_model(spark, str(tmp_path / scenario)).first().chance_a
        )
    assert math.isclose(*probabilities)
    assert probabilities[0] < 0.2


def test_unseen_teams_default_to_average_strength(spark):
    schema = "team_a STRING, team_b STRING, score_a BIGINT, score_b BIGINT"
    model = OutcomeModel.fit(
        table(spark, schema, [("a", "b", 9, 1), ("b", "c", 1, 9)] * 10)
    )
    matchups = table(
        spark,
        "team_a STRING, team_b STRING",
        [("a", "new"), ("b", "new"), ("new", "newer")],
    )
    predictions = model.predict(matchups)
    strong_prob, weak_prob, unseen_prob = (
        row.chance_a for row in sorted(predictions.collect())
    )
    assert (
        weak_prob < unseen_prob == pytest.approx(0.5, abs=0.01)
        and unseen_prob < strong_prob
    )


def test_max_margin_is_saved_with_model(spark, model_path):
    games = table(
        spark,
        "team_a STRING, team_b STRING, score_a BIGINT, score_b BIGINT",
        [("a", "b", 99, 1)],
    )
    OutcomeModel.fit(games, StrengthEstimator(max_margin=None, prior_games=1)).save(
        model_path
    )
    model = OutcomeModel.load(spark, model_path)
    assert model.strength == StrengthEstimator(None, 1)
    assert_same_rows(model.teams.rows, [("a", 98.0, 1), ("b", -98.0, 1)])


def test_rosters_predict_win_rates(spark, folder, sample_dir, model_path):
    teams_sql = f"""
        SELECT tally.team, if(min(league_id) % 4 = 0, 'test', 'train'), win_rate
        FROM {SEASON_WIN_STATS} tally JOIN players ON tally.team = replace(players.team, '76人', '七六人')
        WHERE games >= 10 GROUP BY tally.team, win_rate"""
    result = models.win_rate_from_rosters(spark, folder, model_path)
    assert_same_rows(result.drop("predicted_rate"), run_duckdb_query(folder, teams_sql))
    predictions = result.toPandas()
    assert predictions.predicted_rate.between(0, 1).all()
    if folder == sample_dir:
        holdout = predictions[predictions.split == "test"]
        assert holdout.predicted_rate.corr(holdout.win_rate) >= 0.5
    assert_scores_match(
        result, scoring.score_rosters(load_table(spark, folder, "players"), model_path)
    )
