"""Tests that title races are simulated within each league's partition, and distributed only for oversized leagues."""

import itertools
from datetime import datetime, timedelta
from unittest import mock

import pytest

from gaugeboard.sports import title_race
from tests.support import assert_same_rows, get_physical_plan, collect_rows, table

CUT_OFF = datetime(2020, 2, 1)


@pytest.fixture
def season(spark):
    """Return games for two synthetic leagues where each pair of teams plays once before the cut-off and twice after."""
    rows = [
        (league_id, CUT_OFF + timedelta(days=day_offset), f"{home}2-1{away}")
        for league_id, teams in enumerate(["甲乙丙", "甲乙丙丁戊己"])
        for home, away in itertools.combinations(teams, 2)
        for day_offset in (-1, 1, 2)
    ]
    return table(spark, "league_id BIGINT, played_at TIMESTAMP_NTZ, game STRING", rows)


def test_small_league_trials_are_not_shuffled_or_materialized(season, at_scale):
    plan_nodes = get_physical_plan(
        title_race.simulate_title_chances(season, 2019, CUT_OFF, trials=64)
    ).split("\n\n")
    trial_operators = {node.split()[1] for node in plan_nodes if "wins_0#" in node}
    assert trial_operators and not trial_operators & {"Exchange", "Scan"}


def test_oversized_league_is_distributed_with_identical_results(
    season, at_scale, monkeypatch
):
    expected_rows = collect_rows(
        title_race.simulate_title_chances(season, 2019, CUT_OFF, trials=64)
    )
    monkeypatch.setattr(title_race, "_FINALS_PER_TASK", 10)
    with mock.patch.object(
        title_race, "_ranked_by_joins", wraps=title_race._ranked_by_joins
    ) as join_ranking_spy:
        assert_same_rows(
            title_race.simulate_title_chances(season, 2019, CUT_OFF, trials=64),
            expected_rows,
        )
    assert collect_rows(
        join_ranking_spy.call_args.args[0].select("league_id").distinct()
    ) == [(1,)]
