"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from gaugeboard.plans import cleaning, games, ingest, players, signals
from gaugeboard.signals.readings import cast_readings
from gaugeboard.sources.tables import load_table
from tests.support import get_physical_plan, recorded_jobs


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def names(query):
    return getattr(query, "__name__", None)


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (cleaning.parse_readings, 0),
        (cleaning.cast_readings, 0),
        (cleaning.derive_composite_key, 0),
        (games.parse_scorelines, 0),
        (games.outcome_audit, 0),
        (cleaning.readings_quality_report, 1),
        (signals.slot_rms, 1),
        (signals.minute_features, 1),
        (signals.shape_features, 1),
        (signals.peak_readings, 1),
        (games.win_tally, 1),
        (players.player_boards, 1),
        (signals.feature_rollup, 2),
        (signals.rolling_rms, 2),
        (signals.sampling_gaps, 2),
    ],
    ids=names,
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, sample_dir, query, shuffles
):
    with recorded_jobs(spark) as jobs_while_planning:
        operators = get_plan_operators(query(spark, sample_dir))
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        jobs_while_planning,
    ) == (1, shuffles, [])
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", operator)
    ]


def test_standings_prune_columns_and_push_down_season_filter(spark, sample_dir):
    plan = get_physical_plan(games.win_tally(spark, sample_dir))
    assert "ReadSchema: struct<played_at:timestamp_ntz,game:string>" in plan
    assert re.search(
        r"PushedFilters:.*GreaterThan\(played_at.*LessThan\(played_at", plan
    )


def test_eligibility_and_prefix_filters_are_pushed_down(spark, sample_dir):
    assert "GreaterThan(appearances,4)" in get_physical_plan(
        players.player_boards(spark, sample_dir)
    )
    assert "StringStartsWith(line,1)" in get_physical_plan(
        ingest.filter_line_prefix(spark, sample_dir)
    )


def test_numbers_are_parsed_once_without_blocking_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(
        cast_readings(load_table(spark, sample_dir, "readings"), "drop").where(
            "machine_id = 3"
        )
    )
    assert plan.count("RLIKE(raw_value") == 1
    assert "EqualTo(machine_id,3)" in plan


@pytest.mark.parametrize(
    "query",
    [signals.peak_readings, players.player_boards, players.league_star_teams],
    ids=names,
)
def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, query):
    operators = get_plan_operators(query(spark, sample_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "query", [signals.resample_seconds, signals.cutting_passes], ids=names
)
def test_per_second_aggregation_runs_only_after_shuffle(spark, odd_dir, query):
    exchange_pattern = r"Exchange\nInput \[(\d+)\].*\nArguments: hashpartitioning\(recording_id#\w+, (?:second|_grouping)"
    assert re.findall(exchange_pattern, get_physical_plan(query(spark, odd_dir))) == [
        "3"
    ]


def test_single_leaderboard_avoids_global_sort(spark, sample_dir):
    operators = get_plan_operators(players.top_scorers(spark, sample_dir))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators
