"""Check iterative, approximate and nondeterministic queries against brute force on sample and edge-case tables."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import partial

import pytest

from gaugeboard.notes.words import find_frequent_words
from gaugeboard.plans import games, notes, players, signals, streams
from gaugeboard.plans.shared_sql import (
    ELIGIBLE_PLAYERS,
    VALID_READINGS,
    IN_SEASON,
    SCORELINES,
    GAME_SIDES,
    WORDS,
    WORK_DATE,
)
from gaugeboard.session import MIN_PARTITIONS, SHUFFLE_PARTITIONS, scoped_settings
from gaugeboard.sports import ratings
from gaugeboard.sports.leaderboards import METRICS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recorded_jobs,
    collect_rows,
    run_duckdb_query,
    table,
    max_tasks_per_stage,
)

FIXTURES_SQL = f"""
SELECT DISTINCT played_at, team, opponent, scored, conceded FROM {GAME_SIDES}
WHERE played_at IS NOT NULL AND team <> opponent"""
WINS_SQL = f"SELECT team, opponent FROM ({FIXTURES_SQL}) WHERE scored > conceded"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    if request.param == "odd_dir":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


def test_connected_teams(spark, folder):
    edges = run_duckdb_query(folder, f"SELECT DISTINCT team1, team2 FROM {SCORELINES}")
    assert_same_rows(
        games.connected_teams(spark, folder),
        brute_force.compute_connected_components(edges),
    )


def test_team_pagerank(spark, folder):
    assert_same_rows(
        games.team_pagerank(spark, folder),
        brute_force.compute_pagerank(run_duckdb_query(folder, WINS_SQL)),
        1e-8,
    )


def test_pagerank_tasks_per_stage_do_not_exceed_core_count(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        ratings,
        "solve_fixed_point",
        partial(ratings.solve_fixed_point, links_per_task=1),
    )
    cores = max(spark.sparkContext.defaultParallelism, MIN_PARTITIONS)
    with scoped_settings(spark, {SHUFFLE_PARTITIONS: 4 * cores}), recorded_jobs(
        spark
    ) as jobs:
        ranks = games.team_pagerank(spark, odd_dir)
    assert max_tasks_per_stage(spark, jobs) <= cores
    assert_same_rows(
        ranks, brute_force.compute_pagerank(run_duckdb_query(odd_dir, WINS_SQL)), 1e-8
    )


@pytest.mark.parametrize("query", [games.team_pagerank, games.adjusted_win_rates])
def test_ratings_do_not_broadcast_teams(spark, odd_dir, query):
    assert "Broadcast" not in get_physical_plan(query(spark, odd_dir))


def test_adjusted_win_rates(spark, folder):
    expected = brute_force.compute_colley_ratings(
        run_duckdb_query(folder, f"{WINS_SQL} AND {IN_SEASON}")
    )
    assert_same_rows(games.adjusted_win_rates(spark, folder), expected, 1e-7)


def test_elo_ratings(spark, folder):
    expected = brute_force.compute_elo_ratings(
        run_duckdb_query(folder, f"{FIXTURES_SQL} AND team < opponent")
    )
    assert_same_rows(games.elo_ratings(spark, folder), expected)


def test_similar_players_match_brute_force_knn(spark, folder):
    profiles = run_duckdb_query(
        folder,
        f"SELECT team, player, [{', '.join(f'avg({name})' for name in METRICS)}] FROM {ELIGIBLE_PLAYERS} "
        f"WHERE {' + '.join(METRICS)} IS NOT NULL GROUP BY team, player",
    )
    feature_vectors = dict(
        zip(
            (row[:2] for row in profiles),
            brute_force.standardize([row[2] for row in profiles]),
        )
    )
    result = players.similar_players(spark, folder).select(
        "team", "player", "place", "distance"
    )
    assert_same_rows(
        result, brute_force.compute_knn_distances(feature_vectors, 5), 1e-7
    )


def test_stream_dedup_emits_one_input_message_per_key(spark, folder):
    sql = f"""
        SELECT topic, {WORK_DATE}, payload, topic_partition, topic_offset
        FROM topic_messages WHERE payload IS NOT NULL"""
    messages = set(run_duckdb_query(folder, sql))
    deduplicated = collect_rows(streams.stream_dedup_messages(spark, folder))
    assert sorted(row[:3] for row in deduplicated) == sorted(
        {row[:3] for row in messages}
    )
    assert set(deduplicated) <= messages


def test_quantile_estimates_are_within_their_rank_error(spark, folder):
    readings_by_slot = dict(
        run_duckdb_query(
            folder,
            f"SELECT time_slot, list(reading ORDER BY reading) FROM {VALID_READINGS} GROUP BY 1",
        )
    )
    estimates = sorted(collect_rows(signals.approx_slot_quantiles(spark, folder)))
    assert [row[:3] for row in estimates] == [
        (s, p, len(readings_by_slot[s]))
        for s in sorted(readings_by_slot)
        for p in (1, 25, 50, 75, 99)
    ]
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for slot, percentile, count, estimate in estimates:
        assert (
            bisect_left(readings_by_slot[slot], estimate)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            bisect_right(readings_by_slot[slot], estimate)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_approx_distinct_word_counts_are_within_tolerance(spark, folder):
    word_counts = defaultdict(Counter)
    for day, word in run_duckdb_query(folder, f"SELECT {WORK_DATE}, word FROM {WORDS}"):
        word_counts["day", day][word] += 1
        word_counts["all", None][word] += 1
    estimates = collect_rows(notes.approx_distinct_words(spark, folder))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, counts.total()) for key, counts in word_counts.items()],
    )
    for grain, day, _, estimate in estimates:
        assert estimate == pytest.approx(len(word_counts[grain, day]), rel=0.05, abs=2)


def assert_frequent_words(result, exact_counts):
    total = exact_counts.total()
    assert {word for word, count in exact_counts.items() if count >= 0.002 * total} <= {
        row.word for row in result
    }
    for row in result:
        assert row.total_words == total
        assert exact_counts[row.word] >= 0.001 * total
        assert abs(row.estimate - exact_counts[row.word]) <= 0.0005 * total


def test_frequent_words(spark, folder):
    exact_counts = Counter(
        word for (word,) in run_duckdb_query(folder, f"SELECT word FROM {WORDS}")
    )
    assert_frequent_words(notes.frequent_words(spark, folder).collect(), exact_counts)


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    payloads = [
        " ".join(
            [f"rare{n}x{m}" for m in range(498)] + ["just-frequent", f"half{n % 3}"]
        )
        for n in range(400)
    ]
    result = find_frequent_words(
        table(spark, "payload STRING", zip(payloads)).coalesce(2)
    ).collect()
    assert_frequent_words(result, Counter(" ".join(payloads).split()))
