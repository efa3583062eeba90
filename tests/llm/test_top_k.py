"""Tests for exact top-k inner product search and its bound-based early termination."""

import math

import numpy as np
import pytest

from gaugeboard.llm import queries
from gaugeboard.llm.top_k import find_top_k_matches, find_top_k_pairs, scan_sorted_lists
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, table


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id LONG, vector ARRAY<LONG>", rows)
    )


def brute_force_top_k(query_rows, rows, k):
    for query_id, query in query_rows:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("largest", [1, 30, 10**6, 10**9])
def test_handles_ties_duplicates_and_large_components_across_blocks(spark, largest):
    rng = np.random.default_rng(largest)
    rows = [
        (n, rng.integers(-largest, largest + 1, 6).tolist()) for n in range(-20, 200)
    ]
    rows += [(300 + n, rows[0][1]) for n in range(40)] + [
        rows[1],
        (400, []),
        (401, [0] * 6),
        (402, [largest]),
    ]
    query_rows = rows[:15] + rows[-3:]
    invalid_rows = [(None, [1] * 6), (500, None), (501, [1, None])]
    matches_df = find_top_k_matches(
        make_vectors_df(spark, query_rows * 2 + invalid_rows),
        make_vectors_df(spark, rows + invalid_rows),
        7,
        block_rows=(8, 70),
    )
    assert_same_rows(matches_df, brute_force_top_k(query_rows, rows, 7))


@pytest.mark.parametrize("size", [0, 1, 3])
def test_fewer_than_k_candidates(spark, size):
    rows = [(n, [n - 1, 2]) for n in range(size)]
    assert_same_rows(
        find_top_k_matches(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows), 20
        ),
        brute_force_top_k(rows, rows, 20),
    )


def test_dominant_candidates_terminate_search_at_first_depth():
    vectors = np.random.default_rng(0).integers(-2, 3, (200, 4)).astype(np.float32)
    vectors[[5, 9]] = 50
    pairs = find_top_k_pairs(
        np.ones((1, 4), np.float32),
        list(scan_sorted_lists(vectors)),
        np.zeros((1, 200), bool),
        2,
    )
    assert pairs.T.tolist() == [[0, 5, 0], [0, 9, 0]]


def test_nearest_vectors_query_on_sample_data_ignores_invalid_vectors(
    spark, sample_dir, tmp_path
):
    valid_rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    invalid_rows = [
        (20_000, None),
        (20_020, [1.0, None]),
        (20_040, [math.nan]),
        (20_060, [-math.inf]),
    ]
    table(
        spark, "vec_id LONG, embedding ARRAY<FLOAT>", valid_rows + invalid_rows
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    result_df = queries.nearest_vectors(spark, str(tmp_path))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result_df,
        brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20),
    )
