"""Exact top-k inner product search using no-random-access (NRA) aggregation.

Implements NRA from Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (PODS 2001). Each
dimension has a list of candidates sorted by descending magnitude, which supports both positive and negative weights.
The lists are scanned sequentially. The values seen so far give each candidate a lower and an upper score bound, and
a query terminates once no other candidate's upper bound reaches the lower bounds of its current top k. Unseen
components of the top k are filled in as the scan continues for the other queries.

Queries and candidates are partitioned into blocks of bounded size, and each block pair is searched in a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from gaugeboard.operators.ordering import top_k
from gaugeboard.workspace import materialize

CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 1024

_BOUND_CELLS = 1 << 20
# Scan depths at which bounds are compared, as fractions of list length. Bounds are rarely conclusive before halfway.
_DEPTH_FRACTIONS = (0.5, 0.875, 0.97, 1.0)


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null, NaN or infinite."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def find_top_k_matches(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: tuple[int, int] = (QUERIES_PER_BLOCK, CANDIDATES_PER_BLOCK),
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The score is the inner product,
    with shorter vectors zero-padded and ties broken by ascending id. Rows with a null id, vector or component are
    dropped. Queries are deduplicated, while duplicate candidates are ranked separately. The job fails if a returned
    score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df, n_query_blocks = _assign_blocks(
        _filter_valid_vectors(queries_df).distinct(), "query_block", block_rows[0]
    )
    candidates_df, n_candidate_blocks = _assign_blocks(
        _filter_valid_vectors(candidates_df), "candidate_block", block_rows[1]
    )
    queries_df = queries_df.withColumn(
        "candidate_block", _explode_block_ids(n_candidate_blocks)
    )
    candidates_df = candidates_df.withColumn(
        "query_block", _explode_block_ids(n_query_blocks)
    )

    def search_block_pair(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        matches = np.concatenate(
            [np.empty((0, 4), np.int64), *_search(queries, candidates, k, exclude_self)]
        )
        return pa.table(list(matches.T), ["row", "query_id", "vec_id", "score"])

    block_keys = ["query_block", "candidate_block"]
    block_pairs = queries_df.groupBy(*block_keys).cogroup(
        candidates_df.groupBy(*block_keys)
    )
    matches_df = block_pairs.applyInArrow(
        search_block_pair, "row LONG, query_id LONG, vec_id LONG, score LONG"
    )
    return top_k(matches_df, [desc("score"), "vec_id"], k, ["row"], "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _assign_blocks(
    df: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    """Add row ids, checkpointed for stability, and hash them into blocks. Return the DataFrame and block count."""
    indexed_df = materialize(df.withColumn("row", monotonically_increasing_id()))
    n_blocks = max(math.ceil(indexed_df.count() / block_size), 1)
    return (
        indexed_df.withColumn(
            block_col, pmod(xxhash64("row"), lit(n_blocks)).cast("int")
        ),
        n_blocks,
    )


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _search(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> Iterator[np.ndarray]:
    if not len(queries) or not len(candidates):
        return
    candidates = candidates.sort_by("vec_id")
    weights, vectors = _to_padded_matrices(queries["vector"], candidates["vector"])
    row_ids = queries["row"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    scan_states = list(scan_sorted_lists(vectors))
    for chunk in np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) * len(vec_ids) / _BOUND_CELLS)
    ):
        is_excluded = (query_ids[chunk, None] == vec_ids) & exclude_self
        query_idx, candidate_idx, _ = find_top_k_pairs(
            weights[chunk], scan_states, is_excluded, min(k, len(vec_ids))
        )
        query_idx, (full_vectors, _) = chunk[query_idx], scan_states[-1]
        scores = (
            (weights[query_idx] * full_vectors[candidate_idx])
            .sum(axis=1)
            .astype(np.int64)
        )
        yield np.column_stack(
            [row_ids[query_idx], query_ids[query_idx], vec_ids[candidate_idx], scores]
        )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad query and candidate vectors to equal length, using the fastest dtype that keeps all bounds exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(length.max() for length in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(column).to_numpy()
    abs_weights, abs_vectors = (
        np.abs(matrix.astype(np.float64)) for matrix in matrices
    )
    score_bound = (abs_weights @ abs_vectors.max(axis=0)).max()
    exact_dtype = (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else object
    )
    return [matrix.astype(exact_dtype) for matrix in matrices]


def scan_sorted_lists(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan the sorted lists. At each depth, yield the components seen so far and magnitude bounds for the rest."""
    sort_idx = np.argsort(-np.abs(vectors), axis=0, kind="stable")
    sorted_values = np.take_along_axis(vectors, sort_idx, axis=0)
    seen = np.zeros_like(vectors)
    is_unseen = np.ones(vectors.shape, bool)
    start = 0
    for end in sorted(
        {math.ceil(fraction * len(vectors)) for fraction in _DEPTH_FRACTIONS}
    ):
        np.put_along_axis(seen, sort_idx[start:end], sorted_values[start:end], axis=0)
        np.put_along_axis(is_unseen, sort_idx[start:end], False, axis=0)
        yield seen.copy(), np.where(is_unseen, np.abs(sorted_values[end - 1]), 0)
        start = end


def find_top_k_pairs(
    weights: np.ndarray,
    scan_states: list[tuple[np.ndarray, np.ndarray]],
    is_excluded: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the query and candidate indices of each top-k pair, and the depth index at which the query terminated."""
    active_queries = np.arange(len(weights))
    results = [np.empty((3, 0), np.int64)]
    for depth_idx, (seen, unseen_bounds) in enumerate(scan_states):
        partial_scores = weights[active_queries] @ seen.T
        slack = np.abs(weights[active_queries]) @ unseen_bounds.T
        partial_scores[is_excluded[active_queries]] = -np.inf
        lower_bounds = partial_scores - slack
        upper_bounds = partial_scores + slack
        thresholds = np.partition(lower_bounds, -k, axis=1)[:, -k, None]
        can_qualify = (upper_bounds >= thresholds) & ~is_excluded[active_queries]

        # A query may finish with more than k candidates only if all their scores are exact, so the extras are ties.
        is_finished = (np.count_nonzero(can_qualify, axis=1) <= k) | ~(
            can_qualify & (slack > 0)
        ).any(axis=1)
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(can_qualify & is_finished[:, None]), len(seen)
        )
        sort_idx = np.lexsort(
            [
                (lower_bounds[query_idx, candidate_idx] == thresholds[query_idx, 0]),
                query_idx,
            ]
        )
        positions = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        pairs = np.stack(
            [
                active_queries[query_idx],
                candidate_idx[sort_idx],
                np.full(len(query_idx), depth_idx),
            ]
        )
        results.append(pairs[:, positions < k])
        active_queries = active_queries[~is_finished]
    return np.concatenate(results, axis=1)
