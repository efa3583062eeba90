"""Solver for ``x = base + M x``, where the sparse matrix ``M`` is given as a weighted edge list.

Fixed-point iteration converges, but takes hundreds of shuffles on graphs of loosely connected
communities, such as leagues. Instead, each pass multiplies the residual by ``M`` several times, then
steps along the linear combination of those products and the previous step that minimizes the residual.
This is restarted GMRES with the augmentation of Baker, Jessup and Manteuffel (2005). Only a small Gram
matrix is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gaugeboard.session import (
    rebind_to_session,
    create_iterative_session,
    estimate_partition_count,
)
from gaugeboard.workspace import materialize

TOLERANCE = 1e-9
EDGES_PER_TASK = 25_000
MAX_EDGES_PER_TASK = 1_000_000
PRODUCTS_PER_PASS = 11
MAX_PASSES = 500

_PRECISION = 1e-13
_STALL_RATIO = 0.99

# Per-node columns of a pass: the Krylov vectors (the residual times each power of M), the previous
# update to the value (``move``), and the amount that update subtracted from the residual (``gain``).
_PRODUCT_COLUMNS = [f"product_{power}" for power in range(PRODUCTS_PER_PASS + 1)]
_DIRECTION_COLUMNS = [*_PRODUCT_COLUMNS[:-1], "move"]
_RESIDUAL_COLUMNS = [*_PRODUCT_COLUMNS, "gain"]
_STATE_COLUMNS = ["slack", "value", "move", "gain"]


def solve_fixed_point(
    nodes: DataFrame,
    links: DataFrame,
    tolerance: float = TOLERANCE,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Solve for the ``value`` of each ``node``: its ``base`` plus the weighted sum of its sources' values.

    ``nodes`` has ``node``, ``base`` and ``slack``. ``links`` has ``source``, ``target`` and ``weight``,
    and must describe a matrix with spectral radius below 1. The solver stops once every node's absolute
    residual is at most ``tolerance`` times its ``slack``.

    Every task of every product reports metrics to the driver, however small the task. Partitions therefore target
    ``links_per_task`` edges only until all cores are in use, and then grow up to ``MAX_EDGES_PER_TASK``.
    """
    spark = nodes.sparkSession
    links = materialize(links.select(col("source").alias("node"), "target", "weight"))
    total_rows = links.count() + nodes.count()
    rows_per_core = math.ceil(total_rows / spark.sparkContext.defaultParallelism)
    num_partitions = estimate_partition_count(
        spark, total_rows, max(links_per_task, min(rows_per_core, MAX_EDGES_PER_TASK))
    )

    iterative_session = create_iterative_session(spark, num_partitions)
    best_norm = math.inf
    zero = lit(0.0)
    matrix = _PartitionedMatrix(
        rebind_to_session(iterative_session, links),
        num_partitions,
        total_rows / num_partitions,
    )
    initial_cols = {
        "value": zero,
        "move": zero,
        "gain": zero,
        "residual": col("base").cast("double"),
    }
    state = materialize(
        rebind_to_session(
            iterative_session, nodes.withColumns(initial_cols)
        ).repartition(num_partitions, "node")
    )
    for _ in range(MAX_PASSES):
        state = _with_products(state, matrix)
        weights, best_norm = _solve_step_weights(_compute_gram_matrix(state), best_norm)
        state = _apply_step(state, weights)
        if state.filter(F.abs("residual") > col("slack") * tolerance).isEmpty():
            return rebind_to_session(spark, state.select("node", "value"))
    raise ArithmeticError(f"no solution within {tolerance} after {MAX_PASSES} passes")


class _PartitionedMatrix:
    """Edges partitioned once by source. Hub nodes with more edges than the target partition size are sharded."""

    def __init__(
        self, links: DataFrame, num_partitions: int, rows_per_partition: float
    ):
        self.keys, self.hubs = ["node"], None
        num_shards = ceil(count("*") / max(rows_per_partition, 1)).alias("shards")
        hubs = links.groupBy("node").agg(num_shards).filter(col("shards") > 1)
        if not hubs.isEmpty():
            # Safe to broadcast: each hub exceeds the target partition size, so there are fewer hubs than partitions.
            self.keys = ["node", "shard"]
            self.hubs = broadcast(materialize(hubs).coalesce(1))
            links = self._sharded(links, pmod(xxhash64("target"), "shards"))
        self.links = materialize(
            links.repartition(num_partitions, *self.keys).sortWithinPartitions(
                *self.keys
            )
        ).hint("merge")

    def multiply(self, vector: DataFrame) -> DataFrame:
        """Multiply the matrix by a sparse vector of ``node`` and ``entry``. Missing nodes are treated as 0.

        The product is materialized to truncate the lineage, because a task reports metrics for its whole upstream plan.
        In a chain of products, each would otherwise resend the metrics of all earlier ones to the driver.
        """
        if self.hubs is not None:
            vector = self._sharded(vector, explode(sequence(lit(0), col("shards") - 1)))
        by_target = self.links.join(vector, self.keys).groupBy(
            col("target").alias("node")
        )
        return materialize(by_target.agg(expr("sum(weight * entry) AS entry")))

    def _sharded(self, rows: DataFrame, shard: Column) -> DataFrame:
        return (
            rows.join(self.hubs, "node", "left")
            .fillna({"shards": 1})
            .withColumn("shard", shard)
            .drop("shards")
        )


def _with_products(state: DataFrame, matrix: _PartitionedMatrix) -> DataFrame:
    """Materialize the state with its Krylov vectors. They are co-partitioned, so combining them needs no shuffle."""
    dfs = [
        state.select(
            "node", *_STATE_COLUMNS, col("residual").alias(_PRODUCT_COLUMNS[0])
        )
    ]
    vector = state.select("node", col("residual").alias("entry"))
    for name in _PRODUCT_COLUMNS[1:]:
        vector = matrix.multiply(vector)
        dfs.append(vector.withColumnRenamed("entry", name))
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    state_aggs = [expr(f"max({name}) AS {name}") for name in _STATE_COLUMNS]
    product_aggs = [
        expr(f"coalesce(max({name}), 0) AS {name}") for name in _PRODUCT_COLUMNS
    ]
    return materialize(combined.groupBy("node").agg(*state_aggs, *product_aggs))


def _compute_gram_matrix(state: DataFrame) -> np.ndarray:
    vector_cols = _RESIDUAL_COLUMNS
    row_idx, col_idx = np.triu_indices(len(vector_cols))
    inner_products = [
        f"coalesce(sum({vector_cols[i]} * {vector_cols[j]} / slack), 0)"
        for i, j in zip(row_idx, col_idx)
    ]
    gram = np.zeros((len(vector_cols), len(vector_cols)))
    gram[row_idx, col_idx] = gram[col_idx, row_idx] = state.selectExpr(
        *inner_products
    ).first()
    return gram


def _build_gain_matrix() -> np.ndarray:
    """Return each search direction's residual reduction: a product minus the next one, or the previous gain."""
    identity = np.eye(len(_RESIDUAL_COLUMNS))
    return np.column_stack([identity[:, :-2] - identity[:, 1:-1], identity[:, -1]])


def _residual_coefficients(weights: np.ndarray) -> np.ndarray:
    return np.eye(len(_RESIDUAL_COLUMNS))[0] - _build_gain_matrix() @ weights


def _solve_step_weights(gram: np.ndarray, best_norm: float) -> tuple[np.ndarray, float]:
    """Return the weight of each search direction and the smallest squared residual norm so far.

    Giving every product a weight of 1 is plain fixed-point iteration, which is guaranteed to converge.
    A least-squares correction is applied to those weights, unless it would stall convergence.
    """
    base_weights = np.array([*[1.0] * PRODUCTS_PER_PASS, 0.0])
    gains = _build_gain_matrix()
    normal_matrix = gains.T @ gram @ gains
    rhs = gains.T @ gram @ _residual_coefficients(base_weights)
    scale = np.sqrt(np.where(np.diag(normal_matrix) > 0, np.diag(normal_matrix), 1.0))
    weights = (
        base_weights
        + np.linalg.lstsq(
            normal_matrix / scale / scale[:, None], rhs / scale, rcond=_PRECISION
        )[0]
        / scale
    )
    residual_coeffs = _residual_coefficients(weights)
    norm = max(abs(residual_coeffs @ gram @ residual_coeffs), _PRECISION * gram[0, 0])
    return (
        (weights, norm)
        if norm < _STALL_RATIO * best_norm
        else (base_weights, best_norm)
    )


def _apply_step(state: DataFrame, weights: np.ndarray) -> DataFrame:
    step = _linear_combination(_DIRECTION_COLUMNS, weights)
    gain, residual = (
        _linear_combination(_RESIDUAL_COLUMNS, coeffs)
        for coeffs in (_build_gain_matrix() @ weights, _residual_coefficients(weights))
    )
    return state.withColumns(
        {"value": col("value") + step, "move": step, "gain": gain, "residual": residual}
    )


def _linear_combination(columns: Sequence[str], weights: np.ndarray) -> Column:
    return expr(
        " + ".join(
            f"{weight!r}D * {name}"
            for name, weight in zip(columns, weights.tolist(), strict=True)
        )
    )
