"""Connected components by randomized contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). The graph shrinks by a constant factor per iteration, so even a long chain converges quickly.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from gaugeboard.operators.joins import LookupTable
from gaugeboard.session import (
    rebind_to_session,
    create_iterative_session,
    estimate_partition_count,
)
from gaugeboard.workspace import materialize

_EDGES_PER_TASK = 25_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected edges ``(a, b)``. Duplicates and self-loops are allowed.

    Returns each ``node`` with its ``component``, identified by its smallest node, and the component's ``size``.
    """
    spark = input_edges.sparkSession
    edges = materialize(_to_undirected_edges(input_edges))
    edges = rebind_to_session(
        create_iterative_session(
            spark, estimate_partition_count(spark, edges.count(), _EDGES_PER_TASK)
        ),
        edges,
    )
    labelled = (
        edges.select(explode(array("a", "b")).alias("node"))
        .distinct()
        .withColumn("label", col("node"))
    )

    for iteration in itertools.count():
        edges = edges.filter(col("a") != col("b"))
        representatives = LookupTable(
            _choose_representatives(edges, seed=f"step {iteration}"), ["node"]
        )
        if not representatives.row_count:
            break
        edges = materialize(
            _to_undirected_edges(
                _relabel(_relabel(edges, representatives, "a"), representatives, "b")
            )
        )
        labelled = _relabel(labelled, representatives, "label")
        # Once the graph is small, the remaining relabels are broadcast joins that run in a single pass.
        if not representatives.fits_broadcast:
            labelled = materialize(labelled)

    labelled = materialize(rebind_to_session(spark, labelled))
    summary = labelled.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return (
        LookupTable(summary, ["label"])
        .attach(labelled)
        .select("node", "component", "size")
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: str) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("leader"),
        least(hash_a, hash_b).alias("priority"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "priority").alias("leader"))


def _relabel(rows: DataFrame, representatives: LookupTable, column: str) -> DataFrame:
    joined = representatives.attach(rows, "left", node=column, leader="_leader")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
