"""Connected components for graphs that are already close to a star forest.

Each iteration links every node to its smallest neighbour and compresses paths to the roots, as in Liu and Tarjan,
"Simple concurrent connected components algorithms" (2022). Stars converge in one iteration, and chains in O(log n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from gaugeboard.session import estimate_partition_count
from gaugeboard.workspace import materialize, reset_plan_statistics

_EDGES_PER_TASK = 500_000


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node of its component as ``root``. Root nodes are omitted.

    Every edge must point from a ``node`` to a smaller ``parent``. Duplicate edges are allowed.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("least")
    ancestor = coalesce("grandparent", parent)
    n_partitions = estimate_partition_count(
        edges.sparkSession, edges.count(), _EDGES_PER_TASK
    )
    while True:
        # Checkpointing forces a new shuffle on both sides, so Spark can split partitions skewed by a large star.
        min_edges = materialize(
            edges.groupBy("node")
            .agg(F.min("parent").alias("least"))
            .coalesce(n_partitions)
        )
        joined = edges.join(min_edges, "node").join(
            min_edges.toDF("parent", "grandparent"), "parent", "left"
        )
        # Point each node's minimum edge at its grandparent. Rewire other edges to connect their endpoints' parents.
        rewired = joined.select(
            when(parent == min_parent, node)
            .otherwise(greatest(min_parent, ancestor))
            .alias("node"),
            least(min_parent, ancestor).alias("parent"),
            ((parent != min_parent) | (parent != ancestor)).alias("moved"),
        )
        deduplicated = rewired.groupBy("node", "parent").agg(
            F.max("moved").alias("moved")
        )
        next_edges = reset_plan_statistics(
            materialize(deduplicated.coalesce(n_partitions))
        )
        edges = next_edges.filter(node != parent).drop("moved")
        if not next_edges.filter("moved").count():
            return edges.withColumnRenamed("parent", "root")
