"""Exact low-dimensional k-nearest-neighbour search using a distributed k-d tree instead of a cross join.

Median splits partition the space into cells of about a thousand rows. Each query row first searches
its own cell, which gives an upper bound on its search radius, and then probes only the cells within
that radius. The tree is built in levels, each stored as a DataFrame with one row per parent cell, so
the splits are never collected or broadcast.

A large group (rows sharing a ``differing_in`` value) could fill a cell and leave its rows with an
unbounded radius. Those rows therefore search trees built only from rows outside their group.

Internal columns: ``_at_*`` holds a row's coordinates, ``_cell`` its cell id, ``_reach`` its squared
search radius, and ``_gap_*`` its squared distance along each axis to the cell being probed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, col, explode, lit, pmod, sequence, xxhash64

from gaugeboard.operators.joins import LookupTable
from gaugeboard.operators.ordering import top_k, with_global_row_number
from gaugeboard.session import estimate_partition_count, runs_in_tasks
from gaugeboard.workspace import materialize

CELL_ROWS = 1024
SPLITS_PER_LEVEL = 9

_SAMPLES_PER_CELL = 64
_ROUTING_BATCH_SIZE = 4096
_COMPARISON_BATCH_SIZE = 512
_TIE_BREAK = 1e-10
_TOLERANCE_FACTOR = 1 + 1e-9


def find_nearest_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    k: int,
    differing_in: str,
    cell_rows: int = CELL_ROWS,
    splits_per_level: int = SPLITS_PER_LEVEL,
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours by Euclidean distance, excluding rows with its ``differing_in`` key.

    ``keys`` must uniquely identify a row, and keys and features must be non-null. The result has the keys,
    a one-based rank in ``place``, the neighbour's keys prefixed with ``other_``, and the ``distance``.
    """
    coords = [col(name).cast("double") for name in features] or [lit(0.0)]
    search = _CellSearch(list(keys), len(coords), k, differing_in)
    points = materialize(
        rows.select(
            *keys,
            *(value.alias(name) for value, name in zip(coords, search.axes)),
            *(lit(0.0).alias(name) for name in [*search.gaps, "_reach"]),
            _unit_hash(keys, "noise").alias("_noise"),
            lit(0).cast("long").alias("_cell"),
        )
    )
    results = []
    for queries, candidates in _plan_searches(
        points, differing_in, crowd_rows=max(cell_rows // 4, 1)
    ):
        tree = _CellPartitioning(candidates, search, cell_rows, splits_per_level)
        results.append(
            tree.pairs(tree.visits(None if queries is candidates else queries))
        )
    pairs = (
        results[0] if len(results) == 1 else reduce(DataFrame.union, results).distinct()
    )
    neighbour_keys = [f"other_{key}" for key in keys]
    return top_k(pairs, ["distance", *neighbour_keys], k, keys).select(
        *keys, "place", *neighbour_keys, "distance"
    )


def _plan_searches(
    points: DataFrame, group_col: str, crowd_rows: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (queries, candidates) covering all cross-group pairs, never searching a large group against itself.

    Large groups get sequential ids. Any two ids differ in at least one bit, so two searches per bit suffice.
    """
    large_groups = (
        points.groupBy(group_col)
        .count()
        .where(col("count") > crowd_rows)
        .select(group_col)
    )
    if large_groups.isEmpty():
        yield points, points
        return
    group_lookup = LookupTable(
        with_global_row_number(large_groups, [group_col], "_crowd"), [group_col]
    )
    group_id = col("_crowd") - 1
    labelled = materialize(
        group_lookup.attach(points, "left").select(*points.columns, "_crowd")
    )
    yield labelled.where(group_id.isNull()).drop("_crowd"), points
    num_bits = max((group_lookup.row_count - 1).bit_length(), 1)
    for bit, value in itertools.product(
        range(num_bits), range(min(group_lookup.row_count, 2))
    ):
        is_query = bit_get(group_id, lit(bit)).eqNullSafe(value)
        yield labelled.where(is_query).drop("_crowd"), labelled.where(~is_query).drop(
            "_crowd"
        )


class _CellPartitioning:
    """Candidate rows partitioned into k-d tree cells, one level at a time."""

    def __init__(
        self,
        candidates: DataFrame,
        search: _CellSearch,
        cell_rows: int,
        splits_per_level: int,
    ):
        row_count = candidates.count()
        self.search = search
        self.tasks = estimate_partition_count(
            candidates.sparkSession, row_count, cell_rows
        )
        self.tiers = []
        total_depth = math.ceil(math.log2(max(row_count / cell_rows, 1)))
        for start_depth in range(0, total_depth, splits_per_level):
            depth = min(splits_per_level, total_depth - start_depth)
            self.tiers.append(
                _TreeLevel(
                    candidates, search, depth, row_count / 2**start_depth, self.tasks
                )
            )
            candidates = materialize(self.tiers[-1].send_down(candidates))
        self.members = candidates

    def visits(self, queries: DataFrame | None) -> DataFrame:
        """Return one row per query and cell within its search radius. ``None`` uses the candidates as queries."""
        search = self.search
        routed = self.members if queries is None else self._sent_down(queries)
        with_radius = self._met(routed).applyInPandas(
            lambda cell_queries, cell: search.with_reach(cell_queries, cell),
            routed.schema,
        )
        return self._sent_down(with_radius.withColumn("_cell", lit(0).cast("long")))

    def pairs(self, probes: DataFrame) -> DataFrame:
        """Return each query's nearest candidates in every cell it probes."""
        search = self.search
        neighbour_cols = {f"other_{key}": col(key) for key in self.search.keys}
        schema = (
            self.members.select(*search.keys)
            .withColumns({**neighbour_cols, "distance": lit(0.0)})
            .schema
        )
        cogrouped = self._met(probes.drop("_noise", *search.gaps))
        return cogrouped.applyInPandas(
            lambda cell_queries, cell: search.pairs(cell_queries, cell), schema
        )

    def _sent_down(self, rows: DataFrame) -> DataFrame:
        return reduce(lambda acc, level: level.send_down(acc), self.tiers, rows)

    def _met(self, queries: DataFrame) -> PandasCogroupedOps:
        # Re-alias the columns to avoid ambiguous references when the candidates are also the queries.
        sides = queries.toDF(*queries.columns), self.members
        left, right = (
            side.repartition(self.tasks, "_cell").groupBy("_cell") for side in sides
        )
        return left.cogroup(right)


class _TreeLevel:
    """The splits that bisect every current cell ``depth`` more times.

    Splits are estimated from a small sample of each cell. Sampling affects the balance, never the result.
    """

    def __init__(
        self,
        points: DataFrame,
        search: _CellSearch,
        depth: int,
        rows_per_cell: float,
        num_partitions: int,
    ):
        self.search = search
        self.depth = depth
        self.tasks = num_partitions
        self.shards = math.ceil(rows_per_cell / _ROUTING_BATCH_SIZE)
        is_sampled = (
            _unit_hash(search.keys, str(rows_per_cell))
            < _SAMPLES_PER_CELL * 2**depth / rows_per_cell
        )
        samples = points.where(is_sampled).groupBy("_cell")
        schema = "_cell BIGINT, axes ARRAY<BIGINT>, cuts ARRAY<DOUBLE>"
        self.cuts = materialize(
            samples.applyInPandas(
                lambda sample: search.median_cuts(sample, depth), schema
            )
        )

    def send_down(self, rows: DataFrame) -> DataFrame:
        """Route rows to child cells. Each cell's rows are sharded, and its splits are replicated to every shard."""
        search = self.search
        depth = self.depth
        group_cols = ["_cell", "_shard"]
        sharded = rows.withColumn("_shard", pmod(F.hash("_noise"), lit(self.shards)))
        left, right = (
            side.repartition(self.tasks, *group_cols).groupBy(*group_cols)
            for side in (sharded, self._copies())
        )
        return left.cogroup(right).applyInPandas(
            lambda shard, splits: search.route(shard, splits, depth), rows.schema
        )

    def _copies(self) -> DataFrame:
        """Replicate the splits per shard, in two stages so that no single task makes all copies for the root cell."""
        stride = lit(math.isqrt(self.shards))
        first_shards = self.cuts.withColumn(
            "_shard", explode(sequence(lit(0), stride - 1))
        )
        all_shards = explode(sequence(col("_shard"), lit(self.shards - 1), stride))
        return first_shards.repartition(self.tasks, "_cell", "_shard").withColumn(
            "_shard", all_shards
        )


@runs_in_tasks
@dataclass(frozen=True)
class _CellSearch:
    """Executor-side operations on the rows of one cell or shard."""

    keys: list[str]
    dimensions: int
    k: int
    differing_in: str

    @property
    def axes(self) -> list[str]:
        return [f"_at_{axis}" for axis in range(self.dimensions)]

    @property
    def gaps(self) -> list[str]:
        return [f"_gap_{axis}" for axis in range(self.dimensions)]

    def median_cuts(self, sample: pd.DataFrame, depth: int) -> pd.DataFrame:
        """Repeatedly bisect a cell along its highest-variance axis. Node ``i`` has children ``2i`` and ``2i + 1``."""
        axes = np.zeros(2**depth, dtype=np.int64)
        thresholds = np.full(2**depth, np.inf)
        points_by_node = {1: self._tie_free_positions(sample)}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                axes[node] = points.std(axis=0).argmax()
                thresholds[node] = np.median(points[:, axes[node]])
            is_above = points[:, axes[node]] >= thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_above],
                points[is_above],
            )
        return pd.DataFrame(
            {"_cell": [sample["_cell"].iloc[0]], "axes": [axes], "cuts": [thresholds]}
        )

    def route(
        self, rows: pd.DataFrame, splits: pd.DataFrame, depth: int
    ) -> pd.DataFrame:
        """Route each row to the near side of every split, and also to the far side if within its search radius."""
        rows = rows.drop(columns="_shard").assign(_cell=rows["_cell"] * 2**depth)
        if splits.empty or rows.empty:
            return rows
        axes = np.asarray(splits["axes"].iloc[0])
        thresholds = np.asarray(splits["cuts"].iloc[0])
        coords = self._tie_free_positions(rows)
        sq_radius = rows["_reach"].to_numpy()
        gaps = rows[self.gaps].to_numpy()
        row_idx = np.arange(len(rows))
        node = np.ones(len(rows), dtype=np.int64)
        for _ in range(depth):
            offset = coords[row_idx, axes[node]] - thresholds[node]
            far_gaps = gaps.copy()
            far_gaps[np.arange(len(row_idx)), axes[node]] = offset**2
            crosses_split = far_gaps.sum(axis=1) < sq_radius[row_idx]
            near_child = 2 * node + (offset >= 0)
            far_child = 2 * node + (offset < 0)
            row_idx = np.concatenate([row_idx, row_idx[crosses_split]])
            node = np.concatenate([near_child, far_child[crosses_split]])
            gaps = np.concatenate([gaps, far_gaps[crosses_split]])
        routed = rows.iloc[row_idx]
        return routed.assign(
            _cell=routed["_cell"].to_numpy() + node - 2**depth,
            **dict(zip(self.gaps, gaps.T)),
        )

    def with_reach(self, queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        """Set ``_reach`` to each query's squared distance to its k-th neighbour in the cell, or infinity if none."""
        sq_radius = np.full(len(queries), np.inf)
        if len(cell) >= self.k:
            for query_idx, _, sq_distances in self._closest(
                queries.assign(_reach=np.inf), cell
            ):
                sq_radius[query_idx] = sq_distances.max(axis=1)
        return queries.assign(_reach=sq_radius)

    def pairs(self, queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        """Return each query's ``k`` nearest candidates in the cell, limited to its search radius."""
        if queries.empty or cell.empty:
            return pd.DataFrame()
        query_idx, neighbour_idx, sq_distances = map(
            np.concatenate, zip(*self._closest(queries, cell))
        )
        row_idx, col_idx = np.nonzero(
            np.isfinite(sq_distances)
            & (
                sq_distances
                <= queries["_reach"].to_numpy()[query_idx, None] * _TOLERANCE_FACTOR
            )
        )
        return pd.DataFrame(
            {key: queries[key].to_numpy()[query_idx[row_idx]] for key in self.keys}
            | {
                f"other_{key}": cell[key].to_numpy()[neighbour_idx[row_idx, col_idx]]
                for key in self.keys
            }
            | {"distance": np.sqrt(sq_distances[row_idx, col_idx])}
        )

    def _closest(
        self, queries: pd.DataFrame, cell: pd.DataFrame
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query indices, ``k`` neighbour indices, squared distances) for queries with a candidate in range."""
        candidate_coords = cell[self.axes].to_numpy()
        query_coords = queries[self.axes].to_numpy()
        candidate_group, groups = pd.factorize(cell[self.differing_in])
        query_group = groups.get_indexer(queries[self.differing_in])
        sq_radius = queries["_reach"].to_numpy()
        centroid = candidate_coords.mean(axis=0)
        centred_candidates = candidate_coords - centroid
        for start in range(0, len(queries), _COMPARISON_BATCH_SIZE):
            query_idx = np.arange(
                start, min(start + _COMPARISON_BATCH_SIZE, len(queries))
            )
            centred_queries = query_coords[query_idx] - centroid
            # The matrix product only ranks the candidates; the returned distances are computed directly.
            scores = centred_queries @ (-2 * centred_candidates.T) + (
                centred_candidates**2
            ).sum(axis=1)
            scores[query_group[query_idx, None] == candidate_group] = np.inf
            in_radius = (
                scores.min(axis=1)
                + (centred_queries**2).sum(axis=1) / _TOLERANCE_FACTOR
                <= sq_radius[query_idx] * _TOLERANCE_FACTOR
            )
            query_idx = query_idx[in_radius]
            scores = scores[in_radius]
            neighbour_idx = np.argpartition(scores, min(self.k, len(cell)) - 1, axis=1)[
                :, : self.k
            ]
            sq_distances = (
                (query_coords[query_idx, None] - candidate_coords[neighbour_idx]) ** 2
            ).sum(axis=2)
            yield query_idx, neighbour_idx, np.where(
                query_group[query_idx, None] == candidate_group[neighbour_idx],
                np.inf,
                sq_distances,
            )

    def _tie_free_positions(self, rows: pd.DataFrame) -> np.ndarray:
        """Add a tiny deterministic jitter to the coordinates so that splits can separate duplicate points."""
        coords = rows[self.axes].to_numpy()
        return coords + _TIE_BREAK * (1 + np.abs(coords)) * rows[["_noise"]].to_numpy()


def _unit_hash(keys: Sequence[str], seed: str) -> Column:
    return xxhash64(lit(seed), *keys) / 2.0**64 + 0.5
