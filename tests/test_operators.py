"""Tests that the generic operators match brute-force results and distribute skewed keys across tasks."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, repeat, spark_partition_id

from gaugeboard.operators import neighbours, quantiles
from gaugeboard.operators.clustering import fit_kmeans
from gaugeboard.operators.components import connected_components
from gaugeboard.operators.joins import LookupTable, as_of_join, salted_join
from gaugeboard.operators.linear_system import solve_fixed_point
from gaugeboard.operators.neighbours import find_nearest_neighbours
from gaugeboard.operators.ordering import (
    RunningAggregate,
    with_global_row_number,
    with_running_aggregates,
)
from gaugeboard.operators.quantiles import exact_quantiles
from gaugeboard.operators.regression import area_under_roc, fit_linear, fit_logistic
from gaugeboard.operators.scaling import squared_mahalanobis
from gaugeboard.session import (
    MIN_PARTITIONS,
    get_broadcast_threshold,
    rebind_to_session,
    create_iterative_session,
    scoped_settings,
)
from tests.brute_force import compute_connected_components, compute_knn_distances
from tests.support import (
    assert_same_rows,
    max_stages_per_job,
    get_physical_plan,
    recorded_jobs,
    collect_rows,
    table,
    max_tasks_per_stage,
)


@pytest.fixture
def chance():
    return random.Random(7)


def largest_partition_fraction(df):
    partition_ids = df.select(spark_partition_id().alias("task"))
    sizes = [size for _, size in partition_ids.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


def test_global_row_numbers_are_consecutive_across_partitions(spark, at_scale, chance):
    rows = [(chance.choice([5, 5, chance.randrange(50)]), f"{n}") for n in range(500)]
    numbered = with_global_row_number(
        table(spark, "a INT, b STRING", rows), [desc("a"), "b"], "position"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_same_rows(
        numbered,
        [(row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)],
    )


@pytest.mark.parametrize("block_size", [None, 7])
def test_running_aggregates_match_window_functions(spark, at_scale, chance, block_size):
    rows = [
        (chance.choice(["hot", "hot", "cold", None]), n, chance.choice([None, n % 13]))
        for n in range(400)
    ]
    df = table(spark, "key STRING, n INT, value BIGINT", rows)
    value = col("value")
    window = Window.partitionBy("key")
    result = with_running_aggregates(
        df,
        ["key"],
        ["n"],
        block_size and floor(col("n") / block_size),
        total=RunningAggregate(F.sum, value),
        highest=RunningAggregate(F.max, value),
        whole=RunningAggregate(F.sum, value, whole_group=True),
    )
    window_exprs = [
        F.sum(value).over(window.orderBy("n")),
        F.max(value).over(window.orderBy("n")),
        F.sum(value).over(window),
    ]
    assert_same_rows(result, collect_rows(df.select("*", *window_exprs)))


def test_quantiles_match_numpy(spark, at_scale, chance):
    groups = {
        "hot": [chance.gauss(0, 1) for _ in range(60_000)],
        "narrow": [1e9 + chance.randrange(900) / 1000 for _ in range(2000)],
        "just bracketed": [chance.expovariate(1) for _ in range(1000)],
        "two levels": [0.0, 10.0] * 1000,
        "mostly stuck": [0.0] * 5000 + [-1.0, 7.0] * 50,
        None: [float(n) for n in range(1200)],
        "pair": [1.0, 2.0],
        "single": [-3.0],
    }
    probabilities = {
        "p99": 0.99,
        "low": 0.0,
        "p01": 0.01,
        "p50": 0.5,
        "near": 0.503,
        "high": 1.0,
    }
    df = table(
        spark,
        "key STRING, v DOUBLE",
        [(key, value) for key, group in groups.items() for value in group],
    )
    expected = [
        (key, len(group), *np.quantile(group, list(probabilities.values())).tolist())
        for key, group in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df.repartition(20), ["key"], "v", probabilities),
        expected,
        tolerance=1e-12,
    )


@pytest.mark.parametrize("share", [0.1, 0.9])
def test_quantile_outside_bracket_raises(spark, monkeypatch, share):
    original_coarsened = quantiles._coarsened
    monkeypatch.setattr(
        quantiles,
        "_coarsened",
        lambda df, groups, value, _: original_coarsened(df, groups, value, [0.5]),
    )
    with pytest.raises(Exception, match="outside its bracket"):
        exact_quantiles(
            spark.range(5000).selectExpr("1 AS key", "id"), ["key"], "id", {"q": share}
        ).collect()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_preserves_result_and_distributes_duplicate_rows(
    spark, at_scale, chance, how
):
    keys = [1] * 3000 + [None] * 50 + [chance.randrange(2, 60) for _ in range(1000)]
    chance.shuffle(keys)
    facts = table(spark, "key INT", zip(keys))
    lookup = table(
        spark, "key BIGINT, name STRING", [(key, f"k{key}") for key in range(50)]
    )
    joined = salted_join(facts, lookup, ["key"], how)
    assert_same_rows(joined, collect_rows(facts.join(lookup, "key", how)))
    assert (
        largest_partition_fraction(joined)
        < 0.5
        < largest_partition_fraction(facts.join(lookup, "key", how))
    )


def test_lookup_is_broadcast_only_when_measured_size_fits_threshold(spark):
    facts = table(spark, "key INT", [(1,), (2,)])
    lookup = LookupTable(
        spark.range(2).select(
            col("id").alias("key"), repeat(lit("x"), 5000).alias("text")
        ),
        ["key"],
    )
    for threshold, is_salted in (("16k", False), ("8k", True)):
        with scoped_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            joined = lookup.attach(facts)
            assert ("_salt" in get_physical_plan(joined)) == is_salted
            assert collect_rows(joined) == [(1, "x" * 5000)]


def test_as_of_join_finds_latest_state_within_tolerance(spark, at_scale, chance):
    events = [
        (chance.choice(["a", "b", None]), chance.randrange(-200, 200), n)
        for n in range(500)
    ] + [("a", None, -1)]
    states = {
        (chance.choice(["a", None]), chance.randrange(-200, 200)): chance.choice(
            [None, n]
        )
        for n in range(120)
    }

    def get_latest_state(key, time):
        candidate_times = [
            t
            for k, t in states
            if key is not None and time is not None and k == key and 0 <= time - t <= 3
        ]
        return states[key, max(candidate_times)] if candidate_times else None

    joined = as_of_join(
        table(spark, "key STRING, time BIGINT, n INT", events),
        table(
            spark,
            "key STRING, time BIGINT, state INT",
            [(*key, state) for key, state in states.items()],
        ),
        ["key"],
        "time",
        tolerance=3,
    )
    assert_same_rows(
        joined, [(key, time, n, get_latest_state(key, time)) for key, time, n in events]
    )


def test_iterative_session_inherits_config_without_modifying_parent(spark, at_scale):
    original_conf = spark.conf.getAll
    iterative_session = create_iterative_session(spark, 3)
    counts = (
        rebind_to_session(iterative_session, spark.range(10))
        .groupBy((col("id") % 2).alias("parity"))
        .count()
    )
    assert (
        counts.rdd.getNumPartitions() == 3
        and "AdaptiveSparkPlan" not in get_physical_plan(counts)
    )
    assert (
        get_broadcast_threshold(iterative_session) == -1
        and spark.conf.getAll == original_conf
    )

    rebound_counts = rebind_to_session(spark, counts)
    assert (
        rebound_counts.sparkSession is spark
        and "AdaptiveSparkPlan" in get_physical_plan(rebound_counts)
    )
    assert_same_rows(rebound_counts, [(0, 5), (1, 5)])
    assert spark.catalog.listTables("global_temp", "gaugeboard_*") == []


def test_connected_components_of_long_path_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(n, 1050) for n in range(1000, 1100)]
        + [(2000, 2000), (1, 0), (1, 0)]
    )
    assert_same_rows(
        connected_components(table(spark, "a INT, b INT", edges)),
        compute_connected_components(edges),
    )


def test_fixed_point_with_hub_and_cycle_matches_direct_solution(
    spark, at_scale, chance
):
    size = 60
    matrix = np.zeros((size, size))
    matrix[1:, 0] = 0.9 / (size - 1)
    for node in range(40, size):
        matrix[40 + (node + 1) % 20, node] = 0.7
    base = [chance.uniform(-1, 1) for _ in range(size)]
    nodes = table(
        spark,
        "node INT, base DOUBLE, slack DOUBLE",
        [(node, base[node], 1.0) for node in range(size)],
    )
    weights = [
        (int(source), int(target), matrix[target, source])
        for target, source in zip(*matrix.nonzero())
    ]
    edges = table(spark, "source INT, target INT, weight DOUBLE", weights)
    solution = solve_fixed_point(nodes, edges, links_per_task=40)
    expected = np.linalg.solve(np.eye(size) - matrix, base)
    assert [value for _, value in sorted(collect_rows(solution))] == pytest.approx(
        expected, abs=1e-8
    )


def test_fixed_point_caps_tasks_at_core_count_for_small_graph(spark):
    cores = max(spark.sparkContext.defaultParallelism, MIN_PARTITIONS)
    node_ids = spark.range(4 * cores)
    nodes = node_ids.selectExpr("id AS node", "1D AS base", "1D AS slack")
    edges = node_ids.selectExpr(
        "id AS source", f"(id + 1) % {4 * cores} AS target", "0.5D AS weight"
    )
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": 4 * cores}
    ), recorded_jobs(spark) as jobs:
        solution = solve_fixed_point(
            nodes.coalesce(1), edges.coalesce(1), links_per_task=1
        )
    assert max_tasks_per_stage(spark, jobs) <= cores
    assert_same_rows(solution, [(node, 2.0) for node in range(4 * cores)])


@pytest.mark.parametrize("hub_links", [0, 30])
def test_fixed_point_truncates_lineage_between_iterations(spark, hub_links):
    size = 32
    matrix = np.diag([0.5] * (size - 2) + [0.0], -1)
    matrix[1 : hub_links + 1, 0] = 0.03
    nodes = table(
        spark,
        "node INT, base DOUBLE, slack DOUBLE",
        [(node, 1.0, 1.0) for node in range(size)],
    )
    weights = [
        (int(source), int(target), matrix[target, source])
        for target, source in zip(*matrix.nonzero())
    ]
    with recorded_jobs(spark) as jobs:
        solution = solve_fixed_point(
            nodes, table(spark, "source INT, target INT, weight DOUBLE", weights)
        )
    assert max_stages_per_job(spark, jobs) <= 3
    assert_same_rows(
        solution,
        enumerate(np.linalg.solve(np.eye(size) - matrix, np.ones(size)).tolist()),
        1e-8,
    )


@pytest.mark.parametrize("cuts_per_tier", [9, 2])
def test_knn_is_exact_with_many_duplicate_points(spark, chance, cuts_per_tier):
    def generate_coords(n):
        return (
            [1.0, 1.0, 1.0]
            if n % 3 == 0
            else [chance.gauss(0, 1), chance.randrange(3), 50.0 * (n == 1)]
        )

    coords_by_key = {
        (n, "common" if n % 2 else f"name{n}"): generate_coords(n) for n in range(600)
    }
    schema = "id INT, name STRING, x DOUBLE, y DOUBLE, z DOUBLE"
    points = table(
        spark, schema, [(*key, *coords) for key, coords in coords_by_key.items()]
    )
    result = find_nearest_neighbours(
        points, ["id", "name"], ["x", "y", "z"], 4, "name", 20, cuts_per_tier
    ).collect()
    for row in result:
        assert row.name != row.other_name
        assert row.distance == pytest.approx(
            math.dist(
                coords_by_key[row.id, row.name],
                coords_by_key[row.other_id, row.other_name],
            )
        )
    assert len({(row.id, row.other_id) for row in result}) == len(result)
    assert_same_rows(
        [(row.id, row.name, row.place, row.distance) for row in result],
        compute_knn_distances(coords_by_key, 4),
        1e-7,
    )


def test_knn_is_exact_with_multiple_same_name_clusters(spark, chance):
    coords_by_key = {
        (n, f"name{n if n % 10 == 0 else n % 3}"): [
            chance.gauss(n % 3, 0.3),
            chance.random(),
        ]
        for n in range(200)
    }
    points = table(
        spark,
        "id INT, name STRING, x DOUBLE, y DOUBLE",
        [(*key, *coords) for key, coords in coords_by_key.items()],
    )
    result = find_nearest_neighbours(
        points, ["id", "name"], ["x", "y"], 4, "name", cell_rows=20
    )
    assert_same_rows(
        result.select("id", "name", "place", "distance"),
        compute_knn_distances(coords_by_key, 4),
        1e-7,
    )


def test_knn_cell_visits_per_row_stay_bounded_as_same_name_cluster_grows(
    spark, monkeypatch
):
    visit_counts = []
    original_pairs = neighbours._CellPartitioning.pairs
    monkeypatch.setattr(
        neighbours._CellPartitioning,
        "pairs",
        lambda *args: visit_counts.append(args[1].count()) or original_pairs(*args),
    )
    visits_per_row = []
    for size in (4000, 16_000):
        coord_exprs = [
            f"randn({axis}) * if(id % 2 = 0, 1e-3, 1) AS x{axis}" for axis in (1, 99)
        ]
        points = spark.range(size).selectExpr(
            "id", "if(id % 2 = 0, 0, id) AS name", *coord_exprs
        )
        find_nearest_neighbours(
            points, ["id", "name"], ["x1", "x99"], 5, "name", cell_rows=128
        )
        visits_per_row.append(sum(visit_counts) / size)
        visit_counts.clear()
    assert visits_per_row[1] < 1.5 * visits_per_row[0] < 5


def test_knn_on_lattice_routed_across_multiple_shards(spark):
    side = 150
    lattice = spark.range(side * side).selectExpr(
        "id", f"id % {side} AS x", f"id DIV {side} AS y"
    )
    result = find_nearest_neighbours(lattice, ["id"], ["x", "y"], 4, "id")
    assert result.count() == 4 * side * side
    assert result.filter("distance = 1").count() == 4 * side * (side - 1)


def test_knn_returns_all_candidates_when_fewer_than_k(spark):
    points = table(spark, "id INT, name STRING", [(1, "a"), (2, "a"), (3, "b")])
    result = find_nearest_neighbours(points, ["id", "name"], [], 5, "name")
    assert_same_rows(
        result.select("id", "other_id", "distance"),
        [(1, 3, 0.0), (2, 3, 0.0), (3, 1, 0.0), (3, 2, 0.0)],
    )


@pytest.mark.parametrize("different_rows", [1, 2, 4, 5])
def test_kmeans_populates_clusters_despite_empty_initial_bands(spark, different_rows):
    df = table(
        spark,
        "x DOUBLE, y DOUBLE",
        [(0.1, 0.0)] * 200 + [(0.1, float(n * n)) for n in range(different_rows)],
    )
    assigned = fit_kmeans(df, ["x", "y"], 4, band_by="x").assign(df, "cluster")
    assert {row.cluster for row in assigned.collect()} == set(
        range(min(different_rows, 4))
    )


def test_kmeans_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        fit_kmeans(
            spark.range(200).selectExpr("pow(id, 4) AS x"),
            ["x"],
            4,
            band_by="x",
            max_steps=2,
        )


def test_feature_clipping_is_configured_per_model(spark):
    df = spark.range(100).selectExpr("id % 2 AS x")
    models = [
        fit_linear(df, ["x"], col("x"), ridge=0.0, max_deviations=limit)
        for limit in (3.0, None)
    ]
    outlier_predictions = (
        spark.range(1)
        .selectExpr("50 AS x")
        .select(*(model.prediction() for model in models))
    )
    assert_same_rows(outlier_predictions, [(2.0, 50.0)])


def test_mahalanobis_ignores_zero_variance_directions(spark, chance):
    pairs = [(chance.gauss(0, 1), chance.gauss(0, 1e-4)) for _ in range(50)]
    df = table(
        spark,
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE",
        [(a, b, 3 * a, 0.1) for a, b in pairs],
    )
    centred = np.array(pairs) - np.mean(pairs, axis=0)
    expected = np.einsum(
        "ij,jk,ik->i", centred, np.linalg.inv(np.cov(centred.T, bias=True)), centred
    )
    assert [
        row[0] for row in df.select(squared_mahalanobis(df, df.columns)).collect()
    ] == pytest.approx(expected)


def test_area_under_roc_counts_ties_as_half(spark, at_scale, chance):
    scored = [
        (float(chance.randrange(8) + 2 * label), label)
        for label in chance.choices([True, False], k=90)
    ]
    pairs = itertools.product(
        [s for s, label in scored if label], [s for s, label in scored if not label]
    )
    expected = np.mean(
        [
            (positive > negative) + (positive == negative) / 2
            for positive, negative in pairs
        ]
    )
    df = table(spark, "score DOUBLE, label BOOLEAN", scored)
    assert area_under_roc(df, "score", "label") == pytest.approx(expected)


def test_models_predict_constant_for_constant_labels_or_empty_input(spark):
    df = table(spark, "x DOUBLE, y DOUBLE", [(1.0, 3.0), (2.0, 3.0)])
    assert df.select(fit_linear(df, ["x"], col("y")).prediction()).first()[0] == 3.0
    assert (
        df.select(fit_linear(df.limit(0), ["x"], col("y")).prediction()).first()[0]
        == 0.0
    )
    assert df.select(fit_logistic(df, ["x"], col("y") > 0).prediction()).first()[
        0
    ] == pytest.approx(0.75)
