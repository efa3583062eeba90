"""Test the Jaccard join against a brute-force all-pairs comparison, including groups that span many tiles."""

import random
from collections import Counter
from itertools import combinations

import pytest

from gaugeboard.llm import queries, similarity
from gaugeboard.llm.similarity import JaccardJoin, SimilarityConfig
from gaugeboard.llm.stars import find_roots
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_documents,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows, table


def find_similar_pairs(rows):
    tokenized = [(text or "").lower().encode().split() for _, text in rows]
    ngram_sets = [
        {hash((*words[n : n + 5],)) for n in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    for (a, left), (b, right) in combinations(enumerate(ngram_sets), 2):
        if 0.8 <= len(left) / len(right) <= 1.25 and not left.isdisjoint(right):
            if (jaccard := len(left & right) / len(left | right)) >= 0.8:
                yield a, b, jaccard


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def brute_force_clusters(rows):
    edges = list(find_similar_pairs(rows))
    components = find_components(range(len(rows)), edges)
    degrees = Counter(node for edge in edges for node in edge[:2])
    cluster_ids = {
        n: min({rows[member][0] for member in component} - {None}, default=None)
        for n, component in components.items()
    }
    return [(doc_id, cluster_ids[n], degrees[n]) for n, (doc_id, _) in enumerate(rows)]


def test_matches_brute_force_on_large_cluster_chain_duplicates_and_edge_cases(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(similarity, "BLOCK_NGRAMS", 15_000)
    rng = random.Random(5)
    base_text = prose("base", 150)
    chain_text = prose("chain", 200)
    rows = [
        (n, replace_words(base_text, rng.sample(range(150), n % 4), f"w{n}"))
        for n in range(120)
    ]
    rows += [
        (200 + n * 7 % 19, replace_words(chain_text, range(0, 10 * n, 10)))
        for n in range(19)
    ]
    rows += [
        (300, "Short  one"),
        (301, "short one"),
        (302, "short two"),
        (None, base_text.upper()),
        *make_edge_case_documents(),
    ]
    rows += [
        (400, prose("long", 40_000)),
        (401, replace_words(prose("long", 40_000), range(0, 40_000, 60))),
    ]
    join = JaccardJoin(documents(spark, rows))
    expected = brute_force_clusters(rows)
    assert_same_rows(join.classes(), expected)
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.dtypes == join.documents.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {row[1] for row in expected}
    ) + Counter([9050])


def test_deduplication_bounds_tile_replication_for_large_clusters(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_NGRAMS", 15_000)
    original_tiles = JaccardJoin._tiles
    assignment_counts = []

    def spy_on_tiles(join, assignments_df):
        assignment_counts.append(
            assignments_df.selectExpr("sum(size(others))").first()[0]
        )
        return original_tiles(join, assignments_df)

    monkeypatch.setattr(JaccardJoin, "_tiles", spy_on_tiles)
    rows = [
        (n, replace_words(prose("base", 150), [n % 150], f"w{n}")) for n in range(1000)
    ]
    assert [
        row.doc_id
        for row in JaccardJoin(documents(spark, rows)).deduplicated().collect()
    ] == [0]
    assert sum(assignment_counts) < 4 * len(rows)


def test_includes_pairs_at_threshold_and_excludes_pairs_just_below(spark):
    rows = [
        (100 * n + n_trimmed, prose(n, 104 - n_trimmed))
        for n in range(30)
        for n_trimmed in (0, 20, 21)
    ]
    expected = [
        (rows[a][0], rows[b][0], jaccard) for a, b, jaccard in find_similar_pairs(rows)
    ]
    assert Counter(pair[2] for pair in expected) == {0.8: 30, 79 / 80: 30}
    assert_same_rows(JaccardJoin(documents(spark, rows)).pairs(), expected)


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9999), (0.5, 0.95), (1.0, 0.99)])
def test_lsh_banding_meets_target_recall(threshold, recall):
    n_bands, rows_per_band = SimilarityConfig(
        threshold=threshold, recall=recall
    ).banding()
    assert (
        n_bands * rows_per_band <= 192
        and 1 - (1 - threshold**rows_per_band) ** n_bands >= recall
    )


def test_rejects_unreachable_recall_and_handles_empty_table(spark):
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.01).banding()
    join = JaccardJoin(documents(spark, []))
    assert join.classes().collect() == []


def test_finds_roots_of_long_chain_and_random_graph(spark):
    rng = random.Random(2)
    chain_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *(rng.sample(range(200, 500), 2) for _ in range(200)),
    ]
    roots = find_roots(
        table(
            spark, "node LONG, parent LONG", [(max(edge), min(edge)) for edge in edges]
        )
    )
    components = find_components(range(500), edges)
    assert_same_rows(
        roots,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_clusters(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.near_duplicate_clusters(spark, sample_dir), expected)
