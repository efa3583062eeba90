"""Test source mixing: weighted and capped targets, exponentially tilted sampling rates, and copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from gaugeboard.llm import queries
from gaugeboard.llm.mixing import (
    ROUNDING_TOLERANCE,
    SourceMix,
    named_weights,
    cyclic_weights,
)
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_rows, table


def make_sizes_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "doc_id LONG, source STRING, size LONG", rows)
    )


def expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        size_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        if not (
            capped_sources := [
                source
                for source in weights
                if weights[source] * size_per_weight > 2 * source_sizes[source]
            ]
        ):
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(decisions, source_by_doc):
    rows_by_source = defaultdict(list)
    for row in decisions:
        rows_by_source[source_by_doc[row.doc_id]].append(row)
    targets = expected_targets(
        {
            source: sum(row.size for row in rows)
            for source, rows in rows_by_source.items()
        }
    )
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert all(
            row.target == pytest.approx(targets[source]) and 0 <= row.copies <= 2
            for row in rows
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
    return rows_by_source


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(spark, at_scale):
    rng = random.Random(3)
    sources = ["hot"] * 9 + ["a", "B", "", None, "￿", "😀"]
    rows = [
        (n, rng.choice(sources), int(rng.lognormvariate(5, 1.3))) for n in range(1500)
    ]
    rows += [(-1, "void", 0), (-2, "void", None), (None, "single", 10**5)]
    sizes_df = make_sizes_df(spark, rows)
    decisions = (
        SourceMix(sizes_df, cyclic_weights((5, 2, 1)), 1.5, 2)
        .decisions(sizes_df)
        .collect()
    )
    for group in assert_meets_targets(
        decisions, {row[0]: row[1] for row in rows}
    ).values():
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            group[0].target, rel=1e-5
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in group
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in group
            if row.size and 1e-200 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert [row.copies for row in decisions if row.doc_id in (-1, -2)] == [1, 1]


def test_short_documents_offset_rounding_error_from_long_document_at_cutoff(spark):
    # Each source's short documents total more words than one long document, so it can always get close to its target.
    lengths = [4000] * 8 + [20 + n % 40 for n in range(200)]
    rows = [
        (1000 * source + n, f"s{source}", size)
        for source in range(6)
        for n, size in enumerate(lengths)
    ]
    sizes_df = make_sizes_df(spark, rows)
    decisions = (
        SourceMix(sizes_df, cyclic_weights([1]), 1.35, 2).decisions(sizes_df).collect()
    )
    sampled_sizes = Counter()
    for row in decisions:
        sampled_sizes[row.doc_id // 1000] += row.size * row.copies
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
    assert list(sampled_sizes.values()) == pytest.approx(
        [1.35 * sum(lengths)] * 6, rel=ROUNDING_TOLERANCE
    )


def test_apply_replicates_rows_and_drops_unweighted_sources(spark):
    rows = [(1, "a", 10), (1, "a", 10), (2, "b", 20), (3, "c", 20), (4, None, 20)]
    sizes_df = make_sizes_df(spark, rows)
    mixed_df = SourceMix(sizes_df, named_weights({"a": 3, "b": 1})).apply(
        sizes_df, col("size")
    )
    assert mixed_df.dtypes == sizes_df.dtypes
    assert Counter(row[:3] for row in mixed_df.collect()) == {rows[0]: 6, rows[2]: 1}


def test_handles_empty_table(spark):
    sizes_df = make_sizes_df(spark, [])
    assert SourceMix(sizes_df, cyclic_weights([1])).decisions(sizes_df).collect() == []


def test_query_is_deterministic_and_uses_no_python_udfs(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir)
    doc_rows = read_sample_rows(sample_dir, "documents", "doc_id", "source", "text")
    assert_meets_targets(result.collect(), {row[0]: row[1] for row in doc_rows})
    assert_same_rows(
        result.select("doc_id", "size"),
        [(doc_id, len(text.encode().split())) for doc_id, _, text in doc_rows],
    )
    assert_same_rows(queries.source_mix(spark, sample_dir), collect_rows(result))
    assert "Python" not in get_physical_plan(result)
