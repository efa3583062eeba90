"""Test that substring deduplication matches a brute-force sliding-window lookup, regardless of partitioning."""

import hashlib
import random
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest

from gaugeboard.llm import queries, substrings
from gaugeboard.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_documents,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(rows, window_size):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            min_doc_id_by_window.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    for doc_id, words in tokenized:
        starts = range(len(words) - window_size + 1 if doc_id is not None else 0)
        removed_positions = {
            n + k
            for n in starts
            if min_doc_id_by_window[tuple(words[n : n + window_size])] < doc_id
            for k in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), b" ".join(
            w for n, w in enumerate(words) if n not in removed_positions
        ).decode()


def test_matches_brute_force_on_repeated_passages_duplicates_and_edge_cases(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(substrings, "SALTS_PER_MERGE", 8)
    passage = prose("passage", 60)
    long_text = prose("long", 30_000)
    rows = [
        (n, f"{prose(n, n)}\n{passage}\t {prose(-n, 7)}") for n in range(100, 0, -1)
    ]
    rows += [
        (200, long_text),
        (-200, replace_words(long_text, [0, 49, 100, 151, 20_000])),
        (201, "ha " * 5000),
        (202, "ha " * 50),
    ]
    rows += [(199, "ha " * 70 + "ho"), (205, "ha " * 5000)]
    rows += [
        (203, " ".join(passage.split()[:49])),
        (204, f"{prose(204, 55)} " * 2),
        (None, passage),
        *make_edge_case_documents(),
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert_same_rows(result.drop("removed"), brute_force_substring_dedup(rows, 50))
    spans = {row.doc_id: row.removed for row in result.collect()}
    assert spans[7] == [(7, 67)] and spans[200] == [
        (50, 100),
        (101, 151),
        (152, 20_000),
        (20_001, 30_000),
    ]


@pytest.mark.parametrize("window", [1, 7, 12])
def test_handles_minimiser_ties_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (n // 2, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(60)
    ]
    result = remove_repeated_passages(documents(spark, rows), window)
    assert_same_rows(result.drop("removed"), brute_force_substring_dedup(rows, window))


def test_boilerplate_line_does_not_skew_buckets(spark):
    rows = [
        (n, f"{prose(n, 40)} {prose('line', 45)} {prose(-n - 1, 40)}")
        for n in range(300)
    ]
    frequent_phrases, n_words = substrings._find_frequent_phrases(
        documents(spark, rows), 5
    )
    ids, texts = zip(*rows)
    batch = pa.record_batch({"text": texts, "_row_id": ids, "_row_hash": ids})
    bucket_sizes = Counter(
        substrings._split_minimiser_runs(
            batch, 50, 5, pd.Index(frequent_phrases), bytes
        )["minimiser"].to_pylist()
    )
    assert n_words == 300 * 125 and max(bucket_sizes.values()) < 10


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_blank_texts(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)).drop("removed"),
        brute_force_substring_dedup(rows, 50),
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = list(
        brute_force_substring_dedup(
            read_sample_rows(sample_dir, "documents", "doc_id", "text"), 50
        )
    )
    expected_hashed = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.substring_dedup(spark, sample_dir), expected_hashed)
