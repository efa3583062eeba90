"""Test WAND against exhaustive scoring, and check that injected leaks are detected and clean documents are kept."""

import math
from collections import Counter

import numpy as np
import pytest

from gaugeboard.llm import queries, wand
from gaugeboard.llm.decontamination import find_leaks, drop_contaminated
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, table

ITEMS_SCHEMA = "item_id LONG, question STRING, answer STRING"


def brute_force_bm25_scores(entries, search_queries):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean([*map(len, entries)])
    idf = [
        math.log(1 + (len(entries) - count + 0.5) / (count + 0.5))
        for count in range(len(entries) + 1)
    ]
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        weights = {
            term: idf[doc_freq[term]] * tf * 2.2 / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        capped_self_score = min(sum(weights.values()), 16 * idf[1])
        for query_id, query in enumerate(search_queries):
            yield (query_id, entry_id), sum(
                weights.get(term, 0) for term in set(query)
            ) / capped_self_score


@pytest.mark.parametrize(
    "block, min_score", [(1, 0.3), (4, 0.05), (4, 0.61), (16, 0.3), (16, 0.999)]
)
def test_search_matches_exhaustive_scoring(monkeypatch, block, min_score):
    monkeypatch.setattr(wand, "BLOCK_POSTINGS", block)
    rng = np.random.default_rng(block)
    entries = [rng.zipf(1.3, rng.integers(1, 40)) % 150 for _ in range(250)]
    search_queries = [
        rng.zipf(1.3, rng.integers(0, 60)) % 170 for _ in range(60)
    ] + entries[:5]
    index = wand.Bm25Index(
        np.repeat(range(250), [*map(len, entries)]), np.concatenate(entries)
    )
    term_ids = index.term_ids(np.concatenate(search_queries))
    hits = index.search(
        np.repeat(range(65), [*map(len, search_queries)])[term_ids >= 0],
        term_ids[term_ids >= 0],
        min_score,
    )
    expected = {
        pair: score
        for pair, score in brute_force_bm25_scores(entries, search_queries)
        if score >= min_score
    }
    assert len(hits) == len(expected) >= 5
    assert dict(zip(zip(hits["query"], hits["entry"]), hits["score"])) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 8000])
def test_detects_injected_items_and_keeps_clean_documents(spark, shard_bytes):
    items = [(n, prose(f"q{n}", 30), prose(f"a{n}", 3)) for n in range(40)]
    items += [
        (40, prose("essay", 900), None),
        (41, "too short", "yes"),
        (42, None, None),
        items[1],
    ]
    question, answer = items[1][1:]
    contaminated = [
        (n, f"{prose(n, n)} {question} {answer} {prose(-n, 150)}")
        for n in range(0, 140, 7)
    ]
    contaminated += [
        (200, f"{question.upper().replace(' ', ', ')}?"),
        (201, f"{prose(201, 50_000)} {replace_words(question, [9, 19])} {answer}"),
        (202, " ".join(items[40][1].split()[500:515])),
        (203, f"{items[3][1]} {prose(203, 300)} {items[2][1]}"),
    ]
    clean = [
        (300, " ".join(reversed(question.split()))),
        (301, f"too short yes {answer} {question[:40]}"),
    ]
    clean += [(n, prose(n, 400)) for n in range(302, 330)] + make_edge_case_documents()
    docs_df = documents(spark, contaminated + clean)
    benchmark_df = with_conflicting_columns(table(spark, ITEMS_SCHEMA, items))

    leaks_by_doc = {
        doc_id: leaks
        for doc_id, leaks in find_leaks(
            docs_df, benchmark_df, shard_bytes=shard_bytes
        ).collect()
        if leaks
    }
    assert set(leaks_by_doc) == {doc_id for doc_id, _ in contaminated}
    summary = {
        doc_id: [(leak.item_id, *leak[2:4]) for leak in leaks]
        for doc_id, leaks in leaks_by_doc.items()
    }
    assert summary[0] == summary[63] == [(1, 1.0, 1.0)] and summary[200] == [
        (1, 1.0, 0.0)
    ]
    assert summary[201] == [(1, 28 / 30, 1.0)] and summary[202] == [
        (40, 15 / 900, None)
    ]
    assert [leak.item_id for leak in leaks_by_doc[203]] == [2, 3] and leaks_by_doc[201][
        0
    ].first_word > 49_800

    decontaminated_df = drop_contaminated(
        docs_df, benchmark_df, shard_bytes=shard_bytes
    )
    assert decontaminated_df.dtypes == docs_df.dtypes and Counter(
        row[:2] for row in decontaminated_df.collect()
    ) == Counter(clean)


@pytest.mark.parametrize("items", [[], [(None, None, "")]])
def test_handles_empty_tables(spark, items):
    benchmark_df = table(spark, ITEMS_SCHEMA, items)
    assert drop_contaminated(
        documents(spark, make_edge_case_documents()), benchmark_df
    ).count() == len(make_edge_case_documents())
    assert find_leaks(documents(spark, []), benchmark_df.drop("answer")).collect() == []


def test_query_finds_sample_leaks_without_shuffle(spark, sample_dir):
    items = [text for (text,) in read_sample_rows(sample_dir, "benchmark", "text")]
    doc_rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    result = queries.benchmark_leaks(spark, sample_dir)
    expected = {
        doc_id
        for doc_id, text in doc_rows
        if any(" ".join(item.split()) in " ".join(text.split()) for item in items)
    }
    assert (
        expected
        and {row.doc_id for row in result.collect() if row.contaminated} == expected
    )
    assert "Exchange" not in get_physical_plan(result)
