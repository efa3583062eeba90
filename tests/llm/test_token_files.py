"""Tests that token files match the tokenizer's output for each full document, ordered by document ID."""

import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugeboard.llm import queries
from gaugeboard.llm.token_files import Vocabulary, read_token_files, write_token_files
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows

EDGE_CASE_TOKENIZER_TEXTS = [
    "It's <|endoftext|>x  'll",
    "ΟΔΟΣ Σ ́a J̌ İ",
    "a b\u0085c 12 ３４",
    "  　",
]
EDGE_CASE_TOKENIZER_TEXTS += [
    ".a..b's,'. 1.5 é, <|endoftext|>.",
    "ends in a",
    ", starts",
    "a \x01 b\x01",
]


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name, end_id, by_word",
    [
        ("word_bpe_49k.json", 2, True),
        ("word_bpe_49k.json", 70_000, False),
        ("byte_bpe_50k.json", 50_256, False),
    ],
)
def test_round_trip(spark, tmp_path, name, end_id, by_word):
    rows = [
        *((5 - n, prose(n, 40 * n)) for n in range(30)),
        *enumerate(EDGE_CASE_TOKENIZER_TEXTS, 100),
        *make_edge_case_documents(),
    ]
    output_dir = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    write_token_files(
        documents(spark, rows),
        output_dir,
        Vocabulary(vocabulary_path(name), end_id, by_word),
    )

    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in actual) == Counter(
        expected
    )
    assert [row.doc_id for row in actual] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None, None]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]

    shards = sorted((tmp_path / "tokens").glob("*.tokens"))
    all_tokens = np.concatenate(
        [np.memmap(shard, "<u4" if end_id > 65_535 else "<u2", "r") for shard in shards]
    )
    assert len(shards) > 1 and all_tokens.tolist() == [
        token for row in actual for token in row.token_ids
    ]


def test_empty_table_existing_directory_and_truncated_shard(spark, tmp_path):
    vocabulary = Vocabulary(vocabulary_path("word_bpe_49k.json"), 2, True)
    write_token_files(documents(spark, []), str(tmp_path / "empty"), vocabulary)
    assert read_token_files(spark, str(tmp_path / "empty")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path / "empty"), vocabulary)

    write_token_files(
        documents(spark, [(1, "some words")]), str(tmp_path / "cut"), vocabulary
    )
    next((tmp_path / "cut").glob("*.tokens")).write_bytes(b"\0\0")
    with pytest.raises(Exception, match="sizes that the manifest gives"):
        read_token_files(spark, str(tmp_path / "cut")).collect()


def test_token_files_query_on_sample_data(spark, sample_dir):
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(queries.token_files(spark, sample_dir), expected)
