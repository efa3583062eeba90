"""Detect benchmark contamination in training documents.

Benchmark items are stored in a BM25 index of word bigrams. Each document passage is used as a query, and retrieved
candidates are verified by their question and answer overlap. Passages overlap by 50%, and long items are indexed
in chunks of half a passage, so a copied chunk is always fully contained in at least one passage.

The index is shipped to the executors to avoid shuffling the documents. If the items exceed ``shard_bytes``, they
are indexed and searched one shard at a time; only in that case are the results joined back to the documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gaugeboard.llm.batches import (
    ROW_KEY_COLUMNS,
    apply_text_udf,
    counts_to_group_ids,
    concat_ranges,
    build_row_key,
    sanitize_text,
)
from gaugeboard.llm.wand import Bm25Index
from gaugeboard.llm.words import LETTERS_AND_DIGITS, TokenizedTexts, rolling_hashes
from gaugeboard.workspace import materialize

SHARD_BYTES = 8 << 20
PASSAGE_WORDS = 64

_ITEM_BYTES = 32
_LEAKS_SCHEMA = (
    "ARRAY<STRUCT<item_id: LONG, score: DOUBLE, question_overlap: DOUBLE, answer_overlap: DOUBLE, "
    "first_word: LONG, end_word: LONG>>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    A passage retrieves items scoring at least ``min_score``; an exact copy scores 1 or more. Question or answer
    overlap is the fraction of its words covered by n-grams of length ``gram_words`` that also occur in the text.
    A field shorter than that must match in full. An item has leaked if at least ``min_words`` of its words are
    covered and its question overlap or combined overlap reaches ``min_overlap``, or if the text contains
    ``quote_words`` consecutive words from the item.
    """

    min_score: float = 0.25
    gram_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    quote_words: int = 13


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for every row.

    ``items`` has ``item_id``, ``question`` and an optional ``answer`` column. Matching ignores case and ASCII
    punctuation. Each leak contains the item ID, both overlaps, and the ``score`` and zero-based word offsets of the
    best-matching passage. A missing or empty question or answer has a null overlap.

    Null and empty texts have no leaks, and items with fewer than ``min_words`` words never match. Null IDs and
    duplicate documents are preserved, items are deduplicated, and other columns are ignored.
    """
    return _with_leaks(
        documents.select("doc_id", "text"), items, rule, shard_bytes
    ).select("row.doc_id", "leaks")


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, preserving all columns."""
    return (
        _with_leaks(documents, items, rule, shard_bytes)
        .where(size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    documents: DataFrame, items: DataFrame, rule: LeakRule, shard_bytes: int
) -> DataFrame:
    answer = sanitize_text("answer") if "answer" in items.columns else lit("")
    columns = [
        col("item_id").cast("long"),
        sanitize_text("question").alias("question"),
        answer.alias("answer"),
    ]
    items = items.select(*columns).distinct()
    total_bytes = (
        items.agg(
            F.sum(octet_length("question") + octet_length("answer") + _ITEM_BYTES)
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / shard_bytes)

    def search_shard(shard: int) -> Column:
        shard_items = items.where(
            pmod(xxhash64(*items.columns), lit(n_shards)) == shard
        )
        index = _BenchmarkIndex(shard_items.toArrow(), rule)
        result_type = to_arrow_type(DataType.fromDDL(_LEAKS_SCHEMA))
        return apply_text_udf(
            lambda texts: pa.array(index.leaks(texts), result_type),
            _LEAKS_SCHEMA,
            sanitize_text("row.text"),
        )

    keyed_df = documents.select(
        struct("*").alias("row"),
        *(key.alias(name) for name, key in build_row_key().items()),
    )
    if n_shards == 1:
        return keyed_df.select("row", sort_array(search_shard(0)).alias("leaks"))
    shard_dfs = (
        materialize(
            keyed_df.select(
                *ROW_KEY_COLUMNS, explode(search_shard(shard)).alias("leak")
            )
        )
        for shard in range(n_shards)
    )
    leaks_df = (
        reduce(DataFrame.union, shard_dfs)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(sort_array(collect_set("leak")).alias("leaks"))
    )
    joined_df = keyed_df.join(materialize(leaks_df), ROW_KEY_COLUMNS, "left")
    return joined_df.select("row", coalesce("leaks", array()).alias("leaks"))


class _BenchmarkIndex:
    """BM25 index over one shard of benchmark items."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        qa_pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
        words = _tokenize(
            pa.array([text for pair in qa_pairs for text in pair], pa.string())
        )
        self.hashes = words.hashes
        self.bounds = words.bounds

        self.piece_items, starts, ends = _overlapping_windows(
            words.bounds[::2], PASSAGE_WORDS
        )
        n_terms = np.maximum(ends - starts - 1, 0)
        self.index = Bm25Index(
            counts_to_group_ids(n_terms),
            rolling_hashes(words.hashes, 2)[concat_ranges(starts, n_terms)],
        )

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Query the index with every passage and return the verified leaks for each text."""
        words = _tokenize(texts)
        term_ids = self.index.term_ids(rolling_hashes(words.hashes, 2))
        term_positions = np.flatnonzero(term_ids >= 0)
        rows, starts, ends = _overlapping_windows(words.bounds, 2 * PASSAGE_WORDS)
        term_offsets = np.searchsorted(term_positions, starts)
        n_terms = np.maximum(
            np.searchsorted(term_positions, ends - 1) - term_offsets, 0
        )
        hits = self.index.search(
            counts_to_group_ids(n_terms),
            term_ids[term_positions[concat_ranges(term_offsets, n_terms)]],
            self.rule.min_score,
        )

        candidates = defaultdict(list)
        for passage, chunk, score in hits.itertuples(index=False):
            candidates[rows[passage], self.piece_items[chunk]].append((score, passage))

        leaks_by_row = [[] for _ in range(len(texts))]
        for (row, item_idx), item_hits in candidates.items():
            passages, (score, best) = np.unique(
                [passage for _, passage in item_hits]
            ), max(item_hits)
            word_positions = np.unique(
                concat_ranges(starts[passages], ends[passages] - starts[passages])
            )
            if overlaps := self._verify(item_idx, words.hashes[word_positions]):
                span = {
                    "first_word": starts[best] - words.bounds[row],
                    "end_word": ends[best] - words.bounds[row],
                }
                leaks_by_row[row].append(
                    {
                        "item_id": self.item_ids[item_idx],
                        "score": score,
                        **overlaps,
                        **span,
                    }
                )
        return leaks_by_row

    def _verify(
        self, item_idx: int, text_hashes: np.ndarray
    ) -> dict[str, float | None] | None:
        rule, (start, answer_start, end) = (
            self.rule,
            self.bounds[2 * item_idx : 2 * item_idx + 3],
        )
        fields = {
            "question_overlap": self.hashes[start:answer_start],
            "answer_overlap": self.hashes[answer_start:end],
        }
        covered = {
            name: _count_overlapping_words(
                hashes, text_hashes, min(rule.gram_words, len(hashes))
            )
            for name, hashes in fields.items()
        }
        total_covered = sum(covered.values())
        overlap = max(
            covered["question_overlap"] / max(answer_start - start, 1),
            total_covered / (end - start),
        )
        is_quoted = (
            _count_overlapping_words(
                self.hashes[start:end], text_hashes, rule.quote_words
            )
            > 0
        )
        if is_quoted or total_covered >= rule.min_words and overlap >= rule.min_overlap:
            return {
                name: covered[name] / len(hashes) if len(hashes) else None
                for name, hashes in fields.items()
            }
        return None


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), LETTERS_AND_DIGITS)


def _overlapping_windows(
    bounds: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, starts and ends of sliding windows of ``window_size`` words with 50% overlap."""
    stride = window_size // 2
    counts = np.maximum((np.diff(bounds) - 1) // stride, 1)
    text_indices = counts_to_group_ids(counts)
    starts = (
        bounds[text_indices] + concat_ranges(np.zeros_like(counts), counts) * stride
    )
    return (
        text_indices,
        starts,
        np.minimum(starts + window_size, bounds[text_indices + 1]),
    )


def _count_overlapping_words(
    item_hashes: np.ndarray, text_hashes: np.ndarray, ngram_size: int
) -> int:
    """Count the words in ``item_hashes`` covered by an n-gram that also occurs in ``text_hashes``."""
    if not 0 < ngram_size <= len(item_hashes):
        return 0
    is_shared = np.isin(
        rolling_hashes(item_hashes, ngram_size), rolling_hashes(text_hashes, ngram_size)
    )
    return np.count_nonzero(np.convolve(is_shared, np.ones(ngram_size)))
