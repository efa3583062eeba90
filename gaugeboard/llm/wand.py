"""A BM25 inverted index that uses block-max WAND to retrieve every entry meeting a score threshold.

Implements Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011). The search is
vectorized across all queries in a batch, so each step takes only a few array operations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from gaugeboard.llm.batches import mark_run_starts, counts_to_group_ids

K1, B = 1.2, 0.75
BLOCK_POSTINGS = 16

# Scores are fixed-point, rounded up to multiples of 1 / _SCORE_SCALE, so sums do not depend on summation order.
_SCORE_SCALE = 1 << 24


class Bm25Index:
    """An inverted index built from parallel arrays of zero-based entry ids (``entries``) and term hashes (``terms``).

    An entry's score is normalized by its self-match score, capped at the score of ``max_norm_terms`` unique terms.
    This lets one threshold work for both short and long entries, and an exact duplicate always scores at least 1.
    """

    def __init__(
        self, entries: np.ndarray, terms: np.ndarray, max_norm_terms: int = 16
    ):
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        lengths = np.bincount(entries, minlength=1)
        self.vocabulary = pd.Index(vocabulary)
        self.n_entries = len(lengths)

        # End each posting list with a zero-score sentinel (entry id n_entries) to keep cursors in bounds.
        sentinel_keys = self._key(np.arange(len(vocabulary)), self.n_entries)
        self.keys, term_freqs = np.unique(
            np.r_[self._key(term_ids, entries), sentinel_keys], return_counts=True
        )
        self.terms, self.entries = np.divmod(self.keys, self.n_entries + 1)
        list_starts = np.flatnonzero(mark_run_starts(self.terms))

        doc_freqs = np.diff(list_starts, append=len(self.keys)) - 1
        length_norms = K1 * (
            1 - B + B * np.append(lengths, 0)[self.entries] / max(lengths.mean(), 1)
        )
        weights = (
            self._idf(doc_freqs)[self.terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norms)
        )
        self_scores = np.minimum(
            np.bincount(self.entries, weights), max_norm_terms * self._idf(1)
        )
        self.impacts = np.ceil(
            _SCORE_SCALE * weights / self_scores[self.entries]
        ).astype(np.int64)
        self.impacts[self.entries == self.n_entries] = 0

        is_block_start = (
            np.arange(len(self.keys)) - list_starts[self.terms]
        ) % BLOCK_POSTINGS == 0
        self.blocks = np.cumsum(is_block_start) - 1
        self.block_maxima = np.maximum.reduceat(
            self.impacts, np.flatnonzero(is_block_start)
        )
        self.block_lasts = np.maximum.reduceat(
            self.entries, np.flatnonzero(is_block_start)
        )
        self.term_maxima = np.maximum.reduceat(self.impacts, list_starts)
        self.list_starts = list_starts

    def term_ids(self, terms: np.ndarray) -> np.ndarray:
        """Return the id of each term, or -1 for out-of-vocabulary terms."""
        return self.vocabulary.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, min_score: float
    ) -> pd.DataFrame:
        """Return all ``query`` and ``entry`` pairs with a ``score`` of at least ``min_score``, which must be positive.

        ``query_ids`` and ``term_ids`` pair each query with its in-vocabulary terms. Duplicate pairs count once.
        """
        threshold = max(int(min_score * _SCORE_SCALE), 1)
        stride = len(self.vocabulary) + 1
        pair_keys = np.sort(query_ids * stride + term_ids)
        query_ids, term_ids = np.divmod(pair_keys[mark_run_starts(pair_keys)], stride)
        cursors = self.list_starts[term_ids]
        hits = [np.empty((0, 3), np.int64)]
        while len(cursors):
            query_ids, cursors, pivots = self._pivots(query_ids, cursors, threshold)
            if len(cursors):
                cursors = self._step(query_ids, cursors, pivots, threshold, hits)
                is_active = self.entries[cursors] < self.n_entries
                query_ids = query_ids[is_active]
                cursors = cursors[is_active]
        query, entry, score = np.concatenate(hits).T
        return pd.DataFrame(
            {"query": query, "entry": entry, "score": score / _SCORE_SCALE}
        )

    def _pivots(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Find each query's first entry whose score upper bound meets the threshold. Drop queries with no pivot."""
        sort_idx = np.argsort(
            self._key(query_ids, self.entries[cursors]), kind="stable"
        )
        query_ids = query_ids[sort_idx]
        cursors = cursors[sort_idx]
        starts, run_ids = _find_key_runs(query_ids)
        max_scores = self.term_maxima[self.terms[cursors]]
        prefix_sums = np.cumsum(max_scores)
        can_qualify = (
            prefix_sums - (prefix_sums - max_scores)[starts][run_ids] >= threshold
        )
        pivots = np.minimum.reduceat(
            np.where(can_qualify, self.entries[cursors], self.n_entries), starts
        )[run_ids]
        is_active = pivots < self.n_entries
        return query_ids[is_active], cursors[is_active], pivots[is_active]

    def _step(
        self,
        query_ids: np.ndarray,
        cursors: np.ndarray,
        pivots: np.ndarray,
        threshold: int,
        hits: list[np.ndarray],
    ) -> np.ndarray:
        """Score each pivot whose block-max bound meets the threshold; otherwise skip to the nearest block boundary."""
        starts, run_ids = _find_key_runs(query_ids)
        is_up_to_pivot = self.entries[cursors] <= pivots
        cursors = self._advance(cursors, pivots)
        blocks = self.blocks[cursors]
        entries = self.entries[cursors]
        can_qualify = (
            np.add.reduceat(self.block_maxima[blocks] * is_up_to_pivot, starts)
            >= threshold
        )

        match_idx = np.flatnonzero(can_qualify[run_ids] & (entries == pivots))
        scores = np.bincount(
            run_ids[match_idx], self.impacts[cursors[match_idx]], len(starts)
        ).astype(np.int64)
        hits.append(
            np.column_stack([query_ids[starts], pivots[starts], scores])[
                scores >= threshold
            ]
        )

        skip_targets = np.minimum.reduceat(
            np.where(is_up_to_pivot, self.block_lasts[blocks] + 1, entries), starts
        )
        targets = np.where(
            can_qualify, pivots[starts] + 1, np.minimum(skip_targets, self.n_entries)
        )
        return self._advance(cursors, targets[run_ids])

    def _advance(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        seek_idx = np.flatnonzero(self.entries[cursors] < targets)
        cursors[seek_idx] = np.searchsorted(
            self.keys, self._key(self.terms[cursors[seek_idx]], targets[seek_idx])
        )
        return cursors

    def _key(self, group_ids: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return group_ids * (self.n_entries + 1) + entries

    def _idf(self, doc_freqs: np.ndarray | int) -> np.ndarray:
        return np.log1p((self.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))


def _find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal keys and the run id of each key."""
    starts = np.flatnonzero(mark_run_starts(keys))
    return starts, counts_to_group_ids(np.diff(starts, append=len(keys)))
