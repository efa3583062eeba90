"""Helpers for vectorized text processing over size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, xxhash64

# Sized so that a slice's intermediate arrays fit in the CPU cache. A longer text starts a new slice and is never split.
SLICE_BYTES = 1 << 20

ROW_KEY_COLUMNS = ["_row_id", "_row_hash"]


def sanitize_text(text_col: str = "text") -> Column:
    """Make a text column Arrow-compatible by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text_col), lit(""))


def build_row_key() -> dict[str, Column]:
    """Return join keys that identify a document's row, even if its ``doc_id`` is null or shared with a different text."""
    return dict(
        zip(
            ROW_KEY_COLUMNS,
            [coalesce("doc_id", lit(0)).cast("long"), xxhash64("doc_id", "text")],
        )
    )


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, texts: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to aligned slices of ``texts`` and ``extra_cols``."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in _compute_slices(columns[0])
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and evaluate it twice.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(
        texts, *extra_cols
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        for row_slice in _compute_slices(batch[text_col]):
            yield batch[row_slice]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to a group index for each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from its previous value."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def _compute_slices(texts: pa.Array) -> list[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(mark_run_starts(end_offsets // SLICE_BYTES)).tolist()
    return [slice(start, end) for start, end in pairwise([*slice_starts, len(texts)])]
