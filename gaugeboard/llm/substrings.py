"""Exact substring deduplication against earlier documents, using super-k-mer partitioning.

The method is adapted from genomic k-mer counting (Li et al., "Memory efficient minimum substring partitioning",
VLDB 2013), with words in place of bases. A window's minimiser is the smallest hash of any short phrase in it, so
equal windows have equal minimisers. Consecutive windows with the same minimiser are shuffled to its bucket as one
compressed string, called a run. Each bucket sorts windows by their text, so hash collisions cannot cause false matches.

Two techniques limit bucket skew. Phrases that are frequent in the corpus sort last in hash order, so they are only
chosen as minimisers for windows with no other phrases. Runs of such windows, which are duplicates of a few strings,
are first salted across all buckets and then merged in stages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from gaugeboard.llm.batches import (
    ROW_KEY_COLUMNS,
    counts_to_offsets,
    mark_run_starts,
    apply_text_udf,
    counts_to_group_ids,
    build_row_key,
    slice_batches,
    sanitize_text,
)
from gaugeboard.llm.dictionaries import (
    build_compressor,
    build_decompressor,
    train_dictionary,
)
from gaugeboard.llm.words import TokenizedTexts, rolling_hashes
from gaugeboard.session import get_shuffle_partitions
from gaugeboard.workspace import materialize_and_release

# These settings control how the work is partitioned. They do not affect the result.
MINIMISER_WORDS = 5
MAX_FREQUENT_PHRASES = 1 << 17
WINDOWS_PER_BUCKET = 100_000
WINDOWS_PER_RUN = 1024
SALTS_PER_MERGE = 32

_MIN_SLICE_FREQUENCY = 3
_FREQUENT_BIT = 1 << 62

# ``start`` is a run's word offset in its document. Rows with a null ``packed`` are word spans to remove.
_RUNS_SCHEMA = (
    "minimiser LONG, packed BINARY, _row_id LONG, _row_hash LONG, start LONG, end LONG"
)
_RESULT_SCHEMA = "n_words LONG, n_removed LONG, removed ARRAY<STRUCT<start: LONG, end: LONG>>, kept_text STRING"

Codec = Callable[[bytes], bytes]


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Texts are split on ASCII whitespace, and windows are matched against the original input. For every row, returns
    ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as zero-based, end-exclusive word offsets,
    and ``kept_text``, the remaining words joined by single spaces.

    A null text has no words. Duplicates within a document or between rows with the same id are kept. Rows with a
    null id are excluded from matching, so they neither lose words nor cause removals. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    rows = (
        documents.select("doc_id", "text")
        .withColumns(build_row_key())
        .withColumn("text", sanitize_text())
    )
    spans = _find_repeated_spans(
        rows.where(col("doc_id").isNotNull()).drop("doc_id"), window
    )
    spans_by_row = spans.groupBy(*ROW_KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    removal_result = apply_text_udf(
        _remove_spans, _RESULT_SCHEMA, col("text"), col("spans")
    )
    joined = rows.join(
        materialize_and_release(spans_by_row).hint("shuffle_hash"),
        ROW_KEY_COLUMNS,
        "left",
    )
    return joined.select("doc_id", removal_result.alias("cut")).select(
        "doc_id", "cut.*"
    )


def _find_repeated_spans(rows: DataFrame, window: int) -> DataFrame:
    phrase_length = min(MINIMISER_WORDS, window)
    frequent_hashes, n_words = _find_frequent_phrases(rows, phrase_length)
    dictionary = train_dictionary(rows, col("text"))
    n_partitions = get_shuffle_partitions(rows.sparkSession)

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = build_compressor(dictionary, level=1, write_dict_id=False).compress
        frequent_index = pd.Index(frequent_hashes)
        for batch in slice_batches(batches):
            yield _split_minimiser_runs(
                batch, window, phrase_length, frequent_index, compress
            )

    def deduplicate_runs(bucket: pd.DataFrame) -> pd.DataFrame:
        return _deduplicate_bucket(
            bucket.drop(columns="bucket"),
            window,
            build_decompressor(dictionary).decompress,
        )

    def get_bucket_count(n_windows: int) -> int:
        return n_partitions * (n_windows // (n_partitions * WINDOWS_PER_BUCKET) + 1)

    runs, stages, n_windows = rows.mapInArrow(build_runs, _RUNS_SCHEMA), [], n_words
    n_salts = 1 << get_bucket_count(n_windows).bit_length()
    while n_salts and n_windows is not None:
        salt = when(col("minimiser") >= _FREQUENT_BIT, pmod("_row_hash", lit(n_salts)))
        bucket = pmod(
            xxhash64("minimiser", salt), lit(get_bucket_count(n_windows))
        ).cast("int")
        bucketed = (
            runs.withColumn("bucket", bucket)
            .repartitionById(n_partitions, col("bucket"))
            .groupBy("bucket")
        )
        stages.append(
            materialize_and_release(
                bucketed.applyInPandas(deduplicate_runs, _RUNS_SCHEMA)
            )
        )
        runs = stages[-1].where(col("packed").isNotNull())
        n_windows = runs.agg(F.sum(col("end") - col("start") - window + 1)).first()[0]
        n_salts = max(n_salts // SALTS_PER_MERGE, 1) if n_salts > 1 else 0
    return reduce(DataFrame.union, stages).where(col("packed").isNull())


def _find_frequent_phrases(
    rows: DataFrame, phrase_length: int
) -> tuple[np.ndarray, int]:
    """Return the hashes of the phrases repeated most often within batch slices, and the corpus word count."""

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts(batch["text"])
            hashes, counts = np.unique(
                _hash_phrases(words, phrase_length), return_counts=True
            )
            is_frequent = counts >= _MIN_SLICE_FREQUENCY
            # Phrase hashes are non-negative, so a sentinel row with hash -1 carries the word count and sorts first.
            yield pa.record_batch(
                {
                    "hash": np.r_[-1, hashes[is_frequent]],
                    "n": np.r_[words.bounds[-1], counts[is_frequent]],
                }
            )

    totals = (
        rows.select("text")
        .mapInArrow(count_phrases, "hash LONG, n LONG")
        .groupBy("hash")
        .agg(F.sum("n").alias("n"))
    )
    top_phrases = (
        totals.orderBy(desc("n"), "hash").limit(MAX_FREQUENT_PHRASES).toArrow()
    )
    return top_phrases["hash"].to_numpy()[1:], (
        top_phrases["n"][0].as_py() if len(top_phrases) else 0
    )


def _hash_phrases(words: TokenizedTexts, phrase_length: int) -> np.ndarray:
    return rolling_hashes(words.hashes, phrase_length).view(np.int64) & (
        _FREQUENT_BIT - 1
    )


def _split_minimiser_runs(
    batch: pa.RecordBatch,
    window: int,
    phrase_length: int,
    frequent_index: pd.Index,
    compress: Codec,
) -> pa.RecordBatch:
    """Split texts into runs of consecutive windows with the same minimiser."""
    words = TokenizedTexts(batch["text"])
    phrase_hashes = _hash_phrases(words, phrase_length)
    phrase_hashes[frequent_index.get_indexer(phrase_hashes) >= 0] |= _FREQUENT_BIT
    window_starts = words.window_starts(window)
    minimisers = _sliding_minimum(phrase_hashes, window - phrase_length + 1)[
        window_starts
    ]
    text_indices = words.owners[window_starts]
    relative_starts = window_starts - words.bounds[text_indices]

    run_starts = np.flatnonzero(
        mark_run_starts(minimisers) | (relative_starts % WINDOWS_PER_RUN == 0)
    )
    lengths = np.diff(run_starts, append=len(window_starts)) + window - 1
    text_bytes, byte_offsets = words.spaced()
    byte_ranges = zip(
        byte_offsets[window_starts[run_starts]].tolist(),
        byte_offsets[window_starts[run_starts] + lengths].tolist(),
    )
    return pa.record_batch(
        {
            "minimiser": minimisers[run_starts],
            "packed": pa.array(
                [compress(text_bytes[start:end]) for start, end in byte_ranges],
                pa.binary(),
            ),
            **{
                name: batch[name].take(text_indices[run_starts])
                for name in ROW_KEY_COLUMNS
            },
            "start": relative_starts[run_starts],
            "end": relative_starts[run_starts] + lengths,
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _deduplicate_bucket(
    runs: pd.DataFrame, window: int, decompress: Codec
) -> pd.DataFrame:
    """Return the duplicate spans found in a bucket, plus the salted runs to pass to the next merge stage."""
    runs = runs.drop_duplicates([*ROW_KEY_COLUMNS, "start"])
    is_duplicate = runs._row_id > runs.groupby("packed", sort=False)._row_id.transform(
        "min"
    )
    duplicates = runs[is_duplicate]
    originals = runs[~is_duplicate]
    distinct_runs = originals.drop_duplicates("packed")
    candidates = distinct_runs[distinct_runs.minimiser.duplicated(keep=False)]

    words = TokenizedTexts(
        pa.array(map(decompress, candidates.packed), pa.large_binary())
    )
    window_starts = words.window_starts(window)
    run_indices = words.owners[window_starts]
    byte_ranges = zip(
        words.starts[window_starts].tolist(),
        words.ends[window_starts + window - 1].tolist(),
    )
    texts = pa.array(
        [words.data[start:end] for start, end in byte_ranges], pa.large_binary()
    )
    ranks = pc.rank(texts, tiebreaker="dense").to_numpy()
    doc_ids = candidates._row_id.to_numpy()[run_indices]
    min_doc_ids = np.full(len(window_starts) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)

    span_starts, counts = _find_consecutive_ranges(
        window_starts[doc_ids > min_doc_ids[ranks]], words.owners
    )
    span_run_indices = words.owners[span_starts]
    run_spans = (
        candidates[["packed"]]
        .iloc[span_run_indices]
        .assign(
            lead=span_starts - words.bounds[span_run_indices],
            length=counts + window - 1,
        )
    )
    overlaps = originals.merge(run_spans, on="packed")
    overlaps["start"] += overlaps.lead
    overlaps["end"] = overlaps.start + overlaps.length
    spans = pd.concat([duplicates, overlaps[runs.columns]]).assign(packed=None)
    return pd.concat([spans, originals[originals.minimiser >= _FREQUENT_BIT]])


def _find_consecutive_ranges(
    positions: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each range of consecutive word positions within a text."""
    range_starts = np.flatnonzero(
        mark_run_starts(positions - np.arange(len(positions)), text_indices[positions])
    )
    return positions[range_starts], np.diff(range_starts, append=len(positions))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    base_offsets = words.bounds[
        counts_to_group_ids(pc.list_value_length(spans).fill_null(0).to_numpy())
    ]
    count_by_position = partial(np.bincount, minlength=words.bounds[-1] + 1)
    starts, ends = (
        base_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    is_removed = np.cumsum(count_by_position(starts) - count_by_position(ends))[:-1] > 0

    span_starts, lengths = _find_consecutive_ranges(
        np.flatnonzero(is_removed), words.owners
    )
    relative_starts = span_starts - words.bounds[words.owners[span_starts]]
    merged_spans = pa.StructArray.from_arrays(
        [relative_starts, relative_starts + lengths], ["start", "end"]
    )
    removed_spans = pa.ListArray.from_arrays(
        np.searchsorted(span_starts, words.bounds), merged_spans
    )

    text_bytes, byte_offsets = words.spaced()
    byte_lengths = np.diff(byte_offsets)
    kept_bytes = np.frombuffer(text_bytes, np.uint8)[
        np.repeat(~is_removed, byte_lengths)
    ]
    kept_offsets = counts_to_offsets(byte_lengths * ~is_removed)[words.bounds].astype(
        np.int32
    )
    kept_texts = pa.Array.from_buffers(
        pa.string(),
        len(texts),
        [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)],
    )
    columns = [
        words.counts,
        np.diff(counts_to_offsets(is_removed)[words.bounds]),
        removed_spans,
        pc.ascii_rtrim(kept_texts, " "),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_removed", "removed", "kept_text"]
    )
