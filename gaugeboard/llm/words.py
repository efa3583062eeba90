"""Vectorized tokenization into flat arrays, avoiding a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaugeboard.llm.batches import counts_to_offsets, counts_to_group_ids, concat_ranges

# Lookup tables marking which byte values are part of a word. Non-ASCII bytes always are.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(
    byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)
)

# Odd multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts:
    """A tokenized batch of non-null texts. Text ``i`` spans the word indices ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are each word's byte offsets in ``data``, the concatenated, space-terminated UTF-8 texts.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = NOT_WHITE_SPACE):
        self.data = b" ".join(texts.cast(pa.large_binary()).to_pylist()) + b" " * 8
        self.byte_bounds = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        self._inside = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return counts_to_group_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word. Two 8-byte loads cover the common case of words up to 16 bytes."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = _mix_bits(
            uint64_view[self.starts] << (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
        )
        hashes += lengths.view(np.uint64) * _STEP
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] ^= uint64_view[self.ends[over_8_bytes] - 8]
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.ends[over_16_bytes].tolist()
        )
        hashes[over_16_bytes] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[a:b]) for a, b in spans), np.uint64
        )
        return _mix_bits(hashes)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` consecutive words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by a single space, and their byte offsets in it."""
        data = np.frombuffer(self.data, np.uint8).copy()
        keep_mask = self._inside.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), counts_to_offsets(self.ends - self.starts + 1)


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``size`` hashes, indexed by window start."""
    window_count = max(len(hashes) - size + 1, 0)
    combined = hashes[:window_count].copy()
    for offset in range(1, size):
        combined *= _STEP
        combined += hashes[offset : offset + window_count]
    return _mix_bits(combined)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in (_SPREAD, _STEP):
        values ^= values >> np.uint64(32)
        values *= multiplier
    return values ^ (values >> np.uint64(32))
