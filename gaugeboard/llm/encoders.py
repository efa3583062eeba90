"""Encode texts as token IDs using the ``tokenizers`` library."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugeboard.llm.batches import counts_to_offsets, concat_ranges

# The cache has 2^21 slots of 32 bytes, holds words of up to 24 bytes, and is cleared once it exceeds 2^25 token IDs.
_SLOT_BITS = 21
_KEY_BYTES = 24
_CACHED_IDS = 1 << 25
_WORDS_PER_CALL = 500

_SPACE, _LETTER, _MARK, _OTHER = range(4)
_CHAR_CLASSES = dict.fromkeys(string.whitespace, _SPACE) | dict.fromkeys(
    string.ascii_letters, _LETTER
)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Cache key padding, indexed by word length. 0xFF is safe because it never occurs in UTF-8.
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)


class Encoder:
    """Encodes each full text independently, without special tokens, padding or truncation."""

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2"
            if max(end_id, *self.tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and each text's end offset."""
        ids, counts = self._encode(texts)
        return np.insert(ids, np.cumsum(counts), self.end_id), np.cumsum(counts + 1)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._each(texts.to_pylist())

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.array(
            [token for ids in encoded for token in ids], self.dtype
        ), np.array([*map(len, encoded)], int)


class WordEncoder(Encoder):
    """Encodes words with vectorized lookups in a fixed-size cache, calling the tokenizer only on cache misses.

    Produces the same IDs as ``Encoder`` for a BPE model with an end-of-word suffix, provided the tokenizer drops
    whitespace, never uses context across it, and never merges an ASCII letter with following ASCII punctuation.
    """

    def __init__(self, definition: str, end_id: int):
        super().__init__(definition, end_id)
        if not (suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None)):
            raise ValueError(
                "encoding by word needs a BPE model with an end-of-word suffix"
            )
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

        # Added tokens, such as <|endoftext|>, must not be split.
        reserved_chars = "".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        char_classes = _CHAR_CLASSES | dict.fromkeys(
            set(string.punctuation).difference(reserved_chars), _MARK
        )
        self.kinds = bytes(char_classes.get(chr(byte), _OTHER) for byte in range(256))
        self._clear()

    def _clear(self) -> None:
        """Reset the cache. Each slot has three uint64s for the word's bytes and one for its token offset and count."""
        self.slots, self.ids, self.n_ids = (
            np.zeros((1 << _SLOT_BITS, 4), np.uint64),
            np.empty(0, self.dtype),
            0,
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.n_ids > _CACHED_IDS:
            self._clear()
        data = (
            b" "
            + b" ".join(texts.cast(pa.large_binary()).to_pylist())
            + b" " * _KEY_BYTES
        )
        starts, ends = self._split(data)
        keys = np.ndarray(len(data) - _KEY_BYTES, f"V{_KEY_BYTES}", data, strides=(1,))[
            starts
        ].view(np.uint64)
        keys = keys.reshape(-1, 3) | _PADDING_MASKS.take(
            ends - starts, axis=0, mode="clip"
        )
        slot_indices = (
            ((keys ^ keys >> 32) @ _HASH_MULTIPLIERS) >> (64 - _SLOT_BITS)
        ).view(np.int64)
        slots = self.slots.take(slot_indices, axis=0)
        is_cacheable = ends - starts <= _KEY_BYTES
        entries = slots[:, 3].astype(np.int64)
        key_diff = slots[:, :3] ^ keys

        misses = np.flatnonzero(
            (key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2] != 0)
            | (entries == 0)
            | ~is_cacheable
        )
        words = [
            data[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        codes, unique_words = pd.factorize(np.array(words, object))
        entries[misses] = self._learn([word.decode() for word in unique_words])[codes]
        to_cache = misses[is_cacheable[misses]]
        to_cache = to_cache[np.unique(slot_indices[to_cache], return_index=True)[1]]
        self.slots[slot_indices[to_cache]] = np.column_stack(
            [keys[to_cache], entries[to_cache].view(np.uint64)]
        )

        counts = entries & 0xFFFFFFFF
        word_offsets = np.searchsorted(
            starts, counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        )
        return self.ids[concat_ranges(entries >> 32, counts)], np.diff(
            counts_to_offsets(counts)[word_offsets]
        )

    def _split(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        char_classes = np.frombuffer(data.translate(self.kinds), np.uint8)
        is_boundary = (char_classes[:-1] == _LETTER) & (char_classes[1:] == _MARK)
        is_space = char_classes == _SPACE
        is_start = is_space[:-1] > is_space[1:]
        is_end = is_space[:-1] < is_space[1:]
        return (
            np.flatnonzero(is_start | is_boundary) + 1,
            np.flatnonzero(is_end | is_boundary) + 1,
        )

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode words, append their token IDs to the buffer, and return each word's packed offset and count."""
        entries = np.empty(len(words), np.int64)
        is_alpha = np.fromiter(map(str.isalpha, words), bool)
        alpha_indices = np.flatnonzero(is_alpha)
        batches = [
            (batch, self._together)
            for batch in np.array_split(
                alpha_indices, len(alpha_indices) // _WORDS_PER_CALL + 1
            )
        ]
        for batch, encode in [*batches, (np.flatnonzero(~is_alpha), self._each)]:
            ids, counts = encode([words[index] for index in batch.tolist()])
            if self.n_ids + len(ids) > len(self.ids):
                self.ids = np.pad(self.ids, (0, self.n_ids + len(ids)))
            self.ids[self.n_ids : self.n_ids + len(ids)] = ids
            entries[batch] = (
                self.n_ids + counts_to_offsets(counts)[:-1]
            ) << 32 | counts
            self.n_ids += len(ids)
        return entries

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in one tokenizer call and split the result on end-of-word tokens.

        Each word yields at least one such token. Extra ones make the split ambiguous, so fall back to per-word calls.
        """
        ids = np.array(
            self.tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )[0].ids,
            self.dtype,
        )
        word_ends = np.flatnonzero(self.ends_word[ids])
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else self._each(words)
        )
