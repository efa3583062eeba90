"""Zstandard dictionaries for compressing short texts individually."""

from __future__ import annotations

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring

DICTIONARY_BYTES = 1 << 16
MAX_SAMPLES = 512
SAMPLE_BYTES = 1 << 12

_MIN_SAMPLES = 16


def train_dictionary(
    df: DataFrame, text_col: Column, prefix: bytes = b" " * 8
) -> bytes:
    """Train a dictionary on up to ``MAX_SAMPLES`` texts, each truncated to ``SAMPLE_BYTES`` with ``prefix`` prepended.

    Sample selection affects only the compression ratio, never the decompressed output.
    """
    sample_rows = df.select(substring(text_col.cast("binary"), 1, SAMPLE_BYTES)).take(
        MAX_SAMPLES
    )
    samples = [prefix + sample for (sample,) in sample_rows] + [prefix] * _MIN_SAMPLES
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()


def build_compressor(dictionary: bytes, **options: object) -> zstandard.ZstdCompressor:
    """Return a compressor that uses the dictionary."""
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), **options
    )


def build_decompressor(dictionary: bytes | None) -> zstandard.ZstdDecompressor:
    """Return a decompressor that uses the dictionary, if provided."""
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    )
