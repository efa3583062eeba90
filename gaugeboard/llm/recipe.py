"""Default operator settings shared by the predefined queries and the corpus pipeline.

A data directory contains the tables ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    nullif,
    regexp_extract,
    rtrim,
    when,
)

from gaugeboard.llm.mixing import SourceMix, cyclic_weights, word_count
from gaugeboard.llm.quality import QualityModel, fit_quality_model, text_statistics
from gaugeboard.llm.token_files import Vocabulary, read_token_files, write_token_files
from gaugeboard.sources.tables import get_table_path
from gaugeboard.workspace import Workspace, materialize

MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_COPIES = 2
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table, splitting each multiline item into a question and an answer (its last line)."""
    text = rtrim("text", lit(" \r\n"))
    last_line_pattern = r"(?s)^(.*)\n(.*)$"
    question = coalesce(
        nullif(regexp_extract(text, last_line_pattern, 1), lit("")), text
    )
    qa_columns = {
        "question": question,
        "answer": when(question != text, regexp_extract(text, last_line_pattern, 2)),
    }
    return (
        read_table(spark, data_dir, "benchmark")
        .select("item_id", "text")
        .withColumns(qa_columns)
    )


def is_held_out() -> Column:
    """Flag the quarter of documents whose labels are held out from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return each document's id and text statistics."""
    return documents.select("doc_id", text_statistics().alias("statistics"))


def train_quality_model(statistics: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier to the labels that are not held out."""
    return fit_quality_model(
        statistics,
        read_table(statistics.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Compute each document's word count and materialize the result for reuse across mixing steps."""
    return materialize(documents.select("doc_id", "source", word_count().alias("size")))


def fit_source_mix(sizes: DataFrame) -> SourceMix:
    """Fit the source mix with the default settings."""
    return SourceMix(sizes, cyclic_weights(SOURCE_WEIGHTS), MIX_VOLUME, MAX_COPIES)


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read back each document's start offset, token count and checksum.

    By default, write to a new subdirectory of the shared directory and load the vocabulary from ``$TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    output_dir = output_dir or Workspace(spark).path("tokens")
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    write_token_files(
        documents, output_dir, Vocabulary(vocabulary_path, EOS_TOKEN_ID, by_word=True)
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
