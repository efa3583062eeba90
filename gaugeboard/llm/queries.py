"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a full table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    length,
    sha2,
    size,
)

from gaugeboard.llm import recipe
from gaugeboard.llm.decontamination import find_leaks
from gaugeboard.llm.licenses import LICENSE_NAMES, scan_licenses
from gaugeboard.llm.recipe import read_table
from gaugeboard.llm.similarity import JaccardJoin
from gaugeboard.llm.substrings import remove_repeated_passages
from gaugeboard.llm.templates import extract_main_text
from gaugeboard.llm.top_k import find_top_k_matches, quantize
from gaugeboard.llm.warc import read_archives, write_archives
from gaugeboard.workspace import Workspace, materialize


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's start offset and token id checksum."""
    return recipe.export_tokens(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license notices and the word positions of bare license names."""
    license_names = [notice.phrase for notice in LICENSE_NAMES]
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.phrase.isin(license_names))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _join_sorted_distinct(col("base.label")).alias("base_labels"),
        _join_sorted_distinct(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources to their target weights and return the number of words sampled from each document."""
    sizes = recipe.compute_document_sizes(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return (
        recipe.fit_source_mix(sizes)
        .decisions(sizes)
        .select("doc_id", "size", "source_size", "target", sampled_words, "copies")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out labels."""
    statistics = materialize(
        recipe.compute_document_statistics(read_table(spark, data_dir, "documents"))
    )
    score = recipe.train_quality_model(statistics, data_dir).score()
    scored = statistics.select(
        "doc_id", recipe.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= recipe.MIN_QUALITY).cast("int")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum overlap."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        recipe.read_benchmark_items(spark, data_dir),
    )
    return leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        _join_sorted_distinct(col("leaks.item_id")).alias("items"),
        array_max("leaks.question_overlap").alias("question_overlap"),
        array_max("leaks.answer_overlap").alias("answer_overlap"),
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose word 5-grams have a Jaccard similarity of at least 0.8."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to Zstandard WARC files, with revisit records for duplicate payloads, and read them back."""
    archive_dir = Workspace(spark).path("archives")
    write_archives(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        datetime.now(UTC),
        min_revisit_bytes=0,
    )
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth vector by quantised inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return find_top_k_matches(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values)).cast("array<string>"), ",")
