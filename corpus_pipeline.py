"""Corpus pipeline from raw documents to token files: quality filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory containing the input tables. This module is part of ``gaugeboard.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeboard.llm import recipe
from gaugeboard.llm.decontamination import drop_contaminated
from gaugeboard.llm.mixing import word_count
from gaugeboard.llm.similarity import JaccardJoin
from gaugeboard.workspace import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    return recipe.train_quality_model(
        recipe.compute_document_statistics(docs), sf_dir
    ).accepted(docs, recipe.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return JaccardJoin(docs).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, recipe.read_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each source reaches its target share of the word count."""
    return recipe.fit_source_mix(recipe.compute_document_sizes(docs)).apply(
        docs, word_count()
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as token files and return an index of each document's location."""
    return recipe.export_tokens(docs, folder)


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the token file index.

    Each stage writes to ``output_dir/<stage name>``. ``output_dir`` defaults to a new directory in the shared workspace.
    """
    output_dir = output_dir or Workspace(spark).root
    docs = recipe.read_table(spark, sf_dir, "documents")
    *filter_stages, (export_name, export_stage) = PIPELINE_STAGES
    for name, stage in filter_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return export_stage(spark, docs, sf_dir, f"{output_dir}/{export_name}")
