"""Test the corpus pipeline end to end, checking that each stage processes the previous stage's output."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, get, lit

import corpus_pipeline
from gaugeboard.llm.token_files import read_token_files
from tests.llm.corpus import documents, replace_words, make_edge_case_documents, prose
from tests.support import table


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    source = get(lit(["a", "b", None]), (col("doc_id") % 3).cast("int"))
    documents(spark, rows).withColumn("source", source).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "doc_id LONG, quality INT", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id LONG, text STRING", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    benchmark_text = prose("item", 30)
    clean = [(n, prose(n, 60 + 3 * n)) for n in range(90)] + [(90, prose(90, 30_000))]
    # Synthetic low-quality documents.
    low_quality = [
        (n, prose(n, n).replace(" ", "$$$ ") if n % 2 else f"{prose(n, 1)} " * n)
        for n in range(100, 130)
    ]
    duplicates = [
        (200, clean[5][1]),
        (201, replace_words(clean[80][1], [99])),
        clean[7],
    ]
    labels = [(doc_id, 1) for doc_id, _ in clean[:70]] + [
        (doc_id, 0) for doc_id, _ in low_quality[:24]
    ]
    rows = (
        clean
        + low_quality
        + duplicates
        + [(300, f"{prose(300, 90)} {benchmark_text}")]
        + make_edge_case_documents()
    )
    write_tables(spark, tmp_path, rows, labels, [(1, benchmark_text), (None, None)])

    index = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_outputs = {
        name: spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    }
    assert all(
        df.dtypes == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        for df in stage_outputs.values()
    )
    ids = {
        name: sorted(row.doc_id for row in df.filter("doc_id < 9000").collect())
        for name, df in stage_outputs.items()
    }
    assert ids["quality"] == sorted([*range(91), 7, 200, 201, 300])
    assert ids["near_duplicates"] == [*range(91), 300] and ids["decontamination"] == [
        *range(91)
    ]
    assert (
        set(ids["mixing"]) <= set(range(91))
        and max(Counter(ids["mixing"]).values()) == 2
    )

    words_before, words_after = (
        sum(len((row.text or "").split()) for row in stage_outputs[name].collect())
        for name in [*stage_outputs][-2:]
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=15_500)
    assert Counter(row.doc_id for row in index) == Counter(
        row.doc_id for row in stage_outputs["mixing"].collect()
    )
    assert read_token_files(spark, f"{tmp_path}/out/tokens").count() == len(index)


def test_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
