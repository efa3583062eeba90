"""Test the quality classifier against a NumPy reference and check its accuracy on held-out labels."""

import zlib

import numpy as np
import pytest

from gaugeboard.llm import queries
from gaugeboard.llm.quality import STATISTIC_NAMES, QualityModel, fit_quality_model
from gaugeboard.llm.recipe import compute_document_statistics
from gaugeboard.sources.model_store import load_model, save_model
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, table

LABELS_SCHEMA = "doc_id LONG, quality INT"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark, workspace):
    rng = np.random.default_rng(0)
    labels = np.arange(300) % 3 > 0
    features = rng.normal(
        labels[:, None] * 0.4, 1 + labels[:, None] * 0.3, (300, len(STATISTIC_NAMES))
    )
    statistics_df = table(
        spark, "doc_id LONG, statistics ARRAY<DOUBLE>", enumerate(features.tolist())
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [
            *enumerate(labels.astype(int)),
            (0, 0),
            (1, None),
            (2, 7),
            (None, 1),
            (999, 1),
        ],
    )
    save_model(
        spark,
        fit_quality_model(statistics_df, labels_df, pooling=0.3, shrinkage=0.2),
        workspace.path("model"),
    )
    model = load_model(spark, QualityModel, workspace.path("model"))

    features_by_class = [features[~labels], features[labels]]
    densities = []
    pooled_covariance = (
        sum(np.cov(rows.T, bias=True) * len(rows) for rows in features_by_class) / 300
    )
    for rows in features_by_class:
        covariance = 0.8 * (
            0.7 * np.cov(rows.T, bias=True) + 0.3 * pooled_covariance
        ) + 0.2 * np.diag(features.var(axis=0))
        centred = features - rows.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            (len(rows) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    expected = enumerate((densities[1] / sum(densities)).tolist())
    assert_same_rows(
        statistics_df.select("doc_id", model.score()), expected, tolerance=1e-4
    )


def test_held_out_accuracy(spark, sample_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == is_held_out(doc_id) and row.predicted == (row.score >= 0.7)
        for doc_id, row in scores.items()
    )
    held_out = [
        row
        for row in read_sample_rows(sample_dir, "labels", "doc_id", "quality")
        if is_held_out(row[0])
    ]
    for label, min_recall in [(0, 0.9), (1, 0.98)]:
        assert (
            np.mean(
                [
                    scores[doc_id].predicted == label
                    for doc_id, quality in held_out
                    if quality == label
                ]
            )
            >= min_recall
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows = [
        (n, prose(n, 20 + n) if n % 3 else f"{prose(n, 1)} " * n) for n in range(90)
    ]
    results = []
    for flip_labels in (False, True):
        data_dir = tmp_path / str(flip_labels)
        labels = [
            (n, int((n % 3 > 0) != (flip_labels and is_held_out(n)))) for n in range(90)
        ]
        documents(spark, rows + make_edge_case_documents()).write.parquet(
            str(data_dir / "documents.parquet")
        )
        with_conflicting_columns(table(spark, LABELS_SCHEMA, labels)).write.parquet(
            str(data_dir / "labels.parquet")
        )
        results.append(collect_rows(queries.quality_scores(spark, str(data_dir))))
    assert_same_rows(*results, tolerance=1e-6)
    assert len(results[0]) == len(rows + make_edge_case_documents()) and all(
        0 <= row[2] <= 1 for row in results[0]
    )


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 2), ([(9003, 1), (9004, 1)], 3 / 4)]
)
def test_missing_class_falls_back_to_prior_and_blank_texts_score_zero(
    spark, labels, score
):
    docs_df = documents(spark, make_edge_case_documents())
    model = fit_quality_model(
        compute_document_statistics(docs_df), table(spark, LABELS_SCHEMA, labels)
    )
    assert_same_rows(
        model.accepted(docs_df, score - 1e-6),
        [row for row in docs_df.collect() if (row.text or "").split()],
    )
    assert_same_rows(model.accepted(docs_df, 0), docs_df.collect())
    assert (
        model.accepted(docs_df, score + 1e-6).collect()
        == model.accepted(documents(spark, []), 0).collect()
        == []
    )
