"""A quality classifier that applies regularised quadratic discriminant analysis to text statistics.

Each class is modelled as a Gaussian over the transformed statistics. Its covariance is shrunk towards the pooled
covariance and towards a diagonal matrix (Friedman, "Regularized discriminant analysis", 1989), which keeps it
invertible for rare classes and constant features. Fitting is a single aggregation over all labelled rows, and
scoring is a column expression.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, expr, lit, struct

from gaugeboard.llm.batches import (
    counts_to_offsets,
    mark_run_starts,
    apply_text_udf,
    sanitize_text,
)
from gaugeboard.llm.words import TokenizedTexts, rolling_hashes

STATISTIC_NAMES = (
    "log_words",
    "log_word_bytes",
    "capitals",
    "symbols",
    "words_ending_in_symbols",
    "doubled_words",
    "repeated_trigrams",
)

_SYMBOLS = "".join(char for char in string.punctuation if char not in ".,'\"-():;?")
_IS_CAPITAL = bytes(chr(byte) in string.ascii_uppercase for byte in range(256))
_IS_SYMBOL = bytes(chr(byte) in _SYMBOLS for byte in range(256))

# Smooth ratios as if each text had this much extra plain prose, so that short texts cannot produce extreme values.
_PRIOR_WORDS, _PRIOR_BYTES = 12, 72
_MIN_VARIANCE = 1e-6


def text_statistics(text_col: str = "text") -> Column:
    """Compute the ``STATISTIC_NAMES`` features of each full text as an array, or null if it is null or has no words.

    Counts are log-transformed and ratios are arcsine-square-root-transformed to stabilise their variance.
    """
    return apply_text_udf(_compute_statistics, "ARRAY<DOUBLE>", sanitize_text(text_col))


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters for labels 0 and 1: log prior, mean and lower Cholesky factor of the covariance."""

    log_priors: list[float]
    means: list[list[float]]
    factors: list[list[list[float]]]

    def score(self, statistics_col: str = "statistics") -> Column:
        """Return the probability of label 1 for a ``text_statistics`` column. Texts without words score 0."""
        odds_against = exp(
            self._log_density(0, statistics_col) - self._log_density(1, statistics_col)
        )
        return coalesce(1 / (1 + odds_against), lit(0.0))

    def accepted(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows whose text scores at least ``min_score``, preserving all columns. Requires no shuffle."""
        features_df = documents.select(
            struct("*").alias("row"), text_statistics().alias("statistics")
        )
        return features_df.filter(self.score() >= min_score).select("row.*")

    def _log_density(self, label: int, statistics_col: str) -> Column:
        factor = np.array(self.factors[label])
        centred = [
            f"(`{statistics_col}`[{index}] - ({mean!r}D))"
            for index, mean in enumerate(self.means[label])
        ]
        whitened = (
            " + ".join(
                f"({weight!r}D) * {value}"
                for weight, value in zip(weights[: row + 1], centred)
            )
            for row, weights in enumerate(np.linalg.inv(factor).tolist())
        )
        mahalanobis = expr(" + ".join(f"pow({value}, 2)" for value in whitened))
        return (
            float(self.log_priors[label] - np.log(factor.diagonal()).sum())
            - mahalanobis / 2
        )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit the model on all (``doc_id``, ``statistics``) rows that have a ``quality`` of 0 or 1 in ``labels``.

    ``pooling`` shrinks each class's covariance towards the pooled covariance, and ``shrinkage`` towards the overall
    variances. Null ids and other labels are ignored. Duplicate labels count once, and a document with both labels
    counts in both classes. If either class is empty, every text with words scores the smoothed prior of label 1.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    counts, sums, products = _compute_class_moments(
        statistics.select("doc_id", "statistics").dropna().join(valid_labels, "doc_id")
    )
    log_priors = [math.log((count + 1) / (counts.sum() + 2)) for count in counts]
    identity = np.eye(len(STATISTIC_NAMES))
    if not counts.all():
        return QualityModel(
            log_priors, np.zeros_like(sums).tolist(), [identity.tolist()] * 2
        )

    means = sums / counts[:, None]
    covariances = (
        products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    )
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = (
        products.sum(axis=0).diagonal() / counts.sum()
        - (sums.sum(axis=0) / counts.sum()) ** 2
    )
    blended = (1 - pooling) * covariances + pooling * pooled
    shrunk = (1 - shrinkage) * blended + (
        shrinkage * variances + _MIN_VARIANCE
    ) * identity
    return QualityModel(log_priors, means.tolist(), np.linalg.cholesky(shrunk).tolist())


def _compute_class_moments(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row count, feature sums and sums of pairwise feature products for each label."""
    n_features = len(STATISTIC_NAMES)
    pairs = list(combinations_with_replacement(range(n_features), 2))
    totals = examples.groupBy(col("quality").cast("int")).agg(
        F.count("*"),
        array(*(expr(f"sum(statistics[{i}])") for i in range(n_features))),
        array(*(expr(f"sum(statistics[{i}] * statistics[{j}])") for i, j in pairs)),
    )
    counts = np.zeros(2)
    sums = np.zeros((2, n_features))
    products = np.zeros((2, n_features, n_features))
    rows, columns = np.transpose(pairs)
    for label, count, class_sums, class_products in totals.collect():
        counts[label], sums[label] = count, class_sums
        products[label, rows, columns] = products[label, columns, rows] = class_products
    return counts, sums, products


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    n_words = words.counts + _PRIOR_WORDS
    n_bytes = np.diff(words.byte_bounds) + _PRIOR_BYTES
    is_capital, is_symbol = (
        np.frombuffer(words.data.translate(table), bool)
        for table in (_IS_CAPITAL, _IS_SYMBOL)
    )

    def count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))

    # Put the text index in the high bits so that a single sort groups duplicate trigrams within each text.
    starts = words.window_starts(3)
    trigrams = np.sort(
        words.owners[starts] << 40
        | (rolling_hashes(words.hashes, 3)[starts] >> 24).view(np.int64)
    )
    ratios = [
        count_per_text(is_capital, words.byte_bounds) / n_bytes,
        count_per_text(is_symbol, words.byte_bounds) / n_bytes,
        count_per_text(is_symbol[words.ends - 1], words.bounds) / n_words,
        count_per_text(~mark_run_starts(words.hashes, words.owners), words.bounds)
        / n_words,
        count_per_text(
            ~mark_run_starts(trigrams),
            counts_to_offsets(np.maximum(words.counts - 2, 0)),
        )
        / n_words,
    ]
    features = np.column_stack(
        [np.log(n_words), np.log(n_bytes / n_words), *np.arcsin(np.sqrt(ratios))]
    )
    offsets = pa.array(np.arange(len(texts) + 1) * len(STATISTIC_NAMES), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, features.ravel(), mask=pa.array(words.counts == 0)
    )
