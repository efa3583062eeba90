"""Scaling and standardization of numeric features."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

Scaling = dict[str, tuple[float, float]]
"""The mean and the standard deviation of each feature, by name."""

# Relative tolerance below which variation is treated as floating-point noise on a constant.
_NOISE_TOLERANCE = 1e-12


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """Compute each feature's mean and population standard deviation, excluding constant features."""
    stats = df.agg(*(array(avg(name), stddev_pop(name)) for name in features)).first()
    return {
        name: (mean, stddev)
        for name, (mean, stddev) in zip(features, stats)
        if stddev is not None and stddev > _NOISE_TOLERANCE * abs(mean)
    }


def standardize(scaling: Scaling) -> dict[str, Column]:
    """Return a z-score expression for each feature in ``scaling``."""
    return {
        name: (col(name) - mean) / stddev for name, (mean, stddev) in scaling.items()
    }


def weighted_sum(
    columns: Sequence[Column], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of ``columns`` plus ``intercept``."""
    return sum(
        (
            column * float(weight)
            for column, weight in zip(columns, weights, strict=True)
        ),
        lit(intercept),
    )


def squared_mahalanobis(df: DataFrame, features: Sequence[str]) -> Column:
    """Return each row's squared Mahalanobis distance from the mean of ``df``, using the population covariance.

    Principal components with near-zero variance are dropped, so a singular covariance matrix is supported.
    """
    scaled = list(standardize(fit_scaling(df, features)).values())
    if not scaled:
        return lit(0.0)
    covariances = df.agg(
        *(avg(a * b) for a, b in itertools.product(scaled, repeat=2))
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(list(covariances), (len(scaled), len(scaled)))
    )
    whitened = [
        weighted_sum(scaled, eigenvector / np.sqrt(eigenvalue))
        for eigenvalue, eigenvector in zip(eigenvalues, eigenvectors.T)
        if eigenvalue > _NOISE_TOLERANCE * eigenvalues[-1]
    ]
    return sum((component * component for component in whitened), lit(0.0))
