"""Unsupervised clustering and anomaly detection on the output of ``compute_recording_features``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeboard.operators.clustering import KMeansModel, fit_kmeans
from gaugeboard.operators.scaling import squared_mahalanobis

FEATURES = ("average_value", "min_value", "max_value", "root_mean_square")


def fit_regimes(features: DataFrame, num_regimes: int = 4) -> KMeansModel:
    """Cluster recordings into operating regimes with k-means, initialised from bands of RMS vibration level."""
    return fit_kmeans(features, FEATURES, num_regimes, band_by="root_mean_square")


def with_anomaly_scores(features: DataFrame, threshold: float = 16.0) -> DataFrame:
    """Score each recording by squared Mahalanobis distance and flag scores above ``threshold`` as anomalies."""
    scored_df = features.withColumn(
        "anomaly_score", squared_mahalanobis(features, FEATURES)
    )
    return scored_df.withColumn("is_anomaly", col("anomaly_score") > threshold)
