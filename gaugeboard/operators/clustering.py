"""K-means initialized from quantile bins of one feature.

MLlib's ``KMeans`` uses random initialization, so its result depends on the partitioning and may be
worse than plain quantile binning. Lloyd's algorithm initialized from the bins is reproducible and can
only improve on them. Each iteration is one aggregation that returns ``k`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
)

from gaugeboard.operators.scaling import Scaling, fit_scaling, standardize

CONVERGENCE_FRACTION = 0.005
MAX_ITERATIONS = 1000

Centroids = list[list[float]]

_SQUARED_DISTANCE_EPSILON = 1e-20


@dataclass(frozen=True)
class KMeansModel:
    """Cluster centroids, in the standardized units of ``scaling``."""

    scaling: Scaling
    centres: Centroids

    def assign(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the zero-based index of each row's nearest centroid as ``output_col``."""
        scaled = {
            f"_scaled_{name}": column
            for name, column in standardize(self.scaling).items()
        }
        return (
            rows.withColumns(scaled)
            .withColumn(output_col, _nearest_centroid(list(scaled), self.centres))
            .drop(*scaled)
        )


def fit_kmeans(
    rows: DataFrame,
    features: Sequence[str],
    k: int,
    band_by: str,
    max_steps: int = MAX_ITERATIONS,
) -> KMeansModel:
    """Fit ``k`` clusters on the standardized features, or fewer if there are fewer distinct rows.

    Converges once at most ``CONVERGENCE_FRACTION`` of the rows are closer to another cluster's mean
    than to their own, and raises ``RuntimeError`` if that takes more than ``max_steps`` iterations.
    ``rows`` is scanned in every iteration, so pass a materialized DataFrame.
    """
    scaling = fit_scaling(rows, features)
    feature_cols = list(scaling)
    if not feature_cols or k == 1:
        return KMeansModel(scaling, [[0.0] * len(feature_cols)])
    points = rows.withColumns(standardize(scaling))
    quantiles = points.agg(
        percentile_approx(band_by, [i / k for i in range(1, k)])
    ).first()[0]
    bin_id = sum(
        ((col(band_by) > quantile).cast("int") for quantile in quantiles), lit(0)
    )
    centroids = _reseed_empty_clusters(
        points,
        feature_cols,
        _update_centroids(points, feature_cols, bin_id, bin_id)[0],
        k,
    )

    # ``candidate`` holds the previous centroids, unless the last update dropped or reseeded a cluster.
    candidate = None
    for _ in range(max_steps):
        labels = _nearest_centroid(feature_cols, centroids)
        prev_labels = _nearest_centroid(feature_cols, candidate or centroids)
        means, reassigned_fraction = _update_centroids(
            points, feature_cols, labels, prev_labels
        )
        if candidate and reassigned_fraction <= CONVERGENCE_FRACTION:
            return KMeansModel(scaling, candidate)
        reseeded = _reseed_empty_clusters(points, feature_cols, means, k)
        candidate = centroids if len(centroids) == len(means) == len(reseeded) else None
        centroids = reseeded
    raise RuntimeError(f"the clusters have not settled after {max_steps} steps")


def _update_centroids(
    points: DataFrame, feature_cols: list[str], labels: Column, prev_labels: Column
) -> tuple[Centroids, float]:
    """Return the mean of each non-empty cluster, and the fraction of rows whose label differs from ``prev_labels``."""
    labelled = points.withColumns({"_label": labels, "_earlier": prev_labels})
    summary = labelled.groupBy("_label").agg(
        array(*map(avg, feature_cols)).alias("mean"),
        count("*").alias("members"),
        count_if(col("_label") != col("_earlier")).alias("moved"),
    )
    clusters = sorted(summary.collect())
    return [row.mean for row in clusters], sum(row.moved for row in clusters) / sum(
        row.members for row in clusters
    )


def _reseed_empty_clusters(
    points: DataFrame, feature_cols: list[str], centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    while len(centroids) < k:
        nearest_sq_distance = array_min(_squared_distances(feature_cols, centroids))
        sq_distance, *farthest_point = points.agg(
            F.max(array(nearest_sq_distance, *feature_cols))
        ).first()[0]
        if sq_distance < _SQUARED_DISTANCE_EPSILON:
            break
        centroids = [*centroids, farthest_point]
    return centroids


def _nearest_centroid(feature_cols: list[str], centroids: Centroids) -> Column:
    sq_distances = _squared_distances(feature_cols, centroids)
    return (array_position(sq_distances, array_min(sq_distances)) - 1).cast("int")


def _squared_distances(feature_cols: list[str], centroids: Centroids) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        return (
            " + ".join(
                f"pow(`{name}` - {value!r}D, 2)"
                for name, value in zip(feature_cols, centroid)
            )
            or "0D"
        )

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")
