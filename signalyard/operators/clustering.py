"""Low-dimensional k-means that needs few passes over the data.

k-means needs restarts to be reliable, but each restart would cost dozens of passes. The restarts
therefore run on a fixed-size grid histogram of all points. The best centroids then initialize Lloyd's
algorithm on the full data, where it converges quickly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.bounded import collect_bounded
from signalyard.operators.linear_models import compute_moments

HISTOGRAM_CELLS = 40_000
RESTARTS = 10
MAX_PASSES = 300

# Lloyd's algorithm stops once at most this fraction of points is reassigned.
CONVERGENCE_TOLERANCE = 0.005

# Squared distances up to this value are treated as floating-point error in the mean.
VARIANCE_EPSILON = 1e-24


def _build_grid_histogram(
    points: DataFrame, features: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean point and point count of each grid cell. Cells get wider farther from the mean."""
    half_bins = max(int(HISTOGRAM_CELLS ** (1 / len(features))) // 2, 1)
    cells = [
        F.least(
            F.greatest(F.floor(F.asinh(feature) * half_bins / 3), F.lit(-half_bins)),
            F.lit(half_bins - 1),
        )
        for feature in features
    ]
    histogram = points.groupBy(*cells).agg(
        F.array(*map(F.avg, features)).alias("mean"), F.count("*").alias("weight")
    )
    rows = sorted(collect_bounded(histogram, HISTOGRAM_CELLS, "the histogram"))
    return np.array([row.mean for row in rows]), np.array(
        [row.weight for row in rows], float
    )


def _init_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best centroids from several weighted k-means++ runs; fewer than ``k`` if there are fewer cells."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (cells[:, [dim]] - centroids[:, dim]) ** 2 for dim in range(cells.shape[1])
        )

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, cells.shape[1]))
        sampling_weights = weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_PASSES):
            nearest = squared_distances(centroids).argmin(axis=1)
            member_weights = (nearest == np.unique(nearest)[:, None]) * weights
            prev_centroids = centroids
            centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(prev_centroids, centroids):
                break
        return centroids

    return min(
        (run_kmeans() for _ in range(RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and its ``cluster`` index."""
    candidates = [
        F.struct(
            sum(
                (feature - coord) * (feature - coord)
                for feature, coord in zip(features, centroid)
            ).alias("distance"),
            F.lit(index).alias("cluster"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def with_clusters(
    points: DataFrame, columns: Sequence[str], k: int, name: str, seed: int = 0
) -> DataFrame:
    """Add column ``name`` with each point's cluster id, from 1 to ``k``, ordered by the mean of the first column.

    Columns are standardized to zero mean and unit variance. ``points`` is scanned several times, so it should
    be materialized. There are fewer than ``k`` clusters only if there are fewer than ``k`` distinct points.
    Raises ``RuntimeError`` if k-means does not converge.
    """
    moments = compute_moments(points, columns)
    if moments is None:
        return points.withColumn(name, F.lit(None).cast("int"))
    scaled = points.withColumns(
        {
            f"_axis{index}": feature
            for index, feature in enumerate(moments.standardized())
        }
    )
    features = [F.col(f"_axis{index}") for index in range(len(columns))]

    centroids = prev_centroids = _init_centroids(
        *_build_grid_histogram(scaled, features), k, seed
    ).tolist()
    for iteration in range(MAX_PASSES):
        assignment = _nearest_centroid(features, centroids)
        is_reassigned = (
            F.col("cluster") != _nearest_centroid(features, prev_centroids)["cluster"]
            if iteration
            else F.lit(True)
        )
        summary = (
            scaled.select(*features, F.inline(F.array(assignment)))
            .groupBy("cluster")
            .agg(
                F.array(*map(F.avg, features)).alias("mean"),
                F.count("*").alias("size"),
                F.count_if(is_reassigned).alias("moved"),
                F.max("distance").alias("radius"),
                F.array(*[F.max_by(feature, "distance") for feature in features]).alias(
                    "farthest"
                ),
            )
        )
        clusters = sorted(collect_bounded(summary, k, "the cluster summary"))
        by_radius = sorted(
            (cluster for cluster in clusters if cluster.radius > VARIANCE_EPSILON),
            key=lambda c: -c.radius,
        )
        reseeded_centroids = [
            cluster.farthest for cluster in by_radius[: k - len(clusters)]
        ]
        reassigned_fraction = sum(cluster.moved for cluster in clusters) / sum(
            cluster.size for cluster in clusters
        )
        if reassigned_fraction <= CONVERGENCE_TOLERANCE and not reseeded_centroids:
            break
        prev_centroids = centroids
        centroids = [cluster.mean for cluster in clusters] + reseeded_centroids
    else:
        raise RuntimeError(f"k-means has not settled after {MAX_PASSES} passes")

    cluster_order = F.lit(
        [
            cluster.cluster
            for cluster in sorted(clusters, key=lambda cluster: cluster.mean)
        ]
    )
    return scaled.select(
        *points.columns,
        F.array_position(cluster_order, assignment["cluster"]).cast("int").alias(name),
    )
