"""Linear models fitted from means and covariances, which are computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Eigenvalues of the correlation matrix below this threshold are treated as floating-point noise.
SINGULARITY_THRESHOLD = 1e-12


@dataclass(frozen=True)
class Moments:
    """Mean and population covariance of a set of columns. Constant columns have exactly zero variance."""

    columns: tuple[str, ...]
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def inverse_deviation(self) -> np.ndarray:
        """The reciprocal of each column's standard deviation, or 0 for a constant column."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)

    @property
    def correlation(self) -> np.ndarray:
        return self.covariance * np.outer(
            self.inverse_deviation, self.inverse_deviation
        )

    def standardized(self) -> list[Column]:
        """Return the columns scaled to zero mean and unit standard deviation."""
        scaling_params = zip(
            self.columns, self.mean.tolist(), self.inverse_deviation.tolist()
        )
        return [(F.col(name) - mean) * factor for name, mean, factor in scaling_params]


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of ``columns``, which must not contain nulls. Return ``None`` if ``df`` is empty."""
    row = df.agg(
        F.count("*").alias("rows"),
        F.array(*[F.avg(name) for name in columns]).alias("mean"),
        F.array(*[F.min(name) < F.max(name) for name in columns]).alias("varies"),
        F.array(
            *[F.covar_pop(*sorted([a, b])) for a in columns for b in columns]
        ).alias("covariance"),
    ).first()
    if row.rows == 0:
        return None
    covariance = np.reshape(row.covariance, (len(columns), -1)) * np.outer(
        row.varies, row.varies
    )
    return Moments(tuple(columns), np.array(row.mean), covariance)


def _weighted_sum(weights: np.ndarray, terms: Sequence[Column]) -> Column:
    return sum(
        (weight * term for weight, term in zip(weights.tolist(), terms)), F.lit(0.0)
    )


def fit_least_squares(
    training_df: DataFrame, features: Sequence[str], target: str
) -> Column:
    """Fit a linear regression with intercept and return a column that predicts ``target``.

    The prediction is null if there are no training rows. Constant or collinear features get the
    minimum-norm solution.
    """
    moments = compute_moments(training_df, [*features, target])
    if moments is None:
        return F.lit(None).cast("double")
    correlation = moments.correlation
    weights = np.linalg.lstsq(
        correlation[:-1, :-1], correlation[:-1, -1], rcond=SINGULARITY_THRESHOLD
    )[0]
    weights *= np.sqrt(moments.covariance[-1, -1])
    return float(moments.mean[-1]) + _weighted_sum(weights, moments.standardized()[:-1])


def squared_mahalanobis(points: DataFrame, columns: Sequence[str]) -> Column:
    """Return each row's squared Mahalanobis distance from the mean of ``points``; null if the covariance is singular."""
    moments = compute_moments(points, columns)
    if moments is not None:
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        if eigenvalues.min() > SINGULARITY_THRESHOLD:
            projections = [
                _weighted_sum(eigenvector, moments.standardized())
                for eigenvector in eigenvectors.T
            ]
            return _weighted_sum(
                1 / eigenvalues, [projection * projection for projection in projections]
            )
    return F.lit(None).cast("double")
