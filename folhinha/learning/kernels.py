"""Numerical routines that fit the models on data already aggregated by Spark."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_IPF_TOLERANCE = {"atol": 4e-3, "rtol": 4e-5}


def fit_ipf(counts: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Scale ``exposure`` to each unit's marginal totals by iterative proportional fitting (IPF).

    ``counts`` has the axes of ``exposure`` plus a leading unit axis. Iterations are vectorized
    across units, and converged units are skipped. Convergence is guaranteed because each unit's
    own counts already form a table with the target marginals.
    """
    axes = set(range(1, counts.ndim))
    summed_axes = [tuple(axes - {axis}) for axis in axes]
    targets = [counts.sum(axis=other_axes, keepdims=True) for other_axes in summed_axes]
    fitted = np.broadcast_to(exposure, counts.shape).astype(float)
    pending = np.arange(len(counts))
    while pending.size:
        tables = fitted[pending]
        converged = np.ones(pending.size, dtype=bool)
        for other_axes, target in zip(summed_axes, targets):
            marginal = tables.sum(axis=other_axes, keepdims=True)
            tables *= target[pending] / np.where(marginal > 0, marginal, 1)
        for other_axes, target in zip(summed_axes, targets):
            marginal = tables.sum(axis=other_axes, keepdims=True)
            converged &= np.isclose(marginal, target[pending], **_IPF_TOLERANCE).all(
                tuple(axes)
            )
        fitted[pending] = tables
        pending = pending[~converged]
    return fitted


def integers(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists of whole numbers to a matrix of Python ints to avoid overflow."""
    values = [int(value) for value in lists.flatten().to_pylist()]
    return np.array(values, dtype=object).reshape(len(lists), -1)


def solve_least_squares(
    feature_sums: np.ndarray, target_sums: np.ndarray
) -> np.ndarray:
    """Return each unit's least-squares coefficients followed by its residual sum of squares.

    Per unit, ``feature_sums`` holds the flattened X'X and ``target_sums`` holds X'y followed by
    y'y. Bareiss elimination uses integer arithmetic, so singular systems are detected exactly and
    return NaN, and a perfect fit has a residual of exactly zero.
    """
    num_units, gram_size = target_sums.shape
    gram = np.empty((num_units, gram_size, gram_size), dtype=object)
    gram[:, :-1, :-1] = feature_sums.reshape(num_units, gram_size - 1, gram_size - 1)
    gram[:, -1, :] = gram[:, :, -1] = target_sums
    previous_pivot = np.ones((len(gram), 1, 1), dtype=object)
    is_full_rank = np.ones(len(gram), dtype=bool)
    for step in range(gram.shape[1] - 1):
        pivot_row = gram[:, [step], :]
        pivot = pivot_row[:, :, [step]]
        is_full_rank &= pivot[:, 0, 0] != 0
        gram = (gram * pivot - gram[:, :, [step]] * pivot_row) // previous_pivot
        gram[:, [step], :] = pivot_row
        previous_pivot = np.where(pivot != 0, pivot, 1)
    solution = np.full(gram.shape[:2], np.nan)
    solution[is_full_rank] = gram[is_full_rank, :, -1] / previous_pivot[is_full_rank, 0]
    return solution


def fit_best_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, num_runs: int
) -> np.ndarray:
    """Run weighted k-means ``num_runs`` times and return the centroids with the lowest inertia.

    Returns fewer than ``num_clusters`` centroids if there are too few distinct points.
    """
    rng = np.random.default_rng(0)
    runs = [_fit_k_means(points, weights, num_clusters, rng) for _ in range(num_runs)]
    return min(
        runs,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )


def _fit_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids, sampling_weights = points[:0], weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centroids).min(axis=1)
    previous_centroids = np.full_like(centroids, np.inf)
    while not np.allclose(centroids, previous_centroids, atol=1e-4):
        previous_centroids = centroids.copy()
        labels = _squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            in_cluster = labels == cluster
            centroids[cluster] = np.average(
                points[in_cluster], axis=0, weights=weights[in_cluster]
            )
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    differences = points[:, np.newaxis] - centroids
    return np.einsum("pcd,pcd->pc", differences, differences)
