"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions"
(2013). Each tree uses one feature or feature pair, so a term's trees sum to a single lookup table.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

Term = tuple[int, ...]

# Number of feature bins merged into one bin along each axis of an interaction table.
_PAIR_BIN_FACTOR = 8


@dataclass(frozen=True)
class AdditiveModel:
    """Models log-odds as an intercept plus one table lookup per term, binned by ``edges``."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        bins = _bin_features(features, self.edges)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.ravel()[_cell_indices(bins, term, table.shape)]
        return _sigmoid(logits)


@dataclass(frozen=True)
class CyclicBoosting:
    """Boosts all main effects, then the top ``pairs`` interactions, for ``cycles`` rounds each."""

    bins: int = 128
    cycles: int = 80
    pairs: int = 6
    learning_rate: float = 0.1
    ridge: float = 1.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit by minimising logistic loss. Empty input gives a model that always predicts 0.5."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        edges = [_quantile_edges(column, self.bins) for column in features.T]
        bins = _bin_features(features, edges)
        logits = np.full(len(labels), intercept)
        num_bins = {
            feature: len(bin_edges) + 1
            for feature, bin_edges in enumerate(edges)
            if len(bin_edges)
        }
        main_effects = {
            (feature,): np.zeros(size) for feature, size in num_bins.items()
        }
        self._boost(main_effects, bins, labels, logits)

        interactions = {
            pair: np.zeros(
                [(num_bins[feature] - 1) // _PAIR_BIN_FACTOR + 1 for feature in pair]
            )
            for pair in itertools.combinations(num_bins, 2)
        }
        gains = {
            pair: self._tree(
                _cell_indices(bins, pair, table.shape), table.shape, labels, logits
            )[0]
            for pair, table in interactions.items()
        }
        top_pairs = sorted(interactions, key=gains.get, reverse=True)[: self.pairs]
        interactions = {pair: interactions[pair] for pair in top_pairs}
        self._boost(interactions, bins, labels, logits)
        return AdditiveModel(intercept, edges, main_effects | interactions)

    def _boost(
        self,
        tables: dict[Term, np.ndarray],
        bins: list,
        labels: np.ndarray,
        logits: np.ndarray,
    ) -> None:
        """Add trees scaled by the learning rate, updating ``tables`` and ``logits`` in place."""
        cell_indices = {
            term: _cell_indices(bins, term, table.shape)
            for term, table in tables.items()
        }
        for _ in range(self.cycles):
            for term, table in tables.items():
                step = (
                    self.learning_rate
                    * self._tree(cell_indices[term], table.shape, labels, logits)[1]
                )
                table += step
                logits += step.ravel()[cell_indices[term]]

    def _tree(
        self,
        cell_indices: np.ndarray,
        shape: tuple,
        labels: np.ndarray,
        logits: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        """Fit the best depth-two tree over a term's cells and return its gain and Newton steps."""
        predicted = _sigmoid(logits)
        slope, curvature = (
            np.bincount(cell_indices, weights, np.prod(shape)).reshape(shape)
            for weights in (labels - predicted, predicted * (1 - predicted))
        )
        find_leaves = _interval_leaves if len(shape) == 1 else _quadrant_leaves
        gain, steps = 0.0, np.zeros(shape)
        for leaf in find_leaves(slope, curvature, self.ridge):
            steps[leaf] = step = slope[leaf].sum() / (
                curvature[leaf].sum() + self.ridge
            )
            gain += step * slope[leaf].sum()
        return gain, steps


def _interval_leaves(
    slope: np.ndarray, curvature: np.ndarray, ridge: float
) -> list[slice]:
    """Split one feature's bins at the highest-gain position, then split each child once more."""

    def find_split(start: int, stop: int) -> int:
        return start + int(
            _split_gains(slope[start:stop], curvature[start:stop], ridge).argmax()
        )

    root_split = find_split(0, len(slope))
    bounds = (
        0,
        find_split(0, root_split),
        root_split,
        find_split(root_split, len(slope)),
        len(slope),
    )
    return [slice(*pair) for pair in itertools.pairwise(bounds)]


def _quadrant_leaves(
    slope: np.ndarray, curvature: np.ndarray, ridge: float
) -> list[tuple]:
    """Jointly choose a root split on the first feature and two child splits on the second."""
    upper = [_prefix_sums(values.T).T for values in (slope, curvature)]
    lower = [values[-1] - values for values in upper]
    upper_gains = _split_gains(*upper, ridge)
    lower_gains = _split_gains(*lower, ridge)
    row = (upper_gains.max(axis=1) + lower_gains.max(axis=1)).argmax()
    upper_col = upper_gains[row].argmax()
    lower_col = lower_gains[row].argmax()
    return [
        np.s_[:row, :upper_col],
        np.s_[:row, upper_col:],
        np.s_[row:, :lower_col],
        np.s_[row:, lower_col:],
    ]


def _split_gains(slope: np.ndarray, curvature: np.ndarray, ridge: float) -> np.ndarray:
    """Return the gain at each split position along the last axis, including both endpoints."""
    left_grad = _prefix_sums(slope)
    left_hess = _prefix_sums(curvature)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    return left_grad**2 / (left_hess + ridge) + right_grad**2 / (right_hess + ridge)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, axis=-1, include_initial=True)


def _quantile_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return approximate quantile bin edges, each the midpoint of two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    bin_indices = (counts.cumsum() - counts / 2) * num_bins // max(len(values), 1)
    bin_ends = np.flatnonzero(np.diff(bin_indices))
    return (distinct[bin_ends] + distinct[bin_ends + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(edges, features.T)
    ]


def _cell_indices(bins: list[np.ndarray], term: Term, shape: tuple) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    return np.ravel_multi_index(
        [bins[feature] // _PAIR_BIN_FACTOR for feature in term], shape
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
