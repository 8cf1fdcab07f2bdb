"""A logistic additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013)."""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

BINS = 64
PAIR_BINS = 16
TREE_DEPTH = 2
RIDGE = 2.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Models the log-odds as ``intercept`` plus one lookup table entry per term (a feature or a feature pair).
    ``edges`` holds the bin edges of each feature."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(self.bins(features)))

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T)
            ]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        contributions = (
            table.take(_cell_indices(bins, term)) for term, table in self.tables.items()
        )
        return sum(contributions, np.full(bins.shape[1], self.intercept))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, n_pairs: int, cycles: int, rate: float
) -> AdditiveModel:
    """Boost the main effects, then the ``n_pairs`` interactions with the highest single-tree gain on the residuals.

    Labels must be between 0 and 1. With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    model = AdditiveModel(
        [_quantile_edges(column) for column in features.T], intercept, {}
    )
    bins = model.bins(features)
    _boost(
        model, [(feature,) for feature in range(len(bins))], bins, labels, cycles, rate
    )
    probabilities = _logistic(model.log_odds(bins))

    def compute_gain(pair: Term) -> float:
        residuals, hessians = _build_histograms(
            _cell_indices(bins, pair), pair, probabilities, labels
        )
        return (_fit_tree(residuals, hessians, TREE_DEPTH) * residuals).sum()

    pairs = sorted(combinations(range(len(bins)), 2), key=compute_gain, reverse=True)
    _boost(model, pairs[:n_pairs], bins, labels, cycles // 2, rate)
    return model


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    cycles: int,
    rate: float,
) -> None:
    """Run cyclic boosting in place, adding a shallow tree scaled by the learning rate to each term's table in turn."""
    log_odds = model.log_odds(bins)
    cells = {term: _cell_indices(bins, term) for term in terms}
    for term in terms * cycles:
        update = rate * _fit_tree(
            *_build_histograms(cells[term], term, _logistic(log_odds), labels),
            TREE_DEPTH
        )
        model.tables[term] = model.tables.get(term, 0) + update
        log_odds += update.take(cells[term])


def _fit_tree(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Greedily fit a tree to the histograms and return the leaf value (Newton step) for each cell.

    Each node splits on all axes at once, so it can find an interaction even when neither feature is predictive alone.
    """
    if depth < residuals.ndim or min(residuals.shape) < 2:
        return np.full(residuals.shape, residuals.sum() / (hessians.sum() + RIDGE))
    gains = sum(
        residual**2 / (hessian + RIDGE)
        for residual, hessian in zip(_split_sums(residuals), _split_sums(hessians))
    )
    best_splits = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.empty(residuals.shape)
    for child in product(
        *((slice(split + 1), slice(split + 1, None)) for split in best_splits)
    ):
        leaf_values[child] = _fit_tree(
            residuals[child], hessians[child], depth - residuals.ndim
        )
    return leaf_values


def _split_sums(histogram: np.ndarray) -> list[np.ndarray]:
    """Return the sums of the two sides (1D) or four quadrants (2D) of every candidate split."""
    sides = [histogram]
    for axis in range(histogram.ndim):
        cumulative_sums = (np.split(side.cumsum(axis), [-1], axis) for side in sides)
        sides = [
            side
            for left_sum, total in cumulative_sums
            for side in (left_sum, total - left_sum)
        ]
    return sides


def _build_histograms(
    cells: np.ndarray, term: Term, probabilities: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    shape = (BINS,) if len(term) == 1 else (PAIR_BINS, PAIR_BINS)
    derivatives = labels - probabilities, probabilities * (1 - probabilities)
    return [
        np.bincount(cells, values, np.prod(shape)).reshape(shape)
        for values in derivatives
    ]


def _cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    row_bins, column_bins = bins[list(term)] * PAIR_BINS // BINS
    return row_bins * PAIR_BINS + column_bins


def _quantile_edges(values: np.ndarray) -> np.ndarray:
    """Return equal-frequency bin edges, each midway between two consecutive distinct values."""
    if not len(values):
        return values
    distinct = np.unique(values)
    lower_indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, BINS) / BINS, method="lower")
    )
    return (distinct[lower_indices] + distinct.take(lower_indices + 1, mode="clip")) / 2


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
