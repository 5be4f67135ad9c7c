"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions" (2013). The log-odds
are a sum of lookup tables, one per feature and one per selected pair. Boosting updates the tables round-robin, adding
a shallow tree fitted over each table's bins, so the final model does not need to store any trees.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from mealspark.llm.training import compute_bin_edges, prior_log_odds, sigmoid

# Added to each leaf's Hessian sum to shrink the updates of leaves with few rows.
_L2_PENALTY = 2.0
_TREE_DEPTH = 2


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the lookup table sizes and the boosting schedule."""

    n_bins: int = 128
    n_pair_bins: int = 16
    n_pairs: int = 6
    n_cycles: int = 120
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return sigmoid(log_odds)


def _leaf_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + _L2_PENALTY)


def _fit_shallow_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int = _TREE_DEPTH
) -> np.ndarray:
    """Grow a tree greedily over a histogram and return the Newton step of each cell's leaf."""
    splits = []
    for axis, n_bins in enumerate(gradient.shape):
        if depth and n_bins > 1:
            g, h = (
                np.moveaxis(sums, axis, 0).reshape(n_bins, -1).sum(1).cumsum()
                for sums in (gradient, hessian)
            )
            gains = _leaf_gain(g[:-1], h[:-1]) + _leaf_gain(
                g[-1] - g[:-1], h[-1] - h[:-1]
            )
            splits.append((gains.max(), axis, gains.argmax() + 1))
    if not splits:
        return np.full(gradient.shape, gradient.sum() / (hessian.sum() + _L2_PENALTY))
    _, axis, split_bin = max(splits)
    children = zip(
        np.split(gradient, [split_bin], axis), np.split(hessian, [split_bin], axis)
    )
    return np.concatenate(
        [_fit_shallow_tree(*child, depth - 1) for child in children], axis
    )


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, predicted: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and Hessian of the logistic loss in each cell."""
    derivatives = labels - predicted, predicted * (1 - predicted)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in derivatives
    ]


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingSettings,
):
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(settings.n_cycles):
        for term, cells in zip(terms, cells_by_term):
            step = settings.learning_rate * _fit_shallow_tree(
                *_build_histograms(term, cells, labels, sigmoid(log_odds))
            )
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _init_terms(rows: np.ndarray, n_axes: int, n_bins: int) -> list[Term]:
    edges = [compute_bin_edges(column, n_bins) for column in rows.T]
    return [
        Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in combinations(range(len(edges)), n_axes)
    ]


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions with the highest single-tree gain on the residuals."""
    intercept = prior_log_odds(labels.sum(), len(labels))
    if not len(rows):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(rows), intercept)
    main_effects = _init_terms(rows, 1, settings.n_bins)
    _boost(main_effects, rows, labels, log_odds, settings)
    predicted = sigmoid(log_odds)

    def score_interaction(term: Term) -> float:
        gradient, hessian = _build_histograms(term, term.cells(rows), labels, predicted)
        return (gradient * _fit_shallow_tree(gradient, hessian)).sum()

    interactions = sorted(
        _init_terms(rows, 2, settings.n_pair_bins), key=score_interaction, reverse=True
    )[: settings.n_pairs]
    _boost(interactions, rows, labels, log_odds, settings)
    return AdditiveModel(intercept, (*main_effects, *interactions))
