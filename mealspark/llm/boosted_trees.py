"""Gradient-boosted trees for binary classification, small enough to be serialised with a task and applied in it.

The trees are symmetric (oblivious): all nodes of a level share one split, so the split outcomes form the bits of a
row's leaf index.
"""

from dataclasses import dataclass

import numpy as np

from mealspark.llm.training import compute_bin_edges, prior_log_odds, sigmoid

_N_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble in which tree t splits on whether feature ``features[t, level]`` exceeds ``thresholds[t, level]``."""

    intercept: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds of label 1 for each row of features."""
        leaf_idx = np.zeros((len(rows), len(self.leaves)), np.int64)
        for features, thresholds in zip(self.features.T, self.thresholds.T):
            leaf_idx = 2 * leaf_idx + (rows[:, features] > thresholds)
        return self.intercept + self.leaves[np.arange(len(self.leaves)), leaf_idx].sum(
            axis=1
        )


def _find_best_split(
    cells: np.ndarray, n_leaves: int, gradient: np.ndarray, hessian: np.ndarray
) -> tuple[int, int]:
    """Return the feature and the bin to split after that maximise the total gain over all leaves.

    ``cells`` holds flat indices into the (leaf, feature, bin) histogram.
    """
    n_features = cells.shape[1]
    g, h = (
        np.bincount(
            cells.ravel(),
            np.repeat(weights, n_features),
            n_leaves * n_features * _N_BINS,
        )
        .reshape(n_leaves, n_features, _N_BINS)
        .cumsum(axis=2)
        for weights in (gradient, hessian)
    )
    gains = g**2 / (h + _L2_PENALTY) + (g[..., -1:] - g) ** 2 / (
        h[..., -1:] - h + _L2_PENALTY
    )
    return divmod(int(gains.sum(axis=0).argmax()), _N_BINS)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially to the gradient of the logistic loss, with a Newton step in each leaf."""
    edges = np.full((rows.shape[1], _N_BINS), np.inf)
    for padded_edges, column in zip(edges, rows.T):
        column_edges = compute_bin_edges(column, _N_BINS)
        padded_edges[: len(column_edges)] = column_edges
    bins = np.column_stack(
        [
            i * _N_BINS + np.searchsorted(edges[i], column)
            for i, column in enumerate(rows.T)
        ]
    )
    model = BoostedTrees(
        prior_log_odds(labels.sum(), len(labels)),
        np.zeros((n_trees, depth), np.int64),
        np.zeros((n_trees, depth)),
        np.zeros((n_trees, 2**depth)),
    )
    log_odds = np.full(len(rows), model.intercept)
    for tree in range(n_trees):
        predicted = sigmoid(log_odds)
        gradient = labels - predicted
        hessian = predicted * (1 - predicted)
        leaf_idx = np.zeros(len(rows), np.int64)
        for level in range(depth):
            feature, split_bin = _find_best_split(
                bins + (leaf_idx * edges.size)[:, None], 2**level, gradient, hessian
            )
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            leaf_idx = 2 * leaf_idx + (rows[:, feature] > edges[feature, split_bin])
        steps = np.bincount(leaf_idx, gradient, 2**depth) / (
            np.bincount(leaf_idx, hessian, 2**depth) + _L2_PENALTY
        )
        model.leaves[tree] = learning_rate * steps
        log_odds += model.leaves[tree, leaf_idx]
    return model


def fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and offset that calibrate held-out log-odds (Platt scaling).

    Weak regularisation towards slope 1 and offset 0 keeps the fit finite when the classes are separable or absent.
    """
    design = np.column_stack([log_odds, np.ones(len(log_odds))])
    prior = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(30):
        predicted = sigmoid(design @ coefs)
        hessian = design.T @ (design * (predicted * (1 - predicted))[:, None]) + np.eye(
            2
        )
        coefs += np.linalg.solve(
            hessian, design.T @ (labels - predicted) + prior - coefs
        )
    return float(coefs[0]), float(coefs[1])
