"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters. `l2` regularises leaf values; `min_weight` is a leaf's minimum hessian sum."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 64
    l2: float = 1.0
    min_weight: float = 0.1


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array; node n has children 2n+1 and 2n+2.

    Values above the threshold go right, so an infinite threshold marks a node that does not split.
    """

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, traversing all trees level by level."""
        n_trees, n_splits = self.features.shape
        rows = np.arange(len(inputs))[:, None]
        trees = np.arange(n_trees)
        nodes = np.zeros((len(inputs), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            goes_right = (
                inputs[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return _sigmoid(
            self.base_margin + self.leaves[trees, nodes - n_splits].sum(axis=1)
        )


def fit_forest(
    inputs: np.ndarray, labels: np.ndarray, settings: TreeSettings
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss. With no training rows, always predict 0.5.

    Ties in split gain are broken by the lowest feature index, then the lowest threshold.
    """
    n_trees = settings.n_trees if len(labels) else 0
    n_leaves = 2**settings.depth
    positive_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    forest = Forest(
        base_margin=float(np.log(positive_rate / (1 - positive_rate))),
        features=np.zeros((n_trees, n_leaves - 1), np.intp),
        thresholds=np.zeros((n_trees, n_leaves - 1)),
        leaves=np.zeros((n_trees, n_leaves)),
    )
    if not n_trees:
        return forest

    edges = np.array([_bin_edges(column, settings.n_bins) for column in inputs.T])
    bins = np.array(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(edges, inputs.T)
        ]
    )
    margins = np.full(len(labels), forest.base_margin)
    for tree in range(n_trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(settings.depth):
            flat_bins = nodes * settings.n_bins + bins
            shape = (n_nodes, settings.n_bins)
            features, split_bins = _best_splits(
                _histograms(flat_bins, gradients, shape),
                _histograms(flat_bins, hessians, shape),
                settings,
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(nodes))] > split_bins[nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes, values, n_leaves) for values in (gradients, hessians)
        )
        forest.leaves[tree] = (
            settings.learning_rate * grad_sums / (hess_sums + settings.l2)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between adjacent values; the last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _histograms(
    flat_bins: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum `values` by node, feature and bin."""
    sums = [
        np.bincount(feature_bins, values, np.prod(shape)).reshape(shape)
        for feature_bins in flat_bins
    ]
    return np.stack(sums, axis=1)


def _best_splits(
    gradients: np.ndarray, hessians: np.ndarray, settings: TreeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child.

    If no split has a positive gain, return the final bin so that all rows go left.
    """
    left_grad = gradients.cumsum(axis=2)
    left_hess = hessians.cumsum(axis=2)
    total_grad = left_grad[:, :, -1:]
    total_hess = left_hess[:, :, -1:]
    gains = (
        left_grad**2 / (left_hess + settings.l2)
        + (total_grad - left_grad) ** 2 / (total_hess - left_hess + settings.l2)
        - total_grad**2 / (total_hess + settings.l2)
    )
    gains[np.minimum(left_hess, total_hess - left_hess) < settings.min_weight] = 0
    gains = gains.reshape(len(gains), -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), settings.n_bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, settings.n_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
