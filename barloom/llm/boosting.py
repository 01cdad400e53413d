"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays.

See Friedman, "Greedy Function Approximation" (2001), and Chen and Guestrin (2016) for the
second-order gain. Every tree is complete and stored in heap order: node ``i`` has the children
``2i + 1`` and ``2i + 2``. Traversal is thus vectorized over all rows and trees, one step per level.
"""

from typing import NamedTuple

import numpy as np

from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BINS = 128
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.5


class BoostedTrees(NamedTuple):
    """Ensemble with one array row per tree. Samples go right if ``feature`` > ``threshold``."""

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of a feature matrix."""
        num_trees, num_splits = self.feature.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(samples, self.feature[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.threshold[trees, nodes])
        return _sigmoid(self.prior + self.leaf[trees, nodes - num_splits].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees that minimize log loss on labels in [0, 1]. With no samples, they predict 0.5."""
    model = BoostedTrees(
        prior=float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
        feature=np.zeros((trees, 2**depth - 1), np.intp),
        threshold=np.full((trees, 2**depth - 1), np.inf),
        leaf=np.zeros((trees, 2**depth)),
    )
    if not len(samples):
        return model

    edges = np.quantile(samples, np.arange(1, _BINS + 1) / _BINS, axis=0).T
    edges[:, -1] = np.inf
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    margins = np.full(len(samples), model.prior)
    for tree in range(trees):
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for width in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, width, gradients, hessians
            )
            model.feature[tree, width - 1 : 2 * width - 1] = feature
            model.threshold[tree, width - 1 : 2 * width - 1] = edges[feature, split_bin]
            nodes = 2 * nodes + (
                binned[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, stat, 2**depth) for stat in (gradients, hessians)
        )
        model.leaf[tree] = -learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION)
        margins += model.leaf[tree, nodes]
    return model


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node of a level.

    A node whose best gain is below ``_MIN_GAIN`` sends all bins left.
    """
    flat_bins = binned + nodes * _BINS

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [np.bincount(row, weights, width * _BINS) for row in flat_bins]
        )
        return histograms.reshape(-1, width, _BINS).swapaxes(0, 1).cumsum(axis=2)

    def score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _L2_REGULARIZATION)

    left = np.array([cumulative_histograms(gradients), cumulative_histograms(hessians)])
    total = left[..., -1:]
    gains = (score(*left) + score(*(total - left)) - score(*total)).reshape(width, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
    return feature, np.where(gains.max(axis=1) >= _MIN_GAIN, split_bin, _BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
