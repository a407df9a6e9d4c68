"""Gradient-boosted trees for small, bounded training sets, as arrays that tasks apply to whole batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Full binary trees of one depth: a feature and threshold for each inner node, a value for each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of the positive class for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32, smoothing: float = 1.0) -> BoostedTrees:
    """Boost ``trees`` trees on the logistic loss, splitting at quantiles of each feature."""
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)], axis=1)
    cells = binned + np.arange(width) * bins
    share = min(max(y.mean(), 1e-3), 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    margin, inner = np.full(n, start), 2 ** depth - 1
    features, thresholds, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, weight, node = y - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * width * bins + cells).ravel()
            sums = lambda v: np.bincount(at, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2)
            g, h = sums(slope), sums(weight)
            rest_g, rest_h = g[:, :, -1:] - g, h[:, :, -1:] - h
            gain = np.where((h > 1e-3) & (rest_h > 1e-3), g ** 2 / (h + smoothing) + rest_g ** 2 / (rest_h + smoothing), 0)
            best = gain.reshape(count, -1).argmax(axis=1)
            for k, (feature, cut) in enumerate(zip(*np.divmod(best, bins))):
                if cut < len(cuts[feature]):
                    features[t, first + k], thresholds[t, first + k] = feature, cuts[feature][cut]
            node = 2 * node + 1 + (x[np.arange(n), features[t, node]] > thresholds[t, node])
        sums = lambda v: np.bincount(node - inner, v, inner + 1)
        leaves[t] = rate * sums(slope) / (sums(weight) + smoothing)
        margin += leaves[t, node - inner]
    return BoostedTrees(features, thresholds, leaves, start)
