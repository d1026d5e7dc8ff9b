"""Gradient-boosted trees on histograms, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); larger values go right
    leaf: np.ndarray  # (trees, leaves)
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row; all rows descend all trees a level at a time."""
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.leaf))
        node = np.zeros((len(x), len(self.leaf)), np.int64)
        for _ in range(self.leaf.shape[1].bit_length() - 1):
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return self.base + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, l2: float = 2.0, least: int = 10) -> Trees:
    """Boost ``rounds`` trees for the log loss of labels ``y`` in {0, 1}.

    Values are binned by quantile once; a split is chosen from the sums of
    gradients and curvatures per bin, with at least ``least`` rows a side. With
    no rows, or one class only, every score is the smoothed share of label 1.
    """
    inner = 2**depth - 1
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return Trees(np.zeros((1, inner), np.int64), np.full((1, inner), np.inf), np.zeros((1, inner + 1)), base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    codes = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    features, thresholds, leaves, margin = [], [], [], np.full(len(y), base)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        sums = (p - y, p * (1 - p), np.ones(len(y)))
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f in range(x.shape[1]):
                place = (node - first) * bins + codes[:, f]
                left = [np.bincount(place, s, width * bins).reshape(width, bins).cumsum(axis=1) for s in sums]
                g, h, n = left
                total_g, total_h, total_n = g[:, -1:], h[:, -1:], n[:, -1:]
                gain = g**2 / (h + l2) + (total_g - g) ** 2 / (total_h - h + l2) - total_g**2 / (total_h + l2)
                gain[(n < least) | (total_n - n < least)] = 0
                gain[:, len(edges[f]) :] = 0
                top = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(width), top] > best)
                best[better], cut[better] = gain[better, top[better]], top[better]
                feature[first + better], threshold[first + better] = f, edges[f][top[better]]
            right = codes[np.arange(len(y)), feature[node]] > cut[node - first]
            node = 2 * node + 1 + right
        g, h = (np.bincount(node - inner, s, inner + 1) for s in sums[:2])
        leaf = -rate * g / (h + l2)
        margin += leaf[node - inner]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), base)


def fit_isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots (score, probability) of the best rising step function, for ``np.interp``.

    Neighbouring groups whose means fall are pooled until all rise.
    """
    if not len(y):
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    groups: list[list[float]] = []  # sum of labels, rows, lowest and highest score
    values, inverse, counts = np.unique(score, return_inverse=True, return_counts=True)
    for value, n, ones in zip(values, counts, np.bincount(inverse, y)):
        groups.append([ones, n, value, value])
        while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
            ones, n, _, high = groups.pop()
            groups[-1] = [groups[-1][0] + ones, groups[-1][1] + n, groups[-1][2], high]
    means = [g[0] / g[1] for g in groups]
    return np.array([s for g in groups for s in g[2:]]), np.repeat(means, 2)
