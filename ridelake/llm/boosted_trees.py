"""Histogram gradient-boosted trees for a yes/no label, kept as flat arrays."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """All trees have the same depth. features and limits hold their inner nodes level by level, leaves their values."""

    def __init__(self, base: float, features: np.ndarray, limits: np.ndarray, leaves: np.ndarray):
        self.base, self.features, self.limits, self.leaves = base, features, limits, leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of feature values; all rows walk down a tree together."""
        total = np.full(len(rows), self.base)
        at_row = np.arange(len(rows))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[at_row, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees=80, depth=4, rate=0.15, bins=64, ridge=2.0) -> BoostedTrees:
    """Fit trees to log loss. Rows of one class only, or none, give a constant score."""
    n, width = rows.shape
    base = float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    inner = 2**depth - 1
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)] if n else []
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], axis=1) if n else rows.astype(int)
    shape = []
    total = np.full(n, base)
    for _ in range(trees if 0 < labels.sum() < n else 0):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            size = count * width * bins
            g = np.bincount(cell, np.repeat(slope, width), size).reshape(count, width, bins).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(bend, width), size).reshape(count, width, bins).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g)**2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for i in np.flatnonzero(gain.reshape(count, -1).max(axis=1) > 1e-6):
                f, b = divmod(int(best[i]), bins)
                if b < len(edges[f]):
                    feature[first + i], limit[first + i] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > limit[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        total += value[leaf]
        shape.append((feature, limit, value))
    parts = [np.array([s[i] for s in shape]) for i in range(3)]
    return BoostedTrees(base, *parts)
