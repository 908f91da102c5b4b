"""Gradient-boosted decision trees for two classes, in numpy.

Features are cut into few bins, so the best split of every node of a level comes
from sums per bin.  All trees have one depth and are stored as arrays.
"""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    def __init__(self, depth: int = 4, rounds: int = 80, rate: float = 0.2, least_weight: float = 2.0):
        self.depth, self.rounds, self.rate, self.least_weight = depth, rounds, rate, least_weight
        self.offset = 0.0
        self.feature = np.zeros((0, 2**depth - 1), np.int64)
        self.border = np.zeros((0, 2**depth - 1))
        self.leaf = np.zeros((0, 2**depth))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learns from rows ``x`` with labels 0 and 1."""
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[:-1], method="lower")) for column in x.T]
        bins = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, x.T)], axis=1)
        rate = np.clip(y.mean(), 1e-6, 1 - 1e-6)
        self.offset = float(np.log(rate / (1 - rate)))
        score = np.full(len(y), self.offset)
        trees = [self._tree(bins, cuts, y, score) for _ in range(self.rounds)]
        self.feature, self.border, self.leaf = (np.stack(part) for part in zip(*trees))
        return self

    def _tree(self, bins: np.ndarray, cuts: list[np.ndarray], y: np.ndarray, score: np.ndarray):
        """One more tree; adds its values to ``score``."""
        chance = 1 / (1 + np.exp(-score))
        slope, weight = y - chance, chance * (1 - chance)
        feature, border = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, np.inf)
        node = np.zeros(len(y), np.int64)  # within its level
        for level in range(self.depth):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-9)
            for f, cut in enumerate(cuts):
                at = node * BINS + bins[:, f]
                left = [np.bincount(at, v, width * BINS).reshape(width, BINS).cumsum(axis=1) for v in (slope, weight)]
                right = [v[:, -1:] - v for v in left]
                gain = sum(s**2 / (w + 1) for s, w in (left, right)) - left[0][:, -1:] ** 2 / (left[1][:, -1:] + 1)
                gain = np.where(np.minimum(left[1], right[1]) >= self.least_weight, gain, 0)[:, : len(cut)]
                place = gain.argmax(axis=1)
                gained = gain[np.arange(width), place]
                better = np.flatnonzero(gained > best)
                best[better] = gained[better]
                feature[first + better], border[first + better] = f, cut[place[better]]
            chosen = feature[first + node]
            # A bin holds the values up to its cut.
            limit = np.array([np.searchsorted(cuts[f], b) for f, b in zip(feature[first : first + width], border[first : first + width])])
            node = 2 * node + (bins[np.arange(len(node)), chosen] > limit[node])
        sums, weights = np.bincount(node, slope, 2**self.depth), np.bincount(node, weight, 2**self.depth)
        leaf = self.rate * sums / (weights + 1)
        score += leaf[node]
        return feature, border, leaf

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        score, rows = np.full(len(x), self.offset), np.arange(len(x))
        for feature, border, leaf in zip(self.feature, self.border, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > border[node])
            score += leaf[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-score))
