"""Gradient-boosted regression trees for a yes-or-no label over dense features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of fixed depth over binned features. `score` gives the sum of leaves, a log-odds."""

    trees: int = 60
    depth: int = 3
    rate: float = 0.2
    bins: int = 64
    smallest: float = 1.0
    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edge, rows[:, j], side="left") for j, edge in enumerate(self.edges)])

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit to rows of features; each level of a tree is found from one histogram per feature."""
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins)[1:-1])) for column in rows.T]
        binned, width = self._binned(rows), self.bins
        mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(mean / (1 - mean)))
        score = np.full(len(rows), self.base)
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = labels - chance, chance * (1 - chance)
            feature, cut = np.zeros(2**self.depth - 1, int), np.full(2**self.depth - 1, width)
            at = np.zeros(len(rows), int)
            for level in range(self.depth):
                first, many = 2**level - 1, 2**level
                best = np.full(many, 1e-9)
                for j in range(rows.shape[1]):
                    slot = (at - first) * width + binned[:, j]
                    g = np.bincount(slot, slope, many * width).reshape(many, width).cumsum(1)
                    h = np.bincount(slot, curve, many * width).reshape(many, width).cumsum(1)
                    rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                    gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    gain[(h < self.smallest) | (rest_h < self.smallest)] = 0
                    top = gain.argmax(1)
                    better = gain[np.arange(many), top] > best
                    best = np.where(better, gain[np.arange(many), top], best)
                    feature[first : first + many][better] = j
                    cut[first : first + many][better] = top[better]
                at = 2 * at + 1 + (binned[np.arange(len(rows)), feature[at]] > cut[at])
            leaf = at - (2**self.depth - 1)
            leaves = self.rate * np.bincount(leaf, slope, 2**self.depth) / (np.bincount(leaf, curve, 2**self.depth) + 1)
            self.nodes.append((feature, cut, leaves))
            score += leaves[leaf]
        return self

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row of features."""
        binned, every = self._binned(rows), np.arange(len(rows))
        total = np.full(len(rows), self.base)
        for feature, cut, leaves in self.nodes:
            at = np.zeros(len(rows), int)
            for _ in range(self.depth):
                at = 2 * at + 1 + (binned[every, feature[at]] > cut[at])
            total += leaves[at - (2**self.depth - 1)]
        return total
