"""A small gradient-boosted tree classifier that fits on the driver and travels to executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth: the feature and least value of each inner node, and the values of the leaves."""

    start: float
    trees: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, least, leaf in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] >= least[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
        smoothing: float = 1.0, cuts: int = 32) -> BoostedTrees:
    """Boost trees on the logistic loss; each split has the largest gain over up to ``cuts`` values a feature."""
    share = float(np.clip(y.mean(), 1e-4, 1 - 1e-4))
    start = float(np.log(share / (1 - share)))
    total = np.full(len(y), start)
    values = [np.unique(np.quantile(column, np.linspace(0, 1, cuts))) for column in x.T]
    above = [x[:, [f]] >= v[None, :] for f, v in enumerate(values)]
    grown = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        inner = 2 ** depth - 1
        feature, least = np.zeros(inner, int), np.full(inner, -np.inf)
        node = np.zeros(len(y), int)
        for k in range(inner):
            own = node == k
            s, c = slope[own].sum(), curve[own].sum()
            best = 1e-6
            for f, right in enumerate(above):
                sr, cr = slope[own] @ right[own], curve[own] @ right[own]
                gain = sr ** 2 / (cr + smoothing) + (s - sr) ** 2 / (c - cr + smoothing) - s ** 2 / (c + smoothing)
                if gain.max() > best:
                    best, feature[k], least[k] = gain.max(), f, values[f][gain.argmax()]
            node[own] = 2 * k + 1 + (x[own, feature[k]] >= least[k])
        leaf = np.zeros(inner + 1)
        for k in range(inner + 1):
            own = node == inner + k
            leaf[k] = rate * slope[own].sum() / (curve[own].sum() + smoothing)
        total += leaf[node - inner]
        grown.append((feature, least, leaf))
    return BoostedTrees(start, tuple(grown))
