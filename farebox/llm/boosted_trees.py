"""Gradient-boosted decision trees for two classes, with isotonic calibration, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def fit_isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool-adjacent-violators: knots of the non-decreasing step fit of ``y`` on ``x``."""
    order = np.argsort(x, kind="stable")
    blocks: list[list[float]] = []  # sum of y, weight, first x, last x
    for xi, yi in zip(x[order].tolist(), y[order].tolist(), strict=True):
        if blocks and blocks[-1][3] == xi:
            blocks[-1][0] += yi
            blocks[-1][1] += 1
        else:
            blocks.append([yi, 1.0, xi, xi])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s, w, _, last = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += w
            blocks[-1][3] = last
    knots = [(edge, b[0] / b[1]) for b in blocks for edge in (b[2], b[3])]
    return np.array([k for k, _ in knots]), np.array([v for _, v in knots])


@dataclass
class BoostedTrees:
    """Complete trees of equal depth over binned features, and the calibration knots."""

    edges: list[np.ndarray]
    features: np.ndarray  # trees x inner nodes
    cuts: np.ndarray  # trees x inner nodes: bins above the cut go right
    leaves: np.ndarray  # trees x leaves
    base: float
    knots: tuple[np.ndarray, np.ndarray] | None = None

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self._margin(_binned(x, self.edges))

    def _margin(self, bins: np.ndarray) -> np.ndarray:
        rows = np.arange(len(bins))
        total = np.full(len(bins), self.base)
        inner = self.features.shape[1]
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(bins), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (bins[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of class 1 for each row."""
        m = self.margin(x)
        return np.interp(m, *self.knots) if self.knots else 1 / (1 + np.exp(-m))


def _binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)], axis=1)


def fit(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, ridge: float = 1.0
) -> BoostedTrees:
    """Second-order boosting of the logistic loss.

    A random quarter of the rows is held back from the trees and fits the
    calibration, so that it sees margins the trees have not learned by heart.
    """
    held = np.random.default_rng(1).permutation(len(y)) % 4 == 3
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(x.shape[1])]
    codes, target = _binned(x[~held], edges), y[~held].astype(float)
    rate_1 = (target.sum() + 0.5) / (len(target) + 1)
    inner = 2**depth - 1
    model = BoostedTrees(
        edges, np.zeros((trees, inner), np.int64), np.full((trees, inner), bins), np.zeros((trees, inner + 1)),
        float(np.log(rate_1 / (1 - rate_1))),
    )
    margin = np.full(len(target), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = target - p, p * (1 - p)
        node = np.zeros(len(target), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            for j in range(x.shape[1]):
                cell = (node - first) * bins + codes[:, j]
                g = np.bincount(cell, grad, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(cell, hess, width * bins).reshape(width, bins).cumsum(1)
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                at = gain.argmax(1)
                top = gain[np.arange(width), at]
                better = top > best
                best[better] = top[better]
                model.features[t, first : first + width][better] = j
                model.cuts[t, first : first + width][better] = at[better]
            node = 2 * node + 1 + (codes[np.arange(len(node)), model.features[t, node]] > model.cuts[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, grad, inner + 1), np.bincount(leaf, hess, inner + 1)
        model.leaves[t] = rate * g / (h + ridge)
        margin += model.leaves[t, leaf]
    if held.any():
        model.knots = fit_isotonic(model.margin(x[held]), y[held].astype(float))
    return model
