"""Eigenvalues and eigenvectors kept up to date while vectors are added.

The scatter matrix of some vectors about their mean changes by one rank-one
matrix for every further vector.  Its eigenvalues then move to the roots of a
secular equation, each between two old ones, and its eigenvectors follow from
the roots.  Directions that the new vector does not touch keep their pair
(deflation).  Two spectra are combined by adding the directions of one to the
other in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps
#: Steps after which a root counts as found; four to six are usual.
MOST_STEPS = 60


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x))``, one above each pole.

    ``poles`` rise strictly and ``weights`` are positive.  Returned as the
    nearest pole of each root and every ``pole - root``, which keeps the digits
    that their difference would lose.
    """
    k = len(poles)
    ends = np.append(poles, poles[-1] + weights.sum())
    gap = np.diff(ends)
    below = np.tri(k).T  # [pole, root]: poles up to the root's own
    middle = 1 + (weights[:, None] / (poles[:, None] - (poles + gap / 2))).sum(0)
    # A root past the middle is measured from the pole above it.
    upper = (middle < 0) & (np.arange(k) < k - 1)
    origin = np.where(upper, ends[1:], poles)
    offsets = poles[:, None] - origin
    low, high = np.where(upper, -gap / 2, 0.0), np.where(upper, 0.0, np.where(middle < 0, gap, gap / 2))
    root = (low + high) / 2
    ones = np.ones(k)
    left, right = poles - origin, ends[1:] - origin
    for _ in range(MOST_STEPS):
        away = offsets - root
        terms = weights[:, None] / away
        slopes = terms / away
        value, slope = 1 + ones @ terms, ones @ slopes
        terms *= below
        slopes *= below
        found = np.abs(value) <= 8 * EPS * (value - 2 * (ones @ terms) + np.abs(root) * slope)
        if found.all():
            break
        rising = value < 0
        low, high = np.where(rising, root, low), np.where(rising, high, root)
        # Fit one simple pole on either side and step to the root of that.
        inner, x, y = ones @ slopes, left - root, right - root
        a, b = (x + y) * value - x * y * slope, x * y * value
        c = value - x * inner - y * (slope - inner)
        rest = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        # Of the two ways to write the root, the one that does not cancel.
        short = a <= 0
        step = np.where(short, a - rest, 2 * b) / np.where(short, 2 * c, a + rest)
        moved = root + step
        moved = np.where((moved > low) & (moved < high), moved, (low + high) / 2)
        root = np.where(found, root, moved)
    return origin + root, offsets - root


def add_direction(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray, weight: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``weight * direction @ direction.T``."""
    part = vectors.T @ direction
    size = weight * float(part @ part)
    if size <= 0:
        return values, vectors
    tiny = 8 * EPS * max(values[-1], size)
    equal = np.diff(values) <= tiny
    if equal.any():
        # Within a run of equal values any basis will do: turn it until one vector alone is touched.
        vectors = vectors.copy()
        edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8)))
        for a, b in edges.reshape(-1, 2) + [0, 1]:
            mirror = part[a:b].copy()
            length = np.linalg.norm(mirror)
            mirror[-1] += np.copysign(length, mirror[-1])
            if (norm := mirror @ mirror) > 0:
                vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, 2 / norm * mirror)
                part[a:b], part[b - 1] = 0, -np.copysign(length, part[b - 1])
    moved = np.flatnonzero(weight * part * part > tiny * EPS)
    if not len(moved):
        return values, vectors
    poles, touched = values[moved], part[moved]
    with np.errstate(divide="ignore", invalid="ignore"):
        roots, away = secular_roots(poles, weight * touched * touched)
    # The weights for which these roots are exact: their eigenvectors are orthogonal whatever the rounding.
    spread = poles[:, None] - poles
    np.fill_diagonal(spread, 1)
    ratio = away / np.where(spread == 0, 1, spread)
    exact = np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.sign(touched)
    turn = exact[:, None] / away
    turn /= np.linalg.norm(turn, axis=0)
    values, vectors = values.copy(), vectors if equal.any() else vectors.copy()
    values[moved], vectors[:, moved] = roots, vectors[:, moved] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and sum of some integer vectors, and the spectrum of their scatter about the mean."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions, np.int64), np.zeros(dimensions), np.eye(dimensions))

    def add(self, vector: np.ndarray) -> None:
        """Takes in one vector."""
        if self.n:
            away = vector - self.total / self.n
            self.values, self.vectors = add_direction(self.values, self.vectors, away, self.n / (self.n + 1))
        self.n += 1
        self.total = self.total + vector

    def merge(self, other: Spectrum) -> None:
        """Takes in all vectors of another spectrum, one eigenvector at a time."""
        if self.n and other.n:
            away = other.total / other.n - self.total / self.n
            self.values, self.vectors = add_direction(self.values, self.vectors, away, self.n * other.n / (self.n + other.n))
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.values, self.vectors = add_direction(self.values, self.vectors, vector, float(value))
        self.n += other.n
        self.total = self.total + other.total
