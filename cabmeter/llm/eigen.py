"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections. Bisection on
Sturm counts finds the wanted eigenvalues alone, and inverse iteration their vectors.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal, and the unit vectors of the reflections in their order."""
    a, mirrors = np.array(matrix, float), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        rest = a[k:, k:]
        full = np.concatenate([[0.0], v])
        p = rest @ full
        w = p - (full @ p) * full
        rest -= 2 * (np.outer(full, w) + np.outer(w, full))
        mirrors.append(v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of the ``points``, by the signs of the pivots."""
    least = np.finfo(float).tiny / _EPS
    count, pivot = np.zeros(len(points), int), np.ones(len(points))
    for d, e in zip(diagonal, np.append(0.0, off)):
        pivot = d - points - e * e / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, off: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` largest eigenvalues, falling, each bisected on its own."""
    reach = np.abs(np.append(off, 0.0)) + np.abs(np.append(0.0, off))
    low, high = np.full(wanted, (diagonal - reach).min()), np.full(wanted, (diagonal + reach).max())
    high += _EPS * np.abs(high) + np.finfo(float).tiny
    target = len(diagonal) - 1 - np.arange(wanted)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= _EPS * np.maximum(np.abs(low), np.abs(high)))).all():
            return middle
        below = count_below(diagonal, off, middle) <= target
        low, high = np.where(below, middle, low), np.where(below, high, middle)


def leading_eigen(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Vectors of eigenvalues that lie close together are made orthogonal to each other
    in every step. The largest entry of each vector is positive.
    """
    size = len(matrix)
    wanted = min(wanted, size)
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    scale = np.abs(matrix).max() or 1.0
    diagonal, off, mirrors = tridiagonal(np.asarray(matrix) / scale)
    values = largest_values(diagonal, off, wanted)
    band = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm, random = np.abs(band).sum(axis=1).max(), np.random.default_rng(0)
    found = np.zeros((size, wanted))
    for i, value in enumerate(values):
        cluster = found[:, :i][:, np.abs(values[:i] - value) <= 1e-3 * norm]
        # A shift beside the eigenvalue keeps the system solvable; steps apart tell equal ones from each other.
        shifted = band - (value + (1 + i) * 4 * _EPS * (norm or 1.0)) * np.eye(size)
        x = random.standard_normal(size)
        for _ in range(5):
            x = np.linalg.solve(shifted, x)
            for _ in range(2):
                x /= np.linalg.norm(x)
                x -= cluster @ (cluster.T @ x)
            x /= np.linalg.norm(x)
        found[:, i] = x
    for k in reversed(range(len(mirrors))):
        found[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ found[k + 1 :])
    found *= np.sign(found[np.abs(found).argmax(axis=0), np.arange(wanted)])
    return values * scale, found
