"""Leading eigenvalues and eigenvectors of a symmetric matrix: tridiagonal form, bisection, inverse iteration."""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix's size are a cluster, whose vectors are kept apart explicitly.
CLUSTER = 1e-3
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the Householder vectors (in columns) that bring a symmetric matrix to that form."""
    a, size = np.array(matrix, float), len(matrix)
    mirrors = np.zeros((size, max(0, size - 2)))
    for i in range(size - 2):
        v = a[i + 1 :, i].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += norm if v[0] >= 0 else -norm
        v /= np.linalg.norm(v)
        mirrors[i + 1 :, i] = v
        block = a[i + 1 :, i + 1 :]
        p = 2 * block @ v
        w = p - (p @ v) * v
        block -= np.outer(v, w) + np.outer(w, v)
        a[i + 1, i] = -norm if a[i + 1, i] >= 0 else norm
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy(), mirrors


def _smaller(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray, least: float) -> np.ndarray:
    """How many eigenvalues lie below each of ``values``: the negative terms of the Sturm sequence."""
    pivot = diagonal[0] - values
    count = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - values - e * e / pivot
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection of the Gershgorin range."""
    around = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    size = np.abs(diagonal).max() + around.max()
    least = max(size * _EPS**2, np.finfo(float).tiny)
    low, high = np.full(count, (diagonal - around).min() - size * _EPS), np.full(count, (diagonal + around).max() + size * _EPS)
    at_most = len(diagonal) - 1 - np.arange(count)  # eigenvalues below the one sought
    for _ in range(120):
        middle = (low + high) / 2
        above = _smaller(diagonal, off, middle, least) <= at_most
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solution of a tridiagonal system by elimination with row exchanges; pivots of 0 count as ``least``."""
    size = len(diagonal)
    rows = [[float(diagonal[0]), float(off[0]) if size > 1 else 0.0, 0.0]]
    b = right.tolist()
    for i in range(1, size):
        upper, lower = rows[-1], [float(off[i - 1]), float(diagonal[i]), float(off[i]) if i + 1 < size else 0.0]
        if abs(lower[0]) > abs(upper[0]):
            rows[-1], upper, lower = lower, lower, upper
            b[i - 1], b[i] = b[i], b[i - 1]
        if upper[0] == 0:
            upper[0] = least
        factor = lower[0] / upper[0]
        b[i] -= factor * b[i - 1]
        rows.append([lower[1] - factor * upper[1], lower[2] - factor * upper[2], 0.0])
    x = [0.0] * (size + 2)
    for i in range(size - 1, -1, -1):
        pivot, first, second = rows[i]
        x[i] = (b[i] - first * x[i + 1] - second * x[i + 2]) / (pivot or least)
    return np.array(x[:size])


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors in columns."""
    diagonal, off, mirrors = tridiagonal(matrix)
    count = min(count, len(diagonal))
    values = leading_eigenvalues(diagonal, off, count)
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0)) or 1.0
    vectors = np.zeros((len(diagonal), count))
    random = np.random.default_rng(1)
    for i, value in enumerate(values):
        cluster = vectors[:, :i][:, np.abs(values[:i] - value) <= CLUSTER * size]
        x = random.normal(size=len(diagonal))
        for _ in range(5):
            for _ in range(2):
                x = x - cluster @ (cluster.T @ x)
            x = _solve(diagonal - value, off, x / np.linalg.norm(x), size * _EPS)
            x /= np.abs(x).max()
        for _ in range(2):
            x = x - cluster @ (cluster.T @ x)
            x /= np.linalg.norm(x)
        vectors[:, i] = x
    for v in mirrors.T[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return values, vectors
