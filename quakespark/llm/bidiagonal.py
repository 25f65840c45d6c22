"""Singular values and right singular vectors of a square matrix, largest first.

The matrix is brought to bidiagonal form by Householder reflections. The dqds iteration then finds all squared
singular values to high relative accuracy, also small ones beside large ones. A vector comes from a twisted
factorisation: elimination from both ends, which meets where the vector is large.
"""

from __future__ import annotations

import math

import numpy as np

_EPS = float(np.finfo(float).eps)
_TINY = 1e-290


def _reflect(x: np.ndarray) -> np.ndarray | None:
    """The vector `u` with |u|^2 = 2 whose reflection takes `x` to a multiple of the first axis."""
    u = x.copy()
    u[0] += math.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(u)
    return u * (math.sqrt(2) / size) if size else None


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of a bidiagonal B, and an orthogonal V, with |a @ V @ x| = |B @ x| for all x."""
    a, n = a.astype(float), len(a)
    right = np.eye(n)
    for k in range(n):
        if (u := _reflect(a[k:, k])) is not None:
            a[k:, k:] -= np.outer(u, u @ a[k:, k:])
        if k < n - 2 and (u := _reflect(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= np.outer(a[k:, k + 1 :] @ u, u)
            right[:, k + 1 :] -= np.outer(right[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds transform: a bidiagonal matrix whose squared singular values are smaller by `shift`."""
    d = q[0] - shift
    new_q, new_e, pivots = [], [], [d]
    for i, beyond in enumerate(e):
        pivot = d + beyond
        if pivot == 0:  # the matrix falls apart here
            new_q.append(0.0)
            new_e.append(0.0)
            d = q[i + 1] - shift
        else:
            ratio = q[i + 1] / pivot
            new_q.append(pivot)
            new_e.append(beyond * ratio)
            d = d * ratio - shift
        pivots.append(d)
    return [*new_q, d], new_e, pivots


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, largest first."""
    q, e = (np.square(diagonal).tolist(), np.square(upper).tolist())
    found, shifted = [], 0.0
    while q:
        while e and e[-1] > _EPS * _EPS * (shifted + q[-1]):
            q, e, pivots = _sweep(q, e, 0.0)
            if min(pivots) <= 0:
                continue
            # The pivots' reciprocals add up to the trace of the inverse, so this is never above the least value.
            shift = (1 - 4 * _EPS * len(q)) / sum(1 / p for p in pivots)
            if shift > _EPS * shifted:
                lower = _sweep(q, e, shift)
                if min(lower[2]) >= 0:
                    q, e, shifted = *lower[:2], shifted + shift
        found.append(shifted + q.pop())
        if e:
            e.pop()
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B'B - value from the top and from the bottom, and what is left at each place they may meet."""
    n = len(diagonal)
    q, e, off = np.square(diagonal), np.square(upper), diagonal[:-1] * upper
    down, up, left = np.zeros(n), np.zeros(n), np.zeros(n)
    s = -value
    for i in range(n - 1):
        left[i] = s
        pivot = (s + q[i]) or _TINY
        down[i] = off[i] / pivot
        s = e[i] * (s / pivot) - value
    left[n - 1] = s
    p = q[n - 1] - value
    for i in range(n - 2, -1, -1):
        left[i + 1] += p + value
        pivot = e[i] + p
        up[i] = off[i] / (pivot or _TINY)
        p = q[i] * (p / pivot if pivot else 1.0) - value
    left[0] += p + value
    return down, up, left


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal right singular vectors of a bidiagonal matrix, one column for each of its squared `values`."""
    n = len(diagonal)
    vectors = np.zeros((n, len(values)))
    for column, value in enumerate(values):
        down, up, left = _twisted(diagonal, upper, float(value))
        # Of equal values, each takes another place to meet, so that the vectors span all of their space.
        for k in np.argsort(np.abs(left), kind="stable"):
            z = np.zeros(n)
            z[k] = 1
            for i in range(k - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(k, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= vectors[:, :column] @ (vectors[:, :column].T @ z)
            if (size := np.linalg.norm(z)) > 0.1:
                vectors[:, column] = z / size
                break
    return vectors


def largest_singular(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest squared singular values of a square matrix and their right singular vectors (columns)."""
    scale = np.abs(a).max(initial=0.0) or 1.0
    diagonal, upper, right = bidiagonalise(a / scale)
    values = squared_singular_values(diagonal, upper)[:count]
    return values * scale**2, right @ right_vectors(diagonal, upper, values)
