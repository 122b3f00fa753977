"""Singular values and right singular vectors of a small matrix, by way of a bidiagonal one.

Householder reflections make the matrix bidiagonal. Its singular values come from the differential quotient
difference algorithm with shifts (dqds), which only multiplies, divides and adds positive numbers and so finds
small values as accurately as large ones. Twisted factorisations then give each vector directly from its value.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(np.float64).eps)
CLUSTER = 1e-3


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection turns x into a multiple of the first unit vector; zeros if x is there already."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size and np.any(x[1:]) else np.zeros_like(v)


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V of B = U'AV for a square matrix."""
    a, size = a.copy(), len(a)
    turned = np.eye(size)
    for k in range(size):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < size:
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            turned[:, k + 1:] -= 2 * np.outer(turned[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), turned


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One step of dqds; None if the shift was larger than the smallest value."""
    q_next, e_next, d = [], [], q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return None
        q_next.append(d + off or 1e-300)
        ratio = q[i + 1] / q_next[i]
        e_next.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else (q_next + [d], e_next)


def singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """All singular values of an upper bidiagonal matrix, largest first."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    # far below what a double resolves beside the largest value, but never zero
    q = np.maximum((diagonal / scale) ** 2, 1e-60).tolist()
    e = ((upper / scale) ** 2).tolist()
    found, removed = [], 0.0
    while len(q) > 1:
        if e[-1] <= EPS ** 2 * (removed + q[-1]):
            found.append(removed + q.pop())
            e.pop()
            continue
        if q[0] < q[-1]:
            # the values stay when both diagonals are read backwards, and small ones are found at the end
            q, e = q[::-1], e[::-1]
        shift = max(0.0, q[-1] - (q[-1] * e[-1]) ** 0.5)
        done = _sweep(q, e, shift)
        while done is None:
            shift = shift / 4 if shift > 1e-3 * q[-1] else 0.0
            done = _sweep(q, e, shift)
        (q, e), removed = done, removed + shift
    return scale * np.sqrt(np.sort(np.array(found + [removed + q[0]]))[::-1])


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Eigenvector of B'B for its eigenvalue, from the factorisation that is twisted where it is closest to singular."""
    size, d2 = len(diagonal), diagonal ** 2
    low, least = upper / diagonal[:-1], 1e-290
    down, up = np.zeros(max(size - 1, 0)), np.zeros(max(size - 1, 0))
    s, p = np.zeros(size), np.zeros(size)
    s[0], p[-1] = -value, d2[-1] - value
    for i in range(size - 1):
        down[i] = d2[i] * low[i] / (s[i] + d2[i] or least)
        s[i + 1] = down[i] * low[i] * s[i] - value
    for i in range(size - 2, -1, -1):
        ratio = d2[i] / (d2[i] * low[i] ** 2 + p[i + 1] or least)
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    at = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(size)
    z[at] = 1.0
    for i in range(at - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(at, size - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def leading_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, for the leading ``values`` of an upper bidiagonal matrix.

    Values that nearly agree share a space rather than single directions. Their vectors are made orthogonal to
    each other; one that falls together with those before it is sought again by inverse iteration.
    """
    diagonal = np.where(np.abs(diagonal) < 1e-30 * values[0], 1e-30 * values[0], diagonal)
    found = np.zeros((len(diagonal), len(values)))
    grid = None
    for j, value in enumerate(values):
        z = _twisted(diagonal, upper, value ** 2)
        near = found[:, :j][:, np.abs(values[:j] - value) <= CLUSTER * value]
        if near.shape[1]:
            rest = z - near @ (near.T @ z)
            if np.linalg.norm(rest) < 0.9:
                if grid is None:
                    b = np.diag(diagonal) + np.diag(upper, 1)
                    grid = b.T @ b
                rest = np.random.default_rng(j).normal(size=len(z))
                for _ in range(4):
                    rest -= near @ (near.T @ rest)
                    rest = np.linalg.solve(grid - value ** 2 * (1 + 4 * EPS) * np.eye(len(z)), rest / np.linalg.norm(rest))
            for _ in range(2):
                rest -= near @ (near.T @ rest)
                rest /= np.linalg.norm(rest)
            z = rest
        found[:, j] = z
    return found


def right_singular(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All singular values of a square matrix, and the right singular vectors (as columns) of the ``count`` largest."""
    diagonal, upper, turned = bidiagonalise(a)
    values = singular_values(diagonal, upper)
    return values, turned @ leading_vectors(diagonal, upper, values[:count])
