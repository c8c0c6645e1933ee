"""Principal directions of a triangular factor, through its bidiagonal form.

Householder reflections make the factor bidiagonal. The differential quotient-
difference algorithm with shifts finds its squared singular values, small ones as
accurately as large ones, and twisted factorisations give the vectors.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(float).eps)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, superdiagonal and right reflections of an upper bidiagonal matrix with the same singular values.

    Reflection i is a unit vector over the columns from i + 1 on, or all zeros where nothing had to be reflected.
    """
    a = np.array(matrix, float)
    n = a.shape[1]
    right = []

    def reflector(x):
        v = x.copy()
        size = np.linalg.norm(v)
        if size == 0:
            return v
        v[0] += size if v[0] >= 0 else -size
        return v / np.linalg.norm(v)

    for i in range(n):
        u = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(u, u @ a[i:, i:])
        if i < n - 1:
            v = reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
            right.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One transformation of the quotients and differences; a negative last list entry says the shift was too large."""
    d = q[0] - shift
    new_q, new_e, seen = [], [], [d]
    for i in range(len(e)):
        if d < 0:
            break
        total = d + e[i]
        ratio = q[i + 1] / total
        new_q.append(total)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
        seen.append(d)
    new_q.append(d)
    return new_q, new_e, seen


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first.

    An unshifted step gives a lower bound of the smallest value, by which the next step shifts.
    """
    found = []
    blocks = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)]
    while blocks:
        q, e, sigma = blocks.pop()
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= _EPS ** 2 * (sigma + min(q[i], q[i + 1]))), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], sigma))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if q[0] * 1.5 < q[-1]:
                q, e = q[::-1], e[::-1]
            q, e, seen = _step(q, e, 0.0)
            shift = (1 - 1e-10) / sum(1 / d for d in seen) if min(seen) > 0 else 0.0
            if sigma + shift > sigma:
                shifted = _step(q, e, shift)
                if min(shifted[2]) >= 0:
                    q, e, sigma = shifted[0], shifted[1], sigma + shift
        found.append(sigma + q[0])
    return np.sort(np.array(found))[::-1]


def _twisted_vectors(q: np.ndarray, low: np.ndarray, value: float):
    """Unit vectors that solve the tridiagonal system for ``value`` at one row each, the best row first."""
    n = len(q)
    tiny = _EPS ** 2 * q.max()
    down, up = np.zeros(n), np.zeros(n)
    s, p = np.zeros(n), np.zeros(n)
    s[0] = -value
    for i in range(n - 1):
        pivot = q[i] + s[i]
        pivot = pivot if abs(pivot) > tiny else tiny
        down[i] = q[i] * low[i] / pivot
        s[i + 1] = down[i] * low[i] * s[i] - value
    p[-1] = q[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = q[i] * low[i] ** 2 + p[i + 1]
        pivot = pivot if abs(pivot) > tiny else tiny
        up[i] = low[i] * q[i] / pivot
        p[i] = q[i] * (1 - up[i] * low[i]) - value
    for twist in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i] * z[i]
        yield z / np.linalg.norm(z)


def principal_directions(factor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of ``factor.T @ factor``, and their unit eigenvectors as columns.

    Values that rounding cannot tell from zero are left out. Vectors of nearly equal values are made orthogonal.
    """
    rows, n = factor.shape
    square = np.vstack([factor, np.zeros((max(n - rows, 0), n))])
    scale = np.abs(square).max(initial=0)
    if scale == 0:
        return np.zeros(0), np.zeros((n, 0))
    diagonal, above, right = bidiagonalise(np.linalg.qr(square / scale, mode="r"))
    # A quotient of exactly zero would stop the recurrences; this one is far below rounding.
    least = _EPS * 1e-3 * max(np.abs(diagonal).max(), np.abs(above).max(initial=0))
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    values = squared_singular_values(diagonal, above)
    values = values[values > (8 * n * _EPS) ** 2 * values[0]][:most]
    low = above / diagonal[:-1]
    vectors = np.zeros((n, len(values)))
    for k, value in enumerate(values):
        near = vectors[:, :k][:, values[:k] - value < 1e-3 * value]
        for z in _twisted_vectors(diagonal ** 2, low, value):
            for _ in range(2):
                rest = z - near @ (near.T @ z)
                kept, z = np.linalg.norm(rest), rest / max(np.linalg.norm(rest), 1e-300)
                if kept < 0.01:
                    break
            else:
                vectors[:, k] = z
                break
    for i in range(len(right) - 1, -1, -1):
        vectors[i + 1:] -= 2 * np.outer(right[i], right[i] @ vectors[i + 1:])
    return values * scale ** 2, vectors
