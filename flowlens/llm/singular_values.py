"""Singular values and right singular vectors of a small square matrix, accurate to its last digits.

The matrix is made bidiagonal by Householder reflections.  The differential qd algorithm
(dqds) finds the squared singular values without squaring the matrix, so small ones keep
their accuracy.  A twisted factorisation then gives the vector of each.
"""

from __future__ import annotations

import numpy as np

TINY = np.finfo(float).tiny
EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection turns x into a multiple of the first axis; zeros if x needs none."""
    v = x.astype(float)
    if not np.any(v[1:]):
        return np.zeros_like(v)
    v /= np.abs(v).max()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v / np.linalg.norm(v)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of U'AV, and V, for a square A."""
    a, size = matrix.astype(float), len(matrix)
    right = np.eye(size)
    for k in range(size):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < size - 2:
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform, and its pivots; a negative pivot tells that the shift was too large."""
    new_q, new_e, pivots, d = [], [], [], q[0] - shift
    for k in range(len(e)):
        pivots.append(d)
        new_q.append(d + e[k])
        ratio = q[k + 1] / (new_q[k] or TINY)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*pivots, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, in falling order."""
    if not np.any(diagonal) and not np.any(above):
        return np.zeros(len(diagonal))
    scale = max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))
    q, e = [(x / scale) ** 2 for x in diagonal.tolist()], [(x / scale) ** 2 for x in above.tolist()]
    found, waiting = [], [(q, e, 0.0)]
    while waiting:
        q, e, moved = waiting.pop()
        while q:
            # An element above the diagonal that no longer matters splits the matrix.
            cut = next((k for k in reversed(range(len(e))) if e[k] <= EPS * EPS * (q[k] + moved) or e[k] <= TINY), None)
            if len(q) == 1 or cut == len(e) - 1:
                found.append(q.pop() + moved)
                e = e[:-1]
                continue
            if cut is not None:
                waiting.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            plain_q, plain_e, pivots = _qd_step(q, e, 0.0)
            least = min(pivots)
            # The smallest value lies between 1 / sum(1 / pivot) and the least pivot.
            bound = 1 / sum(1 / max(p, TINY) for p in pivots) if least > 0 else 0.0
            q, e = plain_q, plain_e
            for shift in (least * (1 - 1e-3) if bound > 0.9 * least else 0.0, bound * (1 - 1e-10)):
                if shift > EPS * moved and shift > 0:
                    next_q, next_e, pivots = _qd_step(q, e, shift)
                    if min(pivots) >= 0:
                        q, e, moved = next_q, next_e, moved + shift
                        break
    return np.sort(np.maximum(found, 0.0))[::-1] * scale * scale


def _twisted(q: np.ndarray, ratio: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers of the factorisations of B'B - value from the top and from the bottom, and their misfit at each row."""
    size = len(q)
    down, up = np.zeros(size - 1), np.zeros(size - 1)
    top, bottom = np.full(size, -value), np.full(size, q[-1] - value)
    for k in range(size - 1):
        pivot = (top[k] + q[k]) or EPS * EPS * value
        down[k] = q[k] * ratio[k] / pivot
        top[k + 1] = down[k] * ratio[k] * top[k] - value
    for k in reversed(range(size - 1)):
        below = bottom[k + 1] or EPS * EPS * value
        pivot = (q[k] * ratio[k] ** 2 + below) or TINY
        up[k] = ratio[k] * q[k] / pivot
        bottom[k] = below * q[k] / pivot - value
    return down, up, np.abs(top + bottom + value)


def leading_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, of a bidiagonal matrix for its largest squared singular values.

    Equal values get vectors at right angles: each starts from the row that fits best
    and is not yet covered by the vectors before it.
    """
    scale = np.abs(diagonal).max()
    pivots = np.where(np.abs(diagonal) > EPS * EPS * scale, diagonal, EPS * EPS * scale)
    found = np.zeros((len(diagonal), 0))
    for value in values:
        down, up, misfit = _twisted(pivots ** 2, above / pivots[:-1], value)
        best, left = None, 0.0
        for row in np.argsort(misfit, kind="stable"):
            z = np.zeros(len(diagonal))
            z[row] = 1.0
            for k in reversed(range(row)):
                z[k] = -down[k] * z[k + 1]
            for k in range(row, len(up)):
                z[k + 1] = -up[k] * z[k]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z = z - found @ (found.T @ z)
            if (size := np.linalg.norm(z)) > left:
                best, left = z / size, size
            if left > 0.5:
                break
        found = np.column_stack([found, best])
    return found


def principal_axes(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix and, as columns, their right singular vectors."""
    diagonal, above, right = bidiagonal(matrix)
    values = squared_singular_values(diagonal, above)[:count]
    values = values[values > len(matrix) * EPS * EPS * values.max(initial=0.0)]
    return values, right @ leading_vectors(diagonal, above, values)
