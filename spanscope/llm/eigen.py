"""Eigenvectors of a symmetric matrix beyond the accuracy of the solver that finds them.

A float32 solver gives a first answer; Ogita and Aishima's iteration corrects
it with matrix products in extended precision, where each step about doubles
the number of right digits. The correction divides by differences of
eigenvalues, so eigenvectors of nearly equal eigenvalues are corrected as a
group and then told apart by a small solve of their own.
"""

from __future__ import annotations

import numpy as np

_STEPS = 20


def _clusters(values: np.ndarray, width: float) -> list[np.ndarray]:
    """Places of eigenvalues that follow each other within ``width``, two at least."""
    order = np.argsort(values)
    breaks = np.flatnonzero(np.diff(values[order]) > width) + 1
    return [places for places in np.split(order, breaks) if len(places) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors as columns, to double precision.

    Within a group of equal eigenvalues any orthonormal basis is right, and one is returned.
    """
    size = len(matrix)
    scale = np.abs(matrix).max() if size else 0
    if not scale > 0:
        return np.zeros(size), np.eye(size)
    a = (matrix / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    identity, norm = np.eye(size, dtype=np.longdouble), np.sqrt((a**2).sum())
    best = np.inf
    for _ in range(_STEPS):
        residual = identity - x.T @ x
        inside = x.T @ (a @ x)
        residual, inside = (residual + residual.T) / 2, (inside + inside.T) / 2  # else close eigenvalues magnify the difference
        values = np.diag(inside) / (1 - np.diag(residual))
        width = 2 * (np.sqrt(((inside - np.diag(values)) ** 2).sum()) + norm * np.sqrt((residual**2).sum()))
        if width >= best / 2:
            break
        best = width
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > width
        correction = np.where(apart, (inside + residual * values[None, :]) / np.where(apart, gap, 1), residual / 2)
        x = x + x @ correction
        for places in _clusters(values, width):
            own = x[:, places]
            spread = own.T @ (a @ own - values[places].mean() * own)
            x[:, places] = own @ np.linalg.eigh(((spread + spread.T) / 2).astype(np.float64))[1]
    order = np.argsort(-values)
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    return (values[order] * scale).astype(np.float64), x.astype(np.float64)
