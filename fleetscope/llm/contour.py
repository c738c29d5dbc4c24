"""Largest eigenvalues of a symmetric matrix by contour integration, with a count that proves none is missing."""

from __future__ import annotations

import numpy as np


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        p = a[k + 1 :, k:] .T @ v
        a[k + 1 :, k:] -= 2 * np.outer(v, p)
        p = a[k:, k + 1 :] @ v
        a[k:, k + 1 :] -= 2 * np.outer(p, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: by Sylvester's law, the positive pivots of the shifted tridiagonal matrix."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max(initial=0) + np.abs(beside).max(initial=0) + np.finfo(float).tiny)
    count, pivot = 0, 1.0
    for i, value in enumerate(diagonal):
        pivot = value - shift - (beside[i - 1] ** 2 / pivot if i else 0.0)
        pivot = pivot if abs(pivot) > tiny else -tiny
        count += pivot > 0
    return count


def largest_eigenpairs(matrix: np.ndarray, k: int, nodes: int = 8, tolerance: float = 1e-14) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Inertia counts first enclose them in an interval.  Solves with the matrix
    shifted to quadrature points on a circle around it then project a random
    subspace onto the interval's eigenvectors, and a Rayleigh-Ritz step
    extracts them; both repeat until the residuals no longer fall.  Where
    eigenvalues just outside of the interval slow this down, the subspace
    grows, up to the whole space.  Raises ArithmeticError if the number found
    differs from the inertia count.
    """
    matrix = (matrix + matrix.T) / 2
    scale = np.abs(matrix).sum(1).max()
    if k == 0 or scale == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    matrix = matrix / scale
    diagonal, beside = tridiagonal(matrix)
    above = lambda shift: count_above(diagonal, beside, shift)

    def enclosed(wanted: int) -> tuple[float, float]:
        """Two close shifts, the lower one with at least ``wanted`` eigenvalues above it, the upper one with fewer."""
        low, high = -1.1, 1.1
        while high - low > 1e-9:
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= wanted else (low, middle)
        return low, high

    end = enclosed(1)[1] + 1e-3
    low = enclosed(k)[0]
    # the edge lies in the gap below the last wanted eigenvalue; equal ones stay together
    following = enclosed(above(low) + 1)[1] if above(low) < len(matrix) else low - 0.1
    start = (low + following) / 2
    inside = above(start)
    columns = min(len(matrix), inside + max(4, inside // 2))
    centre, radius = (start + end) / 2, (end - start) / 2
    points, weights = np.polynomial.legendre.leggauss(nodes)
    angles = np.pi * (points + 1) / 2  # the lower half circle adds the conjugate values
    random = np.random.default_rng(7)
    space = random.standard_normal((len(matrix), columns))
    before = np.inf
    for _ in range(60):
        projected = np.zeros_like(space)
        for angle, weight in zip(angles, weights):
            turn = radius * np.exp(1j * angle)
            solved = np.linalg.solve((centre + turn) * np.eye(len(matrix)) - matrix, space.astype(complex))
            projected += weight / 2 * (turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ turned
        held = values > start
        residual = np.linalg.norm(matrix @ space[:, held] - space[:, held] * values[held], axis=0).max(initial=0)
        if held.sum() == inside and (residual <= tolerance or before <= residual <= 1000 * tolerance):
            order = np.argsort(-values[held], kind="stable")[:k]
            vectors = space[:, held][:, order]
            return values[held][order] * scale, vectors / np.linalg.norm(vectors, axis=0)
        if held.sum() != inside or residual > before / 10:
            more = min(space.shape[1], len(matrix) - space.shape[1])
            space = np.hstack([space, random.standard_normal((len(matrix), more))])
        before = residual if held.sum() == inside else np.inf
    raise ArithmeticError(f"{inside} eigenvalues lie in the interval, {int(held.sum())} were found")
