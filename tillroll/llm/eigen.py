"""Largest eigenpairs of a symmetric matrix by contour integration (FEAST).

A contour around an interval of the real line filters a random subspace down to
the eigenvectors of that interval: the quadrature sums solutions of complex
shifted systems. Rayleigh-Ritz extracts the pairs, and the inertia of two shifted
matrices tells how many there must be, so none is missed.
"""

from __future__ import annotations

import numpy as np

NODES = 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues above `shift`: the positive pivots of a symmetric factorisation (law of inertia)."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        i, j = np.unravel_index(np.abs(a).argmax(), a.shape)
        if diagonal.max() >= 0.64 * abs(a[i, j]):  # a single pivot keeps entries from growing
            own = [diagonal.argmax()]
        else:
            own = [i, j]
        rest = np.setdiff1d(np.arange(len(a)), own)
        pivot = a[np.ix_(own, own)]
        if len(own) == 1:
            above += int(pivot[0, 0] > 0)
        else:
            above += 1  # a pair of pivots has one eigenvalue of each sign
        if not pivot.any():
            break
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, own)] @ np.linalg.solve(pivot, a[np.ix_(own, rest)])
    return above


def _interval(matrix: np.ndarray, wanted: int, top: float) -> tuple[float, int]:
    """A bound in the widest place found below the `wanted` largest eigenvalues, and how many lie above it."""
    low, high = -top * 1e-3, top  # at least `wanted` eigenvalues above low, fewer above high
    while high - low > 1e-10 * top:
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        if above == wanted:  # inside the gap: find its lower end and stay clear of it
            below, inside = low, middle
            for _ in range(6):
                probe = (below + inside) / 2
                below, inside = (below, probe) if count_above(matrix, probe) == wanted else (probe, inside)
            return (inside + middle) / 2, wanted
        low, high = (middle, high) if above > wanted else (low, middle)
    return low, count_above(matrix, low)


def _contour(a: np.ndarray, wanted: int, top: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenpairs, all between a found lower bound and `top`."""
    size = len(a)
    bottom, inside = _interval(a, wanted, top) if wanted < size else (-0.05 * top, size)
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi * (angles + 1) / 2)  # upper half circle; the lower half is its conjugate
    centre, radius = (bottom + top) / 2, (top - bottom) / 2
    width = min(size, 2 * inside + 8)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    for _ in range(steps):
        filtered = np.zeros((size, width))
        for turn, weight in zip(turns, weights):
            shifted = (centre + radius * turn) * np.eye(size) - a
            filtered += weight / 2 * (radius * turn * np.linalg.solve(shifted, basis.astype(complex))).real
        basis = np.linalg.qr(filtered)[0]
        values, mixed = np.linalg.eigh(basis.T @ a @ basis)
        basis, values = basis @ mixed[:, ::-1], values[::-1]
        found = int(np.count_nonzero(values > bottom))
        residual = np.abs(a @ basis[:, :inside] - basis[:, :inside] * values[:inside]).max()
        if found == inside and residual < 1e-14:
            break
    if found != inside or residual > 1e-11:
        raise ArithmeticError(f"{found} of {inside} eigenvalues found, residual {residual:.1e}")
    return values[:wanted], basis[:, :wanted]


def largest_eigenpairs(matrix: np.ndarray, wanted: int, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues of a positive semidefinite matrix, falling, and unit eigenvectors as columns.

    Eigenvalues that are zero to rounding are left out. Among equal eigenvalues
    any orthogonal choice of vectors is returned, the same for the same matrix.
    """
    size, rest = len(matrix), np.array(matrix, np.float64)
    values, vectors = np.empty(0), np.empty((size, 0))
    zero = size * 1e-15 * np.abs(rest).sum(axis=0).max(initial=0.0)
    while len(values) < min(wanted, size):
        scale = float(np.abs(rest).sum(axis=0).max())  # this norm bounds all eigenvalues
        if scale <= zero:
            break
        a, top = rest / scale, 1 + 1e-6
        while count_above(a, top / 2) == 0:
            top /= 2
        # One contour for eigenvalues of like size; those found are taken out of the matrix.
        part = min(wanted - len(values), count_above(a, top / 10))
        found, own = _contour(a, part, top, steps)
        own = np.linalg.qr(own - vectors @ (vectors.T @ own))[0]
        values, vectors = np.append(values, found * scale), np.hstack([vectors, own])
        rest = rest - own @ (own.T @ rest @ own) @ own.T
        rest = (rest + rest.T) / 2
    return values[values > zero], vectors[:, values > zero]
