"""Special functions on numpy arrays, for model code that runs inside Spark tasks.

numpy has no log-gamma or hypergeometric function; these are built from logs
and arithmetic and work on whole Arrow batches at once.
"""

from __future__ import annotations

import math

import numpy as np

_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
# Shift applied before Stirling's series: lnG(z) = lnG(z + 8) - ln(z (z+1) ... (z+7)).
_SHIFT = 8


def log_gamma(z) -> np.ndarray:
    """ln Gamma(z) for z > 0, absolute error below 1e-11.

    Stirling's series with four correction terms, evaluated at z + 8 and
    shifted back with the recurrence Gamma(z + 1) = z Gamma(z).
    """
    z = np.asarray(z, dtype=float)
    w = z + _SHIFT
    inv = 1.0 / w
    inv2 = inv * inv
    series = inv * (1.0 / 12 - inv2 * (1.0 / 360 - inv2 * (1.0 / 1260 - inv2 * (1.0 / 1680))))
    prod_log = np.log(z)
    for k in range(1, _SHIFT):
        prod_log = prod_log + np.log(z + k)
    return (w - 0.5) * np.log(w) - w + _HALF_LOG_2PI + series - prod_log


def hyp2f1(a, b, c, z, tol: float = 1e-14, max_terms: int = 100_000) -> np.ndarray:
    """Gauss hypergeometric 2F1(a, b; c; z) for 0 <= z < 1, summed until every term is below ``tol``.

    term(k+1) = term(k) * (a+k)(b+k) / ((c+k)(k+1)) * z.
    """
    a, b, c, z = np.broadcast_arrays(*(np.asarray(v, dtype=float) for v in (a, b, c, z)))
    term = np.ones_like(z)
    total = np.ones_like(z)
    for k in range(max_terms):
        term = term * (a + k) * (b + k) / ((c + k) * (k + 1.0)) * z
        total = total + term
        if not np.any(np.abs(term) > tol * np.abs(total)):
            return total
    raise ArithmeticError(f"the series has not converged after {max_terms} terms; z is too close to 1")


def chi_square_tail(x) -> np.ndarray:
    """Probability that a chi-square variable with one degree of freedom is at least x; NaN stays NaN."""
    return np.array([math.erfc(math.sqrt(max(v, 0.0) / 2)) if v == v else math.nan for v in np.asarray(x, dtype=float)])
