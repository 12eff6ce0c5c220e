"""Closed-form distribution functions used on small driver-side summaries.

Spark computes the counts; these helpers turn a handful of numbers into
p-values and quantiles.  No third-party statistics library is required.
"""

from __future__ import annotations

import math


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_1dof_sf(x: float) -> float:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    if x <= 0:
        return 1.0
    return math.erfc(math.sqrt(x / 2.0))


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution, built up from one or two degrees of freedom."""
    if x <= 0:
        return 1.0
    half, odd = x / 2.0, dof % 2
    tail = math.erfc(math.sqrt(half)) if odd else math.exp(-half)
    for k in range(4 - odd, dof + 1, 2):
        tail += math.exp((k / 2 - 1) * math.log(half) - half - math.lgamma(k / 2))
    return tail


def normal_ppf(p: float) -> float:
    """Inverse standard normal CDF (Acklam's rational approximation refined by Newton steps)."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie in (0, 1)")
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
         3.754408661907416e+00]
    plow = 0.02425
    if p < plow:
        q = math.sqrt(-2 * math.log(p))
        x = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    elif p > 1 - plow:
        q = math.sqrt(-2 * math.log(1 - p))
        x = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    else:
        q = p - 0.5
        r = q * q
        x = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / \
            (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    for _ in range(3):  # Newton refinement to full double precision
        err = normal_cdf(x) - p
        x -= err * math.sqrt(2 * math.pi) * math.exp(x * x / 2)
    return x


def chi_square_2x2(a: int, b: int, c: int, d: int, yates: bool = True):
    """Chi-square of a 2x2 table [[a, b], [c, d]] with optional continuity correction.

    Returns (statistic, p_value, n) or (None, None, n) when a margin is zero.
    """
    n = a + b + c + d
    rows, cols = (a + b, c + d), (a + c, b + d)
    if n == 0 or 0 in rows or 0 in cols:
        return None, None, n
    stat = 0.0
    for obs, r, k in ((a, 0, 0), (b, 0, 1), (c, 1, 0), (d, 1, 1)):
        exp = rows[r] * cols[k] / n
        dev = abs(obs - exp)
        if yates:
            dev = max(0.0, dev - 0.5)
        stat += dev * dev / exp
    return stat, chi2_1dof_sf(stat), n
