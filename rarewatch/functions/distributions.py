"""Tail probabilities and quantiles for the few per-model or per-column
statistics that need them (tests, intervals, Q-Q plots).

These run inside Arrow-batched pandas UDFs on small aggregated tables (one row
per model or per column), never per transaction. The incomplete beta function
is the share of the beta density below a point, by numerical integration.
"""

from __future__ import annotations

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(20)


def _log_density(a: float, b: float, u):
    """Logarithm of the beta density over the log odds u, up to a constant."""
    return -a * np.logaddexp(0, -u) - b * np.logaddexp(0, u)


def _mass(a: float, b: float, start: float, stop: float, peak: float) -> float:
    """Integral of the density, relative to its peak, from ``start`` away from the mode. Each step is
    as long as the density's local scale, so that it falls by a constant factor and the sum soon ends."""
    total, way = 0.0, math.copysign(1.0, stop - start)
    while start != stop:
        t = 1 / (1 + math.exp(-start)) if start > -700 else 0.0
        step = 1 / (abs(a - (a + b) * t) + math.sqrt((a + b) * t * (1 - t)))
        end = start + way * step
        if (stop - end) * way < 0:
            end = stop
        half = abs(end - start) / 2
        part = half * float(_WEIGHTS @ np.exp(_log_density(a, b, (start + end) / 2 + half * _NODES) - peak))
        total += part
        if part <= 1e-17 * total:
            break
        start = end
    return total


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    at, mode = math.log(x) - math.log1p(-x), math.log(a / b)
    peak = float(_log_density(a, b, mode))
    ends = {-1: -math.inf, 1: math.inf}
    near = -1 if at <= mode else 1  # the side of x without the mode
    tail = _mass(a, b, at, ends[near], peak)
    rest = _mass(a, b, mode, ends[-near], peak) + _mass(a, b, mode, at, peak)
    below = tail if near < 0 else rest
    return below / (tail + rest)


def beta_quantile(p: float, a: float, b: float) -> float:
    """Inverse of I_x(a, b) in x, by bisection to double precision."""
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if betainc(a, b, mid) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-17:
            break
    return 0.5 * (lo + hi)


def binomial_upper_tail(k: int, n: int, p: float) -> float:
    """P(X >= k) for X ~ Binomial(n, p)."""
    if k <= 0:
        return 1.0
    if k > n:
        return 0.0
    return betainc(float(k), float(n - k + 1), p)


def clopper_pearson(x: int, n: int, level: float = 0.95) -> tuple[float | None, float | None]:
    """Exact two-sided binomial interval for x successes in n trials."""
    if n <= 0:
        return None, None
    alpha = 1.0 - level
    lower = 0.0 if x <= 0 else beta_quantile(alpha / 2.0, float(x), float(n - x + 1))
    upper = 1.0 if x >= n else beta_quantile(1.0 - alpha / 2.0, float(x + 1), float(n - x))
    return lower, upper


def chi_square_1df_upper_tail(stat: float) -> float:
    return math.erfc(math.sqrt(max(stat, 0.0) / 2.0))


def student_t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with df degrees of freedom."""
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def normal_quantile(p: float) -> float | None:
    """Standard normal quantile; None at p = 0 and p = 1."""
    if p <= 0.0 or p >= 1.0:
        return None
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if normal_cdf(mid) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-15:
            break
    return 0.5 * (lo + hi)
