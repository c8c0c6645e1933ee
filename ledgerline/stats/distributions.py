"""Tail areas and quantiles of the t, F and chi-square distributions.

Small scalar helpers (regularised incomplete beta and gamma functions by
continued fractions and series) applied to reduced result rows, never to raw
data rows.
"""

from __future__ import annotations

import math

_EPS = 1e-15
_TINY = 1e-300


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def gammainc_upper(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(100000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def _ok(*xs) -> bool:
    return all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in xs)


def t_two_sided(t: float, df: float) -> float | None:
    if not _ok(t, df) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t > 0 else tail


def t_quantile(p: float, df: float) -> float | None:
    """Quantile of Student t by bisection on the CDF."""
    if not _ok(p, df) or df <= 0:
        return None
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def f_upper(f: float, df1: float, df2: float) -> float | None:
    if not _ok(f, df1, df2) or df1 <= 0 or df2 <= 0:
        return None
    if f <= 0:
        return 1.0
    return betainc(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))


def chi2_upper(x: float, df: float) -> float | None:
    if not _ok(x, df) or df <= 0:
        return None
    return gammainc_upper(df / 2.0, x / 2.0)


def ncx2_cdf(x: float, df: float, nc: float) -> float:
    """CDF of the non-central chi-square as a Poisson mixture of central ones,
    summed over the Poisson terms within 12 standard deviations of the mode.
    Central CDFs of successive terms follow P(a + 1, y) = P(a, y) - y^a e^-y / Gamma(a + 1)."""
    if nc <= 0:
        return 1.0 - gammainc_upper(df / 2.0, x / 2.0)
    if x <= 0:
        return 0.0
    half, y = nc / 2.0, x / 2.0
    spread = int(12 * math.sqrt(half) + 20)
    lo, hi = max(0, int(half) - spread), int(half) + spread
    a = df / 2.0 + lo
    p = 1.0 - gammainc_upper(a, y)
    total = 0.0
    for k in range(lo, hi + 1):
        w = math.exp(-half + k * math.log(half) - math.lgamma(k + 1))
        total += w * p
        p -= math.exp(a * math.log(y) - y - math.lgamma(a + 1))
        p = max(p, 0.0)
        a += 1.0
    return min(max(total, 0.0), 1.0)


def rmsea_interval(chisq: float, df: float, n: float, level: float = 0.90) -> tuple[float | None, float | None]:
    """Confidence interval of RMSEA by inverting the non-central chi-square in its
    non-centrality parameter."""
    if not _ok(chisq, df, n) or df <= 0 or n <= 1:
        return None, None
    upper_p, lower_p = (1 + level) / 2, (1 - level) / 2

    def solve(target):
        if ncx2_cdf(chisq, df, 0.0) < target:
            return 0.0
        lo, hi = 0.0, max(10.0, chisq * 4 + 100)
        for _ in range(60):
            mid = (lo + hi) / 2
            if ncx2_cdf(chisq, df, mid) > target:
                lo = mid
            else:
                hi = mid
        return (lo + hi) / 2

    lam_lo, lam_hi = solve(upper_p), solve(lower_p)
    return math.sqrt(lam_lo / (df * n)), math.sqrt(lam_hi / (df * n))
