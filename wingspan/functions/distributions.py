"""Tail probabilities of the chi-square and Student t distributions.

The statistics are aggregated by Spark; only the final p-value, a scalar
function of a handful of numbers per test, is evaluated here, in a
vectorised pandas UDF over the (small) result rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1:
        term = total = 1.0 / a
        n = a
        for _ in range(10000):
            n += 1
            term *= x / n
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a)))
    b = x + 1 - a
    c = 1 / 1e-300
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(stat: float, dof: float) -> float | None:
    if stat is None or dof is None or (isinstance(stat, float) and math.isnan(stat)) or dof <= 0:
        return None
    return _gamma_q(dof / 2.0, stat / 2.0)


def _beta_cf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1, a - 1
    c, d = 1.0, 1 - qab * x / qap
    d = 1 / (1e-300 if abs(d) < 1e-300 else d)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1 + aa * d
        d = 1 / (1e-300 if abs(d) < 1e-300 else d)
        c = 1 + aa / c
        c = 1e-300 if abs(c) < 1e-300 else c
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1 + aa * d
        d = 1 / (1e-300 if abs(d) < 1e-300 else d)
        c = 1 + aa / c
        c = 1e-300 if abs(c) < 1e-300 else c
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return h


def _beta_inc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _beta_cf(a, b, x) / a
    return 1 - math.exp(lbt) * _beta_cf(b, a, 1 - x) / b


def t_two_sided(t: float, dof: float) -> float | None:
    """Two-sided p-value of ``t`` under Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return None
    return _beta_inc(dof / 2.0, 0.5, dof / (dof + t * t))


@F.pandas_udf(T.DoubleType())
def chi2_p_value(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(s, d) for s, d in zip(stat, dof)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def t_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided(a, b) for a, b in zip(t, dof)], dtype="float64")


def kolmogorov_sf(d: float, n: float) -> float | None:
    """Asymptotic two-sided p-value of the one-sample KS statistic: Q(sqrt(n) * d)."""
    if d is None or n is None or n <= 0 or math.isnan(d):
        return None
    lam = math.sqrt(n) * d
    if lam < 1e-8:
        return 1.0
    total = 0.0
    for k in range(1, 101):
        term = 2 * (-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam)
        total += term
        if abs(term) < 1e-300:
            break
    return min(1.0, max(0.0, total))


@F.pandas_udf(T.DoubleType())
def ks_p_value(d: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([kolmogorov_sf(a, b) for a, b in zip(d, n)], dtype="float64")
