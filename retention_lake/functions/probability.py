"""Upper-tail probabilities of the chi-square, F, Student's t and normal distributions.

Spark SQL has no distribution functions, so the hypothesis tests reduce the
data to sufficient statistics in Spark and apply these scalar functions to
the single resulting row (through a pandas UDF).  They use the regularized
incomplete gamma and beta functions, evaluated by series and continued
fractions to double precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable

_DEEPEST = 1 << 16


def _settled(value: Callable[[int], float]) -> float:
    """``value(depth)`` of a series or fraction, with the depth doubled until the value stops changing."""
    depth, last = 16, value(16)
    while depth < _DEEPEST:
        depth *= 2
        deeper = value(depth)
        if abs(deeper - last) <= 1e-15 * abs(deeper):
            return deeper
        last = deeper
    return last


def gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x).

    Below x = a + 1 from the power series of its complement,
    1 + x/(a+1) (1 + x/(a+2) (1 + ...)), above it from the continued fraction
    x+1-a - 1(1-a)/(x+3-a - 2(2-a)/(x+5-a - ...)).
    """
    if x <= 0:
        return 1.0
    weight = math.exp(a * math.log(x) - x - math.lgamma(a))

    def series(depth: int) -> float:
        total = 1.0
        for k in range(depth, 0, -1):
            total = 1.0 + total * x / (a + k)
        return total

    def fraction(depth: int) -> float:
        rest = x + 2 * depth + 1 - a
        for k in range(depth, 0, -1):
            rest = x + 2 * k - 1 - a - k * (k - a) / rest
        return rest

    return 1.0 - weight / a * _settled(series) if x < a + 1.0 else weight / _settled(fraction)


def beta_inc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b), by its continued fraction 1 + d1/(1 + d2/(1 + ...))."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    if x > (a + 1.0) / (a + b + 2.0):  # the fraction settles faster for the complement
        return 1.0 - beta_inc(b, a, 1.0 - x)

    def fraction(depth: int) -> float:
        rest = 1.0
        for k in range(depth, 0, -1):
            m = k // 2
            top = -(a + m) * (a + b + m) if k % 2 else m * (b - m)
            rest = 1.0 + top * x / ((a + k - 1) * (a + k)) / rest
        return rest

    log_weight = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(log_weight) / (a * _settled(fraction))


def chi2_sf(stat: float, dof: float) -> float:
    """P(X > stat) for X ~ chi-square(dof)."""
    return gamma_q(dof / 2.0, stat / 2.0)


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(X > f) for X ~ F(d1, d2)."""
    if f <= 0:
        return 1.0
    return beta_inc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def t_two_sided(t: float, df: float) -> float:
    """P(|X| > |t|) for X ~ Student's t(df)."""
    return beta_inc(df / 2.0, 0.5, df / (df + t * t))


def normal_two_sided(z: float) -> float:
    """P(|Z| > z) for a standard normal Z and z >= 0."""
    return math.erfc(z / math.sqrt(2.0))
