"""Two-sided p-value of the two-sample Kolmogorov–Smirnov statistic.

For n, m up to 10,000 the p-value is exact: the probability that a uniformly random
lattice path from (0, 0) to (n, m) leaves the band |i·m − j·n| < D·n·m (Hodges, 1958),
computed diagonal by diagonal with transition probabilities, so no count overflows.
Above that it is the limiting distribution 2 Σ (−1)^(k−1) exp(−2k²λ²),
λ = D·√(nm/(n+m)); below λ = 1, where that series converges slowly, its equal
1 − √(2π)/λ Σ exp(−(2k−1)²π²/(8λ²)). ``d_num`` is the statistic's exact numerator D·n·m.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

EXACT_LIMIT = 10_000


def exact_p_value(n: int, m: int, d_num: int) -> float:
    if d_num <= 0:
        return 1.0
    # u[i] = probability of being at (i, k − i) having stayed inside the band
    u = np.zeros(n + 1)
    u[0] = 1.0
    for k in range(1, n + m + 1):
        i_lo, i_hi = max(0, k - m), min(n, k)
        i = np.arange(i_lo, i_hi + 1)
        j = k - i
        nxt = np.zeros(n + 1)
        # arrive from (i − 1, j): step in i with probability (n − i + 1) / (n − i + 1 + m − j)
        from_i = i >= 1
        ii, jj = i[from_i], j[from_i]
        nxt[ii] += u[ii - 1] * (n - ii + 1) / (n - ii + 1 + m - jj)
        # arrive from (i, j − 1): step in j
        from_j = j >= 1
        ii, jj = i[from_j], j[from_j]
        nxt[ii] += u[ii] * (m - jj + 1) / (n - ii + m - jj + 1)
        inside = np.abs(i * m - j * n) < d_num
        keep = np.zeros(n + 1, dtype=bool)
        keep[i[inside]] = True
        u = np.where(keep, nxt, 0.0)
    return float(min(1.0, max(0.0, 1.0 - u[n])))


def asymptotic_p_value(n: int, m: int, d: float) -> float:
    if d <= 0:
        return 1.0
    lam = d * math.sqrt(n * m / (n + m))
    # Either way the terms that are left out are below 1e-40.
    if lam < 1:
        below = sum(math.exp(-((2 * k - 1) * math.pi / lam) ** 2 / 8) for k in range(1, 6))
        return min(1.0, max(0.0, 1 - math.sqrt(2 * math.pi) / lam * below))
    return min(1.0, max(0.0, sum(2 * (-1) ** (k - 1) * math.exp(-2 * (k * lam) ** 2) for k in range(1, 8))))


def ks_p_value(n: int, m: int, d_num: int) -> float:
    if n == 0 or m == 0:
        return float("nan")
    if n <= EXACT_LIMIT and m <= EXACT_LIMIT:
        return exact_p_value(n, m, d_num)
    return asymptotic_p_value(n, m, d_num / (n * m))


@pandas_udf(DoubleType())
def ks_p_value_udf(n: pd.Series, m: pd.Series, d_num: pd.Series) -> pd.Series:
    return pd.Series([ks_p_value(int(a), int(b), int(c)) for a, b, c in zip(n, m, d_num)])


def _ship() -> None:
    import sys

    from pipeworks.functions.shipping import ship_with_tasks

    ship_with_tasks(sys.modules[__name__])


_ship()
