import itertools
import math

import numpy as np
import pytest

from pipeworks.functions.ks import exact_p_value, ks_p_value
from pipeworks.sources.tables import read_table


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("n,m", [(3, 3), (4, 6), (5, 7), (6, 2)])
def test_exact_ks_p_value_against_enumeration(n, m):
    total = math.comb(n + m, n)
    for d_num in range(0, n * m + 1, max(1, (n * m) // 5)):
        outside = 0
        for xs in itertools.combinations(range(n + m), n):
            i = j = 0
            worst = 0
            xset = set(xs)
            for step in range(n + m):
                if step in xset:
                    i += 1
                else:
                    j += 1
                worst = max(worst, abs(i * m - j * n))
            outside += worst >= d_num
        assert math.isclose(exact_p_value(n, m, d_num), outside / total if d_num else 1.0, abs_tol=1e-12)
    assert ks_p_value(3, 3, 9) == pytest.approx(0.1)


@pytest.mark.parametrize("d", [0.00005, 0.002, 0.00999, 0.01001, 0.02])
def test_large_sample_p_value_against_a_long_series(d):
    n = 20_000
    lam = d * math.sqrt(n / 2)
    long = sum(2 * (-1) ** (k - 1) * math.exp(-2 * (k * lam) ** 2) for k in range(1, 200_000))
    assert ks_p_value(n, n, round(d * n * n)) == pytest.approx(min(1, long), abs=1e-6)
