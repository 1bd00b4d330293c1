"""Exact order statistics on large columns without sorting or collecting the column.

Spark's exact ``percentile`` buffers a whole group's values in one task. Here each
round brackets the wanted rank between two approximate quantiles, counts the rows below
the bracket, and keeps only the rows inside it; each round shrinks the candidates by
about the sketch accuracy, so a few passes leave a small set that is ranked locally.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

LOCAL_LIMIT = 50_000


def kth_smallest(df: DataFrame, col: str, k: int, accuracy: int = 10_000,
                 local_limit: int = LOCAL_LIMIT):
    """The value of 0-based rank ``k`` among the non-null values of ``col``."""
    part = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    kk = k
    n = part.count()
    if not 0 <= kk < n:
        raise IndexError(f"rank {k} outside 0..{n - 1}")
    while n > local_limit:
        q = kk / (n - 1)
        width = 2.0 / accuracy
        lo_q, hi_q = max(0.0, q - width), min(1.0, q + width)
        lo, hi = part.agg(F.percentile_approx("v", [lo_q, hi_q], accuracy)).first()[0]
        below, inside = part.agg(
            F.count_if(F.col("v") < lo).alias("below"),
            F.count_if(F.col("v").between(lo, hi)).alias("inside"),
        ).first()
        if not below <= kk < below + inside:
            # the sketch missed: widen to the full range on the failing side
            lo = part.agg(F.min("v")).first()[0] if kk < below else lo
            hi = part.agg(F.max("v")).first()[0] if kk >= below + inside else hi
            below, inside = part.agg(
                F.count_if(F.col("v") < lo), F.count_if(F.col("v").between(lo, hi))
            ).first()
        if lo == hi:
            return lo
        if inside >= n:  # no progress: the bracket is the whole set
            accuracy *= 10
            continue
        kk -= below
        part = part.where(F.col("v").between(lo, hi))
        n = inside
    values = sorted(r[0] for r in part.collect())
    return values[kk]


def interpolated_quantile(df: DataFrame, col: str, q: float, n: int | None = None):
    """Quantile with linear interpolation between order statistics at position q·(n−1)."""
    if n is None:
        n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    pos = q * (n - 1)
    lo_rank, hi_rank = math.floor(pos), math.ceil(pos)
    lo = kth_smallest(df, col, lo_rank)
    hi = lo if hi_rank == lo_rank else kth_smallest(df, col, hi_rank)
    return lo + (hi - lo) * (pos - lo_rank)


def median_floor(df: DataFrame, col: str):
    """Median of an integer column, rounded down (mean of the middle pair when even)."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    if n % 2:
        return kth_smallest(df, col, n // 2)
    a = kth_smallest(df, col, n // 2 - 1)
    b = kth_smallest(df, col, n // 2)
    return (a + b) // 2
