"""Generic relational building blocks shared by the pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def distinct_on(df: DataFrame, cluster_key: str) -> DataFrame:
    """Exact repeated rows once, with the result hash-partitioned on ``cluster_key``.

    Copies share every column, so they share ``cluster_key``; shuffling on that key alone
    lets a later join or aggregate on the same key reuse the partitioning instead of
    shuffling a second time.
    """
    return df.repartition(cluster_key).distinct()


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Written as a ``max_by`` aggregate rather than a ranking window: the aggregate is
    partial before the shuffle, so a hot key is reduced to one row per input partition
    instead of landing whole in one task.
    """
    cols = [c for c in df.columns]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*cols), ordering).alias("_row"))
    return picked.select("_row.*")


def earliest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (partial aggregate)."""
    cols = [c for c in df.columns]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*key).agg(F.min_by(F.struct(*cols), ordering).alias("_row"))
    return picked.select("_row.*")


def scalar(df: DataFrame, expr: Column):
    """One aggregate value, fetched to the driver (a single row, whatever the input size)."""
    return df.agg(expr.alias("v")).first()["v"]


def trailing_days(df: DataFrame, date_col: str, days: int = 30) -> DataFrame:
    """Rows whose date lies within the ``days`` dates ending at the table-wide maximum.

    The maximum is one scalar; the filter then uses it as a literal, so it is pushed into
    the Parquet scan and prunes row groups.
    """
    top = scalar(df, F.max(date_col))
    if top is None:
        return df.limit(0)
    return df.where(F.col(date_col) >= F.date_sub(F.lit(top), days - 1))


def broadcast_if_small(df: DataFrame, max_rows: int, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Beyond the bound the planner keeps its shuffle join, so a side that grows with the
    data is never shipped whole to every executor.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
