"""Gated loading of raw tables into warehouse targets.

Each distinct raw row either loads or goes to quarantine with a reason: a NULL in a
NOT NULL column, or a key shared with another distinct row (neither copy is trusted).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def tag_rejects(raw: DataFrame, key: str, not_null: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of ``raw`` with ``_copies`` (input multiplicity) and ``reject_reason``.

    Partitioning once on the key serves the distinct step and the per-key count.
    """
    cols = raw.columns
    required = list(not_null) if not_null is not None else cols
    distinct = raw.repartition(key).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    key_rows = F.count(F.lit(1)).over(Window.partitionBy(key))
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    reason = (
        F.when(any_null, F.lit("null_column"))
        .when(key_rows > 1, F.lit("duplicate_key"))
    )
    return distinct.withColumn("reject_reason", reason)


def load_stats(table_name: str, tagged: DataFrame) -> DataFrame:
    """One row: rows read, distinct rows, rejected and loaded rows."""
    return tagged.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count("reject_reason").cast("bigint").alias("rejected_rows"),
    ).withColumn("loaded_rows", F.col("distinct_rows") - F.col("rejected_rows"))


def latest_extract_rows(extracts: DataFrame, key: str = "customer_id",
                        date_col: str = "extract_date") -> DataFrame:
    """Each key's rows on its latest extract date, without the date column."""
    newest = F.max(date_col).over(Window.partitionBy(key))
    return (extracts.withColumn("_newest", newest)
            .where(F.col(date_col) == F.col("_newest")).drop(date_col, "_newest"))
