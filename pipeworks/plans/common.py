"""Helpers shared by the jobs: loading inputs, cutting lineage and writing outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipeworks.session import new_run_dir
from pipeworks.sources.tables import read_table


def load(spark: SparkSession, table_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, table_dir, n) for n in names]


def persist_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Reading the written table back cuts the lineage: later steps and retries start from
    the stored files, not from a recomputation of the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """Caller-chosen output folder, or a fresh one under the shared root."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)
