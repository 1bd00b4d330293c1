"""Quality jobs on the daily order fact: profile, check suite with report, drill-downs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from pipeworks.operators import quality as Q
from pipeworks.plans.common import load, persist_table, run_dir
from pipeworks.sources.sinks import write_json
from pipeworks.sources.tables import SCHEMAS, read_parquet, table_path

AS_OF = dt.datetime(2026, 1, 1)


def _facts(spark: SparkSession, table_dir: str) -> DataFrame:
    (facts,) = load(spark, table_dir, "daily_order_facts")
    return Q.nan_to_null(facts, ["amount_usd"])


def daily_fact_profile(spark: SparkSession, table_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return Q.table_profile(_facts(spark, table_dir), as_of)


def quality_suite(spark: SparkSession, table_dir: str, as_of: dt.datetime = AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Run the six checks, write the JSON report, return one row per check."""
    found = read_parquet(spark, table_path(table_dir, "daily_order_facts")).columns
    checks = Q.quality_suite(_facts(spark, table_dir), as_of, Q.DAILY_FACT_COLUMNS, found)
    base = run_dir(spark, "quality", out_dir)
    stored = persist_table(spark, checks, f"{base}/checks")
    write_json(Q.quality_report(stored), f"{base}/report", single_file=True)
    return stored


def refund_rate_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    return Q.rate_by_group(_facts(spark, table_dir), "event_date")


def duplicate_order_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    (facts,) = load(spark, table_dir, "daily_order_facts")
    return Q.duplicate_keys(facts, "order_id")


def null_customer_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    (facts,) = load(spark, table_dir, "daily_order_facts")
    return Q.null_rows(facts, "customer_id")


def warehouse_column_profile(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile of every column of every raw table; also written as JSON."""
    profiles = [Q.column_profile(table).select(F.lit(name).alias("table_name"), "*")
                for name, table in zip(SCHEMAS, load(spark, table_dir, *SCHEMAS))]
    base = run_dir(spark, "column-profile", out_dir)
    profile = persist_table(spark, reduce(DataFrame.unionByName, profiles), f"{base}/profile")
    write_json(profile.orderBy("table_name", "column_name"), f"{base}/report")
    return profile
