"""Data-quality metrics and checks computed in one pass over a table.

NaN counts as missing (it would otherwise compare above every number); a NULL metric,
as on empty input, fails its check. Failures are reported as rows, never raised.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

DAILY_FACT_COLUMNS = ["event_date", "order_id", "customer_id", "amount_usd", "is_refund", "loaded_at"]


def nan_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    out = df
    for c in cols:
        out = out.withColumn(c, F.when(F.isnan(c), F.lit(None)).otherwise(F.col(c)))
    return out


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3.6e9)


def null_rate_exprs(cols: Sequence[str]) -> list[Column]:
    """Per-column share of NULLs (NULL on an empty table)."""
    n = F.count(F.lit(1))
    return [F.try_divide(F.count_if(F.col(c).isNull()).cast("double"), n.cast("double")).alias(f"_null_{c}")
            for c in cols]


def table_profile(df: DataFrame, as_of: dt.datetime, flag_col: str = "is_refund",
                  ts_col: str = "loaded_at") -> DataFrame:
    """Row count, per-column null rates, their maximum, flag mean and data age in hours."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *null_rate_exprs(cols),
        F.avg(flag_col).alias("refund_rate"),
        F.max(ts_col).alias("_newest"),
    )
    rate_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(f"_null_{c}"))])
    return agg.select(
        F.col("row_count").cast("bigint").alias("row_count"),
        F.when(F.col("row_count") > 0, rate_map).alias("null_rates"),
        F.greatest(*[F.col(f"_null_{c}") for c in cols]).alias("max_null_rate"),
        F.col("refund_rate").cast("double").alias("refund_rate"),
        hours_between(F.lit(as_of).cast("timestamp"), F.col("_newest")).alias("data_age_hours"),
    )


def quality_suite(df: DataFrame, as_of: dt.datetime, expected_columns: Sequence[str],
                  found_columns: Sequence[str],
                  key: str = "order_id", max_null_rate: float = 0.02, min_rows: int = 3000,
                  max_rows: int = 9000 * 14, flag_col: str = "is_refund", max_flag_rate: float = 0.08,
                  ts_col: str = "loaded_at", sla_hours: float = 30.0) -> DataFrame:
    """Six checks in order, each with its metric and verdict, plus the overall verdict.

    All metrics come from one aggregate over the table. ``found_columns`` are the columns
    of the files themselves: ``df`` is read with a declared schema and always has those.
    """
    cols = df.columns
    schema_ok = 1.0 if list(found_columns) == list(expected_columns) else 0.0
    m = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(key).alias("distinct_keys"),
        *null_rate_exprs(cols),
        F.avg(flag_col).alias("flag_rate"),
        F.max(ts_col).alias("newest"),
    )
    max_null = F.greatest(*[F.col(f"_null_{c}") for c in cols])
    age = hours_between(F.lit(as_of).cast("timestamp"), F.col("newest"))
    checks = [
        ("schema_expected_columns", F.lit(schema_ok), F.lit(schema_ok) == 1.0),
        (f"{key}_unique", (F.col("rows") - F.col("distinct_keys")).cast("double"),
         (F.col("rows") - F.col("distinct_keys")) == 0),
        ("max_null_rate_under_threshold", max_null, max_null <= max_null_rate),
        ("row_count_in_range", F.col("rows").cast("double"), F.col("rows").between(min_rows, max_rows)),
        ("refund_rate_under_threshold", F.col("flag_rate"), F.col("flag_rate") <= max_flag_rate),
        ("freshness_within_sla_hours", age, age <= sla_hours),
    ]
    results = F.array(*[
        F.struct(F.lit(i + 1).alias("check_order"), F.lit(name).alias("check_name"),
                 metric.cast("double").alias("metric"),
                 F.coalesce(ok, F.lit(False)).alias("passed"))
        for i, (name, metric, ok) in enumerate(checks)
    ])
    one_row = m.select(results.alias("_checks"))
    overall = F.forall("_checks", lambda c: c["passed"])
    return one_row.select(F.inline(F.transform(
        "_checks", lambda c: c.withField("overall_pass", overall)
    )))


def rate_by_group(df: DataFrame, group: str, flag_col: str = "is_refund", max_rate: float = 0.08) -> DataFrame:
    """Flag rate per group value with a pass/fail verdict (NULL rate fails)."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(flag_col).cast("double").alias("refund_rate"),
    ).withColumn("passed", F.coalesce(F.col("refund_rate") <= max_rate, F.lit(False)))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null keys found on two or more rows, with their row counts."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
            .where(F.col("n_rows") > 1))


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows failing a not-null test on ``col``."""
    return df.where(F.col(col).isNull())


def quality_report(checks: DataFrame) -> DataFrame:
    """One-row JSON-ready report: metrics by check, the checks, failed names, verdict."""
    ordered = F.sort_array(F.collect_list(F.struct("check_order", "check_name", "metric", "passed")))
    return checks.agg(ordered.alias("checks"), F.bool_and("overall_pass").alias("overall_pass")).select(
        F.map_from_entries(F.transform("checks", lambda c: F.struct(c["check_name"], c["metric"])))
        .alias("metrics"),
        "checks",
        F.transform(F.filter("checks", lambda c: ~c["passed"]), lambda c: c["check_name"])
        .alias("failed_checks"),
        "overall_pass",
    )


def missing_references(rows: DataFrame, column: str, targets: DataFrame, target_column: str,
                       name: str) -> DataFrame:
    """One row: how many values of ``column`` have no equal in ``targets``.

    Rows are counted per value before the join, so a very common value costs no more than a
    rare one. NULL references are counted apart and not checked.
    """
    per_value = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = targets.select(F.col(target_column).alias("value")).distinct().withColumn("known", F.lit(True))
    null, missing = F.col("value").isNull(), F.col("value").isNotNull() & F.col("known").isNull()

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    counts = per_value.join(known, "value", "left").agg(
        total(null).alias("null_rows"), total(~null).alias("checked_rows"),
        total(missing).alias("missing_rows"), F.count_if(missing).alias("missing_keys"))
    return counts.select(F.lit(name).alias("reference"), "*",
                         F.try_divide("missing_rows", "checked_rows").alias("missing_rate"),
                         (F.col("missing_rows") == 0).alias("passed"))


#: Longer texts are counted by their SHA-256, so that a table's texts aren't shuffled.
LONG_TEXT = 64


def _as_text(field: StructField) -> Column:
    """A column's value as a text that equals another one only if the values are equal; NaN is NULL."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), F.when(c == 0, F.lit("0")).otherwise(c.cast("string")))
    text = c.cast("string")
    if isinstance(field.dataType, StringType):
        return F.when(F.length(text) > LONG_TEXT, F.sha2(text, 256)).otherwise(text)
    return text


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: rows, missing values, different values, and rows with the most frequent one.

    One scan covers all columns. Values are counted before they are shuffled, so one that
    dominates a column costs no more than a rare one.
    """
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in table.schema])
    counts = table.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~present, F.col("n"))).alias("null_rows"),
        F.count("value").alias("distinct_values"), F.max(F.when(present, F.col("n"))).alias("top_value_rows"))
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name STRING")
    return columns.join(found, "column_name", "left").fillna(0)
