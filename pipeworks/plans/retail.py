"""Retail jobs: raw load, staging, revenue fact, customer dimension, mart tests, KPI exports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from pipeworks.operators import quality as Q
from pipeworks.operators import retail as R
from pipeworks.operators import scd2 as S
from pipeworks.operators.loading import latest_extract_rows, load_stats, tag_rejects
from pipeworks.plans.common import load, persist_table, run_dir
from pipeworks.sources.sinks import write_csv, write_json
from pipeworks.sources.tables import table_exists

FACT_COLUMNS = ["order_id", "category", "brand", "net_revenue", "cogs", "units"]


def order_revenue_fact(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the revenue fact and store it as a table."""
    orders, lines, products = load(spark, table_dir, "shop_orders", "order_lines", "products")
    fact = R.order_revenue_fact(orders, lines, products)
    return persist_table(spark, fact, f"{run_dir(spark, 'revenue-fact', out_dir)}/fct_order_revenue")


def monthly_category_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    orders, lines, products = load(spark, table_dir, "shop_orders", "order_lines", "products")
    return R.monthly_category_revenue(orders, lines, products)


def top_categories_monthly(spark: SparkSession, table_dir: str, out_dir: str | None = None,
                           k: int = 5) -> DataFrame:
    """Top categories per month, stored and exported as CSV ordered by month and rank."""
    orders, lines, products = load(spark, table_dir, "shop_orders", "order_lines", "products")
    top = R.top_categories_monthly(R.monthly_category_revenue(orders, lines, products), k)
    base = run_dir(spark, "top-categories", out_dir)
    stored = persist_table(spark, top, f"{base}/top_categories_monthly")
    write_csv(stored, f"{base}/top_categories_monthly_csv", ["month", "category_rank"])
    return stored


def monthly_kpis(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly KPIs, stored and exported as CSV ordered by month."""
    orders, lines = load(spark, table_dir, "shop_orders", "order_lines")
    base = run_dir(spark, "monthly-kpis", out_dir)
    stored = persist_table(spark, R.monthly_kpis(orders, lines), f"{base}/monthly_kpis")
    write_csv(stored, f"{base}/monthly_kpis_csv", ["month"])
    return stored


def negative_revenue_rows(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revenue-fact rows with negative net revenue.

    A JSON report beside the rows says whether the rule failed, and on how many of them.
    """
    orders, lines, products = load(spark, table_dir, "shop_orders", "order_lines", "products")
    fact = R.order_revenue_fact(orders, lines, products)
    base = run_dir(spark, "negative-revenue", out_dir)
    rows = R.violating_rows(fact, "net_revenue < 0").select(*FACT_COLUMNS)
    stored = persist_table(spark, rows, f"{base}/rows")
    report = stored.agg(F.lit("net_revenue >= 0").alias("rule"), F.count("*").alias("failures"),
                        (F.count("*") > 0).alias("failed"))
    write_json(report, f"{base}/report", single_file=True)
    return stored


def stage_customers(spark: SparkSession, table_dir: str) -> DataFrame:
    (raw,) = load(spark, table_dir, "shop_customers")
    return R.stage_customers(raw)


# --- gated raw load ------------------------------------------------------------------

TARGETS = [
    # (target table, raw table, key, replaces on load)
    ("products", "products", "sku", True),
    ("customers", "shop_customers", "customer_id", True),
    ("orders", "shop_orders", "order_id", False),
    ("order_lines", "order_lines", "order_line_id", False),
]


def load_warehouse(spark: SparkSession, table_dir: str, warehouse: str) -> DataFrame:
    """Load the four raw tables into ``warehouse`` under key and NOT NULL rules.

    Dimensions are replaced; facts are appended with only keys the target lacks, so a
    rerun adds nothing. Rejected rows go to ``quarantine/<table>`` with their reason.
    Returns one statistics row per target.
    """
    stats = []
    for target, source, key, replace in TARGETS:
        (raw,) = load(spark, table_dir, source)
        if target == "customers":
            raw = latest_extract_rows(raw)
        tagged = persist_table(spark, tag_rejects(raw, key), f"{warehouse}/_tagged/{target}")
        good = tagged.where(F.col("reject_reason").isNull()).drop("_copies", "reject_reason")
        bad = tagged.where(F.col("reject_reason").isNotNull()).drop("_copies")
        bad.write.mode("overwrite").parquet(f"{warehouse}/quarantine/{target}")
        path = f"{warehouse}/{target}"
        if replace or not table_exists(spark, path):
            good.write.mode("overwrite").parquet(path)
        else:
            existing = spark.read.parquet(path).select(key)
            good.join(existing, key, "left_anti").write.mode("append").parquet(path)
        stats.append(load_stats(target, tagged))
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def retail_raw_load(spark: SparkSession, table_dir: str, warehouse: str | None = None) -> DataFrame:
    base = run_dir(spark, "retail-warehouse", warehouse)
    return persist_table(spark, load_warehouse(spark, table_dir, base), f"{base}/_load_stats")


# --- monthly extracts ----------------------------------------------------------------

def monthly_order_extracts(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write distinct orders and their lines into ``order_month=yyyy-MM`` folders."""
    orders, lines = load(spark, table_dir, "shop_orders", "order_lines")
    base = run_dir(spark, "order-extracts", out_dir)
    dated = R.order_months(orders.distinct())
    dated.write.mode("overwrite").partitionBy("order_month").parquet(f"{base}/orders")
    written_orders = spark.read.parquet(f"{base}/orders")
    month_of = written_orders.select("order_id", "order_month")
    (lines.distinct().join(month_of, "order_id")
     .write.mode("overwrite").partitionBy("order_month").parquet(f"{base}/order_lines"))
    written_lines = spark.read.parquet(f"{base}/order_lines")
    per_month_orders = written_orders.groupBy("order_month").agg(F.count(F.lit(1)).alias("orders"))
    per_month_lines = written_lines.groupBy("order_month").agg(F.count(F.lit(1)).alias("lines"))
    return (
        per_month_orders.join(per_month_lines, "order_month", "left")
        .select(F.col("order_month").cast("string").alias("order_month"),
                F.col("orders").cast("bigint").alias("orders"),
                F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
    )


# --- customer dimension --------------------------------------------------------------

def staged_extracts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct staged customer extract rows (email lower-cased)."""
    (raw,) = load(spark, table_dir, "shop_customers")
    return R.stage_customers(raw).distinct()


def customer_scd2_initial(spark: SparkSession, table_dir: str) -> DataFrame:
    extracts = staged_extracts(spark, table_dir)
    first = extracts.agg(F.min("extract_date")).first()[0]
    snapshot = extracts.where(F.col("extract_date") == F.lit(first))
    return S.scd2_versions(snapshot, F.col("extract_date"))


def apply_extract(spark: SparkSession, dim_dir: str, snapshot: DataFrame,
                  as_of: dt.date, prior: str | None = None) -> DataFrame:
    """Merge one extract into the dimension stored under ``dim_dir``.

    Each apply writes a new snapshot folder ``v=<as_of>``; readers take the newest.
    A missing dimension counts as empty; re-applying an extract writes the same rows.
    ``prior`` names the snapshot to merge into when the caller knows it.
    """
    if prior is None:
        prior = latest_dimension_path(spark, dim_dir, before=as_of)
    target = (spark.read.parquet(prior) if prior
              else spark.createDataFrame([], S.DIM_SCHEMA))
    merged = S.scd2_merge(target, snapshot, F.lit(as_of).cast("timestamp"))
    return persist_table(spark, merged, f"{dim_dir}/v={as_of.isoformat()}")


def latest_dimension_path(spark: SparkSession, dim_dir: str, before: dt.date | None = None):
    """Path of the newest stored snapshot strictly before ``before`` (None if there is none)."""
    if not table_exists(spark, dim_dir):
        return None
    versions = (spark.read.parquet(dim_dir).select("v").distinct()
                .where(F.col("v").isNotNull()))
    if before is not None:
        versions = versions.where(F.col("v") < F.lit(before))
    newest = versions.agg(F.max("v")).first()[0]
    return f"{dim_dir}/v={newest.isoformat()}" if newest is not None else None


def build_customer_dimension(spark: SparkSession, table_dir: str, dim_dir: str) -> DataFrame:
    """Apply every extract in date order; returns the final dimension."""
    extracts = staged_extracts(spark, table_dir)
    dates = [r[0] for r in extracts.select("extract_date").distinct().orderBy("extract_date").collect()]
    dim = spark.createDataFrame([], S.DIM_SCHEMA)
    prior = latest_dimension_path(spark, dim_dir, before=dates[0]) if dates else None
    for d in dates:
        snapshot = extracts.where(F.col("extract_date") == F.lit(d)).drop("extract_date")
        dim = apply_extract(spark, dim_dir, snapshot, d, prior)
        prior = f"{dim_dir}/v={d.isoformat()}"
    return dim


def customer_scd2_merge(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    base = run_dir(spark, "customer-dim", out_dir)
    return build_customer_dimension(spark, table_dir, f"{base}/dim_customer")


def current_customer_dimension(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final dimension from the one-pass replay of all extracts."""
    return S.scd2_from_history(staged_extracts(spark, table_dir))


def segment_revenue(orders: DataFrame, lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Net revenue, orders and customers per (month, current segment)."""
    enriched = R.enrich_order_lines(orders, lines, None)
    per_order = enriched.groupBy("order_id", "month", "customer_id").agg(F.sum("net").alias("net"))
    current = dim.where("is_current").select("customer_id", "segment")
    return (
        per_order.join(current, "customer_id", "left")
        .groupBy("month", "segment")
        .agg(
            F.sum("net").cast(R.EXACT).alias("net_revenue"),
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.countDistinct("customer_id").cast("bigint").alias("customers"),
        )
    )


def segment_monthly_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    orders, lines = load(spark, table_dir, "shop_orders", "order_lines")
    return segment_revenue(orders, lines, current_customer_dimension(spark, table_dir))


# --- mart tests ----------------------------------------------------------------------

def run_mart_tests(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Not-null, unique and business-rule tests; one row per test with its failure count."""
    fact_counts = fact.agg(
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(F.col("net_revenue") < 0).alias("negative_revenue"),
    )
    dim_null = dim.agg(F.count_if(F.col("customer_sk").isNull()).alias("n"))
    dim_dupes = (dim.where(F.col("customer_sk").isNotNull()).groupBy("customer_sk").count()
                 .agg(F.count_if(F.col("count") > 1).alias("n")))
    rows = (
        fact_counts.select(F.lit("fct_order_revenue_order_id_not_null").alias("test_name"),
                           F.col("null_order_id").alias("failures"))
        .unionByName(dim_dupes.select(F.lit("dim_customer_customer_sk_unique").alias("test_name"),
                                      F.col("n").alias("failures")))
        .unionByName(dim_null.select(F.lit("dim_customer_customer_sk_not_null").alias("test_name"),
                                     F.col("n").alias("failures")))
        .unionByName(fact_counts.select(F.lit("orders_positive_revenue").alias("test_name"),
                                        F.col("negative_revenue").alias("failures")))
    )
    return rows.select("test_name", F.col("failures").cast("bigint").alias("failures"),
                       (F.col("failures") == 0).alias("passed"))


def mart_tests(spark: SparkSession, table_dir: str) -> DataFrame:
    orders, lines, products = load(spark, table_dir, "shop_orders", "order_lines", "products")
    fact = R.order_revenue_fact(orders, lines, products)
    return run_mart_tests(fact, current_customer_dimension(spark, table_dir))


REFERENCES = [
    # (referring table, its column, target table, target column)
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "sku", "products", "sku"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("daily_order_facts", "customer_id", "shop_customers", "customer_id"),
]


def retail_reference_check(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every reference between the retail tables; also written as a JSON report."""
    checks = [Q.missing_references(*load(spark, table_dir, table), column, *load(spark, table_dir, target),
                                   target_column, f"{table}.{column}")
              for table, column, target, target_column in REFERENCES]
    base = run_dir(spark, "retail-references", out_dir)
    stored = persist_table(spark, reduce(DataFrame.unionByName, checks), f"{base}/checks")
    write_json(stored, f"{base}/report", single_file=True)
    return stored


# --- the whole job -------------------------------------------------------------------

def retail_elt_run(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gated load, staging, revenue fact, customer dimension, mart tests and KPI exports.

    Marts are computed from the loaded warehouse tables only; quarantined rows take no
    part. Returns the monthly KPIs. Every output is overwritten, so a rerun on the same
    input gives the same tables and files.
    """
    base = run_dir(spark, "retail-elt", out_dir)
    wh = f"{base}/warehouse"
    persist_table(spark, load_warehouse(spark, table_dir, wh), f"{base}/load_stats")
    products = R.stage_products(spark.read.parquet(f"{wh}/products"))
    orders = R.stage_orders(spark.read.parquet(f"{wh}/orders"))
    lines = R.stage_order_lines(spark.read.parquet(f"{wh}/order_lines"))
    fact = persist_table(spark, R.order_revenue_fact(orders, lines, products),
                         f"{base}/marts/fct_order_revenue")
    dim = build_customer_dimension(spark, table_dir, f"{base}/marts/dim_customer")
    tests = persist_table(spark, run_mart_tests(fact, dim), f"{base}/marts/test_results")
    tests.write.mode("overwrite").json(f"{base}/reports/mart_tests")
    kpis = persist_table(spark, R.monthly_kpis(orders, lines, dedup=False), f"{base}/kpis/monthly_kpis")
    write_csv(kpis, f"{base}/exports/monthly_kpis", ["month"])
    top = R.top_categories_monthly(R.monthly_category_revenue(orders, lines, products))
    write_csv(top, f"{base}/exports/top_categories_monthly", ["month", "category_rank"])
    return kpis
