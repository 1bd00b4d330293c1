"""Retail warehouse: staging, the revenue fact and the monthly KPI marts.

Money stays DECIMAL end to end so sums are exact; ratios divide doubles made from the
exact sums (a decimal quotient would round twice) and return NULL on a zero denominator.
Rounding is half-up and happens after ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pipeworks.operators.relational import distinct_on

MONEY = "decimal(38,2)"
EXACT = "decimal(38,4)"


# --- staging -------------------------------------------------------------------------

def stage_customers(raw: DataFrame) -> DataFrame:
    """Typed customer extract with lower-cased email; one row per input row."""
    return raw.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("extract_date").cast("date").alias("extract_date"),
        F.lower("email").alias("email"),
        "first_name",
        "last_name",
        F.col("signup_date").cast("date").alias("signup_date"),
        "state",
        "segment",
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """Order headers with typed timestamp and customer id."""
    return raw.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("order_ts").cast("timestamp").alias("order_ts"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "channel",
        "payment_method",
        "status",
        "ship_state",
    )


def stage_order_lines(raw: DataFrame) -> DataFrame:
    """Order lines with integer ids and quantity, decimal money and discount."""
    return raw.select(
        F.col("order_line_id").cast("bigint").alias("order_line_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        "sku",
        F.col("quantity").cast("int").alias("quantity"),
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        F.col("unit_cost").cast("decimal(12,2)").alias("unit_cost"),
        F.col("discount_rate").cast("decimal(5,2)").alias("discount_rate"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Catalogue with decimal cost and price."""
    return raw.select(
        "sku",
        "category",
        "brand",
        F.col("unit_cost").cast("decimal(12,2)").alias("unit_cost"),
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
    )


# --- the revenue fact ----------------------------------------------------------------

def priced_lines(lines: DataFrame) -> DataFrame:
    """Net and cost per line from the line's own prices; lines without a discount drop."""
    return lines.where(F.col("discount_rate").isNotNull()).select(
        "order_line_id",
        "order_id",
        "sku",
        "quantity",
        (F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount_rate"))).alias("net"),
        (F.col("quantity") * F.col("unit_cost")).alias("cost"),
    )


def enrich_order_lines(orders: DataFrame, lines: DataFrame, products: DataFrame | None = None,
                       dedup: bool = True) -> DataFrame:
    """Priced lines joined to their order (inner) and, if given, their product (inner).

    Both inputs are deduplicated on an ``order_id`` partitioning that the join and any
    later per-order aggregate reuse. The catalogue join is left to the planner: its size
    estimate (or AQE's runtime size) decides between a broadcast and a shuffle join.
    """
    if dedup:
        orders = distinct_on(orders, "order_id")
        lines = distinct_on(lines, "order_id")
    priced = priced_lines(lines)
    if products is not None:
        priced = priced.join(products.select("sku", "category", "brand"), "sku")
    header = orders.select(
        "order_id",
        "customer_id",
        "channel",
        "status",
        F.to_date("order_ts").alias("order_date"),
        F.trunc("order_ts", "month").alias("month"),
    )
    return priced.join(header, "order_id")


def lines_for_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order exists (semi join)."""
    return lines.join(orders.select("order_id"), "order_id", "left_semi")


def order_revenue_fact(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue, cost and units per (order, category, brand), exact and unrounded.

    A null brand forms its own group. The aggregate is keyed by ``order_id`` first, so
    it runs on the join's partitioning without another shuffle.
    """
    enriched = enrich_order_lines(orders, lines, products)
    # Order attributes depend on order_id alone: as grouping keys they keep the
    # aggregate a hash aggregate (no string buffers) on the same partitioning.
    return (
        enriched.groupBy("order_id", "category", "brand", "order_date", F.col("month").alias("order_month"),
                         "customer_id", "channel", "status")
        .agg(
            F.sum("net").cast(EXACT).alias("net_revenue"),
            F.sum("cost").cast(MONEY).alias("cogs"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
        .select("order_id", "order_date", "order_month", "customer_id", "channel", "status",
                "category", "brand", "net_revenue", "cogs", "units")
    )


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def _refund_rate(refunds, net):
    return _ratio(refunds, net + refunds)


def monthly_category_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost, refunds and distinct orders per (month, category), exact sums."""
    enriched = enrich_order_lines(orders, lines, products)
    # First per (order, month, category): runs on the order_id partitioning, and turns
    # the distinct-order count into a plain count of much smaller rows.
    per_order = enriched.groupBy("order_id", "month", "category", "status").agg(
        F.sum("net").alias("net"),
        F.sum("cost").alias("cost"),
    )
    return per_order.groupBy("month", "category").agg(
        F.sum("net").cast(EXACT).alias("net_revenue"),
        F.sum("cost").cast(MONEY).alias("cogs"),
        F.sum(F.when(F.col("status") == "refunded", F.col("net")).otherwise(F.lit(0)))
        .cast(EXACT).alias("refunds"),
        F.count(F.lit(1)).alias("orders"),
    )


def top_categories_monthly(category_revenue: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue categories per month, ranked on unrounded revenue.

    The window runs over the small (month, category) aggregate, never over lines.
    """
    rank_window = Window.partitionBy("month").orderBy(F.desc("net_revenue"), F.asc("category"))
    ranked = category_revenue.withColumn("category_rank", F.row_number().over(rank_window))
    return ranked.where(F.col("category_rank") <= k).select(
        "month",
        F.col("category_rank").cast("int").alias("category_rank"),
        "category",
        F.round("net_revenue", 2).cast(MONEY).alias("net_revenue"),
        F.round("cogs", 2).cast(MONEY).alias("cogs"),
        F.round(F.col("net_revenue") - F.col("cogs"), 2).cast(MONEY).alias("gross_margin"),
        F.round("refunds", 2).cast(MONEY).alias("refunds"),
        F.round(_refund_rate(F.col("refunds"), F.col("net_revenue")), 4).alias("refund_rate"),
        F.col("orders").cast("bigint").alias("orders"),
    )


def monthly_kpis(orders: DataFrame, lines: DataFrame, dedup: bool = True) -> DataFrame:
    """Monthly orders, active customers, revenue, margin, refunds and average order value."""
    enriched = enrich_order_lines(orders, lines, None, dedup=dedup)
    per_order = enriched.groupBy("order_id", "month", "customer_id", "status").agg(
        F.sum("net").alias("net"),
        F.sum("cost").alias("cost"),
    )
    sums = per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("active_customers"),
        F.sum("net").cast(EXACT).alias("net_revenue"),
        F.sum("cost").cast(MONEY).alias("cogs"),
        F.sum(F.when(F.col("status") == "refunded", F.col("net")).otherwise(F.lit(0)))
        .cast(EXACT).alias("refunds"),
    )
    margin = F.col("net_revenue") - F.col("cogs")
    return sums.select(
        "month",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        F.round("net_revenue", 2).cast(MONEY).alias("net_revenue"),
        F.round("cogs", 2).cast(MONEY).alias("cogs"),
        F.round(margin, 2).cast(MONEY).alias("gross_margin"),
        F.round(_ratio(margin, F.col("net_revenue")), 4).alias("gross_margin_pct"),
        F.round("refunds", 2).cast(MONEY).alias("refunds"),
        F.round(_refund_rate(F.col("refunds"), F.col("net_revenue")), 4).alias("refund_rate"),
        F.round(_ratio(F.col("net_revenue"), F.col("orders")), 2).alias("aov"),
    )


def violating_rows(df: DataFrame, predicate: str) -> DataFrame:
    """Rows breaking a business rule given as a SQL predicate; NULL results pass."""
    return df.where(F.coalesce(F.expr(predicate), F.lit(False)))


def order_months(orders: DataFrame) -> DataFrame:
    """Orders with their 'yyyy-MM' order month label."""
    return orders.withColumn("order_month", F.date_format("order_ts", "yyyy-MM"))
