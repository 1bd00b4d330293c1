"""The shop's star schema, written as four tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipeworks.operators import star as S
from pipeworks.plans.common import load, persist_table, run_dir


def retail_star_schema(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``dim_customer``, ``dim_product``, ``dim_date`` and ``fct_sales``; returns the sales
    with the attributes that BI reports read through the keys."""
    extracts, orders, lines, products = load(
        spark, table_dir, "shop_customers", "shop_orders", "order_lines", "products")
    base = run_dir(spark, "star-schema", out_dir)
    customers = persist_table(spark, S.customer_dimension(extracts), f"{base}/dim_customer")
    catalogue = persist_table(spark, S.product_dimension(products), f"{base}/dim_product")
    persist_table(spark, S.date_dimension(orders), f"{base}/dim_date")
    fact = persist_table(spark, S.sales_fact(orders, lines, customers, catalogue), f"{base}/fct_sales")
    return S.described_sales(fact, customers, catalogue)
