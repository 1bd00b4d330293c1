"""Star schema of the shop: dimensions with integer keys, and a fact with one row per order line.

Key 0 of the customer and product dimensions stands for what is unknown, so every key of the
fact has exactly one row in its dimension and BI tools can join without losing a sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pipeworks.operators.ranking import sorted_position
from pipeworks.operators.retail import EXACT, MONEY, enrich_order_lines


def _keyed(rows: DataFrame, order_by: list[str], key: str) -> DataFrame:
    """Rows numbered from 1 in the order of some columns, after a row of NULLs with number 0."""
    numbered = sorted_position(rows, order_by, "_position").withColumn(key, F.col("_position") + 1).drop("_position")
    unknown = rows.sparkSession.range(1).select(F.lit(0).cast("bigint").alias(key))
    return numbered.unionByName(unknown, allowMissingColumns=True)


def customer_periods(extracts: DataFrame) -> DataFrame:
    """Every period in which a customer's state and segment stayed as they were.

    A return to earlier values opens a new period. A customer has at most one row per extract.
    """
    by_date = Window.partitionBy("customer_id").orderBy("extract_date")
    seen = extracts.select("customer_id", "extract_date", "state", "segment").distinct()
    first = F.lag("extract_date").over(by_date).isNull()
    same = F.lag("state").over(by_date).eqNullSafe(F.col("state")) \
        & F.lag("segment").over(by_date).eqNullSafe(F.col("segment"))
    starts = seen.withColumn("is_first", first).withColumn("_same", same).where("is_first OR NOT _same")
    return starts.select("customer_id", "state", "segment", F.col("extract_date").alias("valid_from"),
                         F.lead("extract_date").over(by_date).alias("valid_to"), "is_first")


def customer_dimension(extracts: DataFrame) -> DataFrame:
    return _keyed(customer_periods(extracts), ["customer_id", "valid_from"], "customer_key")


def product_dimension(products: DataFrame) -> DataFrame:
    return _keyed(products.select("sku", "category", "brand").distinct(), ["sku"], "product_key")


def date_dimension(orders: DataFrame) -> DataFrame:
    """Every day from the first order to the last one."""
    span = orders.agg(F.to_date(F.min("order_ts")).alias("first"), F.to_date(F.max("order_ts")).alias("last"))
    day = F.col("date_key")
    return span.select(F.explode(F.sequence("first", "last")).alias("date_key")).select(
        day, F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.weekofyear(day).alias("iso_week"), F.weekday(day).alias("weekday"))


def sales_fact(orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with the keys of their day, product and customer as of the day they ordered.

    Orders from before a customer's first extract get the customer's first period.
    """
    sales = enrich_order_lines(orders, lines).alias("s")
    period = customers.where("customer_key > 0").alias("c")
    then = ((F.col("s.customer_id") == F.col("c.customer_id"))
            & (F.col("c.is_first") | (F.col("s.order_date") >= F.col("c.valid_from")))
            & (F.col("c.valid_to").isNull() | (F.col("s.order_date") < F.col("c.valid_to"))))
    product = products.where("product_key > 0").select("sku", "product_key")
    return (sales.join(period, then, "left").select("s.*", "c.customer_key").join(product, "sku", "left")
            .select("order_line_id", "order_id", F.col("order_date").alias("date_key"),
                    F.coalesce("customer_key", F.lit(0)).alias("customer_key"),
                    F.coalesce("product_key", F.lit(0)).alias("product_key"), "customer_id", "sku", "quantity",
                    F.col("net").cast(EXACT).alias("net_revenue"), F.col("cost").cast(MONEY).alias("cogs")))


def described_sales(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The fact with its dimensions' attributes in place of their keys."""
    return (fact.join(customers.select("customer_key", "state", "segment"), "customer_key")
            .join(products.select("product_key", "category", "brand"), "product_key")
            .select("order_line_id", "order_id", F.col("date_key").alias("order_date"), "customer_id", "state",
                    "segment", "sku", "category", "brand", "quantity", "net_revenue", "cogs"))
