import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pipeworks.operators import retail as R
from pipeworks.plans import retail
from pipeworks.sources.tables import read_table


def _orders_lines(spark, orders, lines):
    o = spark.createDataFrame(orders, "order_id BIGINT, order_ts TIMESTAMP, customer_id BIGINT, "
                              "channel STRING, payment_method STRING, status STRING, ship_state STRING")
    l = spark.createDataFrame(lines, "order_line_id BIGINT, order_id BIGINT, sku STRING, quantity INT, "
                              "unit_price DECIMAL(12,2), unit_cost DECIMAL(12,2), discount_rate DECIMAL(5,2)")
    return o, l


def test_kpis_hand_computed(spark):
    ts = dt.datetime(2025, 3, 5, 10, 0)
    o, l = _orders_lines(spark, [
        (1, ts, 7, "web", "card", "paid", "CA"),
        (2, ts, 8, "web", "card", "refunded", "CA"),
        (2, ts, 8, "web", "card", "refunded", "CA"),  # exact copy counts once
    ], [
        (10, 1, "SKU-1", 2, Decimal("50.00"), Decimal("20.00"), Decimal("0.10")),
        (11, 2, "SKU-2", 1, Decimal("10.00"), Decimal("4.00"), Decimal("0.00")),
        (11, 2, "SKU-2", 1, Decimal("10.00"), Decimal("4.00"), Decimal("0.00")),
        (12, 2, "SKU-3", 1, Decimal("99.00"), Decimal("1.00"), None),  # no discount: left out
    ])
    (row,) = R.monthly_kpis(o, l).collect()
    assert row.orders == 2 and row.active_customers == 2
    assert row.net_revenue == Decimal("100.00") and row.cogs == Decimal("44.00")
    assert row.gross_margin == Decimal("56.00") and row.gross_margin_pct == 0.56
    assert row.refunds == Decimal("10.00") and row.refund_rate == 0.0909
    assert row.aov == 50.0


def test_kpis_zero_revenue_gives_null_ratios(spark):
    ts = dt.datetime(2025, 3, 5)
    o, l = _orders_lines(spark, [(1, ts, 7, "web", "card", "paid", "CA")],
                         [(10, 1, "SKU-1", 2, Decimal("50.00"), Decimal("20.00"), Decimal("1.00"))])
    (row,) = R.monthly_kpis(o, l).collect()
    assert row.gross_margin_pct is None and row.refund_rate is None


def test_top_categories_ties_break_on_name(spark):
    ts = dt.datetime(2025, 1, 2)
    o, l = _orders_lines(spark, [(1, ts, 7, "web", "card", "paid", "CA")], [
        (1, 1, "A", 1, Decimal("10.00"), Decimal("1.00"), Decimal("0")),
        (2, 1, "B", 1, Decimal("10.00"), Decimal("1.00"), Decimal("0")),
    ])
    p = spark.createDataFrame([("A", "zeta", "x", Decimal("1"), Decimal("1")),
                               ("B", "alpha", "y", Decimal("1"), Decimal("1"))],
                              "sku STRING, category STRING, brand STRING, unit_cost DECIMAL(12,2), "
                              "unit_price DECIMAL(12,2)")
    top = R.top_categories_monthly(R.monthly_category_revenue(o, l, p)).orderBy("category_rank").collect()
    assert [r.category for r in top] == ["alpha", "zeta"]


def test_mart_tests_and_load(spark, sf001, tmp_out):
    tests = {r.test_name: r for r in retail.mart_tests(spark, sf001).collect()}
    assert tests["dim_customer_customer_sk_unique"].passed
    neg = retail.negative_revenue_rows(spark, sf001).count()
    assert tests["orders_positive_revenue"].failures == neg
    stats = {r.table_name: r for r in retail.retail_raw_load(spark, sf001, tmp_out).collect()}
    assert set(stats) == {"products", "customers", "orders", "order_lines"}
    for r in stats.values():
        assert r.loaded_rows == r.distinct_rows - r.rejected_rows
        assert r.rows_read >= r.distinct_rows
    loaded = spark.read.parquet(f"{tmp_out}/orders").count()
    # a rerun appends nothing new to the fact targets
    retail.retail_raw_load(spark, sf001, tmp_out).collect()
    assert spark.read.parquet(f"{tmp_out}/orders").count() == loaded
    assert loaded == stats["orders"].loaded_rows


def test_negative_revenue_is_reported_as_a_failure(spark, sf001, tmp_out):
    rows = retail.negative_revenue_rows(spark, sf001, tmp_out).count()
    (report,) = spark.read.json(f"{tmp_out}/report").collect()
    assert rows > 0 and (report.failed, report.failures) == (True, rows)


def test_first_customer_versions_are_the_first_extract(spark, sf001):
    raw = read_table(spark, sf001, "shop_customers")
    first = raw.where(F.col("extract_date") == F.lit(raw.agg(F.min("extract_date")).first()[0]))
    versions = retail.customer_scd2_initial(spark, sf001)
    assert versions.count() == first.select("customer_id").distinct().count()
    wanted = {r.customer_id: (r.state, r.segment) for r in first.collect()}
    assert {r.customer_id: (r.state, r.segment) for r in versions.collect()} == wanted
