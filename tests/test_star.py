"""Star schema: customer periods, and a dimension row for every key of the fact."""

import datetime as dt

from pipeworks.operators import star as S
from pipeworks.plans import retail, star


def test_customer_periods_keep_returns_to_earlier_values(spark):
    day = [dt.date(2025, m, 1) for m in range(1, 6)]
    rows = [(1, day[0], "CA", "a"), (1, day[1], "CA", "a"), (1, day[2], "NY", "a"), (1, day[2], "NY", "a"),
            (1, day[4], "CA", "a"), (2, day[3], "CA", "b")]
    extracts = spark.createDataFrame(rows, "customer_id long, extract_date date, state string, segment string")
    found = S.customer_periods(extracts).orderBy("customer_id", "valid_from").collect()
    assert [(r.customer_id, r.state, r.valid_from, r.valid_to) for r in found] == [
        (1, "CA", day[0], day[2]), (1, "NY", day[2], day[4]), (1, "CA", day[4], None), (2, "CA", day[3], None)]


def test_every_key_has_one_dimension_row(spark, odd, tmp_out):
    sales = star.retail_star_schema(spark, odd, tmp_out)
    fact = spark.read.parquet(f"{tmp_out}/fct_sales")
    assert sales.count() == fact.count() == fact.select("order_line_id").distinct().count() > 0
    for name, key in [("dim_customer", "customer_key"), ("dim_product", "product_key"), ("dim_date", "date_key")]:
        dim = spark.read.parquet(f"{tmp_out}/{name}")
        assert dim.count() == dim.select(key).distinct().count()
        assert fact.join(dim, key, "left_anti").isEmpty()


def test_sales_add_up_to_the_revenue_fact(spark, sf001, tmp_out):
    keys = ["order_id", "category", "brand"]
    sums = {"net_revenue": "sum", "cogs": "sum", "quantity": "sum"}
    by_order = (star.retail_star_schema(spark, sf001, tmp_out).where("category IS NOT NULL")
                .groupBy(*keys).agg(sums).select(*keys, "sum(net_revenue)", "sum(cogs)", "sum(quantity)"))
    fact = retail.order_revenue_fact(spark, sf001).select(*keys, "net_revenue", "cogs", "units")
    assert sorted(map(str, map(tuple, by_order.collect()))) == sorted(map(str, map(tuple, fact.collect())))
