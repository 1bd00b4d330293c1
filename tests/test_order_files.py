"""CSV files that keep every value, and month files that can be loaded again. Texts are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from pipeworks.plans import order_files as O
from pipeworks.sources.sinks import write_csv
from pipeworks.sources.tables import SCHEMAS, read_csv

TEXTS = [None, "", "a,b", 'say "hi"', "line\nbreak", "cr\r\nlf", "lone\rcr", " outer ", "\\", '\\"', '""', "#x",
         "null", "\t", "\n", '"', ",", "\\N", "\u2028", " "]


def _order(i, text, month=1):
    return (i, dt.datetime(2025, month, 2, 3, 4, 5, i), None, text, "card", "paid", TEXTS[-1 - i % len(TEXTS)])


def test_every_value_survives_a_csv_file(spark, tmp_out):
    rows = spark.createDataFrame([_order(i, t) for i, t in enumerate(TEXTS)], SCHEMAS["shop_orders"])
    write_csv(rows, f"{tmp_out}/orders", ["order_id"])
    read = read_csv(spark, f"{tmp_out}/orders", SCHEMAS["shop_orders"])
    assert read.orderBy("order_id").collect() == rows.orderBy("order_id").collect()
    # Part files in name order keep the order that was asked for.
    lines = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{tmp_out}/orders")
    assert [int(r.order_id) for r in lines.collect()] == list(range(len(TEXTS)))
    with pytest.raises(ValueError, match="no column city"):
        read_csv(spark, f"{tmp_out}/orders", "city STRING")


def test_months_load_once_and_by_column_name(spark, tmp_out):
    orders = spark.createDataFrame([_order(i, "web", 1 + i % 2) for i in range(6)] * 2, SCHEMAS["shop_orders"])
    lines = spark.createDataFrame(
        [(i, i % 4, "SKU", 2 - i % 3, Decimal("1.10"), None, None) for i in range(8)] + [(99, 77, "S", 1, Decimal(5), None, None)],
        SCHEMAS["order_lines"])
    files, warehouse = f"{tmp_out}/files", f"{tmp_out}/warehouse"
    with pytest.raises(FileNotFoundError):
        O.load_month_files(spark, files, warehouse)
    O.write_month_files(orders, lines, files)
    turned = orders.distinct().where("month(order_ts) = 2").select(*reversed(orders.columns))
    write_csv(turned, f"{files}/orders/source_month=2025-02")
    for _ in range(2):
        O.load_month_files(spark, files, warehouse)
        stored = O.loaded(spark, warehouse, "orders")
        assert stored.drop("source_month").orderBy("order_id").collect() == orders.distinct().orderBy("order_id").collect()
        assert O.loaded(spark, warehouse, "order_lines").count() == 8
    totals = {r.order_id: (r.lines, r.gross_amount) for r in O.order_totals(stored, O.loaded(spark, warehouse, "order_lines")).collect()}
    assert totals[0] == (2, Decimal("3.30")) and totals[5] == (0, Decimal("0.00"))
