"""Monthly order extracts as CSV files: written, and loaded into typed tables.

``orders/source_month=yyyy-MM`` and ``order_lines/source_month=yyyy-MM`` hold a month's
files. Each month may order its columns in its own way. Rows that a table has already are
not added again, so any month can be loaded any number of times.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from pipeworks.operators.relational import union_batches
from pipeworks.operators.retail import lines_for_orders
from pipeworks.plans.common import load, run_dir
from pipeworks.sources.sinks import write_csv
from pipeworks.sources.tables import SCHEMAS, read_csv, table_exists

MONTH = "source_month"
#: A month's rows are written by up to this many tasks.
FILES_PER_MONTH = 8
TABLES = {"orders": SCHEMAS["shop_orders"], "order_lines": SCHEMAS["order_lines"]}


def write_month_files(orders: DataFrame, lines: DataFrame, out_dir: str) -> None:
    """One set of CSV files per month of ``order_ts`` for orders, and one for their lines."""
    orders = orders.distinct().withColumn(MONTH, F.date_format("order_ts", "yyyy-MM"))
    lines = lines_for_orders(lines.distinct(), orders).join(orders.select("order_id", MONTH).distinct(), "order_id")
    for name, rows in (("orders", orders), ("order_lines", lines)):
        part = F.pmod(F.xxhash64("order_id"), F.lit(FILES_PER_MONTH))
        write_csv(rows.repartition(MONTH, part), f"{out_dir}/{name}", partition_by=[MONTH])


def month_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The month folders under ``path`` that hold CSV files, by month."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    try:
        folders = files.load(path).select(F.regexp_extract("path", f"^(.*/{MONTH}=([^/]+))/", 0).alias("folder"))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    found = [r.folder.rstrip("/") for r in folders.distinct().collect() if r.folder]
    return {folder.rsplit("=", 1)[1]: folder for folder in sorted(found)}


def load_month_files(spark: SparkSession, files_dir: str, warehouse: str) -> None:
    """Append the rows of all month files under ``files_dir`` that the warehouse lacks."""
    for name, schema in TABLES.items():
        folders = month_folders(spark, f"{files_dir}/{name}")
        if not folders:
            if name == "orders":
                raise FileNotFoundError(f"no order file in {files_dir}")
            continue
        rows = union_batches(*(read_csv(spark, folder, schema).withColumn(MONTH, F.lit(month))
                               for month, folder in folders.items()))
        if table_exists(spark, f"{warehouse}/{name}"):
            rows = rows.subtract(loaded(spark, warehouse, name).where(F.col(MONTH).isin(list(folders))))
        rows.distinct().write.mode("append").partitionBy(MONTH).parquet(f"{warehouse}/{name}")


def loaded(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A loaded table; without rows where nothing was loaded yet."""
    schema = f"{TABLES[name]}, {MONTH} STRING"
    if not table_exists(spark, f"{warehouse}/{name}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{warehouse}/{name}")


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order with its number of lines and their exact gross amount."""
    totals = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum(F.col("quantity") * F.col("unit_price")).alias("gross_amount"))
    return orders.join(totals, "order_id", "left").select(
        *orders.columns, F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("gross_amount", F.lit(0)).cast("decimal(38,2)").alias("gross_amount"))


def order_csv_load(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the monthly extracts as CSV files, load them, and return the loaded orders."""
    base = run_dir(spark, "order-files", out_dir)
    write_month_files(*load(spark, table_dir, "shop_orders", "order_lines"), f"{base}/files")
    load_month_files(spark, f"{base}/files", f"{base}/warehouse")
    return order_totals(*(loaded(spark, f"{base}/warehouse", name) for name in TABLES))
