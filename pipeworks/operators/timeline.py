"""What came before and after a row of its key, without a whole key in one task.

A window per key puts all rows of a busy merchant, device or account into one task. Here the
rows of a key are cut into slices of time, and a slice learns from the others through one
short row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

HOUR = 3_600_000_000  # microseconds


def slice_start(micros: Column, length: int) -> Column:
    """Start of the slice of ``length`` microseconds that a time falls into."""
    return micros - F.pmod(micros, F.lit(length))


def from_earlier_slices(rows: DataFrame, key: str, slice_col: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the greatest ``value`` in the earlier slices of the row's key."""
    return _from_slices(rows, key, slice_col, F.max(value), name, F.max, F.asc(slice_col))


def from_later_slices(rows: DataFrame, key: str, slice_col: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the least ``value`` in the later slices of the row's key."""
    return _from_slices(rows, key, slice_col, F.min(value), name, F.min, F.desc(slice_col))


def _from_slices(rows, key, slice_col, of_slice, name, combine, order) -> DataFrame:
    passed = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(key, slice_col).agg(of_slice.alias("_slice_value"))
    return rows.join(slices.select(key, slice_col, combine("_slice_value").over(passed).alias(name)), [key, slice_col])


def trailing_sums(rows: DataFrame, key: str, time: str, length: int, sums: dict[str, Column]) -> DataFrame:
    """Add sums over the rows of the same key from ``length`` microseconds before a row, that
    instant included, up to but without the row's own instant; 0 if there are none.

    Slices are as long as the look-back, so it reaches into one earlier slice. A row is
    therefore placed in its own slice and, to be summed only, in the next one. There a row
    needs what its own slice holds before its offset and what the earlier slice holds from
    that offset on. Both are running sums, so the work doesn't grow with the look-back.
    """
    micros = F.unix_micros(time)
    placed = (rows.withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False))))
              .withColumn("_offset", F.pmod(micros, F.lit(length)))
              .withColumn("_slice", slice_start(micros, length) + F.when(F.col("_own"), 0).otherwise(length)))
    in_slice = Window.partitionBy(key, "_slice")
    own = in_slice.orderBy("_offset").rangeBetween(Window.unboundedPreceding, -1)
    earlier = in_slice.orderBy(F.desc("_offset")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = [(F.coalesce(F.sum(F.when(F.col("_own"), value)).over(own), F.lit(0))
              + F.coalesce(F.sum(F.when(~F.col("_own"), value)).over(earlier), F.lit(0))).alias(name)
             for name, value in sums.items()]
    return placed.select("*", *found).where("_own").drop("_own", "_offset", "_slice")
