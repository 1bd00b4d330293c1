"""Stable assignment of documents to shards by jump consistent hashing.

A key starts in shard 0 and jumps forward through ever larger shard counts; the last shard
it reaches below the wanted count is its own. The jumps depend on the key alone, so adding
a shard moves only the rows whose next jump lands on it, and no table of ranges is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipeworks.llm.storage import stored

#: Rows that are numbered together; a shard's numbering is put together from such pieces.
ROWS_PER_PIECE = 50_000


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key. Null keys share one shard."""

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1
        landed = F.floor((state["next"] + 1) * F.lit(2.0**53) / draw)
        moved = F.struct(state["next"].alias("shard"), F.least(landed, F.lit(shards)).cast("long").alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # Jumps grow with the logarithm of the shard count; a key that needs more than 64 gets them.
    usual = F.aggregate(F.sequence(F.lit(1), F.lit(min(64, shards))), start, jump)
    if shards <= 64:
        return usual["shard"].cast("int")
    rest = F.aggregate(F.sequence(F.lit(65), F.lit(shards)), usual, jump)
    return F.when(usual["next"] < shards, rest["shard"]).otherwise(usual["shard"]).cast("int")


def shard_rows(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: its place in the shard, from 0 without gaps.

    Rows are numbered by key within hashed pieces of a shard, and the pieces' sizes are
    summed up, so no task numbers a whole shard. Rows with equal keys lie side by side in
    the order of their other columns; equal rows are interchangeable. Columns of ``rows``
    that are named ``shard`` or ``slot`` are replaced.
    """
    row = F.struct(*(f"`{c}`" for c in rows.columns if c not in ("shard", "slot")))
    placed = rows.select(row.alias("row"), F.col(key).alias("key"), jump_hash(F.col(key), shards).alias("shard"))
    placed = stored(placed, "sharded")
    pieces = max(1, -(-placed.count() // (ROWS_PER_PIECE * shards)))
    placed = placed.withColumn("piece", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(pieces)))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "piece").agg(F.count("*").alias("n"))
    sizes = sizes.select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "piece").orderBy("key", "row")
    numbered = placed.withColumn("place", F.row_number().over(within).cast("long") - 1)
    numbered = numbered.join(sizes, ["shard", "piece"])
    return numbered.select("row.*", "shard", (F.col("place") + F.col("first")).alias("slot"))
