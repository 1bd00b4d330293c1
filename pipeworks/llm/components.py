"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipeworks.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b); a component is its least node.

    Alternating star contraction: each node's larger neighbours are tied to its least
    neighbour, then its smaller ones, until only stars are left. A pass touches each edge a
    fixed number of times, and passes grow with the logarithm of a component's diameter.
    Edges with a null end and loops are ignored.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    links = edges.where("a <> b").select(high.alias("u"), low.alias("v")).distinct()
    links, before = stored(links, "links"), None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        spread = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        spread = spread.distinct()
        least = spread.groupBy("u").agg(F.min("v").alias("m"))
        joined = spread.join(least, "u")
        links = joined.where("v <> m").select("v", "m").union(joined.select("u", "m")).distinct()
        links = stored(links.toDF("u", "v"), "links")
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())
