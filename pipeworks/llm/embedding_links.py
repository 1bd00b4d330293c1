"""Near-duplicate embeddings by spherical-cap filters.

Filter directions form a random product code: every pairing of a direction for the first
half of the dimensions with one for the second. A vector is decoded to all directions whose
inner product with it exceeds a limit; similar vectors exceed the limit for the same
directions, so vectors are compared when they share one. Comparisons use the exact cosine.

A popular direction is cut into blocks of vectors, and each pair of blocks is a unit of work
of its own. Equal vectors are compared once. Vectors that are null, zero or hold null or
non-finite components, and those without a label, link with nothing. Only vectors with
equal labels and lengths are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipeworks.llm.components import connected_components
from pipeworks.llm.storage import stored
from pipeworks.llm.units import whole_units

COSINE = 0.98
#: Directions that a random vector exceeds on average; more find more of the links.
CAPS_PER_VECTOR = 20
#: A vector that exceeds fewer directions is decoded to its nearest ones instead.
LEAST_CAPS = 12
BLOCK_VECTORS = 512
SEED = 11


def _code(dims: int, directions: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Unit directions for both halves, and the limit that gives ``CAPS_PER_VECTOR``."""
    random = np.random.default_rng([SEED, dims, directions])

    def unit(n: int, d: int) -> np.ndarray:
        x = random.normal(size=(n, d))
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)

    first, second = unit(directions, dims // 2), unit(directions, dims - dims // 2)
    tries = unit(256, dims)
    scores = (tries[:, : dims // 2] @ first.T)[:, :, None] + (tries[:, dims // 2 :] @ second.T)[:, None, :256]
    share = min(1.0, CAPS_PER_VECTOR / directions**2)
    return first, second, float(np.quantile(scores, 1 - share))


def cap_filters(embedding: Column, directions: int) -> Column:
    """The directions, numbered from 0, whose cap holds a vector."""

    @F.arrow_udf("array<int>")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes: dict = {}
        for vectors in columns:
            out = []
            for values in vectors:
                x = np.asarray(values.values, np.float64)
                x = x / np.abs(x).max()
                x = x / np.linalg.norm(x)
                if len(x) not in codes:
                    codes[len(x)] = _code(len(x), directions)
                first, second, limit = codes[len(x)]
                a, b = first @ x[: len(x) // 2], second @ x[len(x) // 2 :]
                nearest = np.sort(a)[-LEAST_CAPS:, None] + np.sort(b)[None, -LEAST_CAPS:]
                limit = min(limit, np.sort(nearest, axis=None)[-LEAST_CAPS:][0])
                i, j = np.flatnonzero(a >= limit - b.max()), np.flatnonzero(b >= limit - a.max())
                k, m = np.nonzero(a[i][:, None] + b[j][None, :] >= limit)
                out.append((i[k] * directions + j[m]).astype(np.int32))
            ends = np.cumsum([0] + [len(x) for x in out]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *out]))

    return decode(embedding)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in whole_units(batches):
        if len(rows) < 2:
            continue
        ids, side = rows["vec"].to_numpy(), rows["side"].to_numpy()
        vectors = rows["embedding"].combine_chunks()
        x = np.asarray(vectors.flatten(), np.float64).reshape(len(rows), -1)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        linked = x @ x.T >= COSINE
        np.fill_diagonal(linked, False)
        if side.any():
            linked &= side[:, None] != side[None, :]
        own = np.flatnonzero(linked.any(axis=1))
        if not len(own):
            continue
        linked, ids = linked[np.ix_(own, own)], ids[own]
        root = ids
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], ids.max()).min(axis=1))
            if (least == root).all():
                break
            root = least
        # A pair that shares several directions counts at the first of them.
        caps = rows["caps"].combine_chunks().take(pa.array(own))
        row = np.repeat(np.arange(len(own)), np.diff(caps.offsets.to_numpy()))
        cap = caps.flatten().to_numpy()
        earlier = cap < rows["cap"][0].as_py()
        _, column = np.unique(cap[earlier], return_inverse=True)
        holds = np.zeros((len(own), column.max(initial=-1) + 1), np.float32)
        holds[row[earlier], column] = 1
        counted = linked & (holds @ holds.T == 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(counted @ rows["copies"].to_numpy()[own]), pa.array(root)], ["vec", "n", "root"]
        )


def embedding_links(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, label, embedding).

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the least
    ``vec_id`` that links lead to.
    """
    embedding = F.col("embedding")
    finite = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = finite & F.exists(embedding, lambda v: v != 0) & F.col("label").isNotNull()
    keys = [F.xxhash64("label", "embedding").alias("key1"), F.xxhash64("embedding", F.lit(1)).alias("key2")]
    rows = vectors.select("vec_id", "label", "embedding", *keys, F.coalesce(usable, F.lit(False)).alias("usable"))
    different = rows.where("usable").groupBy("key1", "key2").agg(
        F.min("vec_id").alias("vec"),
        F.count("*").alias("copies"),
        F.first("label").alias("label"),
        F.first("embedding").alias("embedding"),
    )
    different = stored(different, "vectors")
    directions = int(min(4096, max(8, different.count() ** 0.5 / 2)))
    decoded = different.withColumn("caps", cap_filters(embedding, directions))
    decoded = stored(decoded.withColumn("size", F.size("embedding")), "decoded")
    place = ["label", "size", "cap"]
    held = decoded.select("label", "size", F.explode("caps").alias("cap")).groupBy(place)
    blocks = held.agg(F.count("*").alias("n")).where("n > 1")
    blocks = blocks.select(*place, F.ceil(F.col("n") / BLOCK_VECTORS).alias("blocks"))
    own = F.pmod(F.xxhash64("vec"), F.col("blocks"))
    spread = decoded.withColumn("cap", F.explode("caps")).join(blocks, place).withColumn("own", own)
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.xxhash64(*place, F.least("own", "other"), F.greatest("own", "other"))
    units = spread.select(
        pair.alias("unit"), "vec", "copies", "embedding", "caps", "cap", (F.col("own") > F.col("other")).cast("int").alias("side")
    )
    found = units.repartition("unit").sortWithinPartitions("unit")
    found = stored(found.mapInArrow(_compare, "vec LONG, n LONG, root LONG"), "links")
    components = connected_components(found.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec").agg(F.sum("n").alias("n"))
    out = rows.select("vec_id", "key1", "key2", "usable").join(
        different.select("key1", "key2", "vec", "copies", F.lit(True).alias("usable")), ["key1", "key2", "usable"], "left"
    )
    out = out.join(counts, "vec", "left").join(components.withColumnRenamed("node", "vec"), "vec", "left")
    return out.select(
        "vec_id",
        (F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec", "vec_id").alias("component_id"),
    )
