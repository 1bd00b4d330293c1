"""Removal of byte strings that occur more than once anywhere in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere goes. Suffixes
are compared by bucket refinement, on a sample of them that misses no repeat:

1. Of the 64-byte grams that start a suffix, each 200-byte string picks the one with the
   least hash. Equal strings pick the same gram at the same offset, so only the picked
   suffixes are sorted into buckets, by that gram.
2. Buckets of one suffix are done. The others are refined by the text around the gram, as
   far as a string that picked it can reach: members that agree in all of it repeat whole.
3. What is left differs somewhere in reach. The strings of such a bucket are compared by
   their hashes at every offset, which finds how far each member's repeats extend. A bucket
   with very many members is compared in parts, and what is new to one part across them.

Strings count as equal when their 64-bit hashes do. Null texts are empty. Rows that share a
``doc_id`` must not differ in their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipeworks.llm.storage import stored
from pipeworks.llm.units import whole_units
from pipeworks.llm.words import BASE, BASE_INVERSE, powers, mix, slices, text_bytes

LENGTH, GRAM = 200, 64
REACH = LENGTH - GRAM
#: Members of a bucket that one task compares.
BUCKET_ROWS = 1_000


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest of each ``width`` neighbouring values."""
    step = 1
    while step * 2 <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[: len(values) - (width - step)], values[width - step :])


def _sums(data: np.ndarray, up: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums


def _picked(data: np.ndarray, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, ...]:
    """The picked suffixes of one text: gram hash, hash of the text in reach, place."""
    sums = _sums(data, up)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    least = _sliding(grams, REACH + 1, np.minimum)
    padded = np.concatenate([np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)])
    at = np.flatnonzero(_sliding(padded, REACH + 1, np.maximum) == grams)
    start, stop = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, len(data))
    around = mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64), 1)
    return grams[at], mix(around + (at - start).astype(np.uint64), 2), at


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, first = batch.column(0).to_numpy(), 0
        for piece in slices(batch.column(1)):
            data, ends = text_bytes(piece)
            longest = int(np.diff(ends).max()) + 1
            up, down = powers(BASE, longest), powers(BASE_INVERSE, longest)
            found = []
            for i in np.flatnonzero(np.diff(ends) >= LENGTH):
                gram, around, at = _picked(data[ends[i] : ends[i + 1]], up, down)
                found.append((gram.view(np.int64), around.view(np.int64), np.full(len(at), ids[first + i]), at))
            first += len(piece)
            if found:
                columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["unit", "around", "doc_id", "at"])


def _reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each wanted suffix of a text, the bytes in reach."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), texts, batch.column("wanted"), strict=True):
            data, rows = text.as_py(), wanted.as_py()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r["unit"] for r in rows], pa.int64()),
                    pa.array([r["members"] for r in rows], pa.int64()),
                    pa.array([doc_id] * len(rows), pa.int64()),
                    pa.array([r["at"] for r in rows], pa.int64()),
                    pa.array([data[max(0, r["at"] - REACH) : r["at"] + LENGTH] for r in rows], pa.binary()),
                ],
                ["unit", "members", "doc_id", "at", "bytes"],
            )


def _strings(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the strings in reach of some suffixes: hash, row, and start in the text."""
    up, down = powers(BASE, REACH + LENGTH + 1), powers(BASE_INVERSE, REACH + LENGTH + 1)
    column = rows["bytes"].combine_chunks().cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    at = rows["at"].to_numpy()
    hashes, row, start = [], [], []
    for i in range(len(rows)):
        own = data[ends[i] : ends[i + 1]]
        sums = _sums(own, up)
        n = len(own) - LENGTH + 1
        found = mix((sums[LENGTH:] - sums[:-LENGTH]) * down[:n])
        hashes.append(found)
        row.append(np.full(n, i))
        start.append(max(0, at[i] - REACH) + np.arange(n))
    return np.concatenate(hashes), np.concatenate(row), np.concatenate(start)


def _repeats(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The strings in reach of some suffixes (hash, row, start), and which are at two places."""
    hashes, row, start = _strings(rows)
    # A string is in reach of several suffixes of its text; that is one place.
    doc = rows["doc_id"].to_numpy()[row]
    order = np.lexsort((start, doc, hashes))
    h, d, s = hashes[order], doc[order], start[order]
    alike = h[1:] == h[:-1]
    elsewhere = alike & ((d[1:] != d[:-1]) | (s[1:] != s[:-1]))
    group = np.cumsum(np.append(True, ~alike)) - 1
    return h, row[order], s, np.bincount(group[1:][elsewhere], minlength=group[-1] + 1)[group] > 0


def _stretches(rows: pa.Table, row: np.ndarray, start: np.ndarray) -> dict[str, pa.Array]:
    """From the first to the last repeated string in reach of each suffix.

    They all overlap, since each holds the suffix's gram.
    """
    first, last = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), -1)
    np.minimum.at(first, row, start)
    np.maximum.at(last, row, start)
    own = np.flatnonzero(last >= 0)
    doc = rows["doc_id"].to_numpy()[own]
    return {"doc_id": pa.array(doc), "start": pa.array(first[own]), "stop": pa.array(last[own] + LENGTH)}


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretch of repeats around each suffix of a bucket."""
    for rows in whole_units(batches):
        _, row, start, repeated = _repeats(rows)
        yield pa.RecordBatch.from_pydict(_stretches(rows, row[repeated], start[repeated]))


def _compare_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same for a part of a large bucket, and the strings that other parts may hold.

    Those are the ones found once here, and one of each found more often.
    """
    for rows in whole_units(batches):
        hashes, row, start, repeated = _repeats(rows)
        found = _stretches(rows, row[repeated], start[repeated])
        yield pa.RecordBatch.from_pydict({"hash": pa.nulls(len(found["start"]), pa.int64()), **found})
        shown = ~repeated | np.append(True, hashes[1:] != hashes[:-1])
        columns = {
            "hash": pa.array(hashes[shown].view(np.int64)),
            "doc_id": pa.array(rows["doc_id"].to_numpy()[row[shown]]),
            "start": pa.array(start[shown]),
            "stop": pa.array(start[shown] + LENGTH),
        }
        yield pa.RecordBatch.from_pydict(columns)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, start, stop): stretches of ``docs`` (doc_id, text) that are all repeats.

    Their union is everything to remove; stretches may overlap and reach past a text's end.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    picked = texts.mapInArrow(_suffixes, "unit LONG, around LONG, doc_id LONG, at LONG")
    shared = picked.groupBy("unit").count().where("count > 1").select("unit")
    picked = stored(picked.join(shared, "unit"), "buckets")
    refined = picked.groupBy("unit", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("one")
    )
    refined = stored(refined, "refined")
    whole = picked.join(refined.where("n > 1"), ["unit", "around"])
    whole = whole.select("doc_id", F.greatest(F.col("at") - REACH, F.lit(0)).alias("start"), (F.col("at") + LENGTH).alias("stop"))
    members = refined.groupBy("unit").agg(F.count("*").alias("members")).where("members > 1")
    wanted = refined.join(members, "unit").groupBy(F.col("one.doc_id").alias("doc_id"))
    wanted = wanted.agg(F.collect_list(F.struct("unit", "members", F.col("one.at").alias("at"))).alias("wanted"))
    reached = texts.join(wanted, "doc_id").mapInArrow(
        _reached, "unit LONG, members LONG, doc_id LONG, at LONG, bytes BINARY"
    )
    reached = stored(reached, "reached")
    few = reached.where(F.col("members") <= BUCKET_ROWS).repartition("unit").sortWithinPartitions("unit")
    few = few.mapInArrow(_compare, "doc_id LONG, start LONG, stop LONG")
    part = F.pmod(F.xxhash64("doc_id", "at"), F.ceil(F.col("members") / BUCKET_ROWS))
    parts = reached.where(F.col("members") > BUCKET_ROWS).withColumn("unit", F.xxhash64("unit", part))
    parts = parts.repartition("unit").sortWithinPartitions("unit")
    parts = stored(parts.mapInArrow(_compare_part, "hash LONG, doc_id LONG, start LONG, stop LONG"), "parts")
    shown = parts.where("hash IS NOT NULL").distinct()
    twice = shown.groupBy("hash").count().where("count > 1").select("hash")
    many = parts.where("hash IS NULL").drop("hash").union(shown.join(twice, "hash").drop("hash"))
    return whole.union(few).union(many)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        texts = batch.column("text").cast(pa.binary())
        for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), texts, batch.column("spans"), strict=True):
            data, kept, at, n_spans, removed = text.as_py(), [], 0, 0, 0
            end = -1
            for span in sorted((s["start"], min(s["stop"], len(data))) for s in spans.as_py() or []):
                if span[0] > end:
                    n_spans += 1
                    kept.append(data[at : span[0]])
                    end = span[0]
                removed += max(0, span[1] - end)
                at = end = max(end, span[1])
            kept.append(data[at:])
            out.append((doc_id, len(data), removed, n_spans, b"".join(kept)))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        kinds = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], names
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_bytes, n_removed, n_spans, kept): what is left of each text, as bytes."""
    spans = repeated_stretches(docs).distinct().groupBy("doc_id")
    spans = spans.agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id LONG, n_bytes LONG, n_removed LONG, n_spans LONG, kept BINARY"
    return texts.join(stored(spans, "spans"), "doc_id", "left").mapInArrow(_cut, schema)
