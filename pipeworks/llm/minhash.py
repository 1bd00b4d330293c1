"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

A document is the weighted set of its runs of five words; a run weighs its count times its
inverse document frequency. Two documents are linked when their weighted Jaccard
similarity, computed from the whole texts, is 0.8 or more; linked documents form a class.

1. Document frequencies are counted over all documents in ``2**FREQUENCY_BITS`` hashed
   slots. Their number is fixed, and so is the size of the table the tasks need.
2. Improved consistent weighted sampling draws one run per sample with probability equal
   to its weight's share; two documents agree in a sample with probability equal to their
   similarity. A byte of each sample makes a document's sketch. Bands of samples are keys;
   documents that agree in a whole band meet.
3. In a meeting of up to ``SMALL_MEETING`` documents all are candidates for each other. In a
   larger one each is a candidate for the first, and the meeting is split by further
   samples into meetings of more similar documents, until they are small or the samples
   are used up. So the number of these candidates stays in proportion to the documents.
4. Candidates whose sketches agree too rarely for similar texts are dropped. Whole texts are
   compared in two steps: each document with its most similar candidate, then all
   candidates that are still in different classes.
5. In larger meetings this can miss links. So there all documents that are still in
   different classes are compared, a block of each side at a time: first the sketches, then
   the whole texts of those that agree often enough. A block returns only which classes
   belong together. So a family of texts that are alike but not similar enough costs time
   with the square of its size, but no rows.

Equal texts are compared once. Texts without a word (null and empty ones too) match
nothing. Rows with a null ``doc_id`` are left out; rows that share one are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipeworks.llm.components import connected_components
from pipeworks.llm.storage import stored
from pipeworks.llm.words import distinct, mix, shingle_hashes, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SAMPLES, BAND_SAMPLES, SHUFFLES = 64, 6, 3
#: Documents of similarity 0.8 agree in at least this many samples with probability 0.99999.
LEAST_AGREEMENT = 37
SMALL_MEETING = 16
#: Sketch bytes that split a large meeting, in turn.
FURTHER_SAMPLES = (8, 16, 32)
#: Documents of a large meeting that a task compares with as many others at once.
BLOCK = 512
#: Text whose shingles are kept while it is compared with a whole block.
KEPT_BYTES = 1 << 22
#: Pairs of a batch from which on a document's shingles are kept for the next pair.
HASHED_ONCE_FROM = 4
FREQUENCY_BITS = 16
#: Of the mean weight. A family of copies that holds much of the corpus makes its own
#: shingles frequent; below this they would count for less than the edits between copies.
LEAST_WEIGHT = 0.8
DRAW_BITS = 14
SEED = 20_240_601


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 + (1 << FREQUENCY_BITS), np.int64)
    for batch in batches:
        for piece in slices(batch.column(0)):
            runs, bounds = shingle_hashes(*word_hashes(piece), SHINGLE_WORDS)
            doc = np.repeat(np.arange(len(piece), dtype=np.uint64), np.diff(bounds))
            once = distinct(doc << np.uint64(FREQUENCY_BITS) | runs >> np.uint64(64 - FREQUENCY_BITS))
            slots = (once & np.uint64((1 << FREQUENCY_BITS) - 1)).astype(np.int64)
            counts[:-1] += np.bincount(slots, minlength=1 << FREQUENCY_BITS)
            counts[-1] += np.count_nonzero(np.diff(bounds))
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The weight of a shingle in each hashed slot, from all rows of a one-column frame."""
    totals = (
        texts.mapInArrow(_count_slots, "slot LONG, n LONG").groupBy("slot").agg(F.sum("n").alias("n"))
    ).toArrow()
    counts = np.zeros(1 + (1 << FREQUENCY_BITS))
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    idf = 1 + np.log(np.maximum(1, counts[-1] / np.maximum(counts[:-1], 1)))
    return np.maximum(idf, LEAST_WEIGHT * np.average(idf, weights=counts[:-1] + 1)).astype(np.float32)


def weighted_shingles(runs: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A document's different shingles in order, and their weights."""
    runs = np.sort(runs)
    first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))[: len(runs)]
    counts = np.diff(np.append(first, len(runs)))
    runs = runs[first]
    return runs, counts * idf[(runs >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]


def weighted_sets(texts: pa.Array, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``weighted_shingles`` of each text of a column."""
    for piece in slices(texts):
        runs, bounds = shingle_hashes(*word_hashes(piece), SHINGLE_WORDS)
        for i in range(len(piece)):
            yield weighted_shingles(runs[bounds[i] : bounds[i + 1]], idf)


def _draw_tables() -> tuple[np.ndarray, ...]:
    """The random numbers of the sampling scheme, one set for each of ``2**DRAW_BITS`` draws."""
    random = np.random.default_rng(SEED)
    r = random.gamma(2, 1, 1 << DRAW_BITS)
    log_c = np.log(random.gamma(2, 1, 1 << DRAW_BITS))
    beta = random.random(1 << DRAW_BITS)
    return tuple(x.astype(np.float32) for x in (r, 1 / r, beta, log_c - r + r * beta))


def sketches(piece: pa.Array, idf: np.ndarray, tables: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """A row of ``SAMPLES`` bytes for each text of a piece, and which texts have a word."""
    runs, bounds = shingle_hashes(*word_hashes(piece), SHINGLE_WORDS)
    worded = np.diff(bounds) > 0
    filled = np.flatnonzero(worded)
    out = np.zeros((len(piece), SAMPLES), np.uint8)
    if not len(filled):
        return out, worded
    sets = [weighted_shingles(runs[bounds[i] : bounds[i + 1]], idf) for i in filled]
    starts = np.cumsum([0] + [len(x) for x, _ in sets[:-1]])
    runs, log_weight = np.concatenate([x for x, _ in sets]), np.log(np.concatenate([w for _, w in sets]))
    log_weight, low = log_weight.astype(np.float32), runs.astype(np.uint32)
    r, inverse_r, beta, offset = tables
    odd = mix(np.arange(1, 1 + SAMPLES, dtype=np.uint64), SEED) | np.uint64(1)
    for k in range(SAMPLES):
        draw = ((runs * odd[k]) >> np.uint64(64 - DRAW_BITS)).astype(np.int32)
        t = np.floor(log_weight * inverse_r[draw] + beta[draw])
        rank = (offset[draw] - r[draw] * t).view(np.int32)
        rank ^= (rank >> 31) & np.int32(0x7FFFFFFF)
        chosen = rank.astype(np.int64) << 32 | (low ^ t.view(np.uint32) * np.uint32(0x9E3779B1))
        out[filled, k] = mix(np.minimum.reduceat(chosen, starts).astype(np.uint32).astype(np.uint64)) >> np.uint64(56)
    return out, worded


def text_sketch(idf: np.ndarray, text: Column) -> Column:
    """A text's sketch, or null when it has no word."""

    @F.arrow_udf("binary")
    def draw(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = _draw_tables()
        for texts in columns:
            out = []
            for piece in slices(texts):
                rows, worded = sketches(piece, idf, tables)
                out += [row.tobytes() if kept else None for row, kept in zip(rows, worded, strict=True)]
            yield pa.array(out, pa.binary())

    return draw(text)


def band_keys(sketch: Column) -> Column:
    """The keys of a sketch's bands: each shuffle of the samples is cut into bands."""
    random = np.random.default_rng(SEED)
    orders = [random.permutation(SAMPLES) for _ in range(SHUFFLES)]
    bands = [x[i : i + BAND_SAMPLES] for x in orders for i in range(0, SAMPLES - BAND_SAMPLES + 1, BAND_SAMPLES)]
    return F.array(*(F.xxhash64(*(F.substring(sketch, int(i) + 1, 1) for i in band)) for band in bands))


def agreement(a: Column, b: Column) -> Column:
    """The number of samples in which two sketches agree.

    Marked as not deterministic, so that a filter on it stays above the column. Otherwise Spark
    counts twice, with a second set of Python workers that stay in the executors' memory.
    """

    @F.arrow_udf("int")
    def count(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, SAMPLES) for side in (left, right))
        return pa.array((x == y).sum(axis=1, dtype=np.int32))

    return count.asNondeterministic()(a, b)


def weighted_jaccard(idf: np.ndarray, a: Column, b: Column, text_a: Column, text_b: Column) -> Column:
    """The exact similarity of documents ``a`` and ``b``: summed smaller weights over summed larger ones."""

    def each(docs: pa.Array, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The sets of all rows; a document that stands in many rows is hashed once."""
        _, first, code, count = np.unique(docs.to_numpy(), return_index=True, return_inverse=True, return_counts=True)
        often = np.flatnonzero(count >= HASHED_ONCE_FROM)
        known = dict(zip(often.tolist(), weighted_sets(texts.take(pa.array(first[often])), idf), strict=True))
        at = 0
        for piece in slices(texts):
            codes = code[at : at + len(piece)]
            others = weighted_sets(piece.filter(pa.array(count[codes] < HASHED_ONCE_FROM)), idf)
            yield from (known[c] if c in known else next(others) for c in codes.tolist())
            at += len(piece)

    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for (x, wx), (y, wy) in zip(each(a, left), each(b, right), strict=True):
            at = np.searchsorted(x, y)
            at[at == len(x)] = 0
            same = np.flatnonzero(x[at] == y) if len(x) else at[:0]
            shared = np.minimum(wx[at[same]], wy[same]).sum()
            total = wx.sum() + wy.sum() - shared
            out.append(float(shared / total) if total else 0.0)
        return pa.array(out, pa.float64())

    return similarity(a, b, text_a, text_b)


def _candidates(different: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of documents that meet, from ``different`` (doc, sketch), and the large meetings.

    Not all pairs of a large meeting (band, key, doc) are among those returned.
    """
    met = different.select("doc", F.posexplode(band_keys(F.col("sketch"))).alias("band", "key"))
    pairs, place, crowded = [], ["band", "key"], None
    for size in (*FURTHER_SAMPLES, None):
        groups = met.groupBy(place).agg(F.count("*").alias("n"), F.min("doc").alias("first")).where("n > 1")
        met = stored(met.join(groups, place), "meetings")
        small = met.where(F.col("n") <= SMALL_MEETING).groupBy(place).agg(F.collect_list("doc").alias("docs"))
        small = small.select("docs", F.explode("docs").alias("a")).select("a", F.explode("docs").alias("b")).where("a < b")
        large = met.where(F.col("n") > SMALL_MEETING)
        if crowded is None:
            crowded = large.select(*place, "doc")
        pairs += [small, large.where("doc <> first").select(F.col("first").alias("a"), F.col("doc").alias("b"))]
        if size is None or large.isEmpty():
            break
        start = 1 + F.pmod(F.col("band") * 8, F.lit(SAMPLES - size + 1))
        further = F.xxhash64("key", F.substring("sketch", start, F.lit(size)))
        met = large.select("doc", "band", "key").join(different, "doc").select("doc", "band", further.alias("key"))
    pairs = stored(reduce(DataFrame.union, pairs).distinct(), "met")
    left, right = different.toDF("a", "sketch_a"), different.toDF("b", "sketch_b")
    agreed = agreement(F.col("sketch_a"), F.col("sketch_b")).alias("agreed")
    pairs = pairs.join(left, "a").join(right, "b").select("a", "b", agreed)
    return pairs.where(F.col("agreed") >= LEAST_AGREEMENT), crowded


def _similar(ours: pa.Array, theirs: pa.Array, idf: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each text of ``ours`` and piece of ``theirs``: its place, the piece's, and which texts there are similar."""
    done = 0
    for kept in slices(ours, KEPT_BYTES):
        sets, start = list(weighted_sets(kept, idf)), 0
        for piece in slices(theirs):
            others = list(weighted_sets(piece, idf))
            runs, at = np.unique(np.concatenate([x for x, _ in others]), return_inverse=True)
            weights = np.concatenate([w for _, w in others])
            text, n = np.repeat(np.arange(len(others)), [len(x) for x, _ in others]), len(others)
            sizes, mine = np.bincount(text, weights, n), np.zeros(len(runs))
            for i, (x, w) in enumerate(sets, done):
                place = np.searchsorted(runs, x)
                place[place == len(runs)] = 0
                same = np.flatnonzero(runs[place] == x) if len(runs) else place[:0]
                place = place[same]
                mine[place] = w[same]
                shared = np.bincount(text, np.minimum(mine[at], weights), n)
                mine[place] = 0
                yield i, start, (shared > 0) & (shared >= SIMILARITY * (w.sum() + sizes - shared))
            start += len(piece)
        done += len(kept)


def _linked_classes(block: pa.Table, idf: np.ndarray) -> pa.Table:
    """Pairs (a, b) of different classes that hold an outside document and any other that are similar."""
    classes = block["class"].combine_chunks().dictionary_encode()
    code, outside = classes.indices.to_numpy(), block["outside"].to_numpy()
    sketch = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint8).reshape(-1, SAMPLES)
    ours, theirs = np.flatnonzero(outside), np.flatnonzero(~outside)
    agreed = np.zeros((len(ours), len(theirs)), np.uint8)
    for x, y in zip(sketch[ours].T.copy(), sketch[theirs].T.copy(), strict=True):
        agreed += x[:, None] == y
    unsettled = (agreed >= LEAST_AGREEMENT) & (code[ours][:, None] != code[theirs])
    rows, columns = np.flatnonzero(unsettled.any(axis=1)), np.flatnonzero(unsettled.any(axis=0))
    unsettled, ours, theirs = unsettled[np.ix_(rows, columns)], ours[rows], theirs[columns]
    found, text = set(), block["text"].combine_chunks()
    for i, start, similar in _similar(text.take(pa.array(ours)), text.take(pa.array(theirs)), idf):
        linked = start + np.flatnonzero(similar & unsettled[i, start : start + len(similar)])
        found.update((code[ours[i]], c) for c in code[theirs[linked]])
    a, b = (pa.array([pair[side] for pair in found], pa.int32()) for side in (0, 1))
    return pa.table({"a": classes.dictionary.take(a), "b": classes.dictionary.take(b)})


def _still_apart(
    crowded: DataFrame, different: DataFrame, classes: DataFrame, texts: DataFrame, idf: np.ndarray
) -> DataFrame:
    """Pairs (a, b) of ``classes`` (doc, class) that similar documents of large meetings link.

    Of two documents in different classes at least one is outside the largest class of their
    meeting, so only those outside are compared with all. Both sides are dealt into blocks of
    a fixed size.
    """
    place = ["band", "key"]
    met = crowded.join(classes, "doc", "left").withColumn("class", F.coalesce("class", "doc"))
    sizes = met.groupBy(*place, "class").agg(F.count("*").alias("n")).groupBy(place)
    sizes = sizes.agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    blocks, outer = F.ceil(F.col("all") / BLOCK), F.ceil((F.col("all") - F.col("most")) / BLOCK)
    sizes = sizes.where("all > most").select(*place, "main", blocks.alias("blocks"), outer.alias("outer"))
    met = stored(met.join(sizes, place).join(different, "doc"), "apart")

    def dealt(rows: DataFrame, own: str, other: str, outside: bool) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("doc"), own)).withColumn("outside", F.lit(outside))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))

    both = dealt(met.where("class <> main"), "outer", "blocks", True).unionByName(dealt(met, "blocks", "outer", False))
    both = both.join(_texts_of(texts, met.select("doc")).toDF("doc", "text"), "doc")
    both = both.select(*place, "outer", "blocks", "outside", "class", "sketch", "text")
    kind = different.schema["doc"].dataType.simpleString()

    def linked(block: pa.Table) -> pa.Table:
        return _linked_classes(block, idf)

    return stored(both.groupBy(*place, "outer", "blocks").applyInArrow(linked, f"a {kind}, b {kind}").distinct(), "linked")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, class_id) for every document of ``docs`` (doc_id, text).

    ``class_id`` is the least ``doc_id`` of its class.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    idf = inverse_frequencies(texts.select("text"))
    keys = [F.xxhash64("text").alias("key1"), F.xxhash64("text", F.lit(1)).alias("key2")]
    signed = stored(texts.select("doc_id", *keys, text_sketch(idf, F.col("text")).alias("sketch")), "sketches")
    different = signed.where("sketch IS NOT NULL").groupBy("key1", "key2")
    different = stored(different.agg(F.min("doc_id").alias("doc"), F.first("sketch").alias("sketch")), "texts")
    candidates, crowded = _candidates(different.select("doc", "sketch"))
    candidates = stored(candidates, "candidates")

    both = candidates.union(candidates.select("b", "a", "agreed")).toDF("doc", "other", "agreed")
    nearest = both.groupBy("doc").agg(F.max_by("other", F.struct("agreed", -F.col("other"))).alias("other"))
    nearest = nearest.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()
    links = _matching(texts, nearest, idf)
    classes = stored(connected_components(links).toDF("doc", "class"), "classes")
    apart = candidates.select("a", "b").join(classes.toDF("a", "class_a"), "a", "left")
    apart = apart.join(classes.toDF("b", "class_b"), "b", "left")
    apart = apart.where(F.coalesce("class_a", "a") != F.coalesce("class_b", "b")).select("a", "b")
    links = links.union(_matching(texts, apart.join(nearest, ["a", "b"], "left_anti"), idf))
    classes = connected_components(links).toDF("doc", "class")
    if not crowded.isEmpty():
        classes = stored(classes, "classes")
        links = links.union(_still_apart(crowded, different.select("doc", "sketch"), classes, texts, idf))
        classes = connected_components(links).toDF("doc", "class")

    same = different.select("key1", "key2", "doc").join(classes, "doc", "left")
    same = same.select("key1", "key2", F.coalesce("class", "doc").alias("class"), F.lit(True).alias("worded"))
    plain = signed.select("doc_id", "key1", "key2", F.col("sketch").isNotNull().alias("worded"))
    out = plain.join(same, ["key1", "key2", "worded"], "left")
    return out.groupBy("doc_id").agg(F.min(F.coalesce("class", "doc_id")).alias("class_id"))


def _texts_of(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """One row (doc_id, text) for each document of a one-column frame."""
    needed = stored(docs.distinct().toDF("doc_id"), "needed")
    return stored(texts.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "compared")


def _matching(texts: DataFrame, pairs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole texts are similar enough."""
    pairs = stored(pairs, "pairs")
    needed = _texts_of(texts, pairs.select("a").union(pairs.select("b")))
    both = pairs.join(needed.toDF("a", "text_a"), "a").join(needed.toDF("b", "text_b"), "b")
    similar = weighted_jaccard(idf, *map(F.col, ("a", "b", "text_a", "text_b"))) >= SIMILARITY
    return stored(both.select("a", "b", similar.alias("similar")).where("similar").select("a", "b"), "matches")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without all but the first document (by ``doc_id``) of each class.

    Every column is kept. Of rows that share a ``doc_id``, one stays. Rows without a
    ``doc_id`` stay.
    """
    copies = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    kept = docs.join(stored(copies, "copies"), "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    repeated = stored(repeated, "repeated")
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return kept.select(docs.columns)
