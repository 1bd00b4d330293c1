"""Document registry, chunking, hashed term vectors and exact cosine top-k search.

Vectors stay sparse as postings (chunk, bucket, tf); a dense 4,096-slot vector per chunk
is never stored. Search scores every request against every chunk, a group of each at a time:
a task holds one group's counts as a matrix and passes on only the best chunks per request.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pipeworks.functions.shipping import ship_with_tasks
from pipeworks.functions.text import DIM, token_bucket, tokens, words
from pipeworks.operators.relational import latest_per_key

CHUNK_KEY = ["filename", "chunk_index"]


def indexable_files(kb: DataFrame) -> DataFrame:
    """Markdown and text files only (case-sensitive extension)."""
    return kb.where(F.col("filename").endswith(".md") | F.col("filename").endswith(".txt"))


def read_documents(kb: DataFrame) -> DataFrame:
    """Latest version of each Markdown or text file."""
    return latest_per_key(indexable_files(kb), ["filename"], ["modified_at"]) \
        .select("filename", "modified_at", "text")


def doc_id(filename_col="filename"):
    """Stable 63-bit id from the file name alone."""
    return F.abs(F.xxhash64(F.lit("doc"), F.col(filename_col)) % F.lit(2**62))


def chunk_id():
    return F.abs(F.xxhash64(F.lit("chunk"), F.col("filename"), F.col("chunk_index")) % F.lit(2**62))


def unregistered_documents(registry: DataFrame, files: DataFrame) -> DataFrame:
    """Registry entries for unseen file names, with ``added_at`` = their earliest modified time."""
    first_seen = (indexable_files(files).groupBy("filename")
                  .agg(F.min("modified_at").alias("added_at")))
    unseen = first_seen.join(registry.select("filename"), "filename", "left_anti")
    return unseen.select("filename", doc_id().alias("doc_id"), "added_at")


def chunk_documents(docs: DataFrame, size: int = 400, overlap: int = 60) -> DataFrame:
    """Overlapping word windows: chunk i holds words step·i … step·i + size − 1.

    Every start below the word count opens a chunk, so the tail chunk is emitted even
    when the previous one covers it; empty text has no chunk. Chunk texts are built
    inside the array before exploding, so the word array is not copied per chunk. The
    words are a column of their own: a text is split once, not again for every chunk.
    """
    step = max(1, size - overlap)
    docs = docs.select("filename", words(F.col("text")).alias("_words"))
    w = F.col("_words")
    n = F.size(w)
    starts = F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(step))).otherwise(F.array().cast("array<int>"))
    chunks = F.transform(starts, lambda s: F.struct(
        F.least(F.lit(size), n - s).alias("n_words"),
        F.array_join(F.slice(w, s + 1, size), " ").alias("text")))
    return (docs.select("filename", F.posexplode(chunks).alias("chunk_index", "c"))
            .select("filename", F.col("chunk_index").cast("int").alias("chunk_index"),
                    F.col("c.n_words").cast("int").alias("n_words"), F.col("c.text").alias("text")))


def term_postings(df: DataFrame, key: list[str], text_col: str = "text") -> DataFrame:
    """(key…, bucket, tf): raw token counts per hash bucket."""
    exploded = df.select(*key, F.explode(tokens(F.col(text_col))).alias("token"))
    return (exploded.withColumn("bucket", token_bucket("token"))
            .groupBy(*key, "bucket").agg(F.count(F.lit(1)).cast("bigint").alias("tf")))


def chunk_norms(chunks: DataFrame, postings: DataFrame) -> DataFrame:
    """L2 norm + 1e-9 per chunk; token-less chunks get 1e-9."""
    sq = postings.groupBy(*CHUNK_KEY).agg(F.sum(F.col("tf") * F.col("tf")).alias("_ss"))
    return (chunks.select(*CHUNK_KEY).join(sq, CHUNK_KEY, "left")
            .select(*CHUNK_KEY, (F.sqrt(F.coalesce(F.col("_ss"), F.lit(0)).cast("double")) + F.lit(1e-9))
                    .alias("l2norm")))


def index_rows(norms: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per chunk with its ids, dimension and norm."""
    return (norms.join(registry.select("filename", "doc_id"), "filename")
            .select(*CHUNK_KEY, "doc_id", chunk_id().alias("chunk_id"),
                    F.lit(DIM).alias("dim"), "l2norm"))


#: Scores that follow each other this closely tie.
TIE = 1e-12
#: A run of ties spans less than this.
TIED_RUN = 1e-9
#: Chunks and requests that a task compares at once: a matrix of 64 MB, whatever the tables hold.
CHUNKS_AT_ONCE, QUERIES_AT_ONCE = 2048, 16384


def _ends(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row's postings begin and end in the flattened list, and its buckets and counts."""
    lists = lists.combine_chunks()
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    flat = lists.flatten()
    return ends, flat.field("bucket").to_numpy(), flat.field("tf").to_numpy().astype(np.float64)


def best_of_group(k: int):
    """A function that scores a group of chunks for a group of queries and keeps the best.

    Of chunks with the same score only the first ``k`` can be among the best, and none that
    lies further than a run of ties below the ``k``-th score.
    """
    def best(chunks: pa.Table, queries: pa.Table) -> pa.Table:
        chunks = chunks.sort_by([("filename", "ascending"), ("chunk_index", "ascending")])
        ends, bucket, tf = _ends(chunks["terms"])
        counts = np.zeros((DIM, len(chunks)))
        np.add.at(counts, (bucket, np.repeat(np.arange(len(chunks)), np.diff(ends))), tf)
        norms = chunks["l2norm"].to_numpy()
        ends, bucket, tf = _ends(queries["terms"])
        places, scores, found = [np.zeros(0, np.int64)], [np.zeros(0)], np.zeros(len(queries), np.int64)
        for q in range(len(queries)):
            weights = tf[ends[q]:ends[q + 1]]
            dot = weights @ counts[bucket[ends[q]:ends[q + 1]]]
            score = dot / ((np.sqrt(weights @ weights) + 1e-9) * norms)
            least = np.partition(score, -k)[-k] - TIED_RUN if len(score) > k else 0.0
            near = np.flatnonzero((score >= least) & (score > 0))
            if len(near) > k:
                near = near[np.argsort(-score[near], kind="stable")]
                at = np.arange(len(near))
                new = np.append(True, np.diff(score[near]) != 0)
                near = near[at - np.maximum.accumulate(np.where(new, at, 0)) < k]
            places.append(near)
            scores.append(score[near])
            found[q] = len(near)
        at = np.concatenate(places)
        return pa.table({
            "query_id": queries["query_id"].take(pa.array(np.repeat(np.arange(len(queries)), found))),
            "filename": chunks["filename"].take(pa.array(at)), "chunk_index": chunks["chunk_index"].take(pa.array(at)),
            "score": np.concatenate(scores)})

    return best


def _grouped(rows: DataFrame, key: list[str], at_once: int) -> tuple[DataFrame, int]:
    """``rows`` dealt by key into groups of about ``at_once``, and the number of groups."""
    groups = -(-rows.count() // at_once) or 1
    return rows.withColumn("group", F.pmod(F.xxhash64(*key), F.lit(groups)).cast("int")), groups


def cosine_top_k(query_postings: DataFrame, chunk_postings: DataFrame, norms: DataFrame,
                 first_chunks: list[tuple[str, int]], query_ids: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` chunks per query by cosine over bucket counts.

    Chunks and queries are dealt into groups of a fixed size, and a task scores one group of
    each. It passes on its best chunks per query, not every pair of query and chunk.
    Every chunk competes, so queries with fewer than ``k`` positive
    hits are filled with zero-score chunks in (filename, chunk_index) order; the first
    ``k`` chunks of the whole index always contain enough of them. Scores within 1e-12
    tie and fall back to that order.
    """
    posting = F.struct(F.col("bucket").cast("int").alias("bucket"), F.col("tf").cast("bigint").alias("tf"))
    terms = F.collect_list(posting).alias("terms")
    vectors = chunk_postings.groupBy(*CHUNK_KEY).agg(terms).join(norms, CHUNK_KEY)
    vectors, chunk_groups = _grouped(vectors, CHUNK_KEY, CHUNKS_AT_ONCE)
    queries, query_groups = _grouped(query_postings.groupBy("query_id").agg(terms), ["query_id"], QUERIES_AT_ONCE)
    vectors = vectors.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(query_groups - 1))))
    queries = queries.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(chunk_groups - 1))))
    types = {f.name: f.dataType.simpleString() for f in [*vectors.schema, *queries.schema]}
    best = (vectors.groupBy("group", "with").cogroup(queries.groupBy("with", "group")).applyInArrow(
        best_of_group(k), ", ".join(f"{c} {types[c]}" for c in ["query_id", *CHUNK_KEY]) + ", score double"))
    query = Window.partitionBy("query_id")
    filler = F.array(*[F.struct(F.lit(f).alias("filename"), F.lit(i).cast("int").alias("chunk_index"))
                       for f, i in first_chunks]) if first_chunks else F.array().cast(
        "array<struct<filename:string,chunk_index:int>>")
    zeros = (query_ids.select("query_id", F.explode(filler).alias("c"))
             .select("query_id", "c.filename", "c.chunk_index", F.lit(0.0).alias("score")))
    near = best.unionByName(zeros).groupBy("query_id", *CHUNK_KEY).agg(F.max("score").alias("score"))
    falling = query.orderBy(F.desc("score"))
    step = (F.lag("score").over(falling) - F.col("score") > TIE).cast("int")
    level = F.sum(F.coalesce("_step", F.lit(0))).over(falling)
    levels = near.withColumn("_step", step).withColumn("_level", level)
    return (levels.withColumn("rank", F.row_number().over(query.orderBy("_level", *CHUNK_KEY)))
            .where(F.col("rank") <= k).drop("_step", "_level")
            .withColumn("rank", F.col("rank").cast("int")))


def passages(hits: DataFrame, step: int = 340) -> DataFrame:
    """Hits (``query_id``, ``rank``, chunk, ``score``, ``text``) as passages for a language model.

    Hits of a request that follow one another in a file form one passage. A chunk's first
    ``step`` words are its own and the rest stand in the next chunk too, so all chunks of a
    passage but its last give only those. Chunks without a shared word with the request are
    no hits. Passages are numbered by their best hit.
    """
    in_file = Window.partitionBy("query_id", "filename").orderBy("chunk_index")
    run = F.col("chunk_index") - F.row_number().over(in_file)  # the same for chunks that follow one another
    chunk = F.struct("chunk_index", "text")
    found = (hits.where("score > 0").withColumn("_run", run).groupBy("query_id", "filename", "_run")
             .agg(F.min("rank").alias("_best"), F.min("chunk_index").alias("first_chunk"),
                  F.max("chunk_index").alias("last_chunk"), F.max("score").alias("score"),
                  F.sort_array(F.collect_list(chunk)).alias("_chunks")))
    own_words = F.transform("_chunks", lambda c: F.when(c["chunk_index"] == F.col("last_chunk"), c["text"]).otherwise(
        F.array_join(F.slice(F.split(c["text"], " "), 1, step), " ")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("_best")).cast("int")
    return found.select("query_id", rank.alias("passage_rank"), "filename", "first_chunk", "last_chunk", "score",
                        F.array_join(own_words, " ").alias("text"))


ship_with_tasks(sys.modules[__name__])
