"""Search jobs: read files, register, chunk, hash, build the index, cosine top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pipeworks.operators import search as X
from pipeworks.operators.relational import broadcast_if_small
from pipeworks.plans.common import load, persist_table, run_dir
from pipeworks.sources.files import read_text_files
from pipeworks.sources.sinks import write_json
from pipeworks.sources.tables import table_exists

REGISTRY_SCHEMA = "filename STRING, doc_id BIGINT, added_at TIMESTAMP"
BROADCAST_ROWS = 1_000_000


def _kb(spark: SparkSession, table_dir: str) -> DataFrame:
    (kb,) = load(spark, table_dir, "kb_docs")
    return kb


def read_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return X.read_documents(_kb(spark, table_dir))


def _registry(spark: SparkSession, path: str) -> DataFrame:
    if table_exists(spark, path):
        return spark.read.schema(REGISTRY_SCHEMA).parquet(path)
    return spark.createDataFrame([], REGISTRY_SCHEMA)


def update_registry(spark: SparkSession, kb: DataFrame, root: str) -> DataFrame:
    """Append unseen file names to the registry; stored entries are never rewritten."""
    path = f"{root}/registry"
    known = _registry(spark, path)
    new = X.unregistered_documents(known, kb)
    if new.isEmpty():
        return known
    dupes = known.unionByName(new).groupBy("doc_id").count().where("count > 1").count()
    if dupes:
        raise ValueError(f"{dupes} document ids are shared by different file names")
    new.write.mode("append").parquet(path)
    return _registry(spark, path)


def register_documents(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    return update_registry(spark, _kb(spark, table_dir), run_dir(spark, "doc-index", out_dir))


def chunk_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return X.chunk_documents(X.read_documents(_kb(spark, table_dir)))


def hash_term_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    chunks = X.chunk_documents(X.read_documents(_kb(spark, table_dir)))
    return X.term_postings(chunks, X.CHUNK_KEY)


class DocumentIndex:
    """A document index under one folder, written in runs.

    ``documents/run=<n>`` lists each indexed file with its text's hash and the run that wrote
    its entries. ``chunks``, ``vectors`` (postings) and ``norms`` hold only what a run wrote
    anew. ``runs`` has one row per finished run and is written last: until then readers see
    the index as the run before left it, and a repeated run replaces what a broken one left.
    """

    SCHEMAS = {
        "documents": "filename STRING, text_hash STRING, written_by_run INT",
        "chunks": "filename STRING, chunk_index INT, n_words INT, text STRING",
        "vectors": "filename STRING, chunk_index INT, bucket INT, tf BIGINT",
        "norms": "filename STRING, chunk_index INT, l2norm DOUBLE",
        "runs": "run INT, documents BIGINT, chunks BIGINT, vectors BIGINT",
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def last_run(self) -> int:
        path = f"{self.root}/runs"
        if not table_exists(self.spark, path):
            return 0
        return self.spark.read.schema(self.SCHEMAS["runs"]).parquet(path).agg(F.max("run")).first()[0] or 0

    def documents(self, run: int | None = None) -> DataFrame:
        run = self.last_run() if run is None else run
        if not run:
            return self.spark.createDataFrame([], self.SCHEMAS["documents"])
        return self.spark.read.schema(self.SCHEMAS["documents"]).parquet(f"{self.root}/documents/run={run}")

    def entries(self, name: str, run: int | None = None) -> DataFrame:
        """Rows of ``chunks``, ``vectors`` or ``norms`` that belong to the documents indexed now."""
        rows = self.spark.read.schema(f"{self.SCHEMAS[name]}, run INT").parquet(f"{self.root}/{name}")
        rows = rows.withColumnRenamed("run", "written_by_run")
        return rows.join(self.documents(run).select("filename", "written_by_run"), ["filename", "written_by_run"])

    def refresh(self, kb: DataFrame) -> None:
        """Make the index that of the folder ``kb``: new and changed texts are written, files
        that are gone leave, everything else stays. Without a change nothing is written."""
        last = self.last_run()
        run = last + 1
        docs = X.read_documents(kb).withColumn("text", F.coalesce("text", F.lit("")))
        indexed = self.documents(last).withColumnRenamed("text_hash", "indexed_hash")
        compared = docs.select("filename", F.sha2("text", 256).alias("text_hash")).join(indexed, "filename", "full")
        same = F.col("text_hash").eqNullSafe(F.col("indexed_hash"))
        if last and compared.where(~same).isEmpty():
            return
        found = compared.where(F.col("text_hash").isNotNull()).select(
            "filename", "text_hash", F.when(same, F.col("written_by_run")).otherwise(F.lit(run)).alias("written_by_run"))

        def write(name: str, rows: DataFrame) -> DataFrame:
            return persist_table(self.spark, rows, f"{self.root}/{name}/run={run}")

        documents = write("documents", found)
        changed = docs.join(documents.where(F.col("written_by_run") == run), "filename", "left_semi")
        chunks = write("chunks", X.chunk_documents(changed))
        vectors = write("vectors", X.term_postings(chunks, X.CHUNK_KEY))
        write("norms", X.chunk_norms(chunks, vectors))
        counts = (run, documents.count(), self.entries("chunks", run).count(), self.entries("norms", run).count())
        summary = self.spark.createDataFrame([counts], self.SCHEMAS["runs"]).coalesce(1)
        write_json(summary, f"{self.root}/run_summary/run={run}", single_file=True)
        summary.write.mode("append").parquet(f"{self.root}/runs")


def build_index(spark: SparkSession, kb: DataFrame, root: str) -> DataFrame:
    """Register and index the files of ``kb``; returns one row per chunk with its ids and norm."""
    registry = update_registry(spark, kb, root)
    index = DocumentIndex(spark, root)
    index.refresh(kb)
    return X.index_rows(index.entries("norms"), registry)


def index_folder(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Bring the index under ``root`` in line with the text files now in a folder."""
    return build_index(spark, read_text_files(spark, folder), root)


def vector_index_refresh(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index the folder, then refresh the index from its later state: the chunks it then has."""
    base = run_dir(spark, "doc-index", out_dir)
    for folder in load(spark, table_dir, "kb_docs", "kb_docs_refresh"):
        build_index(spark, folder, base)
    index = DocumentIndex(spark, base)
    return (index.entries("chunks").join(index.entries("norms").drop("written_by_run"), X.CHUNK_KEY)
            .select(*X.CHUNK_KEY, "text", "l2norm", "written_by_run"))


def build_vector_index(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    return build_index(spark, _kb(spark, table_dir), run_dir(spark, "doc-index", out_dir))


def search(spark: SparkSession, kb: DataFrame, requests: DataFrame, work_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` chunks per request with their whole texts.

    Chunks and their vectors are stored in ``work_dir``, so each text is split and hashed once.
    """
    chunks = persist_table(spark, X.chunk_documents(X.read_documents(kb)), f"{work_dir}/chunks")
    postings = persist_table(spark, X.term_postings(chunks, X.CHUNK_KEY), f"{work_dir}/vectors")
    norms = X.chunk_norms(chunks, postings)
    q_postings = X.term_postings(requests.withColumnRenamed("query_text", "text"), ["query_id"])
    n_queries = requests.count()
    first = [(r.filename, r.chunk_index)
             for r in chunks.select(*X.CHUNK_KEY).orderBy(*X.CHUNK_KEY).limit(k).collect()]
    hits = X.cosine_top_k(q_postings, postings, norms, first, requests.select("query_id"), k)
    hits = broadcast_if_small(hits, BROADCAST_ROWS, rows=n_queries * k)
    return (hits.join(chunks.select(*X.CHUNK_KEY, "text"), X.CHUNK_KEY)
            .select("query_id", "rank", "filename", "chunk_index", "score", "text"))


def cosine_search_topk(spark: SparkSession, table_dir: str, out_dir: str | None = None,
                       k: int = 5) -> DataFrame:
    """Top ``k`` chunks per request with 600-character snippets; also written as JSON."""
    kb, requests = load(spark, table_dir, "kb_docs", "search_requests")
    base = run_dir(spark, "search", out_dir)
    hits = search(spark, kb, requests, base, k).withColumn("snippet", F.substring("text", 1, 600)).drop("text")
    results = persist_table(spark, hits, f"{base}/results")
    write_json(results, f"{base}/results_json")
    return results


def retrieval_contexts(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """The passages that answer each request, as context for a language model; also written as JSON."""
    kb, requests = load(spark, table_dir, "kb_docs", "search_requests")
    base = run_dir(spark, "contexts", out_dir)
    contexts = persist_table(spark, X.passages(search(spark, kb, requests, base)), f"{base}/passages")
    write_json(contexts, f"{base}/passages_json")
    return contexts
