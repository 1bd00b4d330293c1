"""Each operator applied to whole tables, as a function of a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipeworks.llm import alignment, chat, decontamination, embedding_links as embeddings, licenses, minhash, mixing, page_text, personal_data, repeated_passages, sharding, toxicity, whitening
from pipeworks.sources.tables import read_table

SHARDS = 8
TOXIC_FROM = 0.3


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the held-out documents' labels."""
    docs = read_table(spark, table_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, table_dir, "labels").where(~held_out)
    model = toxicity.train_toxicity(docs, labels)
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity.toxicity_score(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicate_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to; the first of each is kept."""
    found = minhash.near_duplicates(read_table(spark, table_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's shard out of eight, its place there, and its shard among nine."""
    text = F.col("text")
    rows = read_table(spark, table_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown = sharding.jump_hash(F.col("doc_id"), SHARDS + 1)
    return sharding.shard_rows(rows, "doc_id", SHARDS).withColumn("grown_shard", grown)


def source_mixture(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's words and how many of them a mixture of sources by weight takes."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "source", "text")
    longer = mixing.longer_first(F.col("text"))
    mixed = mixing.with_copies(docs, mixing.mixing_plan(docs, preference=longer), longer)
    size = mixing.n_words(F.col("row.text"))
    return mixed.select(
        "row.doc_id", size.alias("size"), "source_size", "target", (size * F.col("n_copies")).alias("taken")
    )


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every benchmark item found in a document: a row for each document and item."""
    items, text = read_table(spark, table_dir, "benchmark"), F.col("text")
    docs = read_table(spark, table_dir, "documents")
    found = F.concat(
        decontamination.leaked_items(decontamination.item_indexes(items), text),
        decontamination.held_phrases(decontamination.short_items(items), text),
    )
    leaks = docs.select("doc_id", F.explode(found).alias("leak"))
    return leaks.select("doc_id", "leak.*")


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """``conversations`` (conv_id, turn, role, text) formatted, and what the result reads back as.

    Every row is a message of its own, also where turn numbers repeat.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    events = conversations.select(
        F.col("conv_id").alias("conversation"),
        place.alias("sequence"),
        place.alias("message"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )
    formatted = chat.transcripts(events)
    digest = chat.transcript_digest(F.col("formatted"), F.col("loss_spans")).alias("digest")
    return formatted.select(F.col("conversation").alias("conv_id"), digest).select("conv_id", "digest.*")


def license_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's licence statements."""
    docs = read_table(spark, table_dir, "documents")
    return docs.select("doc_id", licenses.license_scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def embedding_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every embedding with its number of near copies; the first of each component is kept."""
    found = embeddings.embedding_links(read_table(spark, table_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_passage_removal(spark: SparkSession, table_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    left = repeated_passages.without_repeats(read_table(spark, table_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's personal data, and the words near it that disclose it."""
    found = personal_data.find_personal_data(read_table(spark, table_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
        listed(F.concat("spans", "terms")).alias("spans"),
    )


def tokenizer_alignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's tokens by two tokenizers, grouped where both end, and how they are linked."""
    docs = read_table(spark, table_dir, "documents")
    return alignment.token_alignment(docs, *alignment.tokenizer_files())


def whitened_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every embedding on the leading components of their covariance, scaled to unit variance."""
    return whitening.whitened(read_table(spark, table_dir, "embeddings"))


def page_main_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every web page's main text and its length."""
    found = page_text.page_texts(read_table(spark, table_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
