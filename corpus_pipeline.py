"""Cleaning and mixing a training corpus, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps itself, with
the same columns; the last adds the shard. Between stages the documents are written to the
cluster's shared folder, so a later failure starts from files and not from the beginning.
Rows with a null ``text`` pass the filters unless texts without any word count as toxic.
Mixing draws null and empty texts, and those of the null source, like any others, so it may
repeat them. A stage given an empty table returns an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipeworks.llm import decontamination, minhash, mixing, sharding, toxicity
from pipeworks.llm.storage import stored
from pipeworks.sources.tables import read_table

TOXIC_FROM = 0.3
SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the documents that a model trained on the labelled ones scores below the limit."""
    model = toxicity.train_toxicity(docs, read_table(spark, table_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return minhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    indexes = decontamination.item_indexes(read_table(spark, table_dir, "benchmark"))
    return docs.where(F.size(decontamination.leaked_items(indexes, F.col("text"))) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Take each source up to its target weight, longer documents sooner.

    A document taken twice appears twice. A source without any word is left out.
    """
    longer = mixing.longer_first(F.col("text"))
    return mixing.mixture(docs, mixing.mixing_plan(docs, preference=longer), longer)


def assign_shards(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Add each document's ``shard`` (in place of a column so named); its ``doc_id`` decides it."""
    return docs.withColumn("shard", sharding.jump_hash(F.col("doc_id"), SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages in turn over the folder's documents."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_dir), name)
    return docs
