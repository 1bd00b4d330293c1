"""Folders of whole files: their texts, and which of them changed.

A file is named by its path below the folder. Spark passes over empty files and those whose
names begin with a dot or an underscore.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F


def scan_files(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """One row per file whose name fits the pattern ``names``: filename, modified_at, content."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", names).load(folder))
    root = re.sub(r"^\w+:/+", "/", folder).rstrip("/") + "/"
    below = F.col("path").substr(F.instr("path", root) + len(root), F.length("path"))
    return files.select(below.alias("filename"), F.col("modificationTime").alias("modified_at"), "content")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The Markdown and text files below a folder: filename, modified_at, text.

    White space stays as it is. Files that aren't valid UTF-8 can't be read as text and are
    left out, as empty files are, which have nothing to index.
    """
    files = scan_files(spark, folder, "*.{md,txt}")
    text = F.try_validate_utf8(F.col("content").cast("string"))
    return files.select("filename", "modified_at", text.alias("text")).where("text IS NOT NULL")


def file_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """The SHA-256 of each file's bytes, as a manifest of landed files lists them."""
    return scan_files(spark, folder).select(
        F.col("filename").alias("landing_file"), F.col("modified_at").alias("file_modified_at"),
        F.sha2("content", 256).alias("content_hash"))
