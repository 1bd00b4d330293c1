"""Type-2 slowly changing dimension over periodic customer extracts.

A version is identified by the MD5 of the key and the tracked attributes; its surrogate
key is the MD5 of the key and that hash. Untracked attributes (email, names) ride along
but never open a version. Customers missing from an extract stay current.

Two ways to build the same table:
- ``scd2_merge`` applies one extract to an existing dimension (the incremental job);
- ``scd2_from_history`` replays every extract in one pass with windows per customer.
Both give one row per surrogate key and exactly one current row per customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

DIM_COLUMNS = ["customer_sk", "customer_id", "email", "first_name", "last_name", "signup_date",
               "state", "segment", "version_hash", "valid_from", "valid_to", "is_current"]

DIM_SCHEMA = ("customer_sk STRING, customer_id BIGINT, email STRING, first_name STRING, "
              "last_name STRING, signup_date DATE, state STRING, segment STRING, "
              "version_hash STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, is_current BOOLEAN")


def version_hash(key: str, tracked: Sequence[str]) -> Column:
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), *[F.col(c) for c in tracked]))


def scd2_versions(snapshot: DataFrame, as_of: Column, key: str = "customer_id",
                  tracked: Sequence[str] = ("state", "segment")) -> DataFrame:
    """Candidate version rows of one extract: hash, surrogate key and open validity."""
    vh = version_hash(key, tracked)
    return (
        snapshot.withColumn("version_hash", vh)
        .withColumn("customer_sk",
                    F.md5(F.concat_ws("|", F.col(key).cast("string"), F.col("version_hash"))))
        .withColumn("valid_from", as_of.cast("timestamp"))
        .withColumn("valid_to", F.lit(None).cast("timestamp"))
        .withColumn("is_current", F.lit(True))
        .select(*DIM_COLUMNS)
    )


def scd2_closeout(dim: DataFrame, as_of: Column, key: str = "customer_id") -> DataFrame:
    """Close current rows older than their key's newest version (valid_to = as_of)."""
    newest = F.max("valid_from").over(Window.partitionBy(key))
    stale = F.col("is_current") & (F.col("valid_from") < newest)
    return dim.select(
        *[c for c in DIM_COLUMNS if c not in ("valid_to", "is_current")],
        F.when(stale, as_of.cast("timestamp")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(stale, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    ).select(*DIM_COLUMNS)


def scd2_merge(target: DataFrame, snapshot: DataFrame, as_of: Column, key: str = "customer_id",
               tracked: Sequence[str] = ("state", "segment")) -> DataFrame:
    """Apply one extract: new or changed keys get a version row replacing any row with the
    same surrogate key, then superseded current rows are closed out."""
    candidates = scd2_versions(snapshot, as_of, key, tracked)
    current = target.where("is_current").select(key, F.col("version_hash").alias("_current_hash"))
    changed = (
        candidates.join(current, key, "left")
        .where(F.col("_current_hash").isNull() | (F.col("_current_hash") != F.col("version_hash")))
        .drop("_current_hash")
    )
    kept = target.join(changed.select("customer_sk"), "customer_sk", "left_anti")
    return scd2_closeout(kept.unionByName(changed), as_of, key)


def scd2_from_history(extracts: DataFrame, as_of_col: str = "extract_date", key: str = "customer_id",
                      tracked: Sequence[str] = ("state", "segment")) -> DataFrame:
    """The dimension after applying every extract in ``as_of_col`` order, in one pass.

    A version starts where a customer's hash differs from its previous extract (or at
    its first extract). A version ends where the next one starts. When a surrogate key
    comes back (A -> B -> A) only its latest start survives, as in the incremental merge.
    Every window is per customer, whose rows are bounded by the number of extracts.
    """
    versions = scd2_versions(extracts.withColumn("_as_of", F.col(as_of_col)),
                             F.col(as_of_col), key, tracked)
    per_customer = Window.partitionBy(key).orderBy("valid_from")
    starts = (
        versions.withColumn("_prev_hash", F.lag("version_hash").over(per_customer))
        .where(F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col("version_hash")))
        .withColumn("_next_start", F.lead("valid_from").over(per_customer))
    )
    latest_per_sk = Window.partitionBy("customer_sk").orderBy(F.desc("valid_from"))
    return (
        starts.withColumn("_n", F.row_number().over(latest_per_sk))
        .where("_n = 1")
        .withColumn("valid_to", F.col("_next_start"))
        .withColumn("is_current", F.col("_next_start").isNull())
        .select(*DIM_COLUMNS)
    )
