"""Change-log replication as rerunnable micro-batches.

State lives under one folder: the append-only audit of applied records, both replicas, and
the commits of each target with its mark. The replicas are split by key, and a batch reads
and rewrites only the parts that hold its keys. Nothing that a reader may use is overwritten.

What is pending is what the audit lacks, so records that arrive late with a lower
``cdc_id`` are applied too; only for them is the audit searched. The audit is written last: after a crash the batch is pending
again, and the upsert absorbs it (it keeps the highest ``cdc_id`` per key).
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from pipeworks.operators import cdc as C
from pipeworks.sources.tables import table_exists
from pipeworks.streaming.keyed_table import KeyedTable

TARGETS = ("users", "subscriptions", "audit")


class ReplicationState:
    def __init__(self, spark: SparkSession, root: str, key_ranges: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.replicas = {
            "users": KeyedTable(spark, f"{self.root}/users", C.USER_REPLICA, "user_id", key_ranges),
            "subscriptions": KeyedTable(spark, f"{self.root}/subscriptions", C.SUBSCRIPTION_REPLICA, "sub_id", key_ranges),
        }

    def _last_commit(self, target: str, column: str) -> int:
        path = f"{self.root}/commits/{target}"
        if not table_exists(self.spark, path):
            return 0
        return self.spark.read.parquet(path).agg(F.max(column)).first()[0] or 0

    def offset(self, target: str) -> int:
        """The highest ``cdc_id`` that ``target`` has applied."""
        return self._last_commit(target, "last_cdc_id")

    def version(self, target: str) -> int:
        return self._last_commit(target, "version")

    def commit(self, target: str, version: int, last_id: int) -> None:
        (self.spark.createDataFrame([(version, int(last_id))], "version BIGINT, last_cdc_id BIGINT")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/commits/{target}"))

    def users(self) -> DataFrame:
        return self.replicas["users"].read()

    def subscriptions(self) -> DataFrame:
        return self.replicas["subscriptions"].read()

    def audit(self) -> DataFrame:
        path = f"{self.root}/audit"
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], C.AUDIT_SCHEMA)
        return self.spark.read.schema(C.AUDIT_SCHEMA).parquet(path)

    def pending(self, log: DataFrame) -> DataFrame:
        """The records of ``log`` that the audit lacks."""
        known = F.coalesce(F.col("cdc_id") <= self.offset("audit"), F.lit(False))
        low, high = log.where(known).agg(F.min("cdc_id"), F.max("cdc_id")).first()
        if low is None:
            return log
        applied = self.audit().where(F.col("cdc_id").between(low, high)).select("cdc_id")
        return log.where(~known).union(log.where(known).join(applied, "cdc_id", "left_anti").select(log.columns))


def replicate_batch(state: ReplicationState, log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply the records of ``log`` that were not applied yet; returns the run report row."""
    spark = state.spark
    # A replica may be ahead of its commit where a run broke off between them.
    version = 1 + max(*(state.version(t) for t in TARGETS), *(r.last_update() for r in state.replicas.values()))
    hi = max(state.offset(t) for t in TARGETS)
    pending = state.pending(log)
    n = unknown = 0
    if not pending.isEmpty():
        # The pending records are written once so every target reads the same rows,
        # whatever the source does between reads.
        batch_path = f"{state.root}/_batches/v={version}"
        pending.write.mode("overwrite").parquet(batch_path)
        pending = spark.read.parquet(batch_path)
        n, last, unknown = pending.agg(F.count(F.lit(1)), F.max("cdc_id"),
                                       F.count_if(~F.col("table_name").isin("users", "subscriptions"))).first()
        hi = max(hi, last)
        for target, decode, cols in (("users", C.decode_users, C.USER_COLUMNS),
                                     ("subscriptions", C.decode_subscriptions, C.SUBSCRIPTION_COLUMNS)):
            replica = state.replicas[target]
            replica.update(version, C.replica_changes(decode(pending), replica.key, cols),
                           partial(C.newest_rows, key=replica.key))
            state.commit(target, version, hi)
        C.cdc_audit(pending, as_of).write.mode("append").parquet(f"{state.root}/audit")
        state.commit("audit", version, hi)

    users, subs = state.users(), state.subscriptions()
    return spark.createDataFrame(
        [(n, int(hi), users.count(), subs.count(), unknown)],
        "applied_rows BIGINT, new_last_cdc_id BIGINT, dim_user_rows BIGINT, "
        "fct_subscription_rows BIGINT, unknown_table_rows BIGINT",
    )


def start_replication_stream(spark: SparkSession, log_dir: str, state_root: str, checkpoint: str,
                             as_of: dt.datetime, schema: str, max_files_per_trigger: int = 100):
    """Replicate change-log Parquet files as a stream until all present files are applied.

    ``log_dir`` is a folder or a pattern. Structured Streaming tracks which files were read
    in ``checkpoint``; the batch function knows the applied records from its audit, so a
    restarted stream that replays a batch leaves the replicas and audit unchanged.
    """
    state = ReplicationState(spark, state_root)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(log_dir))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        replicate_batch(state, batch, as_of)

    return (stream.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
