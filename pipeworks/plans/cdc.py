"""Replication jobs over the change log: decode, replicas, audit, offsets and run report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from pipeworks.functions.stats import median_floor
from pipeworks.operators import cdc as C
from pipeworks.plans.common import load, persist_table, run_dir
from pipeworks.sources.tables import SCHEMAS, table_path
from pipeworks.session import use_utc
from pipeworks.streaming.replication import ReplicationState, replicate_batch, start_replication_stream

AS_OF = dt.datetime(2025, 7, 1)
EMITTED_AT = "2025-07-01T00:00:00+00:00"


def _log(spark: SparkSession, table_dir: str) -> DataFrame:
    (log,) = load(spark, table_dir, "change_log")
    return log


def cdc_decode_users(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.decode_users(_log(spark, table_dir))


def cdc_decode_subscriptions(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.decode_subscriptions(_log(spark, table_dir))


def replicate_log(spark: SparkSession, log: DataFrame, state_dir: str,
                  as_of: dt.datetime = AS_OF) -> ReplicationState:
    """Apply every record past the stored offsets as one batch; returns the new state."""
    state = ReplicationState(spark, state_dir)
    replicate_batch(state, log, as_of)
    return state


def cdc_replicate_users(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    state = replicate_log(spark, _log(spark, table_dir), run_dir(spark, "cdc", out_dir))
    return state.users().drop("_cdc_id")


def cdc_replicate_subscriptions(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    state = replicate_log(spark, _log(spark, table_dir), run_dir(spark, "cdc", out_dir))
    return state.subscriptions().drop("_cdc_id")


def cdc_audit(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    state = replicate_log(spark, _log(spark, table_dir), run_dir(spark, "cdc", out_dir))
    return state.audit()


def cdc_changes_since(spark: SparkSession, table_dir: str, last_id: int | None = None) -> DataFrame:
    """Records past ``last_id`` (default: the median cdc_id, rounded down) and the new mark."""
    log = _log(spark, table_dir)
    if last_id is None:
        last_id = median_floor(log, "cdc_id")
        if last_id is None:
            return log.withColumn("new_last_cdc_id", F.lit(None).cast("bigint")).limit(0)
    newest = log.agg(F.max("cdc_id")).first()[0]
    mark = max(newest, last_id) if newest is not None else last_id
    return C.changes_since(log, last_id).withColumn("new_last_cdc_id", F.lit(mark).cast("bigint"))


def cdc_replication_run(spark: SparkSession, table_dir: str, out_dir: str | None = None,
                        as_of: dt.datetime = AS_OF) -> DataFrame:
    """One run from the stored offsets; writes and returns the run report."""
    base = run_dir(spark, "cdc", out_dir)
    state = ReplicationState(spark, base)
    report = replicate_batch(state, _log(spark, table_dir), as_of)
    report.coalesce(1).write.mode("overwrite").json(f"{base}/reports/run")
    return report


def cdc_encode_changes(spark: SparkSession, table_dir: str, start: int = 0,
                       emitted_at: str = EMITTED_AT) -> DataFrame:
    """The user replica re-emitted as insert records with JSON after-images."""
    users = cdc_replicate_users(spark, table_dir)
    return C.encode_changes(users, "users", "user_id", C.USER_COLUMNS, start, emitted_at,
                            timestamp_cols=["created_at"], flag_cols=["is_deleted"])


def active_mrr_by_plan(spark: SparkSession, table_dir: str) -> DataFrame:
    state = replicate_log(spark, _log(spark, table_dir), run_dir(spark, "cdc", None))
    return C.active_mrr_by_plan(state.subscriptions(), state.users())


def mrr_movements_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.mrr_movements(_log(spark, table_dir))


def cdc_stream_replication(spark: SparkSession, table_dir: str, out_dir: str | None = None,
                           files_per_batch: int = 1000) -> DataFrame:
    """Both replicas after the change-log files went through as a stream: a row per key."""
    base = run_dir(spark, "cdc_stream", out_dir)
    use_utc(spark)
    # The stream source lists patterns and folders; the last letter as a pattern fits both.
    files = table_path(table_dir, "change_log")
    start_replication_stream(spark, f"{files[:-1]}[{files[-1]}]", f"{base}/state", f"{base}/checkpoint", AS_OF,
                             SCHEMAS["change_log"], files_per_batch).awaitTermination()
    return replica_rows(ReplicationState(spark, f"{base}/state"))


def replica_rows(state: ReplicationState) -> DataFrame:
    """Users and subscriptions as one table; columns that a kind lacks are NULL."""
    users = state.users().withColumns({"table_name": F.lit("users"), "row_id": F.col("user_id")})
    subs = state.subscriptions().withColumns({"table_name": F.lit("subscriptions"), "row_id": F.col("sub_id")})
    return users.unionByName(subs, allowMissingColumns=True).select(
        "table_name", "row_id", F.col("_cdc_id").alias("last_cdc_id"), "user_id", "email", "country", "created_at",
        "is_deleted", "plan", "status", "mrr_usd", "started_at", "ended_at")


def subscription_history(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every subscription's state over time, stored as a table."""
    base = run_dir(spark, "subscription-history", out_dir)
    changes = persist_table(spark, C.subscription_changes(_log(spark, table_dir)), f"{base}/changes")
    return persist_table(spark, C.state_periods(changes), f"{base}/history")
