"""Change-data-capture replication from an ordered change log.

Payloads are full after-images, so replaying the log in ``cdc_id`` order equals keeping
each key's highest-``cdc_id`` record. The key comes from the payload, never from ``pk``;
``op`` is audited but not interpreted (a delete only carries ``is_deleted = 1``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from pipeworks.operators.relational import latest_per_key
from pipeworks.operators.timeline import from_earlier_slices, from_later_slices

USER_PAYLOAD = "user_id BIGINT, email STRING, country STRING, created_at STRING, is_deleted INT"
SUBSCRIPTION_PAYLOAD = ("sub_id BIGINT, user_id BIGINT, plan STRING, status STRING, mrr_usd DOUBLE, "
                        "started_at STRING, ended_at STRING")

USER_COLUMNS = ["user_id", "email", "country", "created_at", "is_deleted"]
SUBSCRIPTION_COLUMNS = ["sub_id", "user_id", "plan", "status", "mrr_usd", "started_at", "ended_at"]

USER_REPLICA = ("user_id BIGINT, email STRING, country STRING, created_at TIMESTAMP, "
                "is_deleted BOOLEAN, _cdc_id BIGINT")
SUBSCRIPTION_REPLICA = ("sub_id BIGINT, user_id BIGINT, plan STRING, status STRING, mrr_usd DOUBLE, "
                        "started_at TIMESTAMP, ended_at TIMESTAMP, _cdc_id BIGINT")
AUDIT_SCHEMA = "cdc_id BIGINT, table_name STRING, op STRING, pk STRING, applied_at TIMESTAMP"


def iso_to_utc(col: str):
    """ISO-8601 text with an offset (or Z) as a UTC timestamp."""
    return F.to_timestamp(F.col(col))


def decode_users(log: DataFrame) -> DataFrame:
    """User records as typed rows: cdc_id, op and the payload's columns."""
    p = F.from_json("payload_json", USER_PAYLOAD)
    return (log.where(F.col("table_name") == "users")
            .select("cdc_id", "op", p.alias("p"))
            .select("cdc_id", "op", "p.user_id", "p.email", "p.country",
                    iso_to_utc("p.created_at").alias("created_at"),
                    F.col("p.is_deleted").cast("boolean").alias("is_deleted")))


def decode_subscriptions(log: DataFrame) -> DataFrame:
    p = F.from_json("payload_json", SUBSCRIPTION_PAYLOAD)
    return (log.where(F.col("table_name") == "subscriptions")
            .select("cdc_id", "op", p.alias("p"))
            .select("cdc_id", "op", "p.sub_id", "p.user_id", "p.plan", "p.status", "p.mrr_usd",
                    iso_to_utc("p.started_at").alias("started_at"),
                    iso_to_utc("p.ended_at").alias("ended_at")))


def replica_changes(decoded: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Decoded changes as replica rows, each with the ``_cdc_id`` that writes it."""
    return decoded.where(F.col(key).isNotNull()).select(*columns, F.col("cdc_id").alias("_cdc_id"))


def newest_rows(rows: DataFrame, key: str) -> DataFrame:
    """Whole-row upsert: of a key's stored row and its changes, the one with the highest ``_cdc_id``.

    Replaying a batch that was already applied changes nothing, and an older change never
    overwrites a newer one. Nothing is deleted; an update to an unknown key inserts it.
    """
    return latest_per_key(rows, [key], ["_cdc_id"])


def cdc_audit(changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One audit row per change record, whatever its table."""
    return changes.select("cdc_id", "table_name", "op", "pk",
                          F.lit(as_of).cast("timestamp").alias("applied_at"))


def changes_since(log: DataFrame, last_id: int) -> DataFrame:
    """Records past the high-water mark (a filter Spark pushes into the scan)."""
    return log.where(F.col("cdc_id") > F.lit(last_id))


def encode_changes(rows: DataFrame, table: str, key: str, columns: Sequence[str], start: int,
                   emitted_at: str, timestamp_cols: Sequence[str] = (),
                   flag_cols: Sequence[str] = ()) -> DataFrame:
    """Wrap rows as log records whose payload is a JSON after-image (nulls kept).

    ``cdc_id`` is ``start`` plus the row's rank by key, found with a global sort; the
    ranking is range-partitioned, not gathered into one task.
    """
    payload_cols = []
    for c in columns:
        if c in timestamp_cols:
            payload_cols.append(F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias(c))
        elif c in flag_cols:
            payload_cols.append(F.col(c).cast("int").alias(c))
        else:
            payload_cols.append(F.col(c))
    from pipeworks.operators.ranking import dense_position

    ranked = dense_position(rows, key)
    return ranked.select(
        (F.lit(start) + F.col("_position")).cast("bigint").alias("cdc_id"),
        F.lit(table).alias("table_name"),
        F.lit("I").alias("op"),
        F.col(key).cast("string").alias("pk"),
        F.to_json(F.struct(*payload_cols), {"ignoreNullFields": "false"}).alias("payload_json"),
        F.lit(emitted_at).alias("emitted_at"),
    )


def active_mrr_by_plan(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Active subscriptions of live users per plan: count, MRR and distinct users."""
    live = users.where(F.col("is_deleted") == F.lit(False)).select("user_id").distinct()
    return (subscriptions.where(F.col("status") == "active")
            .join(live, "user_id", "left_semi")
            .groupBy("plan")
            .agg(F.count(F.lit(1)).cast("bigint").alias("subscriptions"),
                 F.sum("mrr_usd").cast("double").alias("mrr_usd"),
                 F.countDistinct("user_id").cast("bigint").alias("users")))


def mrr_movements(log: DataFrame) -> DataFrame:
    """Monthly recurring revenue from opening to closing, by kind of movement.

    A subscription's state at a month's end is its highest-``cdc_id`` record emitted by then.
    The log is first reduced to one record per subscription and month. Records whose payload
    has no key change nothing.
    """
    records = log.where(F.col("table_name") == "subscriptions").select(
        "cdc_id", F.trunc(iso_to_utc("emitted_at"), "month").alias("month"),
        F.from_json("payload_json", SUBSCRIPTION_PAYLOAD).alias("p"))
    revenue = F.when(F.col("p.status") == "active", F.coalesce("p.mrr_usd", F.lit(0.0))).otherwise(F.lit(0.0))
    monthly = (records.where(F.col("p.sub_id").isNotNull())
               .groupBy(F.col("p.sub_id").alias("sub_id"), "month")
               .agg(F.max(F.struct("cdc_id", revenue.alias("mrr"))).alias("newest")))
    by_month = Window.partitionBy("sub_id").orderBy("month")
    states = (monthly.withColumn("after", F.max("newest").over(by_month)["mrr"])
              .withColumn("before", F.lag("after", 1, 0.0).over(by_month)))
    before, after = F.col("before"), F.col("after")
    rise, fall = after > before, after < before
    moves = states.groupBy("month").agg(
        F.sum(F.when(rise & (before == 0), after - before)).alias("new_mrr"),
        F.sum(F.when(rise & (before != 0), after - before)).alias("expansion_mrr"),
        F.sum(F.when(fall & (after != 0), before - after)).alias("contraction_mrr"),
        F.sum(F.when(fall & (after == 0), before - after)).alias("churned_mrr"),
        F.sum((after > 0).cast("bigint") - (before > 0).cast("bigint")).alias("started"))
    months = records.agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    kinds = ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"]
    # One row per calendar month from here on, so one task can hold them all.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("new_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    return (months.join(moves, "month", "left").fillna(0, [*kinds, "started"])
            .withColumn("closing_mrr", F.sum(change).over(so_far))
            .withColumn("active_subscriptions", F.sum("started").over(so_far))
            .withColumn("opening_mrr", F.lag("closing_mrr", 1, 0.0).over(Window.orderBy("month")))
            .select("month", "opening_mrr", *kinds, "closing_mrr", "active_subscriptions"))


def subscription_changes(log: DataFrame) -> DataFrame:
    """The records that changed what was known of a subscription, at the time they were emitted.

    What is known at a time is the highest ``cdc_id`` emitted by then. A record that comes no
    earlier than a higher one never shows, and one that repeats the state changes nothing.
    """
    emitted = iso_to_utc("emitted_at")
    p = F.from_json("payload_json", SUBSCRIPTION_PAYLOAD)
    records = (log.where(F.col("table_name") == "subscriptions")
               .select("cdc_id", emitted.alias("valid_from"), p.alias("p")).where(F.col("p.sub_id").isNotNull())
               .select("p.sub_id", "valid_from", F.trunc("valid_from", "month").alias("month"),
                       F.struct("cdc_id", F.struct("p.user_id", "p.plan", "p.status", "p.mrr_usd").alias("state"))
                       .alias("record")))
    records = from_earlier_slices(records, "sub_id", "month", "record", "_earlier")
    passed = (Window.partitionBy("sub_id", "month").orderBy("valid_from", F.desc("record"))
              .rowsBetween(Window.unboundedPreceding, -1))
    known = F.greatest("_earlier", F.max("record").over(passed))
    shows = F.col("_known").isNull() | (F.col("record.cdc_id") > F.col("_known.cdc_id"))
    same = F.col("_known").isNotNull() & F.col("record.state").eqNullSafe(F.col("_known.state"))
    return (records.withColumn("_known", known).where(shows & ~same)
            .select("sub_id", "month", "valid_from", "record.state.*"))


def state_periods(changes: DataFrame) -> DataFrame:
    """Each change with the time of the next one to the same subscription as its end."""
    later = from_later_slices(changes, "sub_id", "month", "valid_from", "_later")
    following = F.lead("valid_from").over(Window.partitionBy("sub_id", "month").orderBy("valid_from"))
    return later.select("sub_id", "valid_from", F.coalesce(following, F.col("_later")).alias("valid_to"),
                        "user_id", "plan", "status", "mrr_usd")
