import datetime as dt
import json

from pyspark.sql import functions as F

from pipeworks.operators import cdc as C
from pipeworks.plans import cdc
from pipeworks.sources.tables import read_table
from pipeworks.streaming.replication import ReplicationState, replicate_batch

LOG = "cdc_id BIGINT, table_name STRING, op STRING, pk STRING, payload_json STRING, emitted_at STRING"
AS_OF = dt.datetime(2025, 7, 1)


def _user(uid, deleted, email="a@x"):
    return json.dumps({"user_id": uid, "email": email, "country": "DE",
                       "created_at": "2025-01-01T02:00:00+02:00", "is_deleted": deleted, "extra": "x"})


def test_update_delete_unknown_table(spark, tmp_out):
    log = spark.createDataFrame([
        (1, "users", "U", "9", _user(1, 0), "2025-01-01T00:00:00Z"),
        (2, "users", "D", None, _user(1, 1), "2025-01-01T00:00:01Z"),
        (3, "invoices", "I", "4", "{}", "2025-01-01T00:00:02Z"),
    ], LOG)
    state = ReplicationState(spark, tmp_out)
    report = replicate_batch(state, log, AS_OF).first()
    users = state.users().collect()
    assert len(users) == 1 and users[0].is_deleted is True
    assert users[0].created_at == dt.datetime(2025, 1, 1, 0, 0)
    assert state.audit().count() == 3
    assert report.new_last_cdc_id == 3 and report.unknown_table_rows == 1
    # replaying the same records changes nothing
    replicate_batch(state, log, AS_OF)
    assert state.audit().count() == 3 and state.users().count() == 1


def test_batch_split_gives_same_replicas(spark, sf001, tmp_out):
    log = read_table(spark, sf001, "change_log")
    whole = ReplicationState(spark, f"{tmp_out}/whole")
    replicate_batch(whole, log, AS_OF)
    split = ReplicationState(spark, f"{tmp_out}/split")
    for lo, hi in [(400, 401), (401, 10**9), (0, 400)]:  # the oldest records arrive last
        replicate_batch(split, log.where((F.col("cdc_id") > lo) & (F.col("cdc_id") <= hi)), AS_OF)
    for a, b in [(whole.users(), split.users()), (whole.subscriptions(), split.subscriptions()),
                 (whole.audit(), split.audit())]:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_encoded_changes_round_trip(spark, sf001):
    users = cdc.cdc_replicate_users(spark, sf001)
    enc = cdc.cdc_encode_changes(spark, sf001, start=10)
    assert enc.agg(F.min("cdc_id"), F.max("cdc_id")).first() == (11, 10 + users.count())
    back = C.decode_users(enc).drop("cdc_id", "op")
    assert back.exceptAll(users).count() == 0 and users.exceptAll(back).count() == 0


def test_changes_since_default_mark(spark, sf001):
    out = cdc.cdc_changes_since(spark, sf001)
    ids = sorted(r.cdc_id for r in read_table(spark, sf001, "change_log").select("cdc_id").collect())
    n = len(ids)
    median = ids[n // 2] if n % 2 else (ids[n // 2 - 1] + ids[n // 2]) // 2
    assert out.count() == sum(1 for i in ids if i > median)
    assert {r.new_last_cdc_id for r in out.collect()} == {max(ids)}


def test_stream_over_files_equals_one_batch(spark, sf001, tmp_out):
    log = read_table(spark, sf001, "change_log")
    log.repartition(4, "pk").write.parquet(f"{tmp_out}/change_log.parquet")
    streamed = cdc.cdc_stream_replication(spark, tmp_out, f"{tmp_out}/out", files_per_batch=1)
    state = cdc.replicate_log(spark, log, f"{tmp_out}/whole")
    whole = cdc.replica_rows(state)
    assert whole.exceptAll(streamed).count() == 0 and streamed.exceptAll(whole).count() == 0
    assert ReplicationState(spark, f"{tmp_out}/out/state").audit().count() == log.count()


def test_crash_before_the_audit_is_made_up_for(spark, sf001, tmp_out, monkeypatch):
    log = read_table(spark, sf001, "change_log")
    state = ReplicationState(spark, f"{tmp_out}/state")
    with monkeypatch.context() as m:
        m.setattr(C, "cdc_audit", lambda *_: 1 / 0)
        try:
            replicate_batch(state, log, AS_OF)
        except ZeroDivisionError:
            pass
    replicate_batch(state, log, AS_OF)
    whole = cdc.replicate_log(spark, log, f"{tmp_out}/whole")
    assert state.users().exceptAll(whole.users()).count() == 0
    assert state.audit().count() == log.count()


def test_one_record_rewrites_one_part_of_one_replica(spark, sf001, tmp_out):
    from pathlib import Path

    log = read_table(spark, sf001, "change_log")
    state = ReplicationState(spark, tmp_out, key_ranges=16)
    replicate_batch(state, log, AS_OF)

    def parts():
        return {p.parent for t in ("users", "subscriptions") for p in Path(f"{tmp_out}/{t}/data").rglob("*.parquet")}

    before = parts()
    change = log.where("table_name = 'users' AND pk IS NOT NULL").limit(1).withColumn("cdc_id", F.lit(10**9).cast("long"))
    replicate_batch(state, change, AS_OF)
    assert before <= parts() and len(parts() - before) == 1
    assert state.users().where("_cdc_id = 1000000000").count() == 1


def _subscription(sub_id, status, mrr):
    return json.dumps({"sub_id": sub_id, "user_id": 1, "plan": "pro", "status": status, "mrr_usd": mrr})


def test_revenue_movements(spark):
    log = spark.createDataFrame([
        (1, "subscriptions", "I", "1", _subscription(1, "active", 19.0), "2025-01-10T00:00:00Z"),
        (2, "subscriptions", "I", "2", _subscription(2, "trial", 49.0), "2025-01-31T23:59:59Z"),
        # an hour before midnight in UTC, so still January
        (3, "subscriptions", "U", "1", _subscription(1, "active", 49.0), "2025-02-01T00:30:00+02:00"),
        (5, "subscriptions", "U", "1", _subscription(1, "active", 19.0), "2025-03-02T00:00:00Z"),
        # a lower id emitted later does not replace a newer state
        (4, "subscriptions", "U", "1", _subscription(1, "canceled", 0.0), "2025-03-03T00:00:00Z"),
        (6, "subscriptions", "U", "2", _subscription(2, "active", 49.0), "2025-03-04T00:00:00Z"),
        (7, "subscriptions", "U", "2", _subscription(2, "canceled", 49.0), "2025-04-04T00:00:00Z"),
    ], LOG)
    rows = [tuple(r)[1:] for r in C.mrr_movements(log).orderBy("month").collect()]
    assert rows == [(0, 49, 0, 0, 0, 49, 1), (49, 0, 0, 0, 0, 49, 1), (49, 49, 0, 30, 0, 68, 2), (68, 0, 0, 0, 49, 19, 1)]
    assert C.mrr_movements(log.limit(0)).collect() == []
