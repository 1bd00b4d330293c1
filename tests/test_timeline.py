"""Jobs that look at what came before a row: small cases at the edges of their time slices."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from pipeworks.operators import anomaly as A
from pipeworks.operators import cdc as C

DAY = dt.datetime(2025, 3, 3)


def _payments(spark, rows):
    return spark.createDataFrame([(f"t{i}", m, at, c, a) for i, (m, at, c, a) in enumerate(rows)],
                                 "txn_id string, merchant_id string, txn_ts timestamp, country string, amount_usd double")


def test_velocity_equals_brute_force_for_one_busy_merchant(spark):
    rng = random.Random(5)
    hours = dt.timedelta(hours=1)
    rows = [("busy" if rng.random() < 0.9 else "quiet", DAY + rng.randrange(0, 400) * hours / 2,
             rng.choice("AB"), float(rng.randrange(-5, 50))) for _ in range(300)]
    got = {r.txn_id: r for r in A.velocity_features(_payments(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, (merchant, at, country, _) in enumerate(rows):
        earlier = [r for r in rows if r[0] == merchant and r[1] < at]
        week = [r[3] for r in earlier if r[1] >= at - 168 * hours]
        row = got[f"t{i}"]
        assert row.payments_1h == sum(r[1] >= at - hours for r in earlier)
        assert row.payments_7d == len(week)
        assert row.mean_amount_7d is None if not week else abs(row.mean_amount_7d - sum(week) / len(week)) < 1e-9
        assert row.new_country == all(r[2] != country for r in earlier)


def test_later_payments_change_no_earlier_row(spark):
    rows = [("m", DAY + dt.timedelta(hours=h), "A", 1.0 + h) for h in (0, 1, 1, 170)]
    before = A.velocity_features(_payments(spark, rows[:3])).collect()
    after = A.velocity_features(_payments(spark, rows)).where("txn_id <> 't3'").collect()
    assert sorted(before) == sorted(after)


def _events(spark, rows):
    return spark.createDataFrame([(d, DAY + dt.timedelta(hours=h), b) for d, h, b in rows],
                                 "device_id string, event_time timestamp, battery_pct int")


def _log(spark, rows):
    """Change records made up for the test: cdc_id, day emitted, subscription, plan."""
    return spark.createDataFrame(
        [(i, "subscriptions", (DAY + dt.timedelta(days=d)).isoformat() + "+00:00",
          json.dumps({"user_id": 1, "plan": p} | ({"sub_id": s} if s else {}))) for i, d, s, p in rows],
        "cdc_id long, table_name string, emitted_at string, payload_json string")


def test_history_follows_the_highest_record_known_at_each_time(spark):
    log = _log(spark, [
        (1, 0, 7, "basic"), (2, 1, 7, "basic"),      # repeats the state
        (3, 90, 7, "late"),                          # emitted after record 5: never shows
        (4, 40, 7, "pro"), (5, 80, 7, "basic"),      # a return to an earlier state
        (6, 95, 7, None), (7, 95, 7, "pro"),         # one instant: the higher record counts
        (8, 3, None, "basic"), (9, 5, 8, None), (10, 70, 8, None)])
    rows = C.state_periods(C.subscription_changes(log)).orderBy("sub_id", "valid_from").collect()
    days = lambda t: None if t is None else (t - DAY).days
    assert [(r.sub_id, days(r.valid_from), days(r.valid_to), r.plan) for r in rows] == [
        (7, 0, 40, "basic"), (7, 40, 80, "pro"), (7, 80, 95, "basic"), (7, 95, None, "pro"), (8, 5, None, None)]


def test_history_ends_in_the_current_replica(spark, sf001, tmp_out):
    from pipeworks.plans import cdc

    columns = ["sub_id", "user_id", "plan", "status", "mrr_usd"]
    last = cdc.subscription_history(spark, sf001, tmp_out).where(F.col("valid_to").isNull()).select(columns)
    replica = cdc.cdc_replicate_subscriptions(spark, sf001).select(columns)
    assert last.exceptAll(replica).isEmpty() and replica.exceptAll(last).isEmpty()
