import datetime as dt
import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pipeworks.operators import anomaly as A
from pipeworks.plans import anomaly
from pipeworks.sources.tables import read_table


def _payments(sf):
    rows = {tuple(r.values()) for r in pq.read_table(f"{sf}/card_payments.parquet").to_pylist()}
    return [dict(zip(["txn_id", "txn_ts", "merchant_id", "country", "payment_method", "device",
                      "amount_usd", "is_chargeback"], r)) for r in rows]


def test_min_max_scores_hand_cases(spark):
    df = spark.createDataFrame([(1, -0.2), (2, 0.0), (3, 0.2)], "id INT, normality DOUBLE")
    out = {r.id: (r.anomaly_score, r.alert) for r in A.anomaly_alerts(df, -0.2, 0.2, dt.datetime(2026, 1, 1)).collect()}
    assert out == {1: (1.0, 1), 2: (0.5, 0), 3: (0.0, 0)}
    const = spark.createDataFrame([(1, 0.3), (2, 0.3)], "id INT, normality DOUBLE")
    assert {r.alert for r in A.anomaly_alerts(const, 0.3, 0.3, dt.datetime(2026, 1, 1)).collect()} == {1}


def test_encoding_matches_brute_force(spark, sf001):
    pays = _payments(sf001)
    vocab = []
    for c in A.CATEGORY_COLUMNS:
        vocab += [(c, v) for v in sorted({p[c] for p in pays if p[c] is not None})]
    slot = {cv: i for i, cv in enumerate(vocab)}
    got = {r.txn_id: r.features for r in anomaly.encode_payment_features(spark, sf001).collect()}
    assert len(got) == len({p["txn_id"] for p in pays})
    for p in pays:
        want = [0.0] * len(vocab) + [p["amount_usd"]]
        for c in A.CATEGORY_COLUMNS:
            if p[c] is not None:
                want[slot[(c, p[c])]] = 1.0
        assert got[p["txn_id"]] == want


def test_monitor_p99_and_approx_rank(spark, sf001, tmp_out):
    amounts = sorted(p["amount_usd"] for p in _payments(sf001))
    row = anomaly.transaction_monitor(spark, sf001, tmp_out).first()
    assert row.volume == len(amounts)
    assert math.isclose(row.p99_amount, float(np.percentile(amounts, 99)), rel_tol=1e-12)
    assert row.violations[0] == "volume_below_min"
    approx = anomaly.transaction_stats_approx(spark, sf001).first()
    n = len(amounts)
    ranks = [i for i, a in enumerate(amounts, start=1) if a == approx.p99_amount]
    assert any(abs(r - 0.99 * n) <= 0.001 * n + 1 for r in ranks)


def test_forest_ranks_planted_outliers_and_is_deterministic(spark, tmp_out):
    rng = np.random.default_rng(3)
    # made-up payments: a normal population and a few inflated amounts
    rows = [(f"t{i}", dt.datetime(2025, 12, 1), f"m{i % 5}", "US", "card", "web",
             float(rng.normal(50, 5)), 0) for i in range(600)]
    rows += [(f"x{i}", dt.datetime(2025, 12, 1), "m1", "US", "card", "web", 5000.0 + i, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "txn_id STRING, txn_ts TIMESTAMP, merchant_id STRING, country STRING, "
                                     "payment_method STRING, device STRING, amount_usd DOUBLE, is_chargeback INT")
    anomaly.fit_forest(spark, df, f"{tmp_out}/m", dt.datetime(2026, 1, 1), trees=100)
    a = anomaly.score_payments(spark, df, f"{tmp_out}/m", f"{tmp_out}/s1")
    top = [r.txn_id for r in a.orderBy(F.desc("anomaly_score"), "txn_id").limit(3).collect()]
    assert set(top) == {"x0", "x1", "x2"}
    b = anomaly.score_payments(spark, df.repartition(7), f"{tmp_out}/m", f"{tmp_out}/s2")
    assert a.exceptAll(b).count() == 0


def test_alert_quality_counts(spark):
    rows = [(10.0, 0.1, 0), (10.0, 0.9, 1), (101.0, 1.0, 1), (100.0, 0.5, 0), (500.0, 0.7, 0)]
    scored = spark.createDataFrame(rows, "amount_usd DOUBLE, anomaly_score DOUBLE, alert INT")
    row = A.alert_quality(scored, 10.0).first()
    assert tuple(row)[:6] == (5, 2, 2, 1, 0.5, 0.5)
    assert abs(row.mean_score_inflated - 0.85) < 1e-12 and abs(row.mean_score_other - 0.5) < 1e-12
    empty = A.alert_quality(scored.limit(0), None).first()
    assert tuple(empty) == (0, 0, 0, 0, None, None, None, None)


def test_alerts_find_inflated_payments(spark, sf001):
    row = anomaly.anomaly_alert_recall(spark, sf001).first()
    assert row.alerts >= 1 and row.mean_score_inflated > row.mean_score_other
