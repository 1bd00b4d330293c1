"""Anomaly jobs: encode payments, fit and save the forest, score, alert, monitor."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from pipeworks.functions.stats import interpolated_quantile
from pipeworks.operators import anomaly as A
from pipeworks.plans.common import load, persist_table, run_dir
from pipeworks.sources.sinks import write_csv, write_json

AS_OF = dt.datetime(2026, 1, 1)
TREES = 300
CONTAMINATION = 0.01
SEED = 42
PAYMENT_COLUMNS = ["txn_id", "txn_ts", "merchant_id", "country", "payment_method", "device", "amount_usd",
                   "is_chargeback"]


def _payments(spark: SparkSession, table_dir: str) -> DataFrame:
    (payments,) = load(spark, table_dir, "card_payments")
    return payments.distinct()


def encode_payment_features(spark: SparkSession, table_dir: str) -> DataFrame:
    payments = _payments(spark, table_dir)
    slots, n_slots = A.category_slots(payments)
    return A.dense_features(A.attach_slots(payments, slots), n_slots).select("txn_id", "features")


def fit_forest(spark: SparkSession, payments: DataFrame, model_dir: str, trained_at: dt.datetime,
               trees: int = TREES, contamination: float = CONTAMINATION, seed: int = SEED) -> dict:
    """Fit and save the forest (node table, category slots, metadata); returns the metadata."""
    slots, n_slots = A.category_slots(payments)
    slots = persist_table(spark, slots, f"{model_dir}/slots")
    # Scoring is CPU-bound Python: the encoded rows are spread so that every core has some.
    encoded = A.attach_slots(payments, slots).repartition(spark.sparkContext.defaultParallelism)
    rows = persist_table(spark, encoded, f"{model_dir}/_encoded")
    n = rows.count()
    nodes = persist_table(spark, A.train_isolation_forest(rows, n, n_slots, trees, seed=seed), f"{model_dir}/nodes")
    psi = min(256, n)
    raw = A.score_with_forest(rows, nodes.toPandas(), psi, 0.0, n_slots)
    scored = persist_table(spark, raw, f"{model_dir}/_train_scores")
    offset = interpolated_quantile(scored, "normality", contamination, n) if n else 0.0
    meta = {"trained_at": trained_at.isoformat(), "rows": n, "contamination": contamination,
            "columns": A.CATEGORY_COLUMNS + [A.AMOUNT], "trees": trees, "sample_size": psi,
            "slots": n_slots, "offset": offset, "seed": seed}
    (spark.createDataFrame([(json.dumps(meta),)], "value STRING").coalesce(1)
     .write.mode("overwrite").text(f"{model_dir}/metadata"))
    return meta


def load_metadata(spark: SparkSession, model_dir: str) -> dict:
    return json.loads(spark.read.text(f"{model_dir}/metadata").first()["value"])


def train_isolation_forest(spark: SparkSession, table_dir: str, out_dir: str | None = None,
                           trained_at: dt.datetime = AS_OF) -> DataFrame:
    """Fit and save the forest; returns one row per tree describing it."""
    base = run_dir(spark, "anomaly", out_dir)
    fit_forest(spark, _payments(spark, table_dir), f"{base}/model", trained_at)
    nodes = spark.read.parquet(f"{base}/model/nodes")
    return nodes.groupBy("tree_id").agg(
        F.count(F.lit(1)).alias("nodes"), F.count_if(F.col("feature") < 0).alias("leaves"),
        F.max("depth").alias("max_depth"), F.max(F.when(F.col("node_id") == 0, F.col("size"))).alias("sample_size"))


def score_payments(spark: SparkSession, payments: DataFrame | None, model_dir: str, out_path: str,
                   scored_at: dt.datetime = AS_OF) -> DataFrame:
    """Score payments with the saved forest; stored and written as CSV.

    Without ``payments``, the ones the forest was fitted on: their scores are kept with the
    model and only lack its offset.
    """
    meta = load_metadata(spark, model_dir)
    if payments is None:
        normal = spark.read.parquet(f"{model_dir}/_train_scores")
        normal = normal.withColumn("normality", F.col("normality") - F.lit(meta["offset"]))
    else:
        slots = spark.read.parquet(f"{model_dir}/slots")
        nodes = spark.read.parquet(f"{model_dir}/nodes").toPandas()
        rows = A.attach_slots(payments, slots)
        normal = persist_table(spark, A.score_with_forest(rows, nodes, meta["sample_size"], meta["offset"],
                                                          meta["slots"]), f"{out_path}_normality")
    lo, hi = normal.agg(F.min("normality"), F.max("normality")).first()
    alerts = A.anomaly_alerts(normal, lo, hi, scored_at).select(*PAYMENT_COLUMNS, "scored_at", "anomaly_score", "alert")
    stored = persist_table(spark, alerts, out_path)
    write_csv(stored, f"{out_path}_csv", [F.desc("anomaly_score"), "txn_id"])
    return stored


def score_payment_anomalies(spark: SparkSession, table_dir: str, out_dir: str | None = None,
                            as_of: dt.datetime = AS_OF) -> DataFrame:
    base = run_dir(spark, "anomaly", out_dir)
    payments = _payments(spark, table_dir)
    fit_forest(spark, payments, f"{base}/model", as_of)
    return score_payments(spark, None, f"{base}/model", f"{base}/scored", as_of)


def anomaly_alerts(spark: SparkSession, table_dir: str, out_dir: str | None = None,
                   as_of: dt.datetime = AS_OF) -> DataFrame:
    """Alerts from the stand-in normality −amount_usd, written as CSV."""
    payments = _payments(spark, table_dir).withColumn("normality", -F.col("amount_usd"))
    lo, hi = payments.agg(F.min("normality"), F.max("normality")).first()
    alerts = A.anomaly_alerts(payments, lo, hi, as_of)
    base = run_dir(spark, "anomaly", out_dir)
    stored = persist_table(spark, alerts, f"{base}/alerts")
    write_csv(stored, f"{base}/alerts_csv", [F.desc("anomaly_score"), "txn_id"])
    return stored


def monitor(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Volume, mean, exact interpolated p99, alerts and breached guardrails (one row)."""
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("amount_usd").alias("mean"),
                     F.coalesce(F.sum("alert"), F.lit(0)).alias("alerts")).first()
    p99 = interpolated_quantile(scored, "amount_usd", 0.99, agg["n"]) if agg["n"] else None
    row = A.monitor_row(int(agg["n"]), agg["mean"], p99, int(agg["alerts"]))
    return spark.createDataFrame([row], "volume BIGINT, mean_amount DOUBLE, p99_amount DOUBLE, alerts BIGINT, "
                                        "alert_rate DOUBLE, violations ARRAY<STRING>")


def transaction_monitor(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    base = run_dir(spark, "anomaly", out_dir)
    report = monitor(spark, anomaly_alerts(spark, table_dir, base))
    write_json(report, f"{base}/monitor_report", single_file=True)
    return report


def transaction_stats_approx(spark: SparkSession, table_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Count, mean and a p99 within rank error 1/accuracy of n (one streaming sketch pass)."""
    return _payments(spark, table_dir).agg(
        F.count(F.lit(1)).cast("bigint").alias("volume"),
        F.avg("amount_usd").alias("mean_amount"),
        F.percentile_approx("amount_usd", 0.99, accuracy).cast("double").alias("p99_amount"))


def anomaly_scoring_run(spark: SparkSession, table_dir: str, out_dir: str | None = None,
                        as_of: dt.datetime = AS_OF) -> DataFrame:
    """Encode, fit, score and alert, then write and return the monitoring report."""
    base = run_dir(spark, "anomaly", out_dir)
    payments = _payments(spark, table_dir)
    fit_forest(spark, payments, f"{base}/model", as_of)
    scored = score_payments(spark, None, f"{base}/model", f"{base}/scored", as_of)
    report = persist_table(spark, monitor(spark, scored), f"{base}/monitor")
    write_json(report, f"{base}/monitor_report", single_file=True)
    return report


def anomaly_alert_recall(spark: SparkSession, table_dir: str, out_dir: str | None = None,
                         as_of: dt.datetime = AS_OF) -> DataFrame:
    """How well the alerts of a freshly fitted forest find payments with inflated amounts."""
    scored = score_payment_anomalies(spark, table_dir, out_dir, as_of)
    return A.alert_quality(scored, interpolated_quantile(scored, "amount_usd", 0.5))


def payment_stability_report(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily distance of every payment feature from the week before; also written as JSON."""
    base = run_dir(spark, "payment-stability", out_dir)
    report = persist_table(spark, A.daily_stability(_payments(spark, table_dir)), f"{base}/stability")
    write_json(report, f"{base}/report")
    return report


def payment_velocity_features(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each payment described by its merchant's earlier ones, stored as a table."""
    features = A.velocity_features(_payments(spark, table_dir))
    return persist_table(spark, features, f"{run_dir(spark, 'payment-velocity', out_dir)}/features")
