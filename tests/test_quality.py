import datetime as dt

from pipeworks.operators import quality as Q
from pipeworks.plans import quality

FACT = "event_date DATE, order_id STRING, customer_id BIGINT, amount_usd DOUBLE, is_refund INT, loaded_at TIMESTAMP"


def test_suite_reports_failures_without_raising(spark):
    d = dt.date(2025, 12, 15)
    rows = [(d, "A", 1, 10.0, 0, dt.datetime(2025, 12, 15, 6)),
            (d, "A", 1, 10.0, 0, dt.datetime(2025, 12, 15, 6)),   # repeated key
            (d, "B", None, float("nan"), 1, dt.datetime(2025, 12, 15, 6))]
    df = Q.nan_to_null(spark.createDataFrame(rows, FACT), ["amount_usd"])
    checks = {r.check_name: r for r in Q.quality_suite(df, dt.datetime(2025, 12, 16), Q.DAILY_FACT_COLUMNS, Q.DAILY_FACT_COLUMNS).collect()}
    assert checks["order_id_unique"].metric == 1 and not checks["order_id_unique"].passed
    assert checks["max_null_rate_under_threshold"].metric == 1 / 3
    assert not checks["row_count_in_range"].passed
    assert checks["freshness_within_sla_hours"].metric == 18 and checks["freshness_within_sla_hours"].passed
    assert all(not r.overall_pass for r in checks.values())
    report = Q.quality_report(Q.quality_suite(df, dt.datetime(2025, 12, 16), Q.DAILY_FACT_COLUMNS, Q.DAILY_FACT_COLUMNS)).first()
    assert "order_id_unique" in report.failed_checks and report.overall_pass is False


def test_empty_input_fails_null_metrics(spark):
    df = spark.createDataFrame([], FACT)
    prof = Q.table_profile(df, dt.datetime(2026, 1, 1)).first()
    assert prof.row_count == 0 and prof.max_null_rate is None and prof.null_rates is None
    checks = {r.check_name: r for r in Q.quality_suite(df, dt.datetime(2026, 1, 1), Q.DAILY_FACT_COLUMNS, Q.DAILY_FACT_COLUMNS).collect()}
    assert not checks["refund_rate_under_threshold"].passed
    assert not checks["freshness_within_sla_hours"].passed


def test_duplicate_keys_counts_copies_and_skips_null(spark):
    df = spark.createDataFrame([("1",), ("1",), ("1",), (None,), (None,)], "order_id STRING")
    assert [(r.order_id, r.n_rows) for r in Q.duplicate_keys(df, "order_id").collect()] == [("1", 3)]


def test_changed_columns_fail_the_schema_check(spark, sf001, tmp_out):
    facts = spark.read.parquet(f"{sf001}/daily_order_facts.parquet")
    columns = facts.columns
    cases = {"same": facts, "missing": facts.drop("is_refund"), "extra": facts.selectExpr("*", "1 AS more"),
             "reordered": facts.select(columns[1], columns[0], *columns[2:])}
    for name, table in cases.items():
        table.write.parquet(f"{tmp_out}/{name}/daily_order_facts.parquet")
        checks = quality.quality_suite(spark, f"{tmp_out}/{name}", out_dir=f"{tmp_out}/{name}/out").collect()
        assert checks[0].metric == (1.0 if name == "same" else 0.0), name
        report = spark.read.json(f"{tmp_out}/{name}/out/report").first()
        assert ("schema_expected_columns" in report.failed_checks) == (name != "same")
        assert report.overall_pass == checks[0].overall_pass
