import datetime as dt

from pyspark.sql import functions as F

from pipeworks.operators import scd2 as S
from pipeworks.plans import retail

EXTRACT = ("customer_id BIGINT, extract_date DATE, email STRING, first_name STRING, last_name STRING, "
           "signup_date DATE, state STRING, segment STRING")


def _extracts(spark, rows):
    return spark.createDataFrame(rows, EXTRACT)


def _row(cid, day, segment, email="a@x", state="CA"):
    return (cid, day, email, "Ann", "Lee", dt.date(2024, 1, 1), state, segment)


D1, D2, D3 = dt.date(2025, 3, 31), dt.date(2025, 6, 30), dt.date(2025, 9, 30)


def _incremental(spark, ex, tmp):
    dim = spark.createDataFrame([], S.DIM_SCHEMA)
    for d in sorted({r.extract_date for r in ex.collect()}):
        dim = retail.apply_extract(spark, tmp, ex.where(F.col("extract_date") == d).drop("extract_date"), d)
    return dim


def test_a_b_a_keeps_two_rows_with_a_current(spark, tmp_out):
    ex = _extracts(spark, [_row(1, D1, "SMB"), _row(1, D2, "Enterprise"), _row(1, D3, "SMB")])
    for dim in (_incremental(spark, ex, tmp_out), S.scd2_from_history(ex)):
        rows = sorted(dim.collect(), key=lambda r: r.valid_from)
        assert [(r.segment, r.is_current) for r in rows] == [("Enterprise", False), ("SMB", True)]
        assert rows[0].valid_to == dt.datetime(2025, 9, 30) and rows[1].valid_to is None


def test_untracked_change_and_missing_customer(spark, tmp_out):
    ex = _extracts(spark, [_row(1, D1, "SMB"), _row(2, D1, "SMB"), _row(1, D2, "SMB", email="new@x")])
    dim = _incremental(spark, ex, tmp_out).collect()
    assert len(dim) == 2 and all(r.is_current for r in dim)
    assert {r.email for r in dim} == {"a@x"}


def test_incremental_equals_one_pass_and_rerun_changes_nothing(spark, sf001, tmp_out):
    inc = retail.customer_scd2_merge(spark, sf001, tmp_out)
    once = retail.current_customer_dimension(spark, sf001)
    assert inc.exceptAll(once).count() == 0 and once.exceptAll(inc).count() == 0
    assert inc.where("is_current").groupBy("customer_id").count().where("count != 1").count() == 0
    last = max(r.extract_date for r in retail.staged_extracts(spark, sf001).select("extract_date").collect())
    snap = retail.staged_extracts(spark, sf001).where(F.col("extract_date") == last).drop("extract_date")
    before = sorted(inc.collect())
    again = retail.apply_extract(spark, f"{tmp_out}/dim_customer", snap, last)
    assert sorted(again.collect()) == before
