import datetime as dt
from pathlib import Path

import pytest
from pipeworks.sources.tables import SCHEMAS, read_table
from pipeworks.streaming.telemetry import TelemetryState, ingest_batch

RUN_AT = dt.datetime(2025, 4, 1)


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["device_readings"])


def _r(file, mod, line, eid, ingest, temp=20.0, event="2025-01-01T00:04:59+00:00", dev="d1"):
    return (file, mod, line, eid, dev, event, ingest, temp, 1.0, 50, 0.0, 0.0)


def test_latest_ingest_in_batch_first_stored_across_batches(spark, tmp_out):
    m1, m2 = dt.datetime(2025, 1, 1, 0, 10), dt.datetime(2025, 1, 1, 0, 20)
    batch1 = _rows(spark, [_r("a", m1, 1, "e", "2025-01-01T00:06:00Z", 10.0),
                           _r("a", m1, 2, "e", "2025-01-01T00:07:00+01:00", 11.0),   # 23:07 the day before
                           _r("a", m1, 3, "e", "2025-01-01T00:08:00Z", 12.0)])
    batch2 = _rows(spark, [_r("b", m2, 1, "e", "2025-01-01T00:15:00Z", 13.0)])
    state = TelemetryState(spark, tmp_out)
    ingest_batch(state, batch1, RUN_AT)
    ingest_batch(state, batch1.unionByName(batch2), RUN_AT)
    (row,) = state.events().collect()
    assert row.temperature_c == 12.0
    # a rerun with no new file version writes nothing
    assert ingest_batch(state, batch1.unionByName(batch2), RUN_AT) is None


def _files(root):
    return {str(p) for p in Path(root).rglob("*.parquet")}


def _same(a, b):
    a, b = a.select(*b.columns), b
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
