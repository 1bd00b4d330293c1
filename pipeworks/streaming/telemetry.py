"""Rerunnable telemetry ingest: file versions -> curated events -> 5-minute rollups.

State under one folder:
  events/              curated events by key; a batch rewrites only the buckets it adds to
  rollups/             5-minute cells by window, with the sums that further events add to
  versions/            every file version taken in, with its content hash and batch; a batch
                       lists its own before anything else
  commits/             one row per committed batch: the commit point

The first stored row of an event stays. So a batch only adds events, and its rollups are
added to those before; neither step looks at the history of untouched keys or windows.
Readers see the state as the last committed batch left it. A batch that broke off is taken
up again with the file versions planned for it, and steps it had finished are passed over.
With no new file versions nothing is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pipeworks.operators import telemetry as T
from pipeworks.operators.relational import earliest_per_key
from pipeworks.sources.tables import stored_rows
from pipeworks.streaming.keyed_table import KeyedTable

COMMIT_SCHEMA = ("batch_id BIGINT, run_at TIMESTAMP, new_files BIGINT, skipped_files BIGINT, "
                 "event_rows_total BIGINT, rollup_rows BIGINT, events_path STRING, rollups_path STRING")
VERSION = ["landing_file", "file_modified_at"]
VERSION_SCHEMA = "landing_file STRING, file_modified_at TIMESTAMP, content_hash STRING, skipped BOOLEAN, batch BIGINT"


class TelemetryState:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stored = KeyedTable(spark, f"{self.root}/events", T.CURATED_SCHEMA + ", batch BIGINT", "event_id", buckets)
        # A version is one short row, so few buckets do.
        self.versions = KeyedTable(spark, f"{self.root}/versions", VERSION_SCHEMA, "landing_file", min(buckets, 8))
        self.cells = KeyedTable(spark, f"{self.root}/rollups", T.CELL_SCHEMA, "window_start", buckets)

    def commits(self) -> DataFrame:
        return stored_rows(self.spark, f"{self.root}/commits", COMMIT_SCHEMA)

    def last_batch(self) -> int:
        v = self.commits().agg(F.max("batch_id")).first()[0]
        return -1 if v is None else int(v)

    def events(self, batch: int | None = None) -> DataFrame:
        return self.stored.read(upto=self.last_batch() if batch is None else batch).drop("batch")

    def rollups(self, batch: int | None = None) -> DataFrame:
        return T.cell_means(self.cells.read(upto=self.last_batch() if batch is None else batch))

    def seen(self, batch: int | None = None) -> DataFrame:
        """The file versions handled up to a batch, those skipped as unchanged included."""
        return self.versions.read(upto=self.last_batch() if batch is None else batch)

    def manifest(self, batch: int | None = None) -> DataFrame:
        """Per file name, the content hash that was processed last."""
        processed = self.seen(batch).where(~F.col("skipped")).groupBy("landing_file")
        return processed.agg(F.max_by("content_hash", F.struct("batch", "file_modified_at")).alias("content_hash"))

    def plan(self, batch: int, landed: DataFrame) -> None:
        """List the file versions that are new and mark those that change nothing."""
        rows = landed.join(self.seen(batch - 1), VERSION, "left_anti")
        if rows.isEmpty():
            return
        order = Window.partitionBy("landing_file").orderBy("file_modified_at")
        known = self.manifest(batch - 1).withColumnRenamed("content_hash", "_known")
        before = F.coalesce(F.lag("content_hash").over(order), F.col("_known"))
        versions = (T.version_fingerprints(rows).join(known, "landing_file", "left")
                    .withColumn("skipped", F.coalesce(before == F.col("content_hash"), F.lit(False)))
                    .withColumn("batch", F.lit(batch).cast("bigint")).drop("_known"))
        self._update(self.versions, batch, versions, lambda both: both)

    def add_events(self, batch: int, winners: DataFrame) -> None:
        """Store the events that are new, then add them to the rollups of their windows."""
        rows = winners.withColumn("batch", F.lit(batch).cast("bigint"))
        self._update(self.stored, batch, rows, lambda both: earliest_per_key(both, ["event_id"], ["batch"]))
        added = self.stored.read(self.stored.written_by(batch), batch).where(F.col("batch") == batch)
        self._update(self.cells, batch, T.rollup_cells(added), T.added_cells)

    @staticmethod
    def _update(table: KeyedTable, batch: int, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        rows = rows.persist()  # read twice: for the buckets it touches, and to be stored
        try:
            table.update(batch, rows, merge)
        finally:
            rows.unpersist()


def ingest_batch(state: TelemetryState, landed: DataFrame, run_at: dt.datetime) -> DataFrame | None:
    """Ingest every file version of ``landed`` not yet handled; returns the run-log row.

    Returns None, writing nothing, when there is no new file version. After a run that broke
    off, its batch is finished first and newer file versions follow in a batch of their own.
    """
    n = state.last_batch() + 1
    resumed = state.versions.last_update() == n
    if not resumed:
        state.plan(n, landed)
        if state.versions.last_update() < n:
            return None
    versions = state.seen(n).where(F.col("batch") == n)
    counts = versions.agg(F.count_if(~F.col("skipped")).alias("new"), F.count_if("skipped").alias("skip")).first()
    processed = versions.where(~F.col("skipped")).select(*VERSION)
    # Landed files are immutable once listed, so the batch reads them in place.
    clean = T.clean_telemetry(landed.join(processed, VERSION, "left_semi"))
    state.add_events(n, T.first_stored_per_event(clean))

    # Both row counts come from what the Parquet files say of themselves.
    log = state.spark.createDataFrame(
        [(n, run_at, int(counts["new"]), int(counts["skip"]), state.events(n).count(), state.rollups(n).count(),
          state.stored.root, state.cells.root)], COMMIT_SCHEMA)
    log.write.mode("append").parquet(f"{state.root}/commits")  # the commit point
    return (ingest_batch(state, landed, run_at) or log) if resumed else log
