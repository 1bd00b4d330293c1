"""Session settings the pipelines rely on, and the shared folder they write state to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Timestamps in the inputs are zone-less UTC; pin the session zone so casts agree."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Job state (snapshots, manifests, offsets) and lineage cuts live there, so every
    executor can read what another wrote. Only a local-mode session without the setting
    gets a private folder, which is what unit tests run on.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pipeworks-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
