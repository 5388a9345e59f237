"""Session settings and the shared work folder.

Jobs that write tables (model, marts, stream state) put them under the folder the
cluster names in `spark.checkpoint.dir`.  The folder is read from the session; a
job never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Runtime settings every job expects: AQE with skew-join splitting, UTC session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, from the session's checkpoint setting.

    A local session without the setting (a laptop, a test) gets a fresh folder of
    its own; on a cluster the setting is required, since a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares"
            )
        root = tempfile.mkdtemp(prefix="run-tillroll-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def materialize(df):
    """Write `df` once to the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds several branches of a plan, so the input
    is scanned and shuffled once; a lost executor re-reads the checkpoint instead
    of recomputing the branch.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Each query run inside frees the disk of its shuffles when it ends.

    Otherwise they stay until the driver's memory happens to be cleaned, so the steps of a
    long job add up on disk.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
