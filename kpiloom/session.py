"""Session helpers: a tuned SparkSession builder and the shared work folder.

Jobs that write (ingest, refresh, compaction, streaming checkpoints) put their
files under the folder the cluster names in ``spark.checkpoint.dir``: a shared
location every executor can reach, never a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and
# shuffle sizes at run time, splits skewed join partitions, and coalesces small
# shuffle partitions; time functions run in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kpiloom", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this Spark application.

    On a cluster it must be named by ``spark.checkpoint.dir`` (or
    ``SparkContext.setCheckpointDir``); the jobs refuse to run without it. Only a
    single-machine ``local`` session may fall back to a fresh folder of its own.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for job outputs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kpiloom-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set (tests)."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/kpiloom/{job}-{uuid.uuid4().hex[:12]}"


def steady_splits(spark: SparkSession, split_bytes: int) -> SparkSession:
    """A session that cuts files into the same splits each time, however many cores are free.

    For jobs that go over a file twice and remember something about each split."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session
