"""Session-level helpers: where jobs write, and size checks before broadcasts.

Jobs never invent machine-local folders on a cluster. Written tables go below
``spark.tripscope.output.dir`` when the session sets it, else below the cluster's
shared ``spark.checkpoint.dir``. Only a local-mode session with neither set
gets a fresh temporary folder, because there the driver's disk is the cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.tripscope.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure the context uses it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tripscope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None
    )
    if base:
        return base.rstrip("/") + "/tripscope-output"
    return checkpoint_dir(spark).rstrip("/") + "/tripscope-output"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1."""
    return df.limit(limit + 1).count() <= limit
