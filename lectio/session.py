"""Session settings and shared scratch locations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the engine assumes: UTC wall clock, adaptive execution
# (runtime coalescing and skew-join splitting), and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Starting points for large inputs (tens of terabytes on hundreds of executors):
# many initial shuffle partitions that adaptive execution coalesces to ~256 MB,
# scan splits of 256 MB, and skew splitting for partitions over 5x the median.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def build_session(app_name: str = "lectio", master: str | None = None,
                  extra_conf: dict[str, str] | None = None, large_input: bool = False) -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings
    (plus ``LARGE_INPUT_CONF`` when ``large_input``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**RECOMMENDED_CONF, **(LARGE_INPUT_CONF if large_input else {})}
    for key, value in {**base, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write below this
    folder, which a cluster points at shared storage.  A session on one machine
    that names none gets a new temporary folder; on a cluster it is an error.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for this job")
        sc.setCheckpointDir(path or tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/lectio-{label}-{uuid.uuid4().hex}"
