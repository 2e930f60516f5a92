"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Texts of any length pass through Python: bound batches by size, so that workers stay small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job assumes (UTC clock, AQE, bounded Arrow batches)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and table versions under
    it, so it must be storage every executor can reach. It is never guessed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs"
        )
    return root.rstrip("/")


def table_folder(spark: SparkSession, name: str) -> str:
    """The lasting address of the table ``name``; every run of a job publishes its next version there."""
    return f"{checkpoint_root(spark)}/cartwheel/tables/{name}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/cartwheel/{job}/{uuid.uuid4().hex}"
