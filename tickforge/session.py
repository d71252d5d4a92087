"""Session settings and shared storage locations.

All bucketing in this library is done on UTC wall-clock time, so jobs pin the
session time zone to UTC.  Jobs that write tables or stream checkpoints put
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
one fresh sub-folder per run, so nothing is overwritten or deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (hour and day buckets are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: job state in a machine-local
    folder would not survive the loss of an executor or the driver host.  A
    local-mode session without it (a laptop or a test run, where driver and
    executors share one machine) gets a fresh temporary folder, recorded in
    the setting so every job of the session shares it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running this job"
            )
        root = tempfile.mkdtemp(prefix="tickforge-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickforge/{job}/{uuid.uuid4().hex}"


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    of the input (a tick aggregation shrinks well below that, so tasks fit in
    executor memory without spilling); adaptive execution then coalesces
    small partitions and splits skewed join partitions at run time.  Apply
    with ``SparkSession.builder.config(map=...)`` or ``spark.conf.set``.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
