"""Session-level helpers shared by the jobs.

The jobs run inside a session owned by the caller, so they only set what
their results depend on (the session time zone) and read everything else
(checkpoint and warehouse folders) from the session's configuration.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Month and day labels, period bounds and timestamp literals are all
    defined in UTC; the session time zone decides how Spark renders and
    parses them.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from ``spark.checkpoint.dir`` (or an already configured
    ``SparkContext`` checkpoint directory). Only a local-mode session without
    either gets a fresh temporary folder; a cluster session without one is an
    error, since a machine-local folder does not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if current is None:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "so that checkpoints survive the loss of an executor"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="retailscope-ckpt-"))
        current = sc.getCheckpointDir()
    return current


def work_root(spark: SparkSession) -> str:
    """A shared folder for job state (stream checkpoints, keyed tables).

    It is a ``retailscope`` sub-folder of the checkpoint root, so it lives
    wherever the cluster keeps its reliable checkpoints.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    base = conf if conf else os.path.dirname(checkpoint_root(spark).rstrip("/"))
    return base.rstrip("/") + "/retailscope"


def state_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs.

    The folder name carries a digest of the input paths, so the same job over
    the same inputs resumes where it stopped, and a job over other inputs
    never picks up foreign progress.
    """
    digest = hashlib.sha1("\n".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/{job}-{digest}"


def warehouse_dir(spark: SparkSession) -> str:
    """The folder of the session's tables, which a cluster has to name: the default one is machine-local."""
    if not _is_local(spark) and not spark.sparkContext.getConf().contains("spark.sql.warehouse.dir"):
        raise RuntimeError("spark.sql.warehouse.dir is not set; point it at a shared folder")
    return spark.conf.get("spark.sql.warehouse.dir")


def scale_conf(input_bytes: int, executor_cores: int, executors: int,
               target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for reading ``input_bytes`` of Parquet on a cluster.

    Scan splits and shuffle partitions aim at ``target_partition_bytes``
    (compressed Parquet expands in memory, so a few hundred MB per task
    keeps sorts and hash tables within an executor's share), with at least
    two waves of tasks over all cores. Adaptive execution coalesces small
    shuffle partitions, splits skewed ones (a key holding a large share of
    the rows) and turns joins with a small side into broadcasts at run time;
    the broadcast limit stays at a fixed, checked size. Pass the result to
    ``SparkSession.builder.config(map=...)`` or ``spark-submit --conf``.
    """
    cores = max(1, executor_cores * executors)
    partitions = max(2 * cores, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": UTC,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
