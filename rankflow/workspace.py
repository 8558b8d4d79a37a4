"""Where jobs keep their intermediate and output data.

Iterative jobs cut their lineage by writing each round to a shared folder,
and jobs whose purpose includes writing a table need a place to write it.
Both live under one work root taken from the session:

1. ``rankflow.work.dir`` if the user set it, else
2. the cluster's checkpoint folder (``SparkContext.getCheckpointDir()``,
   which follows ``spark.checkpoint.dir``), else
3. ``_rankflow`` under the session's warehouse folder
   (``spark.sql.warehouse.dir``), the storage the deployment already shares
   for tables.

There is deliberately no fallback to a machine-local folder: on a cluster such
a folder is not visible to other executors and does not survive their loss.  So
a cluster session whose only folder is a warehouse on a local disk is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "rankflow.work.dir"


class NoSharedFolderError(RuntimeError):
    """The session names no folder that all executors can read."""


def _warehouse_root(spark: SparkSession) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
        raise NoSharedFolderError(f"set spark.checkpoint.dir or {WORK_DIR_CONF} to a shared folder; {warehouse} is local")
    return warehouse + "/_rankflow"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set under the warehouse only if none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or _warehouse_root(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Return the shared folder under which jobs write their data."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/rankflow"


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to pre-partition tables."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
