"""Session settings every job relies on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Order dates are calendar days in UTC; without this setting ``to_date`` and the
    display of timestamps would depend on the machine running the job.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or need scratch tables put them here, never on a
    machine-local temporary disk. When the session names no checkpoint folder,
    one is set: under the session's warehouse folder, which a cluster keeps on
    shared storage, or, in local mode (one machine, nothing to share), in a
    new temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="orderlake-checkpoints-")
    elif not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_orderlake_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/orderlake-{label}-{uuid.uuid4().hex[:12]}"
