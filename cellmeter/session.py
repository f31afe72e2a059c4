"""Session settings and the shared work folder.

All calendar logic in this package is UTC. Jobs call :func:`prepare` once, which
pins the session time zone and turns on adaptive execution (runtime coalescing of
shuffle partitions, skew-join splitting and runtime broadcast conversion).

Intermediate results that must survive the loss of an executor are written under
the folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Of a repeated member in a JSON payload, the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # An archive has a folder for every hour. By default, each would be listed by a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC and adaptive execution on ``spark`` and return it."""
    for key, value in _SESSION_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    A local-mode session without one gets a new temporary folder; a cluster
    session without one is a configuration error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used by local tools."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
