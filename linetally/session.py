"""Where a job keeps what it writes: state tables, commit logs and outputs.

Everything a job stores goes under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is a shared file system that
survives the loss of any executor.  Each run takes a fresh sub-folder, so the
library never overwrites or removes anything it did not make in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh local folder is made and set as the checkpoint folder.  On a
    cluster the setting is required: a machine-local folder would not survive
    an executor's loss.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CONF_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set: configure a shared folder (for example on HDFS "
            "or an object store) for checkpoints and job state"
        )
    local = tempfile.mkdtemp(prefix="linetally-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/linetally-runs/{name}-{uuid.uuid4().hex}"
