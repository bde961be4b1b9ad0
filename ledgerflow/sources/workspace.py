"""Where jobs write their tables.

Jobs write to the shared folder that the cluster names in ``spark.checkpoint.dir``,
so written tables and streaming checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set (to shared storage). In local mode, when it is
    unset, a fresh folder is created and registered for the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if configured:
            return configured
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="ledgerflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    For a small derived table that several branches of one plan read: each
    branch then reads the written copy instead of recomputing it from the raw
    input, and the lineage is cut, so a lost executor does not send the job back
    to the raw scan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
