"""Where jobs write their tables.

Written tables and checkpoints go to the shared folder that the cluster
names in ``spark.checkpoint.dir``.  On a local master with no such setting a
private temporary folder is taken once per application, which is the single
machine's shared folder; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def workspace(spark: SparkSession) -> str:
    """Root folder for written tables: the session's checkpoint directory."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-"))
    return sc.getCheckpointDir().rstrip("/")


def input_tag(data_dir: str) -> str:
    """A short stable tag for an input folder, so reruns on it reuse one output folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of one job over one input folder."""
    return f"{workspace(spark)}/{job}/{input_tag(data_dir)}"
