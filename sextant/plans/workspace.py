"""Durable work folders.

Jobs that write intermediate or result tables, and streaming queries that keep checkpoints,
put them under the shared folder the cluster names in ``spark.checkpoint.dir``. That folder
must be on storage every executor can reach (HDFS, object store), so lost executors never take
written state with them. Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder on shared storage "
            "(for example an HDFS or object-store path) before running this job")
    return root.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under :func:`checkpoint_root`; return the root."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/rdd")
    return root


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Raise ``AnalysisException`` when ``path`` exists, before a job computes what goes there."""
    try:
        spark.read.text(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    raise AnalysisException(f"output folder {path} already exists")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of job ``name``; the job creates it by writing."""
    return f"{checkpoint_root(spark)}/sextant/{name}/{uuid.uuid4().hex}"
