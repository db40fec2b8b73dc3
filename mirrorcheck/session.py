"""Session helpers: the shared work folder for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The folder for checkpoints, stream state and written reports.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder),
    which on a cluster must name shared storage.  Only a local session with
    neither set gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and reports")
    path = tempfile.mkdtemp(prefix="mirrorcheck-")
    sc.setCheckpointDir(path)
    return path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`work_dir` for one run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder under :func:`work_dir` that every run of job ``name`` over ``source`` shares."""
    return f"{work_dir(spark)}/{name}-{sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and go on from there."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()
