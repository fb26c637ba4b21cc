"""Session-level helpers: the shared scratch folder and lineage cuts.

Jobs that must survive executor loss write intermediate tables to the folder
the cluster names in ``spark.checkpoint.dir``.  That setting is read from the
session; only when it is unset (a bare local session) is a fresh local folder
chosen and installed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (session or application conf) or an
    already installed checkpoint folder.  Only a local-mode session with
    neither gets a fresh local folder; a cluster session must name shared
    storage, since a machine-local folder would vanish with its executor.
    """
    sc = spark.sparkContext
    installed = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not installed:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if installed:
        return installed.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="farebox-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run's outputs."""
    path = f"{checkpoint_root(spark)}/farebox/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
