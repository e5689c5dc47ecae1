"""Session helpers: the shared work folder and reliable checkpoints.

Iterative operators cut their lineage with ``DataFrame.checkpoint()``, and jobs
that keep state (ingestion logs, streaming checkpoints, upserted tables) write
under a work folder.  Both live in the folder the cluster names in
``spark.checkpoint.dir``; it is read from the session and only set here when it
is missing and Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, making sure the context uses it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if current is None:
        if conf_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder shared by the cluster "
                    "(iterative operators checkpoint there)"
                )
            conf_dir = tempfile.mkdtemp(prefix="dispersa-checkpoints-")
        sc.setCheckpointDir(conf_dir)
        current = sc.getCheckpointDir()
    return conf_dir or current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for ``name``.

    The folder is not created; writers create it.  Paths are unique per call,
    so reruns never touch the output of earlier runs.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/dispersa/{name}/{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str | None:
    """The local filesystem path for ``file:`` or plain paths, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
