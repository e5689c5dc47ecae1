"""Exactly-once state for ``foreachBatch`` streaming jobs.

Structured Streaming replays a micro-batch with the same batch id after a
failure.  A job here keeps its state as one folder per batch id,
``<state_dir>/batch=<id>/``, written with overwrite; a batch reads the newest
*complete* folder with a smaller id as its previous state.  Replaying batch n
therefore starts from the same state and rewrites the same folder, and the
query's own checkpoint decides which batch runs next.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from dispersa.session import local_path

_BATCH = re.compile(r"^batch=(\d+)$")


def complete_batches(spark: SparkSession, state_dir: str) -> list[int]:
    """Ids of the batches whose folder was written to its end, in order."""
    lp = local_path(state_dir)
    out = []
    if lp is not None:
        if not os.path.isdir(lp):
            return []
        for name in os.listdir(lp):
            m = _BATCH.match(name)
            if m and os.path.exists(os.path.join(lp, name, "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    for st in fs.listStatus(path):
        m = _BATCH.match(st.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def previous_state(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame | None:
    """The newest complete state written by a batch before ``batch_id``."""
    earlier = [b for b in complete_batches(spark, state_dir) if b < batch_id]
    if not earlier:
        return None
    return spark.read.parquet(f"{state_dir}/batch={earlier[-1]}")


def latest_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    done = complete_batches(spark, state_dir)
    if not done:
        return None
    return spark.read.parquet(f"{state_dir}/batch={done[-1]}")


def write_state(df: DataFrame, state_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")
