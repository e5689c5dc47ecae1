"""Loading the project's Parquet tables from a folder.

A folder holds one ``<name>.parquet`` per table.  Vectors are read as
``array<double>``; ``float`` arrays are widened to double before any
arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``BROADCAST_ROWS`` rows; a
    larger one is joined with a shuffle instead."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    table = spark.read.parquet(table_path(folder, name))
    narrow = [c for c, kind in table.dtypes if kind == "array<float>"]
    return table.withColumns({c: table[c].cast("array<double>") for c in narrow}) if narrow else table
