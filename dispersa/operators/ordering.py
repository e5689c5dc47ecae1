"""Dense 1-based numbering of rows in a global order, without a global window.

``Window.orderBy(...)`` with no partition moves every row into one task.
:func:`with_sequence` instead range-partitions the rows, writes the sorted
frame to the session's checkpoint folder (so partition ids are fixed), counts
the rows per partition (one row per partition reaches the driver plan), and
adds each partition's offset to the row's position within its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispersa.session import reliable_checkpoint

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def with_sequence(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (break ties with a unique column), else
    tied rows are numbered in an arbitrary but consistent order.
    """
    ordered = reliable_checkpoint(df.orderBy(*order))
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_offset"))
    mask = F.lit((1 << _POS_BITS) - 1)
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_offset") + F.col("_mid").bitwiseAND(mask) + 1
    )
    return out.drop("_pid", "_mid", "_offset")
