"""Bounded-memory class summaries: hashed counters, heavy hitters and distinct
counts.

- :func:`approx_class_counts` counts rows per hash cell with one ``groupBy``:
  each partition's partial aggregate holds at most as many groups as there are
  cells, whatever the input size.  Estimates never undercount.
- :func:`approx_heavy_classes` is Spark's ``approx_top_k``.
- :func:`approx_distinct_ids_per_class` is Spark's HyperLogLog++
  (``approx_count_distinct``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_class_counts(df: DataFrame, label: str = "label", eps: float = 0.001, delta: float = 0.001,
                        seed: int = 7) -> DataFrame:
    """``label, n_est`` for every label present, from one row of hashed counters.

    A label shares its cell with ``N / cells`` other rows on average, so with
    ``1 / (eps * delta)`` cells (a million by default) it is overcounted by
    more than ``eps * N`` with probability at most ``delta``.
    """
    cells = math.ceil(1.0 / (eps * delta))
    cell = F.pmod(F.xxhash64(F.lit(seed), F.col(label).isNull(), label), F.lit(cells)).cast("int").alias("cell")
    counts = df.groupBy(cell).agg(F.count(F.lit(1)).alias("n_est"))
    return df.select(label).distinct().select(label, cell).join(counts, "cell").select(label, "n_est")


def approx_heavy_classes(df: DataFrame, label: str = "label", support: float = 0.05,
                         exclude_below: float = 0.04, num_counters: int = 10_000) -> DataFrame:
    """Heavy classes with approximate counts: ``label, n_est``.

    Every class with ``n >= support * N`` appears and none with
    ``n < exclude_below * N``: the cut lies midway, and ``num_counters``
    tracked classes keep the error of a count far below that gap.  Null is a
    class.
    """
    cut = (support + exclude_below) / 2.0
    if num_counters + 1 < 2.0 / (support - exclude_below):
        raise ValueError("num_counters too small for the support gap")
    most = math.ceil(1.0 / exclude_below)  # no more classes can be that heavy
    found = df.select(F.col(label).alias("_label")).agg(
        F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k(_label, {most}, {num_counters})").alias("_top"))
    return found.select("_n", F.inline("_top")).where(F.col("count") >= cut * F.col("_n")).select(
        F.col("item").alias(label), F.col("count").alias("n_est"))


def approx_distinct_ids_per_class(df: DataFrame, id_col: str = "record_id", label: str = "label",
                                  rsd: float = 0.01) -> DataFrame:
    """``label, n_ids_est``: HyperLogLog++ estimate of distinct ids per class."""
    return df.groupBy(label).agg(F.approx_count_distinct(id_col, rsd=rsd).alias("n_ids_est"))
