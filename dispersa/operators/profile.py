"""Profiling a point table before distance work, in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.functions.vectors import is_valid_vec


def profile_points(points: DataFrame, k: int, num_blocks: int, vec_col: str = "vec") -> DataFrame:
    """``n_points, min_dim, max_dim, n_invalid, feasible``.

    ``n_invalid`` counts rows whose vector is null or holds a null, NaN or
    infinite value; ``feasible`` is ``k <= floor(n/L) and L <= n``.
    """
    agg = points.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min(F.size(vec_col)).cast("int").alias("min_dim"),
        F.max(F.size(vec_col)).cast("int").alias("max_dim"),
        F.sum(F.when(is_valid_vec(vec_col), 0).otherwise(1)).cast("bigint").alias("n_invalid"),
    )
    n = F.col("n_points")
    feasible = (F.lit(num_blocks) <= n) & (F.lit(k) <= F.floor(n / F.lit(num_blocks)))
    return agg.select(
        "n_points", "min_dim", "max_dim",
        F.coalesce("n_invalid", F.lit(0)).cast("bigint").alias("n_invalid"),
        feasible.alias("feasible"),
    )
