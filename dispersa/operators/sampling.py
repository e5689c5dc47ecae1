"""Seeded uniform sampling with replacement, exactly k draws.

``df.sample`` cannot return an exact count.  Here draw t (0..k-1) is the row
with the smallest 64-bit hash of ``(seed, t, id)``: every row is equally
likely to win each draw, draws are independent, the same seed gives the same
rows whatever the partitioning, and all k draws come from one aggregation
(a partial minimum per partition, then a merge of k values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _draws_agg(k: int, seed: int, id_col: str, vec_col: str):
    return [
        F.min(F.struct(F.xxhash64(F.lit(seed), F.lit(t), F.col(id_col)).alias("h"),
                       F.col(id_col).alias("id"), F.col(vec_col).alias("vec"))).alias(f"d{t}")
        for t in range(k)
    ]


def sample_with_replacement(points: DataFrame, k: int, seed: int = 1237327, id_col: str = "point_id",
                            vec_col: str = "vec") -> DataFrame:
    """``draw, <id_col>, <vec_col>``: exactly k seeded uniform draws (repeats
    allowed); no rows for empty input."""
    if k < 1:
        raise ValueError("k must be at least 1")
    one = points.agg(*_draws_agg(k, seed, id_col, vec_col))
    exploded = one.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("draw"), F.col(f"d{t}.id").alias("id"), F.col(f"d{t}.vec").alias("vec"))
        for t in range(k)
    ])).alias("d"))
    return exploded.where(F.col("d.id").isNotNull()).select(
        F.col("d.draw").alias("draw"), F.col("d.id").alias(id_col), F.col("d.vec").alias(vec_col)
    )


def sample_rows(points: DataFrame, k: int, seed: int, id_col: str, vec_col: str) -> list:
    """The k draws as driver tuples ``(draw, id, vec)`` (k rows, bounded)."""
    rows = sample_with_replacement(points, k, seed, id_col, vec_col).collect()
    return [(r["draw"], r[id_col], list(r[vec_col])) for r in rows]
