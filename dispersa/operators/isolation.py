"""Points of the plane that have few others near them, such as misread positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.session import reliable_checkpoint

#: Each cell's rows are spread over this many join keys, so that a crowded cell is no single task.
SPREAD = 8


def isolated_points(points: DataFrame, radius: float, neighbours: int, id_col: str = "point_id",
                    vec_col: str = "vec") -> DataFrame:
    """``<id_col>, n_neighbours`` of the rows with fewer than ``neighbours``
    other rows within ``radius`` (inclusive).

    The plane is cut into cells so small that all rows of a cell are near each
    other.  A row can only be isolated in a cell of at most ``neighbours``
    rows; only those few are compared with the rows of the cells around them.
    """
    side = 0.7 * radius  # the diagonal is just below the radius; two cells in each direction cover it
    rows = points.select(
        F.col(id_col).alias("id"), F.col(vec_col)[0].alias("x"), F.col(vec_col)[1].alias("y"),
        F.floor(F.col(vec_col)[0] / side).alias("cx"), F.floor(F.col(vec_col)[1] / side).alias("cy"),
        F.pmod(F.xxhash64(id_col), F.lit(SPREAD)).cast("int").alias("part"))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    cells = reliable_checkpoint(rows.groupBy("cx", "cy").agg(F.count("*").alias("n")))
    few = cells.where(F.col("n") <= neighbours).select("cx", "cy", every_part)
    suspects = reliable_checkpoint(rows.join(few, ["cx", "cy", "part"]).select("id", "x", "y", "cx", "cy"))
    step = F.sequence(F.lit(-2), F.lit(2))
    around = suspects.select(F.col("id").alias("of"), F.col("x").alias("ox"), F.col("y").alias("oy"), "cy",
                             F.explode(F.transform(step, lambda d: F.col("cx") + d)).alias("cx")).select(
        "of", "ox", "oy", "cx", F.explode(F.transform(step, lambda d: F.col("cy") + d)).alias("cy"))
    wanted = around.join(cells.select("cx", "cy"), ["cx", "cy"]).select("*", every_part)
    dx, dy = F.col("x") - F.col("ox"), F.col("y") - F.col("oy")
    near = rows.join(wanted, ["cx", "cy", "part"]).where((F.col("id") != F.col("of")) & (F.sqrt(dx * dx + dy * dy) <= radius))
    counts = near.groupBy("of").agg(F.count("*").alias("n"))
    return suspects.join(counts, F.col("id") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_neighbours")).where(F.col("n_neighbours") < neighbours)
