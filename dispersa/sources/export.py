"""Typed tables as text files, in the formats that the line readers take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispersa.sources import lines as L


def write_point_files(points: DataFrame, path: str, id_col: str = "point_id", vec_col: str = "vec") -> None:
    """One line per row in order of id: its coordinates, separated by commas.
    Numbers are written so that they read back as the same doubles."""
    numbers = F.transform(F.col(vec_col), lambda x: x.cast("string"))
    points.orderBy(id_col).select(F.array_join(numbers, ",").alias("value")).write.text(path)


def read_point_files(spark: SparkSession, path: str) -> DataFrame:
    """``id, vec`` of every line; ids number the lines of all files in name
    order, from 0.  The job fails on a line that doesn't parse."""
    return L.read_points(L.read_text_lines(spark, path))


def write_record_files(records: DataFrame, path: str, aside_path: str, id_col: str = "record_id",
                       label: str = "label") -> None:
    """One line ``<id> <label>`` per row.  Rows whose label is null, empty or
    holds a space or line break can't be written so; they go to the Parquet
    table ``aside_path`` as they are."""
    fits = F.coalesce(F.col(label).rlike(r"\A[^ \n\r]+\z"), F.lit(False))
    records.where(~fits).write.parquet(aside_path)
    records.where(fits).select(F.concat_ws(" ", F.col(id_col).cast("string"), label).alias("value")).write.text(path)


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, label`` of every line; the job fails on a malformed one."""
    return L.read_labeled_records(L.read_text_lines(spark, path)).select(F.col("id").alias("record_id"), "label")
