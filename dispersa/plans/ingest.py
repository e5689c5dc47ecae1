"""Incremental loads over the line tables of a folder.

Each function takes ``(spark, folder)``, loads the arrival batches of the
folder's line table into a fresh table folder of the session's work area,
and returns the resulting table.  Library users call
:mod:`dispersa.sources.ingest` with their own table folder to resume runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispersa import tables
from dispersa.session import work_dir
from dispersa.sources import ingest


def class_counts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.upsert_class_counts(spark, tables.load(spark, folder, "record_lines"),
                                      work_dir(spark, "class_counts_upsert"))


def ingest_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_record_lines(spark, tables.load(spark, folder, "record_lines"),
                                      work_dir(spark, "ingest_record_lines"))


def ingest_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_point_lines(spark, tables.load(spark, folder, "point_lines"),
                                     work_dir(spark, "ingest_point_lines"))
