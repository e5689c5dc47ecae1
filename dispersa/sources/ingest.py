"""Exactly-once incremental loading of arriving line files.

New files are taken by the UTC date they arrived on, oldest date first.  Each
such load is a batch with the next free number.  A loader keeps, under its
table folder:

- ``data/batch=<number>/``: the typed rows of a batch;
- ``quarantine/batch=<number>/``: its malformed lines with a reason;
- ``progress/batch=<number>/``: the names of its files, written last.

A batch counts once its progress folder is complete, and is never written
again.  A load that broke off leaves a number without one, which the next load
takes and overwrites.  Files already in the progress log are skipped when
offered again, so no row is added twice or lost, whatever order files come in.

:func:`upsert_class_counts` keeps a class histogram the same way, as one full
snapshot per committed batch merged from the previous snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispersa.operators.counts import utc_date
from dispersa.sources import lines as L
from dispersa.streaming.state import complete_batches
from dispersa.tables import broadcast_if_small


def _committed(spark: SparkSession, table_dir: str, what: str) -> DataFrame | None:
    """Rows of all committed batches, or None before the first one."""
    batches = complete_batches(spark, f"{table_dir}/progress")
    return spark.read.parquet(*(f"{table_dir}/{what}/batch={b}" for b in batches)) if batches else None


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """``file_name`` of committed files, or None before the first batch."""
    return _committed(spark, table_dir, "progress")


def arrival_batches(lines: DataFrame) -> list:
    """Distinct arrival dates in order (one row per date reaches the driver)."""
    return [r["d"] for r in lines.select(utc_date("arrived_at").alias("d")).distinct().orderBy("d").collect()]


def _pending_lines(spark: SparkSession, lines: DataFrame, table_dir: str, day: dt.date) -> tuple[DataFrame, int]:
    """The day's lines of files that aren't loaded yet, and their batch number."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    batch = lines.where((F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(start + dt.timedelta(days=1))))
    done = loaded_files(spark, table_dir)
    if done is not None:
        batch = batch.join(broadcast_if_small(done.select("file_name").distinct()), "file_name", "left_anti")
    return batch, max(complete_batches(spark, f"{table_dir}/progress"), default=-1) + 1


def _commit(batch: DataFrame, table_dir: str, key: int) -> None:
    batch.select("file_name").distinct().write.mode("overwrite").parquet(f"{table_dir}/progress/batch={key}")


def ingest_record_lines(spark: SparkSession, lines: DataFrame, table_dir: str,
                        max_batches: int | None = None) -> DataFrame:
    """Load record lines into ``line_uid, id, label, file_name, arrived_at``.

    ``max_batches`` stops after that many new batches (to resume later).
    Returns the committed table.
    """
    table_dir = table_dir.rstrip("/")
    done = 0
    for day in arrival_batches(lines):
        if max_batches is not None and done >= max_batches:
            break
        batch, key = _pending_lines(spark, lines, table_dir, day)
        batch = batch.persist()
        try:
            if batch.limit(1).count() == 0:
                continue
            parsed = L.parse_record_lines(batch)
            parsed.where(F.col("reason").isNull()).select("line_uid", "id", "label", "file_name", "arrived_at") \
                .write.mode("overwrite").parquet(f"{table_dir}/data/batch={key}")
            parsed.where(F.col("reason").isNotNull()).select("line_uid", "file_name", "line_no", "reason") \
                .write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch={key}")
            _commit(batch, table_dir, key)
            done += 1
        finally:
            batch.unpersist()
    loaded = _committed(spark, table_dir, "data")
    return loaded if loaded is not None else spark.createDataFrame(
        [], "line_uid bigint, id bigint, label string, file_name string, arrived_at timestamp")


def ingest_point_lines(spark: SparkSession, lines: DataFrame, table_dir: str, dim: int = 8,
                       max_batches: int | None = None) -> DataFrame:
    """Load point lines into ``point_id, vec, file_name``; like
    :func:`ingest_record_lines`."""
    table_dir = table_dir.rstrip("/")
    done = 0
    for day in arrival_batches(lines):
        if max_batches is not None and done >= max_batches:
            break
        batch, key = _pending_lines(spark, lines, table_dir, day)
        batch = batch.persist()
        try:
            if batch.limit(1).count() == 0:
                continue
            valid, quarantine = L.validate_point_lines(batch, dim)
            valid.select("point_id", "vec", "file_name").write.mode("overwrite") \
                .parquet(f"{table_dir}/data/batch={key}")
            quarantine.write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch={key}")
            _commit(batch, table_dir, key)
            done += 1
        finally:
            batch.unpersist()
    loaded = _committed(spark, table_dir, "data")
    return loaded if loaded is not None else spark.createDataFrame([], "point_id bigint, vec array<double>, file_name string")


def latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The histogram after the last committed batch."""
    batches = complete_batches(spark, f"{table_dir}/progress")
    return spark.read.parquet(f"{table_dir}/histogram/batch={batches[-1]}") if batches else None


def merge_counts(previous: DataFrame | None, increment: DataFrame, label: str = "label") -> DataFrame:
    """Upsert per-batch counts into a histogram: add n for known labels,
    insert new labels (null label matched null-safely)."""
    if previous is None:
        return increment
    a = previous.select(F.col(label).alias("_l"), F.col("n").alias("_a"))
    b = increment.select(F.col(label).alias("_r"), F.col("n").alias("_b"))
    j = a.join(b, a["_l"].eqNullSafe(b["_r"]), "full_outer")
    return j.select(
        F.when(F.col("_a").isNotNull(), F.col("_l")).otherwise(F.col("_r")).alias(label),
        (F.coalesce("_a", F.lit(0)) + F.coalesce("_b", F.lit(0))).cast("bigint").alias("n"),
    )


def upsert_class_counts(spark: SparkSession, lines: DataFrame, table_dir: str,
                        max_batches: int | None = None) -> DataFrame:
    """Merge each arrival batch of record lines into a persisted histogram.

    Returns the newest committed histogram ``label, n``.  Replaying a batch or
    restarting mid-batch leaves the final table unchanged.
    """
    table_dir = table_dir.rstrip("/")
    done = 0
    for day in arrival_batches(lines):
        if max_batches is not None and done >= max_batches:
            break
        batch, key = _pending_lines(spark, lines, table_dir, day)
        batch = batch.persist()
        try:
            if batch.limit(1).count() == 0:
                continue
            parsed = L.parse_record_lines(batch)
            parsed.where(F.col("reason").isNotNull()).select("line_uid", "file_name", "line_no", "reason") \
                .write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch={key}")
            increment = parsed.where(F.col("reason").isNull()).groupBy("label").agg(
                F.count(F.lit(1)).alias("n"))
            merge_counts(latest_snapshot(spark, table_dir), increment).write.mode("overwrite") \
                .parquet(f"{table_dir}/histogram/batch={key}")
            _commit(batch, table_dir, key)
            done += 1
        finally:
            batch.unpersist()
    snap = latest_snapshot(spark, table_dir)
    if snap is None:
        return spark.createDataFrame([], "label string, n bigint")
    return snap
