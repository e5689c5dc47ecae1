"""Jobs that keep labels, sites and selections in order as data arrives.

Each job takes its input and writes its side tables under ``output_dir``; the
reports at the end apply them to a folder of tables, K = 4 and k = 8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispersa import tables
from dispersa.operators import diameter, diversity, isolation, kcenter, labels, matching, pairs, partitioning
from dispersa.operators.counts import utc_date
from dispersa.session import work_dir
from dispersa.sources import export, ingest
from dispersa.sources import lines as L
from dispersa.streaming.state import complete_batches

ISOLATED_KM, ISOLATED_NEIGHBOURS = 2.0, 3


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_classes(records: DataFrame, output_dir: str) -> DataFrame:
    """Settle each record id on its latest label, then count ids per label.
    Writes ``settled`` (id, settled)."""
    found = _written(labels.label_pairs(records), f"{output_dir}/pairs")
    return labels.settled_counts(found, _written(labels.settled_labels(found), f"{output_dir}/settled"))


def trimmed_diameter(points: DataFrame, output_dir: str, radius: float = ISOLATED_KM,
                     neighbours: int = ISOLATED_NEIGHBOURS) -> DataFrame:
    """``n_points, n_isolated, diameter, trimmed_diameter``: the latter without
    rows that have fewer than ``neighbours`` others within ``radius``.  Writes
    ``isolated`` (point_id, n_neighbours)."""
    isolated = _written(isolation.isolated_points(points, radius, neighbours), f"{output_dir}/isolated")
    rest = points.join(isolated, "point_id", "left_anti")
    whole, trimmed = (diameter.exact_diameter(p).first()["diameter"] for p in (points, rest))
    return points.sparkSession.createDataFrame(
        [(points.count(), isolated.count(), whole, trimmed)],
        "n_points bigint, n_isolated bigint, diameter double, trimmed_diameter double")


def expand_sites(points: DataFrame, sites: DataFrame, k: int, output_dir: str, radius: float = ISOLATED_KM,
                 neighbours: int = ISOLATED_NEIGHBOURS) -> DataFrame:
    """Add ``k`` sites where positions are served worst, leaving isolated ones
    aside; see :func:`dispersa.operators.kcenter.add_sites`.  Writes ``isolated``."""
    isolated = _written(isolation.isolated_points(points, radius, neighbours), f"{output_dir}/isolated")
    return kcenter.add_sites(points.join(isolated, "point_id", "left_anti"), sites, k)


def _newest(spark: SparkSession, folder: str, batches: list[int]) -> DataFrame:
    """Each day's rows from the last of the batches that has the day."""
    rows = spark.read.option("basePath", folder).parquet(*(f"{folder}/batch={b}" for b in batches))
    return rows.join(rows.groupBy("day").agg(F.max("batch").alias("batch")), ["day", "batch"], "left_semi").drop("batch")


def _select_daily(coresets: DataFrame, since: DataFrame, k: int) -> DataFrame:
    """``day, rank, point_id, mean_dist``: for each day from the first of ``since``
    on, k distant points among the coresets up to that day."""
    spark = coresets.sparkSession
    listed = coresets.withColumn("place", F.unix_date("day").cast("bigint") * k + F.col("rank"))
    days = coresets.select(F.col("day").alias("until")).distinct().join(F.broadcast(since.agg(F.min("day").alias("first"))), F.col("until") >= F.col("first"))
    so_far = _written(listed.join(days, F.col("day") <= F.col("until")).select(
        F.col("until").alias("day"), "point_id", "vec", "place"), work_dir(spark, "daily-coresets"))
    chosen = matching.greedy_matching(so_far, k, order_col="place", group_col="day")
    score = pairs.mean_pairwise_distance(so_far.join(F.broadcast(chosen), ["day", "point_id"]), group_col="day")
    return chosen.join(score, "day").select("day", "rank", "point_id", "mean_dist")


def daily_diversity(spark: SparkSession, input_path: str, k: int, table_dir: str, dim: int = 8) -> DataFrame:
    """``day, rank, point_id, mean_dist``: after each day's delivery, the k
    mutually distant points among all days' coresets so far.

    Files that an earlier run loaded are skipped.  A run is one batch: its
    points, the coresets of the days it touches, the selections from the first
    of these days on, and the names of its files, written last.  A run that
    broke off has no names, and the next one writes its batch anew.  A malformed
    line fails the job.
    """
    lines = spark.read.parquet(input_path)
    done = ingest.loaded_files(spark, table_dir)
    new = lines if done is None else lines.join(tables.broadcast_if_small(done), "file_name", "left_anti")
    batches = complete_batches(spark, f"{table_dir}/progress")
    if not new.isEmpty():
        batch = max(batches, default=-1) + 1
        batches.append(batch)
        L.read_points(new, dim, keep=("arrived_at",)).select(
            F.col("id").alias("point_id"), "vec", utc_date("arrived_at").alias("day")
        ).write.mode("overwrite").parquet(f"{table_dir}/points/batch={batch}")
        points = spark.read.parquet(*(f"{table_dir}/points/batch={b}" for b in batches))
        touched = spark.read.parquet(f"{table_dir}/points/batch={batch}").select("day").distinct()
        kcenter.farthest_first(points.join(F.broadcast(touched), "day", "left_semi"), k, group_col="day").to_df().select(
            "day", "rank", "point_id", "vec").write.mode("overwrite").parquet(f"{table_dir}/coresets/batch={batch}")
        _select_daily(_newest(spark, f"{table_dir}/coresets", batches), touched, k).write.mode("overwrite").parquet(
            f"{table_dir}/selections/batch={batch}")
        new.select("file_name").distinct().write.mode("overwrite").parquet(f"{table_dir}/progress/batch={batch}")
    if not batches:
        return spark.createDataFrame([], "day date, rank int, point_id bigint, mean_dist double")
    return _newest(spark, f"{table_dir}/selections", batches).select("day", "rank", "point_id", "mean_dist")


# ---------------------------------------------------------------- reports

def partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return partitioning.balance(tables.load(spark, folder, "labeled_records"), 4)


def merge_class_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return labels.merge_spellings(tables.load(spark, folder, "labeled_records"))


def source_class_drift(spark: SparkSession, folder: str) -> DataFrame:
    return labels.source_drift(tables.load(spark, folder, "labeled_records"))


def resolved_class_job(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_classes(tables.load(spark, folder, "labeled_records"), work_dir(spark, "resolved-classes"))


def trimmed_diameter_job(spark: SparkSession, folder: str) -> DataFrame:
    return trimmed_diameter(tables.load(spark, folder, "geo_points"), work_dir(spark, "trimmed-diameter"))


def site_expansion_job(spark: SparkSession, folder: str) -> DataFrame:
    return expand_sites(tables.load(spark, folder, "geo_points"), tables.load(spark, folder, "geo_probes"), 8,
                        work_dir(spark, "site-expansion"))


def coreset_with_delegates(spark: SparkSession, folder: str) -> DataFrame:
    points = tables.load(spark, folder, "feature_points")
    return diversity.coreset_with_delegates(points.withColumn("block", F.pmod("point_id", F.lit(4)).cast("int")), 8, 4, block_col="block")


def daily_diversity_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_diversity(spark, tables.table_path(folder, "point_feed"), 8, work_dir(spark, "daily-diversity"))


def export_point_files(spark: SparkSession, folder: str) -> DataFrame:
    path = work_dir(spark, "point-files")
    export.write_point_files(tables.load(spark, folder, "geo_points"), path)
    return export.read_point_files(spark, path)


def export_record_files(spark: SparkSession, folder: str) -> DataFrame:
    path = work_dir(spark, "record-files")
    export.write_record_files(tables.load(spark, folder, "labeled_records"), f"{path}/lines", f"{path}/set-aside")
    return export.read_record_files(spark, f"{path}/lines")
