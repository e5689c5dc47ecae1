"""The three end-to-end batch jobs: class frequency, diameter and diversity.

Each job reads raw lines (a Parquet line table, or a folder of text files),
validates them, writes the quarantined lines with their reason, works on the
valid rows only and writes its result table under ``output_dir`` (by default a
fresh folder of the session's work area).  Valid points are written once as
a Parquet table and read back, so the iterative steps re-read compact
columnar data instead of re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispersa.operators import diameter, diversity, pairs
from dispersa.operators.groups import index_points
from dispersa.operators.ordering import with_sequence
from dispersa.operators.partitioning import bucket_of
from dispersa.session import work_dir
from dispersa.sources import lines as L


def read_lines(spark: SparkSession, input_path: str, text: bool = False) -> DataFrame:
    """Line table (``line_uid, file_name, line_no, value``) from Parquet, or
    from text files, whose lines are numbered in order."""
    if text:
        return L.read_text_lines(spark, input_path)
    return spark.read.parquet(input_path)


def class_frequency_job(spark: SparkSession, input_path: str, num_partitions: int = 4,
                        output_dir: str | None = None, text: bool = False) -> DataFrame:
    """Count valid labeled-record lines per class.

    Writes ``quarantine`` (line_uid, file_name, line_no, reason),
    ``histogram`` (rank, label, n, most_frequent) and ``report`` (rows in the
    largest of ``num_partitions`` partitions when rows are placed by id
    bucket, valid and invalid line counts).  Returns the histogram table.

    One aggregation by (label, bucket) feeds both the histogram and the
    partition sizes.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    out = (output_dir or work_dir(spark, "class_frequency_job")).rstrip("/")
    parsed = L.parse_record_lines(read_lines(spark, input_path, text))
    parsed.where(F.col("reason").isNotNull()).select("line_uid", "file_name", "line_no", "reason") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    valid = parsed.where(F.col("reason").isNull())
    partial = valid.groupBy("label", bucket_of("id", num_partitions).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )
    partial.write.mode("overwrite").parquet(f"{out}/partial")
    partial = spark.read.parquet(f"{out}/partial")
    hist = partial.groupBy("label").agg(F.sum("n").cast("bigint").alias("n"))
    ranked = with_sequence(hist, [F.col("label").asc_nulls_first()], "rank").withColumn("rank", F.col("rank").cast("int"))
    top = hist.orderBy(F.col("n").desc(), F.col("label").asc_nulls_first()).limit(1).select(
        F.col("label").alias("_top"), F.lit(True).alias("most_frequent")
    )
    result = ranked.join(F.broadcast(top), ranked["label"].eqNullSafe(top["_top"]), "left").select(
        "rank", "label", "n", F.coalesce("most_frequent", F.lit(False)).alias("most_frequent")
    )
    result.write.mode("overwrite").parquet(f"{out}/histogram")
    sizes = partial.groupBy("bucket").agg(F.sum("n").alias("rows"))
    n_invalid = spark.read.parquet(f"{out}/quarantine").agg(F.count(F.lit(1)).alias("n_invalid"))
    report = sizes.agg(
        F.coalesce(F.max("rows"), F.lit(0)).cast("bigint").alias("max_partition_rows"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_valid"),
    ).withColumn("_k", F.lit(1)).join(F.broadcast(n_invalid.withColumn("_k", F.lit(1))), "_k").drop("_k") \
        .withColumn("num_partitions", F.lit(num_partitions))
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/histogram")


def _valid_points(spark: SparkSession, input_path: str, out: str, dim: int, text: bool) -> DataFrame:
    valid, quarantine = L.validate_point_lines(read_lines(spark, input_path, text), dim)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    valid.select("point_id", "vec").write.mode("overwrite").parquet(f"{out}/points")
    return spark.read.parquet(f"{out}/points")


def diameter_job(spark: SparkSession, input_path: str, k: int = 8, seed: int = 1237327,
                 output_dir: str | None = None, dim: int = 8, text: bool = False) -> DataFrame:
    """``n_points, k, exact_diameter, sampled_diameter, kcenter_diameter``.

    Fails when k exceeds the number of valid points.
    """
    out = (output_dir or work_dir(spark, "diameter_job")).rstrip("/")
    pts = _valid_points(spark, input_path, out, dim, text)
    ip = index_points(pts, "point_id", "vec")
    if k < 1 or k > ip.n_total:
        raise ValueError(f"k={k} must be between 1 and the number of valid points ({ip.n_total})")
    cmp = {r["method"]: r["diameter"] for r in diameter.compare_diameters(pts, k, seed).collect()}
    result = spark.createDataFrame(
        [(ip.n_total, k, cmp["exact"], cmp["sampled"], cmp["kcenter"])],
        "n_points bigint, k int, exact_diameter double, sampled_diameter double, kcenter_diameter double",
    )
    result.write.mode("overwrite").parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")


def diversity_job(spark: SparkSession, input_path: str, k: int = 8, num_blocks: int = 4,
                  output_dir: str | None = None, dim: int = 8, text: bool = False) -> DataFrame:
    """``rank, point_id, mean_dist, shrunk_mean_dist``: k mutually distant valid
    points by block coreset (block = point_id mod L) and matching, with the
    selection's score on every row.  Fails when k > floor(n/L) or L > n."""
    out = (output_dir or work_dir(spark, "diversity_job")).rstrip("/")
    pts = _valid_points(spark, input_path, out, dim, text)
    pts = pts.withColumn("block", F.pmod(F.col("point_id"), F.lit(num_blocks)).cast("int"))
    sel = diversity.maximize_diversity(pts, k, num_blocks, block_col="block")
    sel.write.mode("overwrite").parquet(f"{out}/selection")
    sel = spark.read.parquet(f"{out}/selection")
    chosen = pts.join(F.broadcast(sel.select("point_id")), "point_id", "left_semi")
    score = pairs.mean_pairwise_distance(chosen.select("point_id", "vec")).collect()[0]
    mean = score["mean_dist"]
    m = score["n_points"]
    shrunk = None if mean is None or m is None else mean * m / (m + 1)
    result = sel.select(
        "rank", "point_id",
        F.lit(mean).cast("double").alias("mean_dist"),
        F.lit(shrunk).cast("double").alias("shrunk_mean_dist"),
    )
    result.write.mode("overwrite").parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")


def class_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """The class frequency job over the folder's ``record_lines`` table, K = 4."""
    return class_frequency_job(spark, f"{folder.rstrip('/')}/record_lines.parquet", 4)


def diameter_report(spark: SparkSession, folder: str) -> DataFrame:
    """The diameter job over the folder's ``point_lines`` table, k = 8."""
    return diameter_job(spark, f"{folder.rstrip('/')}/point_lines.parquet", 8)


def diversity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The diversity job over the folder's ``point_lines`` table, k = 8, L = 4."""
    return diversity_job(spark, f"{folder.rstrip('/')}/point_lines.parquet", 8, 4)
