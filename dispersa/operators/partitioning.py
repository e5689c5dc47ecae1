"""Deterministic bucketing, partition placement and partition-skew measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_of(id_col: str, num_buckets: int):
    """``id mod num_buckets`` taken non-negative, as int; 64-bit ids used whole."""
    return F.pmod(F.col(id_col), F.lit(num_buckets).cast("bigint")).cast("int")


def assign_buckets(df: DataFrame, num_buckets: int, id_col: str = "record_id") -> DataFrame:
    """Add ``bucket`` = ``id mod K`` (non-negative, so -1 goes to bucket K-1)."""
    if num_buckets < 1:
        raise ValueError("num_buckets must be at least 1")
    return df.withColumn("bucket", bucket_of(id_col, num_buckets))


def _dealt(df: DataFrame, num_partitions: int) -> DataFrame:
    """Rows dealt out in turn, sorted by their texts first.

    Rows next to each other then repeat most of their values, which compress well,
    so each of the few tasks reads less.  As all columns are sorted by, a task that
    runs again deals the same rows to the same partitions.
    """
    kinds = dict(df.dtypes)
    if not kinds or len(kinds) < len(df.columns) or any(word in kind for kind in kinds.values() for word in ("map<", "variant", "interval")):
        return df.repartition(num_partitions)  # can't be sorted by every column
    order = sorted(df.columns, key=lambda c: kinds[c] != "string")
    names = [f"`{c.replace('`', '``')}`" for c in order]
    # The first input partition starts at 1, as in ``repartition``, and each later one a place further on.
    turn = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id() + 1, F.lit(num_partitions)).cast("int")
    dealt = df.sortWithinPartitions(*names).select(turn.alias("_turn"), *names).repartitionById(num_partitions, F.col("_turn"))
    return dealt.select(*[f"`{c.replace('`', '``')}`" for c in df.columns])


def rebalance(df: DataFrame, num_partitions: int, by: str | None = None) -> DataFrame:
    """Spread rows over exactly ``num_partitions`` partitions.

    Without ``by`` rows go round-robin (each input partition deals out its rows
    evenly, so sizes differ from n/K by at most the number of input
    partitions).  With ``by`` (an integer column) row r goes to
    partition ``r[by] mod num_partitions``.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if by is None:
        return _dealt(df, num_partitions)
    return df.repartitionById(num_partitions, F.col(by))


def rebalance_by_bucket(df: DataFrame, num_buckets: int, id_col: str = "record_id") -> DataFrame:
    """Rows unchanged, placed so partition b holds exactly the rows of bucket b."""
    placed = rebalance(assign_buckets(df, num_buckets, id_col), num_buckets, by="bucket")
    return placed.drop("bucket")


def bucket_sizes(df: DataFrame, num_buckets: int, id_col: str = "record_id") -> DataFrame:
    """``bucket, n_rows`` for every bucket 0..K-1 (0 when empty).

    Counted by aggregation (one partial row per bucket per input partition);
    nothing is shuffled row by row.
    """
    spark = df.sparkSession
    counts = assign_buckets(df.select(id_col), num_buckets, id_col).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    all_buckets = spark.range(num_buckets).select(F.col("id").cast("int").alias("bucket"))
    return all_buckets.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def max_partition_size(df: DataFrame, num_partitions: int, id_col: str = "record_id") -> DataFrame:
    """``max_rows``: rows in the fullest partition when rows are placed in
    partition ``id mod K``; 0 for empty input.

    The placement is deterministic, so the size of partition b is the size of
    bucket b and is computed by aggregation without moving the rows.
    """
    sizes = bucket_sizes(df, num_partitions, id_col)
    return sizes.agg(F.coalesce(F.max("n_rows"), F.lit(0)).cast("bigint").alias("max_rows"))


def partition_sizes(df: DataFrame) -> DataFrame:
    """``partition, n_rows`` of the frame's current physical partitions."""
    return df.select(F.spark_partition_id().alias("partition")).groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def balance(df: DataFrame, num_partitions: int) -> DataFrame:
    """``partition, n_rows`` after spreading rows evenly over ``num_partitions``
    partitions, empty ones included."""
    found = partition_sizes(rebalance(df, num_partitions))
    every = df.sparkSession.range(num_partitions).select(F.col("id").cast("int").alias("partition"))
    return every.join(F.broadcast(found), "partition", "left").select(
        "partition", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def largest_partition_rows(df: DataFrame) -> DataFrame:
    """``max_rows`` over the frame's current physical partitions (0 if empty)."""
    return partition_sizes(df).agg(F.coalesce(F.max("n_rows"), F.lit(0)).cast("bigint").alias("max_rows"))
