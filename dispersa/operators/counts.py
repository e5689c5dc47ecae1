"""Class-frequency operators over labeled records.

Every row counts (repeated rows included), null labels form one class with a
null label, and labels are compared exactly as strings (case, white space and
Unicode form matter; order is binary UTF-8).

All counts are plain ``groupBy`` aggregations: Spark runs a partial aggregate
inside each input partition before the shuffle, so a class that holds a large
share of the rows costs one partial row per partition, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.operators.ordering import with_sequence
from dispersa.operators.partitioning import assign_buckets


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per class: ``label, n``.

    Counted locally per partition and merged, which is what Spark's partial
    and final hash aggregates do.
    """
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def bucket_class_counts(df: DataFrame, num_buckets: int, id_col: str = "record_id",
                        label: str = "label") -> DataFrame:
    """First round of the two-round count: ``bucket, label, n``."""
    return (
        assign_buckets(df.select(id_col, label), num_buckets, id_col)
        .groupBy("bucket", label)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def class_counts_bucketed(df: DataFrame, num_buckets: int, id_col: str = "record_id",
                          label: str = "label") -> DataFrame:
    """Two-round count: per-bucket partial counts summed per class.

    The result is the same for every ``num_buckets``; the bucket level only
    spreads a hot class over several reducers in the first round.
    """
    partial = bucket_class_counts(df, num_buckets, id_col, label)
    return partial.groupBy(label).agg(F.sum("n").cast("bigint").alias("n"))


def sorted_class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Class histogram with ``rank`` 1..m in ascending binary label order, the
    null label first."""
    counts = class_counts(df, label)
    ranked = with_sequence(counts, [F.col(label).asc_nulls_first()], "rank").withColumn("rank", F.col("rank").cast("int"))
    return ranked.select("rank", label, "n")


def most_frequent_class(df: DataFrame, label: str = "label") -> DataFrame:
    """The class with the most rows: one row ``label, n``.

    Ties go to the smallest label (null smallest).  Empty input gives no row.
    ``orderBy().limit(1)`` is planned as a top-1 per partition, not a sort.
    """
    counts = class_counts(df, label)
    return counts.orderBy(F.col("n").desc(), F.col(label).asc_nulls_first()).limit(1)


def _with_total(counts: DataFrame, df: DataFrame) -> DataFrame:
    total = df.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    return counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").drop("_k")


def class_shares(df: DataFrame, label: str = "label") -> DataFrame:
    """``label, n, share`` with share = n / total rows."""
    out = _with_total(class_counts(df, label), df)
    return out.select(label, "n", (F.col("n") / F.col("_total")).alias("share"))


def hot_classes(df: DataFrame, num_reducers: int, label: str = "label") -> DataFrame:
    """Classes too large for one of ``num_reducers`` even reducers.

    A class is hot when ``n * num_reducers > total``.  Returns
    ``label, n, share``.
    """
    if num_reducers < 1:
        raise ValueError("num_reducers must be at least 1")
    out = _with_total(class_counts(df, label), df)
    return out.where(F.col("n") * F.lit(num_reducers) > F.col("_total")).select(
        label, "n", (F.col("n") / F.col("_total")).alias("share")
    )


def distinct_ids_per_class(df: DataFrame, id_col: str = "record_id", label: str = "label") -> DataFrame:
    """``label, n_rows, n_ids``: rows and distinct ids per class.

    Spark plans the distinct count as an aggregate on ``(label, id)`` first,
    so a large class is spread over many reducers by id.
    """
    return df.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(id_col).alias("n_ids"),
    )


def class_counts_per_source(df: DataFrame, source: str = "source", label: str = "label") -> DataFrame:
    """``source, label, n`` for every (source, label) pair that occurs."""
    return df.groupBy(source, label).agg(F.count(F.lit(1)).alias("n"))


def conflicting_record_ids(df: DataFrame, id_col: str = "record_id", label: str = "label") -> DataFrame:
    """Ids seen with two or more distinct non-null labels:
    ``record_id, n_labels, n_rows``."""
    return (
        df.groupBy(id_col)
        .agg(F.countDistinct(label).alias("n_labels"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_labels") >= 2)
    )


def utc_date(ts: str):
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(micros_per_day)).cast("int"))


def daily_class_counts(df: DataFrame, ts: str = "loaded_at", label: str = "label") -> DataFrame:
    """``day, label, n`` with day = UTC date of ``ts``; late rows count on the
    day they were loaded."""
    return df.groupBy(utc_date(ts).alias("day"), label).agg(F.count(F.lit(1)).alias("n"))
