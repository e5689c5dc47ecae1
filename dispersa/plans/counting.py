"""Class-frequency reports over the ``labeled_records`` table of a folder.

Each function takes ``(spark, folder)`` and returns the report DataFrame.
Parameters follow the standard report settings: K = 4 buckets or
partitions, 16 even reducers for the hot-class test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispersa import tables
from dispersa.operators import counts, partitioning, sketches

BUCKETS = 4
REDUCERS = 16


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "labeled_records")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.class_counts(_records(spark, folder))


def class_counts_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    return counts.class_counts_bucketed(_records(spark, folder), BUCKETS)


def bucket_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.bucket_class_counts(_records(spark, folder), BUCKETS)


def sorted_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.sorted_class_counts(_records(spark, folder))


def most_frequent_class(spark: SparkSession, folder: str) -> DataFrame:
    return counts.most_frequent_class(_records(spark, folder))


def class_shares(spark: SparkSession, folder: str) -> DataFrame:
    return counts.class_shares(_records(spark, folder))


def hot_classes(spark: SparkSession, folder: str) -> DataFrame:
    return counts.hot_classes(_records(spark, folder), REDUCERS)


def distinct_ids_per_class(spark: SparkSession, folder: str) -> DataFrame:
    return counts.distinct_ids_per_class(_records(spark, folder))


def class_counts_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return counts.class_counts_per_source(_records(spark, folder))


def conflicting_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    return counts.conflicting_record_ids(_records(spark, folder))


def daily_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.daily_class_counts(_records(spark, folder))


def assign_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return partitioning.assign_buckets(_records(spark, folder), BUCKETS)


def bucket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return partitioning.bucket_sizes(_records(spark, folder), BUCKETS)


def rebalance_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return partitioning.rebalance_by_bucket(_records(spark, folder), BUCKETS)


def rebalance_round_robin(spark: SparkSession, folder: str) -> DataFrame:
    return partitioning.rebalance(_records(spark, folder), BUCKETS)


def max_partition_size(spark: SparkSession, folder: str) -> DataFrame:
    return partitioning.max_partition_size(_records(spark, folder), BUCKETS)


def approx_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_class_counts(_records(spark, folder))


def approx_heavy_classes(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_heavy_classes(_records(spark, folder))


def approx_distinct_ids_per_class(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_ids_per_class(_records(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB statements of what each report returns (tables as views by name);
# tests compare the Spark reports with them.

CLASS_COUNTS_SQL = """
SELECT label, count(*) AS n FROM labeled_records GROUP BY label
"""

BUCKET_CLASS_COUNTS_SQL = """
SELECT CAST(((record_id % 4) + 4) % 4 AS INTEGER) AS bucket, label, count(*) AS n
FROM labeled_records GROUP BY 1, 2
"""

SORTED_CLASS_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY label ASC NULLS FIRST) AS INTEGER) AS rank, label, n
FROM (SELECT label, count(*) AS n FROM labeled_records GROUP BY label)
"""

MOST_FREQUENT_CLASS_SQL = """
SELECT label, count(*) AS n FROM labeled_records GROUP BY label
ORDER BY n DESC, label ASC NULLS FIRST LIMIT 1
"""

CLASS_SHARES_SQL = """
SELECT label, n, n / sum(n) OVER () AS share
FROM (SELECT label, count(*) AS n FROM labeled_records GROUP BY label)
"""

HOT_CLASSES_SQL = """
SELECT label, n, n / total AS share
FROM (SELECT label, count(*) AS n, sum(count(*)) OVER () AS total FROM labeled_records GROUP BY label)
WHERE n * 16 > total
"""

DISTINCT_IDS_PER_CLASS_SQL = """
SELECT label, count(*) AS n_rows, count(DISTINCT record_id) AS n_ids FROM labeled_records GROUP BY label
"""

CLASS_COUNTS_PER_SOURCE_SQL = """
SELECT source, label, count(*) AS n FROM labeled_records GROUP BY source, label
"""

CONFLICTING_RECORD_IDS_SQL = """
SELECT record_id, count(DISTINCT label) AS n_labels, count(*) AS n_rows
FROM labeled_records GROUP BY record_id HAVING count(DISTINCT label) >= 2
"""

DAILY_CLASS_COUNTS_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, label, count(*) AS n
FROM labeled_records GROUP BY 1, 2
"""

ASSIGN_BUCKETS_SQL = """
SELECT record_id, label, source, loaded_at, CAST(((record_id % 4) + 4) % 4 AS INTEGER) AS bucket
FROM labeled_records
"""

BUCKET_SIZES_SQL = """
SELECT CAST(b.bucket AS INTEGER) AS bucket, coalesce(c.n, 0) AS n_rows
FROM range(4) AS b(bucket)
LEFT JOIN (SELECT ((record_id % 4) + 4) % 4 AS bucket, count(*) AS n FROM labeled_records GROUP BY 1) AS c
  ON b.bucket = c.bucket
"""

MAX_PARTITION_SIZE_SQL = """
SELECT coalesce(max(n), 0) AS max_rows
FROM (SELECT ((record_id % 4) + 4) % 4 AS bucket, count(*) AS n FROM labeled_records GROUP BY 1)
"""

RECORDS_UNCHANGED_SQL = """
SELECT record_id, label, source, loaded_at FROM labeled_records
"""
