"""Parsing, validation and quality reports over the raw line tables.

``record_lines`` holds labeled-record text lines and ``point_lines`` holds
point text lines, one row per line with its file and line number; both can be
malformed.  The strict readers take ``record_feed`` and ``point_feed``, which
are delivered clean.  Each function takes ``(spark, folder)``; validation reports also write their typed
rows and quarantine under a fresh folder of the session's work area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispersa import tables
from dispersa.operators import diameter, profile
from dispersa.session import work_dir
from dispersa.sources import lines as L

K = 8
BLOCKS = 4
POINT_DIM = 8


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "record_lines")


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "point_lines")


def read_labeled_records(spark: SparkSession, folder: str) -> DataFrame:
    return L.read_labeled_records(tables.load(spark, folder, "record_feed"))


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    return L.read_points(tables.load(spark, folder, "point_feed"))


def validate_record_lines(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write typed rows and the quarantine; return the quarantine table."""
    out = output_dir or work_dir(spark, "validate_record_lines")
    valid, quarantine = L.validate_record_lines(_records(spark, folder))
    valid.write.mode("overwrite").parquet(f"{out}/records")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def validate_point_lines(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write valid points and the quarantine; return the quarantine table."""
    out = output_dir or work_dir(spark, "validate_point_lines")
    valid, quarantine = L.validate_point_lines(_points(spark, folder), POINT_DIM)
    valid.select("point_id", "vec").write.mode("overwrite").parquet(f"{out}/points")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def record_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    return L.record_file_quality(_records(spark, folder))


def point_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    return L.point_file_quality(_points(spark, folder), POINT_DIM)


def profile_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_points(L.parsed_points(_points(spark, folder)), K, BLOCKS)


def diameter_per_point_file(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = L.validate_point_lines(_points(spark, folder), POINT_DIM)
    return diameter.diameter_per_group(valid.select("point_id", "vec", "file_name"), "file_name")


# ---------------------------------------------------------------------------
# DuckDB statements of what each report returns (tables as views by name);
# tests compare the reports with them.

_RECORD_REASON = """
CASE WHEN value = '' THEN 'empty'
     WHEN len(p) < 2 THEN 'missing_label'
     WHEN NOT regexp_full_match(p[1], '[+-]?[0-9]+') OR TRY_CAST(p[1] AS BIGINT) IS NULL THEN 'bad_id'
END
"""

VALIDATE_RECORD_LINES_SQL = f"""
SELECT line_uid, file_name, line_no, reason FROM (
  SELECT line_uid, file_name, line_no, {_RECORD_REASON} AS reason
  FROM (SELECT *, CASE WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS p FROM record_lines))
WHERE reason IS NOT NULL
"""

RECORD_FILE_QUALITY_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid, min(arrived_at) AS arrived_at
FROM (SELECT file_name, arrived_at, {_RECORD_REASON} AS reason
      FROM (SELECT *, CASE WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(value, ' '), ' ') END AS p FROM record_lines))
GROUP BY file_name
"""

_RECORD_PIECES = """
SELECT *, CASE WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS p
FROM record_lines
"""

VALID_RECORD_LINES_SQL = f"""
SELECT line_uid, TRY_CAST(p[1] AS BIGINT) AS id, p[2] AS label, file_name, arrived_at
FROM ({_RECORD_PIECES})
WHERE value <> '' AND len(p) >= 2 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
"""

READ_LABELED_RECORDS_SQL = f"""
SELECT line_uid, id, label FROM (
  SELECT line_uid, TRY_CAST(p[1] AS BIGINT) AS id, p[2] AS label,
         CASE WHEN {_RECORD_REASON} IS NOT NULL THEN error('malformed labeled-record line ' || line_uid) ELSE true END AS good
  FROM ({_RECORD_PIECES.replace("record_lines", "record_feed")}))
WHERE good
"""

VALID_LINE_CLASS_COUNTS_SQL = f"""
SELECT label, count(*) AS n FROM ({VALID_RECORD_LINES_SQL}) GROUP BY label
"""

CLASS_FREQUENCY_SQL = f"""
WITH c AS ({VALID_LINE_CLASS_COUNTS_SQL}),
     top AS (SELECT label FROM c ORDER BY n DESC, label LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS rank, label, n,
       label = (SELECT label FROM top) AS most_frequent
FROM c
"""

VALID_LINE_MOST_FREQUENT_SQL = f"""
SELECT label, n FROM ({VALID_LINE_CLASS_COUNTS_SQL}) ORDER BY n DESC, label LIMIT 1
"""

_POINT_PARSE = """
SELECT *,
  len(list_filter(p, lambda x: x = '' OR NOT (regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                                      OR x IN ('NaN', 'Infinity', '+Infinity', '-Infinity')))) > 0 AS bad,
  list_transform(p, lambda x: TRY_CAST(x AS DOUBLE)) AS v
FROM (SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                     ELSE list_transform(string_split(rtrim(value, ','), ','), lambda x: trim(x)) END AS p
      FROM point_lines)
"""

READ_POINTS_SQL = f"""
SELECT line_uid AS id, v AS vec FROM (
  SELECT *, CASE WHEN bad OR len(p) < 1 THEN error('unparseable point line ' || line_uid) ELSE true END AS good
  FROM ({_POINT_PARSE.replace("point_lines", "point_feed")}))
WHERE good
"""

_POINT_REASON = """
CASE WHEN value = '' THEN 'empty' WHEN bad THEN 'bad_number' WHEN len(p) <> 8 THEN 'wrong_dimension'
     WHEN len(list_filter(v, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'non_finite' END
"""

VALIDATE_POINT_LINES_SQL = f"""
SELECT line_uid, file_name, line_no, reason
FROM (SELECT line_uid, file_name, line_no, {_POINT_REASON} AS reason FROM ({_POINT_PARSE}))
WHERE reason IS NOT NULL
"""

POINT_FILE_QUALITY_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason = 'empty') AS n_empty,
       count(*) FILTER (WHERE reason = 'bad_number') AS n_bad_number,
       count(*) FILTER (WHERE reason = 'wrong_dimension') AS n_wrong_dimension,
       count(*) FILTER (WHERE reason = 'non_finite') AS n_non_finite
FROM (SELECT file_name, {_POINT_REASON} AS reason FROM ({_POINT_PARSE}))
GROUP BY file_name
"""

VALID_POINT_LINES_SQL = f"""
SELECT line_uid AS point_id, v AS vec, file_name
FROM (SELECT *, {_POINT_REASON} AS reason FROM ({_POINT_PARSE}))
WHERE reason IS NULL
"""

PROFILE_POINT_LINES_SQL = f"""
SELECT count(*) AS n_points, CAST(min(len(v)) AS INTEGER) AS min_dim, CAST(max(len(v)) AS INTEGER) AS max_dim,
       count(*) FILTER (WHERE len(list_filter(v, lambda x: isnan(x) OR isinf(x))) > 0) AS n_invalid,
       (4 <= count(*) AND 8 <= count(*) // 4) AS feasible
FROM ({_POINT_PARSE})
WHERE value <> '' AND NOT bad AND len(p) >= 1
"""

DIAMETER_PER_POINT_FILE_SQL = f"""
WITH pts AS ({VALID_POINT_LINES_SQL})
SELECT f.file_name, f.n AS n_points, coalesce(d.diameter, 0.0) AS diameter
FROM (SELECT file_name, count(*) AS n FROM pts GROUP BY file_name) f
LEFT JOIN (SELECT a.file_name, max(list_distance(a.vec, b.vec)) AS diameter
           FROM pts a JOIN pts b ON a.file_name = b.file_name AND a.point_id < b.point_id
           GROUP BY a.file_name) d ON f.file_name = d.file_name
"""
