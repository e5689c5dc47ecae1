"""Readers for labeled-record lines and point lines.

Input lines come either from a table with columns ``line_uid, file_name,
line_no, value`` (and optionally ``arrived_at``), or from plain text files read
with :func:`read_text_lines`, which numbers the lines of every file without
moving all rows through one task.

Each family has three forms:

- a *strict* reader (:func:`read_labeled_records`, :func:`read_points`) that
  fails the Spark job on the first malformed line, like a plain batch
  reader;
- a *validating* reader (:func:`validate_record_lines`,
  :func:`validate_point_lines`) that returns typed rows and a quarantine of the
  malformed lines with a reason each;
- a *lenient* parse (:func:`parse_point_lines`) that drops what does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispersa.functions import parsing as P
from dispersa.session import reliable_checkpoint
from dispersa.tables import broadcast_if_small


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``file_name, line_no, line_uid, value``.

    ``line_no`` is the 0-based line number within its file, ``line_uid`` the
    one through all files in name order.  Each input split is numbered locally
    (rows of one split are contiguous within a partition) and shifted by the
    number of lines in earlier splits, so only one row per split is ever
    sorted.  The lines are copied to the checkpoint folder first: how Spark
    splits the files can change between two readings, and numbers must not.
    """
    raw = reliable_checkpoint(spark.read.text(path).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    ))
    splits = raw.groupBy("file_name", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("file_name", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    offsets = offsets.withColumn("_file", F.min("_before").over(Window.partitionBy("file_name")))
    line = F.col("_before") + F.col("_mid") - F.col("_first")
    return raw.join(broadcast_if_small(offsets), ["file_name", "_block"]).select(
        "file_name", (line - F.col("_file")).alias("line_no"), line.alias("line_uid"), "value")


def _fail_on_reason(parsed: DataFrame, message: str) -> DataFrame:
    """Keep every row, but fail the job at the first row with a reason.

    The check is a filter, so it survives column pruning: even a plain
    ``count()`` of the result raises on dirty input.
    """
    bad = F.raise_error(
        F.concat(F.lit(message), F.col("line_uid").cast("string"), F.lit(": "), F.col("reason"))
    )
    return parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(bad))


# ---------------------------------------------------------------- records

def parse_record_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``id``, ``label`` and ``reason`` (null when valid) to record lines."""
    pieces = P.record_pieces(value_col)
    parsed = lines.withColumn("_pieces", pieces)
    rid = P.record_id(F.col("_pieces"))
    parsed = parsed.withColumn("id", rid).withColumn("label", P.record_label(F.col("_pieces")))
    parsed = parsed.withColumn("reason", P.record_reason(value_col, F.col("_pieces"), F.col("id")))
    return parsed.drop("_pieces")


def read_labeled_records(lines: DataFrame) -> DataFrame:
    """Strictly parse record lines into ``line_uid, id, label``.

    The job fails with an error naming the first malformed line it meets, so a
    dirty input yields no rows at all.
    """
    parsed = _fail_on_reason(parse_record_lines(lines), "malformed labeled-record line ")
    return parsed.select("line_uid", "id", "label")


def validate_record_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split record lines into typed rows and a quarantine.

    Returns ``(valid, quarantine)``: ``valid`` has ``line_uid, id, label`` plus
    any of ``file_name, line_no, arrived_at`` present in the input;
    ``quarantine`` has ``line_uid, file_name, line_no, reason``.
    """
    parsed = parse_record_lines(lines)
    extra = [c for c in ("file_name", "line_no", "arrived_at") if c in lines.columns]
    valid = parsed.where(F.col("reason").isNull()).select("line_uid", "id", "label", *extra)
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "line_uid", "file_name", "line_no", "reason"
    )
    return valid, quarantine


# ---------------------------------------------------------------- points

def parse_point_lines(lines: DataFrame, dim: int | None = None, value_col: str = "value") -> DataFrame:
    """Add ``vec`` and ``reason`` (null when valid) to point lines.

    With ``dim`` a valid line must have exactly that many finite coordinates;
    with ``dim=None`` any length is accepted and non-finite values are kept
    (``reason`` is then only set for lines that do not parse).
    """
    parsed = lines.withColumn("_pieces", P.point_pieces(value_col))
    parsed = parsed.withColumn("_values", P.point_values(F.col("_pieces")))
    if dim is None:
        reason = (
            F.when(F.col(value_col) == F.lit(""), F.lit("empty"))
            .when(P.point_has_bad_piece(F.col("_pieces")), F.lit("bad_number"))
            .when(F.size("_pieces") < 1, F.lit("wrong_dimension"))
        )
    else:
        reason = P.point_reason(value_col, F.col("_pieces"), F.col("_values"), dim)
    parsed = parsed.withColumn("reason", reason)
    parsed = parsed.withColumn("vec", F.when(F.col("reason").isNull(), F.col("_values")))
    return parsed.drop("_pieces", "_values")


def read_points(lines: DataFrame, dim: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strictly parse point lines into ``id, vec`` (``id`` = ``line_uid``),
    with the columns in ``keep``.

    Vectors keep whatever length their line has, and NaN/Infinity are kept;
    with ``dim`` the job fails unless a line has that many finite numbers.
    The job fails on the first line with an empty or non-numeric piece or no
    pieces at all.
    """
    parsed = _fail_on_reason(parse_point_lines(lines, dim), "unparseable point line ")
    return parsed.select(F.col("line_uid").alias("id"), "vec", *keep)


def validate_point_lines(lines: DataFrame, dim: int = 8) -> tuple[DataFrame, DataFrame]:
    """Split point lines into valid ``dim``-dimensional points and a quarantine.

    Returns ``(valid, quarantine)``: ``valid`` has ``point_id, vec`` plus any of
    ``file_name, line_no, arrived_at`` present; ``quarantine`` has
    ``line_uid, file_name, line_no, reason``.
    """
    parsed = parse_point_lines(lines, dim=dim)
    extra = [c for c in ("file_name", "line_no", "arrived_at") if c in lines.columns]
    valid = parsed.where(F.col("reason").isNull()).select(
        F.col("line_uid").alias("point_id"), "vec", *extra
    )
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "line_uid", "file_name", "line_no", "reason"
    )
    return valid, quarantine


# ---------------------------------------------------------------- quality

def record_file_quality(lines: DataFrame) -> DataFrame:
    """``file_name, n_lines, n_valid, n_invalid, arrived_at`` per record file."""
    parsed = parse_record_lines(lines)
    valid = F.col("reason").isNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count(F.when(~valid, 1)).alias("n_invalid"),
        F.min("arrived_at").alias("arrived_at"),
    )


def point_file_quality(lines: DataFrame, dim: int = 8) -> DataFrame:
    """``file_name, n_lines, n_valid`` and one count per quarantine reason."""
    parsed = parse_point_lines(lines, dim=dim)
    counts = [F.count(F.when(F.col("reason") == F.lit(r), 1)).alias(f"n_{r}") for r in P.POINT_REASONS]
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
        *counts,
    )


def parsed_points(lines: DataFrame) -> DataFrame:
    """Lines that parse as points of any length (non-finite values kept), as
    ``point_id, vec``; the rest are left out."""
    parsed = parse_point_lines(lines, dim=None)
    return parsed.where(F.col("reason").isNull()).select(F.col("line_uid").alias("point_id"), "vec")
