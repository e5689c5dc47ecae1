"""Column expressions that parse labeled-record lines and point lines.

Record line format: ``<integer id><one space><class>``.  The line is split on
single spaces and trailing empty pieces are dropped (so ``"7 a "`` is valid and
``"7  a"`` has the empty class).  Piece 0 must be an optional sign followed by
decimal digits that fit a signed 64-bit integer; piece 1 is the class, taken
exactly; later pieces are ignored.

Point line format: comma-separated decimal coordinates.  Trailing empty pieces
are dropped (``"1,2,"`` is two coordinates), each piece is trimmed of spaces
and must be a decimal number, ``NaN``, ``Infinity`` or ``-Infinity``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispersa.functions.vectors import col

# Piece 0 of a record line: optional sign, then decimal digits.
ID_PATTERN = r"\A[+-]?[0-9]+\z"

# A decimal number in fixed, exponent, short or integer form.
NUMBER_PATTERN = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Special values that parse as doubles.
SPECIAL_NUMBERS = ("NaN", "Infinity", "+Infinity", "-Infinity")

# Quarantine reasons, in the order they are checked.
RECORD_REASONS = ("empty", "missing_label", "bad_id")
POINT_REASONS = ("empty", "bad_number", "wrong_dimension", "non_finite")


def split_dropping_trailing(value, sep: str) -> Column:
    """Split on a single-character separator and drop trailing empty pieces.

    A value made only of separators gives an empty array; the empty string
    gives an empty array too.
    """
    v = col(value)
    stripped = F.regexp_replace(v, "[" + sep + r"]+\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, "[" + sep + "]", -1)
    )


def record_pieces(value) -> Column:
    return split_dropping_trailing(value, " ")


def record_id(pieces: Column) -> Column:
    """The id as bigint, or null when piece 0 is not a valid 64-bit integer."""
    first = F.get(pieces, 0)
    return F.when(first.rlike(ID_PATTERN), first.try_cast("bigint"))


def record_label(pieces: Column) -> Column:
    return F.get(pieces, 1)


def record_reason(value, pieces: Column, rid: Column) -> Column:
    """Null for a valid line, else the first failing check."""
    v = col(value)
    return (
        F.when(v == F.lit(""), F.lit("empty"))
        .when(F.size(pieces) < 2, F.lit("missing_label"))
        .when(rid.isNull(), F.lit("bad_id"))
    )


def point_pieces(value) -> Column:
    """Comma pieces, trailing empty pieces dropped, each trimmed of spaces."""
    return F.transform(split_dropping_trailing(value, ","), lambda p: F.trim(p))


def _is_number(p: Column) -> Column:
    return p.rlike(NUMBER_PATTERN) | p.isin(*SPECIAL_NUMBERS)


def _to_double(p: Column) -> Column:
    return (
        F.when(p == F.lit("NaN"), F.lit(float("nan")))
        .when(p.isin("Infinity", "+Infinity"), F.lit(float("inf")))
        .when(p == F.lit("-Infinity"), F.lit(float("-inf")))
        .otherwise(p.try_cast("double"))
    )


def point_has_bad_piece(pieces: Column) -> Column:
    return F.exists(pieces, lambda p: (p == F.lit("")) | ~_is_number(p))


def point_values(pieces: Column) -> Column:
    """The pieces as doubles; only meaningful when no piece is bad."""
    return F.transform(pieces, _to_double)


def has_non_finite(values: Column) -> Column:
    return F.exists(values, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def point_reason(value, pieces: Column, values: Column, dim: int | None) -> Column:
    """Null for a valid point line, else the first failing check.

    With ``dim=None`` any positive length is accepted (the strict reader);
    otherwise the line must hold exactly ``dim`` coordinates.
    """
    v = col(value)
    r = F.when(v == F.lit(""), F.lit("empty")).when(point_has_bad_piece(pieces), F.lit("bad_number"))
    if dim is None:
        r = r.when(F.size(pieces) < 1, F.lit("wrong_dimension"))
    else:
        r = r.when(F.size(pieces) != F.lit(dim), F.lit("wrong_dimension"))
    return r.when(has_non_finite(values), F.lit("non_finite"))
