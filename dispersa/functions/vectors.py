"""Column expressions over ``array<double>`` point vectors.

Distances are always accumulated left to right over the coordinates, starting
from the first squared difference, so that every operator (and the NumPy tile
kernel in :mod:`dispersa.operators.kernels`) produces bit-identical squared
distances.  Comparisons use squared distances; square roots are taken only for
reporting.

When the dimension is known the expressions are unrolled into plain arithmetic
on ``vec[i]``, which Spark compiles with whole-stage code generation.  Without a
known dimension the higher-order ``zip_with``/``aggregate`` form is used, which
is interpreted and slower.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vec_literal(values: Sequence[float]) -> Column:
    """An ``array<double>`` literal."""
    if len(values) == 0:
        return F.expr("CAST(array() AS array<double>)")
    return F.expr("array(" + ", ".join(_sql_double(v) for v in values) + ")")


def _sql_name(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _sql_double(x: float) -> str:
    return "(" + repr(float(x)) + "D)"


def _sql_coord(v, i: int) -> str:
    if isinstance(v, (list, tuple)):
        return _sql_double(v[i])
    return f"{_sql_name(v)}[{i}]"


def sq_dist_sql(a, b, dim: int) -> str:
    """SQL text of the unrolled squared distance (names or literal vectors)."""
    if dim < 1:
        return "CAST(0.0 AS DOUBLE)"
    terms = []
    for i in range(dim):
        d = f"({_sql_coord(a, i)} - {_sql_coord(b, i)})"
        terms.append(f"({d} * {d})")
    return "(" + " + ".join(terms) + ")"


def sq_dist_hof_sql(a: str, b: str) -> str:
    """SQL text of the squared distance as a higher-order function over two
    vector columns; null when either is null.  Dimensions must already match."""
    return (f"aggregate(zip_with({_sql_name(a)}, {_sql_name(b)}, (x, y) -> (x - y) * (x - y)), "
            f"CAST(0.0 AS DOUBLE), (acc, v) -> acc + v)")


def prefer_unrolled(n_rows: int, dim: int, n_terms: int = 1) -> bool:
    """Whether to unroll distance expressions.

    Unrolled arithmetic is compiled code and fastest per row, but a large
    expression tree costs Catalyst noticeable planning time; the higher-order
    form plans fast and is interpreted.  Unroll small expressions always and
    large ones once the data is big enough to repay the planning.
    """
    return dim * n_terms <= 128 or n_rows * dim >= 5_000_000


def sq_dist(a: str | Sequence[float] | Column, b: str | Sequence[float] | Column,
            dim: int | None = None) -> Column:
    """Squared Euclidean distance between two vectors.

    ``a`` and ``b`` are vector column names, Python sequences (literal
    vectors) or Columns.  With ``dim`` and names or literals the sum is
    unrolled into one SQL expression (code-generated, built in a single call);
    rows whose vectors are shorter than ``dim`` fail with an index error under
    ANSI mode, so callers validate lengths first.  Otherwise the higher-order
    ``zip_with``/``aggregate`` form is used and mismatched lengths raise.
    """
    if dim is not None and not isinstance(a, Column) and not isinstance(b, Column):
        return F.expr(sq_dist_sql(a, b, dim))
    ca = vec_literal(a) if isinstance(a, (list, tuple)) else col(a)
    cb = vec_literal(b) if isinstance(b, (list, tuple)) else col(b)
    # Squares are never -0.0, so starting from 0.0 gives the same bits as
    # starting from the first term.
    summed = F.aggregate(
        F.zip_with(ca, cb, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    return F.when(
        F.size(ca) != F.size(cb),
        F.raise_error(F.lit("vectors of different dimension")),
    ).otherwise(summed)


def dist(a, b, dim: int | None = None) -> Column:
    """Euclidean distance: square root of :func:`sq_dist`."""
    return F.sqrt(sq_dist(a, b, dim))


def is_valid_vec(v: ColumnOrName, dim: int | None = None) -> Column:
    """True when the vector is non-null and every coordinate is finite."""
    c = col(v)
    if dim is not None and isinstance(v, str):
        parts = [f"{_sql_name(v)} IS NOT NULL"]
        for i in range(dim):
            x = f"{_sql_name(v)}[{i}]"
            parts.append(f"({x} IS NOT NULL AND NOT isnan({x}) AND abs({x}) != double('inf'))")
        return F.expr(" AND ".join(parts))
    return c.isNotNull() & ~F.exists(
        c, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    )


def check_dim(v: ColumnOrName, dim: int, what: str = "point") -> Column:
    """Return ``v`` unchanged, raising at run time if its length is not ``dim``
    or any coordinate is null or non-finite."""
    c = col(v)
    return F.when(
        (F.size(c) != F.lit(dim)) | ~is_valid_vec(v, dim),
        F.raise_error(F.lit(f"{what} vector must hold {dim} finite values")),
    ).otherwise(c)


def midpoint(a: Sequence[float], b: Sequence[float]) -> list[float]:
    return [(x + y) / 2.0 for x, y in zip(a, b)]
