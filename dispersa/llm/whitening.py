"""Embedding whitening by spectrum slicing.

The covariance is added up in Spark.  Its leading eigenvalues are then isolated
one by one: a factorization L D L' of the covariance less a shift has as many
positive pivots as there are eigenvalues above the shift.  Once an eigenvalue
is alone between two shifts, Rayleigh quotient iteration finds it in a few
steps, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.text import column
from dispersa.llm.vectors import complete, whole_steps
from dispersa.session import reliable_checkpoint

#: A 1 x 1 pivot is safe if it is at least this share of the largest entry.
PIVOT_SHARE = (1 + 17**0.5) / 8
#: Tasks that add up what the others found.
MERGERS = 16
#: Eigenvalues closer than this share of the largest are told apart by their vectors alone.
SAME = 1e-11


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are above ``shift``.

    Factors the shifted matrix with complete pivoting.  A 2 x 2 pivot is only
    taken where its determinant is negative, so it has one eigenvalue of each sign.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        i = int(sizes.diagonal().argmax())
        row, col = divmod(int(sizes.argmax()), len(rest))
        if sizes[row, col] == 0:
            break
        pivot = [i] if sizes[i, i] >= PIVOT_SHARE * sizes[row, col] else [row, col]
        above += 1 if len(pivot) == 2 else int(rest[i, i] > 0)
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        sides = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - sides @ np.linalg.solve(rest[np.ix_(pivot, pivot)], sides.T)
    return above


def refine(matrix: np.ndarray, shift: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift`` by Rayleigh quotient iteration, at right angles to those ``found``."""
    scale, identity = np.abs(matrix).sum(axis=1).max(), np.eye(len(matrix))

    def at_right_angles(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found.T @ (found @ v)
            v = v / np.linalg.norm(v)
        return v

    vector = at_right_angles(np.random.default_rng(seed).standard_normal(len(matrix)))
    value, best = shift, np.inf
    for step in range(30):
        # a shift that hits an eigenvalue makes the system singular; the smallest nudge mends that
        vector = at_right_angles(np.linalg.solve(matrix - (value + 1e-16 * scale * (step + 1)) * identity, vector))
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if step > 2 and error >= best / 2:
            break
        best = min(best, error)
        value = shift if step < 2 else quotient  # two steps at the shift settle on the eigenvalue next to it
    return quotient, vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest positive eigenvalues, falling, and their unit eigenvectors as rows.

    Fewer come back if the others are zero but for rounding.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-9)
    same = SAME * top
    counts = {0.0: count_above(matrix, len(matrix) * same), top: 0}
    values, vectors = [], np.empty((0, len(matrix)))
    for number in range(1, min(k, counts[0.0]) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            middle = (low + high) / 2
            if counts[low] - counts[high] == 1 or high - low <= same:
                value, vector = refine(matrix, middle, vectors, number)
                if low - same <= value <= high + same and (
                        count_above(matrix, value - same) >= number > count_above(matrix, value + same)):
                    break
            if high - low <= same / 4:
                raise ArithmeticError(f"eigenvalue {number} near {middle} can't be certified")
            counts[middle] = count_above(matrix, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum over all rows of what ``measure`` returns for a matrix of vectors; None without rows.

    Each task hands on one sum.  MERGERS tasks add those up, so that no more than that many reach the driver.
    """
    def added(totals: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        if totals:
            yield pd.DataFrame({"total": [sum(totals)]})

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for f in frames:
            if len(f):
                found = measure(np.stack(f["vector"]).astype(np.int64)).ravel()
                total = found if total is None else total + found
        yield from added([] if total is None else [total])

    def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from added([total for f in frames for total in f["total"]])

    schema = f"total array<{kind}>"
    found = rows.select("vector").mapInPandas(partial, schema).repartition(MERGERS).mapInPandas(merged, schema).collect()
    return sum(np.array(r.total) for r in found) if found else None


def whiten(vectors: DataFrame, k: int = 16, steps: float = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their ``k`` main components, each scaled to variance 1.

    Components of a vector are counted in whole steps, ``steps`` to one.  Mean
    and covariance are those of the different vectors, each once.

    Returns ``vec_id``, ``n`` (different vectors), ``deviation`` (squared
    distance of ``n`` times the vector from the sum of all, exact; null beyond
    64 bits), ``whitened`` (an array of up to ``k`` coordinates), ``explained``
    (the share of the variance that each component has) and ``identity_error``
    (how far the covariance of the result is from the identity at most).

    Vectors that are null, empty or hold a null or non-finite component are left
    out, as are those that have another length than most.  Directions without
    variance are no components, so equal vectors have none.
    """
    vector = column(vector_col)
    points = vectors.where(complete(vector)).select(column(id_col).cast("long").alias("vec_id"), whole_steps(vector, steps).alias("vector"))
    length = points.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = length.d if length else 0
    points = points.where(F.size("vector") == d)
    fit = reliable_checkpoint(points.select("vector").distinct())
    sums = summed(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    n, sums = (0, np.zeros(d, np.int64)) if sums is None else (int(sums[-1]), sums[:-1])

    def centered(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def products(x: np.ndarray) -> np.ndarray:
        y = centered(x)
        return y.T @ y

    scatter = summed(fit, products, "double").reshape(d, d) if n else np.zeros((d, d))
    covariance = (scatter + scatter.T) / (2 * max(n, 1))
    values, components = leading_eigenpairs(covariance, k)
    basis = components.T / np.sqrt(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        y = np.column_stack([centered(x) @ basis, np.ones(len(x))])
        return y.T @ y

    error = 0.0
    if len(values):
        moments = summed(fit, whitened_products, "double").reshape(len(values) + 1, -1) / n
        means = moments[-1, :-1]  # zero but for rounding
        error = float(np.abs(moments[:-1, :-1] - np.outer(means, means) - np.eye(len(values))).max())

    @F.pandas_udf("deviation long, whitened array<double>")
    def projected(rows: pd.Series) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"deviation": pd.Series([], dtype="Int64"), "whitened": pd.Series([], dtype=object)})
        x = np.stack(rows).astype(np.int64)
        apart = n * x - sums
        if (apart.astype(float) ** 2).sum(axis=1).max() < 1 << 62:
            deviation = pd.Series((apart**2).sum(axis=1), dtype="Int64")
        else:
            exact = (apart.astype(object) ** 2).sum(axis=1)
            deviation = pd.Series([v if v < 1 << 63 else None for v in exact], dtype="Int64")
        return pd.DataFrame({"deviation": deviation, "whitened": list(centered(x) @ basis)})

    shares = F.array(*[F.lit(float(v)) for v in values / max(covariance.trace(), 1e-300)]).cast("array<double>")
    return points.withColumn("found", projected("vector")).select(
        "vec_id", F.lit(n).cast("long").alias("n"), "found.deviation", "found.whitened", shares.alias("explained"),
        F.lit(error).alias("identity_error"))
