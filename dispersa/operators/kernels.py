"""NumPy kernels run inside Spark tasks through Arrow.

Spark shuffles each pair of tiles to one task (see :mod:`dispersa.operators.pairs`
and :mod:`dispersa.operators.tiles`); a kernel here only sees the rows of one
tile pair, so its memory is bounded by the tile size, never by a whole group.

Squared distances are accumulated coordinate by coordinate, left to right,
exactly as the Spark expressions in :mod:`dispersa.functions.vectors` do, so
ties are decided the same way on both sides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

from dispersa.operators.probes import squared_distances

#: Takes a block of squared distances, how far off they can be, and, unless that is 0, what gives exact ones for a mask.
Reducer = Callable[[np.ndarray, float, Callable[[np.ndarray], np.ndarray] | None], None]

PARTNER_SCHEMA = "_gi int, a_id bigint, a_ord bigint, b_id bigint, b_ord bigint, sq double"
#: Rows of a tile that meet the other tile at once.
ROWS_AT_ONCE = 512
#: Points of two tiles whose distances are held at once, small enough for a processor's cache.
BLOCK = (128, 512)


def vectors(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(column), -1)


def _best_later(a: tuple, b: tuple, keep: int, floor: float) -> Iterator[tuple]:
    """For each point of ``a`` its ``keep`` farthest partners in ``b`` that come later in the list."""
    (a_ids, a_ord, a_vec), (b_ids, b_ord, b_vec) = a, b
    for start in range(0, len(a_ids) if len(b_ids) else 0, ROWS_AT_ONCE):
        some = slice(start, start + ROWS_AT_ONCE)
        sq = squared_distances(a_vec[some], b_vec)
        sq[(a_ord[some, None] >= b_ord) | (sq < floor)] = -1
        far = sq >= 0
        if keep < len(b_ids):
            far &= sq >= np.partition(sq, -keep, axis=1)[:, -keep, None]
        row, col = np.nonzero(far)
        order = np.lexsort((b_ord[col], -sq[row, col], row))
        row, col = row[order], col[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < keep  # ties can leave more than that
        row, col = row[first], col[first]
        yield a_ids[some][row], a_ord[some][row], b_ids[col], b_ord[col], sq[row, col]


def later_partners_kernel(keep: int, floors: dict[int, float] | None = None) -> Callable[[pa.Table], pa.Table]:
    """An ``applyInArrow`` function over one tile pair.

    Input columns: ``_gi, _ta, _tb, _side, _id, _ord, _vec``; side 0 rows
    belong to tile ``_ta`` and side 1 rows to tile ``_tb`` (a diagonal pair
    ``_ta == _tb`` has only side 0).  For every point a it emits up to ``keep``
    partners b with ``ord(b) > ord(a)`` from the other side (or the same tile on
    the diagonal), best first by (squared distance desc, ord(b) asc).  Pairs
    with a squared distance below the group's floor are left out.
    """

    def kernel(table: pa.Table) -> pa.Table:
        gi = table.column("_gi")[0].as_py()
        side, ids, ords = (table.column(c).to_numpy() for c in ("_side", "_id", "_ord"))
        x = vectors(table.column("_vec"))
        left, right = ((ids[side == s], ords[side == s], x[side == s]) for s in (0, 1))
        within = table.column("_ta")[0] == table.column("_tb")[0]
        met = [(left, left)] if within else [(left, right), (right, left)]
        parts = [p for a, b in met for p in _best_later(a, b, keep, (floors or {}).get(gi, 0.0))]
        a_id, a_ord, b_id, b_ord, sq = (np.concatenate(c) for c in zip(*parts, strict=True)) if parts else ([],) * 5
        return pa.table({"_gi": pa.array(np.full(len(sq), gi), pa.int32()), "a_id": pa.array(a_id, pa.int64()),
                         "a_ord": pa.array(a_ord, pa.int64()), "b_id": pa.array(b_id, pa.int64()),
                         "b_ord": pa.array(b_ord, pa.int64()), "sq": pa.array(sq, pa.float64())})

    return kernel


def long_pairs_kernel(most: int, rows: int = 1024) -> Callable[[pa.Table], pa.Table]:
    """An ``applyInArrow`` function over one tile pair: the lengths of up to
    ``most`` long point pairs that share no point, found among the first
    ``rows`` points of each side.  They only serve as a lower bound."""

    def kernel(table: pa.Table) -> pa.Table:
        side, x = table.column("_side").to_numpy(), vectors(table.column("_vec"))
        within = not (side == 1).any()
        left = x[side == 0][:rows]
        sq = squared_distances(left, left if within else x[side == 1][:rows])
        if within:
            sq[np.tril_indices(len(sq))] = -1
        found = []
        while sq.size and len(found) < most:
            i, j = np.unravel_index(sq.argmax(), sq.shape)
            if sq[i, j] < 0:
                break
            found.append(float(sq[i, j]))
            sq[i], sq[:, j] = -1, -1
            if within:
                sq[j], sq[:, i] = -1, -1
        return pa.table({"_gi": pa.array([table.column("_gi")[0].as_py()] * len(found), pa.int32()),
                         "sq": pa.array(found, pa.float64())})

    return kernel


def blocks(n: int, m: int | None) -> Iterator[tuple[slice, slice]]:
    """Places of all pairs of two tiles, a block at a time.  With ``m`` None
    they are those within one tile; a block on the diagonal has its pairs twice."""
    rows, columns = BLOCK
    for i in range(0, n, rows):
        if m is None:
            yield slice(i, min(i + rows, n)), slice(i, min(i + rows, n))
        for j in range(i + rows if m is None else 0, n if m is None else m, columns):
            yield slice(i, i + rows), slice(j, j + columns)


def each_distance(x: np.ndarray, y: np.ndarray | None, take: Reducer) -> None:
    """Hand the squared distances between two tiles, or within one, to ``take``, each pair once.

    |x - y|^2 = |x|^2 - 2xy + |y|^2 makes a block one matrix product.  That is
    several times faster than summing coordinate by coordinate but can be off,
    by a share of the largest |x|^2; ``take`` has exact ones computed where
    that matters.
    """
    others = x if y is None else y
    middle = (x.mean(axis=0) + others.mean(axis=0)) / 2
    a, b = x - middle, others - middle
    a_sq, b_sq = (a * a).sum(axis=1), (b * b).sum(axis=1)
    slack = 8 * (x.shape[1] + 8) * np.finfo(float).eps * max(a_sq.max(), b_sq.max())
    left = np.column_stack([-2 * a, a_sq, np.ones(len(a))])
    right = np.ascontiguousarray(np.column_stack([b, np.ones(len(b)), b_sq]).T)
    for some, met in blocks(len(x), None if y is None else len(y)):
        if y is None and some == met:
            i, j = np.triu_indices(some.stop - some.start, 1)
            if len(i):
                take(squared_distances(x[some], x[some])[i, j], 0.0, None)
            continue

        def exact(places: np.ndarray, p: np.ndarray = x[some], q: np.ndarray = others[met]) -> np.ndarray:
            if 8 * np.count_nonzero(places) > places.size:
                return squared_distances(p, q)[places]
            i, j = np.nonzero(places)
            apart = p[i] - q[j]
            apart *= apart
            return reduce(np.add, apart.T)

        take(left[some] @ right[:, met], slack, exact)


def sum_of_distances(x: np.ndarray, y: np.ndarray | None) -> float:
    """The sum of all distances between two tiles, or within one; each is exact to at least seven digits."""
    sums = []

    def add(sq: np.ndarray, slack: float, exact: Callable | None) -> None:
        near = sq < 1e7 * slack
        if near.any():
            sq[near] = exact(near)
        sums.append(np.sqrt(sq, out=sq).sum())

    each_distance(x, y, add)
    return float(np.sum(sums))


def distance_bins(x: np.ndarray, y: np.ndarray | None, width: float) -> tuple[np.ndarray, np.ndarray]:
    """The bins ``floor(distance / width)`` that occur between two tiles, or within one, and their pairs."""
    found: dict[int, int] = {}
    few = np.zeros(1 << 16, np.int64)

    def count(sq: np.ndarray, slack: float, exact: Callable | None) -> None:
        at = np.sqrt(np.abs(sq, out=sq), out=sq)
        if width != 1:
            at /= width
        highest = at.max()
        if not highest < len(few) - 1:
            at = np.sqrt(exact(np.ones(at.shape, bool))) / width if slack else at
            for place, n in zip(*np.unique(np.floor(at), return_counts=True), strict=True):
                found[int(place)] = found.get(int(place), 0) + int(n)
            return
        place = at.astype(np.int64)
        if slack:  # a bin is only sure at some distance from its edges
            doubt = 2 * slack / width**2 + 8 * np.finfo(float).eps * highest
            within = at - place
            if within.min() <= doubt or within.max() >= 1 - doubt:
                unsure = (within <= doubt) | (within >= 1 - doubt)
                place[unsure] = np.sqrt(exact(unsure)) / width
        n = np.bincount(place.ravel())
        few[:len(n)] += n

    each_distance(x, y, count)
    for place in np.flatnonzero(few).tolist():
        found[place] = found.get(place, 0) + int(few[place])
    return np.array(list(found), np.int64), np.array(list(found.values()), np.int64)
