"""Tiles of nearby points, so that most pairs never have to be compared.

Some points become centers, every other point joins the tile of its nearest
one, and each tile keeps its size and radius.  Two tiles can't hold a pair that
is farther apart than their centers plus both radii.  So a search for the
farthest pair first opens the tile pairs with the largest bounds and then only
those whose bound exceeds the best distance found.  A search for several long
pairs (:mod:`dispersa.operators.matching`) does the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa.operators.probes import squared_distances

#: Points that a tile should have, tiles in a group at most, and points of a tile that one task takes.
TILE_POINTS, MAX_TILES, TASK_POINTS = 128, 1024, 4096
#: Bounds are widened by this share, far more than rounding can amount to.
SLACK = 1e-9


@dataclass
class TilePairs:
    """Pairs of tiles of one group: ``a`` and ``b`` are places in the tile table."""

    a: np.ndarray
    b: np.ndarray
    bound: np.ndarray
    points: np.ndarray

    def where(self, chosen: np.ndarray) -> TilePairs:
        return TilePairs(self.a[chosen], self.b[chosen], self.bound[chosen], self.points[chosen])


def tile_pairs(centers: np.ndarray, radii: np.ndarray, sizes: np.ndarray) -> TilePairs:
    """Every pair of tiles, each with itself too, by falling upper bound on the distance between their points."""
    a, b = np.triu_indices(len(centers))
    apart = np.sqrt(squared_distances(centers, centers))[a, b]
    bound = np.where(a == b, 2 * radii[a], apart + radii[a] + radii[b]) * (1 + SLACK)
    order = np.argsort(-bound, kind="stable")
    return TilePairs(a, b, bound, np.where(a == b, sizes[a] * (sizes[a] - 1) // 2, sizes[a] * sizes[b])).where(order)


def draw_centers(points: DataFrame, sizes: dict[int, int]) -> dict[int, np.ndarray]:
    """Some points of each group, drawn by a hash; their number is bounded by MAX_TILES."""
    shares = points.sparkSession.createDataFrame(
        [(gi, min(MAX_TILES, n / TILE_POINTS + 1) / n) for gi, n in sizes.items()], "_gi int, share double")
    draw = F.xxhash64(F.lit(5), "_id") / F.lit(2.0**64) + 0.5
    found: dict[int, list] = {}
    for r in points.join(F.broadcast(shares), "_gi").where(draw < F.col("share")).select("_gi", "_vec").collect():
        found.setdefault(r["_gi"], []).append(r["_vec"])
    centers = {gi: np.unique(np.array(found[gi]), axis=0) for gi in found}
    for gi in set(sizes).difference(centers):  # the draw can miss a small group
        centers[gi] = np.zeros((1, len(points.where(F.col("_gi") == gi).first()["_vec"])))
    return centers


def spread_out(centers: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the centers, each the farthest from those before it, so that no cluster is left without one."""
    chosen, near = [0], squared_distances(centers, centers[:1])[:, 0]
    while len(chosen) < most and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, squared_distances(centers, centers[chosen[-1:]])[:, 0])
    return centers[chosen]


def with_tile(points: DataFrame, centers: dict[int, np.ndarray]) -> DataFrame:
    """Add ``_tile``, the place of the nearest center in the point's group, and ``_r``, the distance to it."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column("_gi").to_numpy()
            x = batch.column("_vec").flatten().to_numpy(zero_copy_only=False).reshape(len(group), -1)
            tile, radius = np.zeros(len(group), np.int32), np.zeros(len(group))
            for gi in np.unique(group):
                rows = np.flatnonzero(group == gi)
                for some in np.array_split(rows, -(-len(rows) // 1024)):
                    sq = squared_distances(x[some], centers[gi])
                    tile[some], radius[some] = sq.argmin(axis=1), np.sqrt(sq.min(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tile), pa.array(radius)], [*batch.schema.names, "_tile", "_r"])

    return points.mapInArrow(placed, T.StructType([*points.schema, T.StructField("_tile", T.IntegerType()), T.StructField("_r", T.DoubleType())]))


def with_reach(points: DataFrame, centers: dict[int, np.ndarray]) -> DataFrame:
    """Add ``_r``, which no distance from the point to another one of its group exceeds.

    For a point a of the tile around s and a point b = t + q of the tile around t,
    |a - b|^2 = |a - t|^2 + (|q|^2 - 2q(s - t)) - 2q(a - s).  A first pass finds the
    largest middle term for each s and t, and |q||a - s| bounds the last one.
    """
    tiled = with_tile(points, centers)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            group, tile, r = (batch.column(c).to_numpy() for c in ("_gi", "_tile", "_r"))
            x = batch.column("_vec").flatten().to_numpy(zero_copy_only=False).reshape(len(group), -1)
            order = np.lexsort((tile, group))
            starts = np.flatnonzero(np.diff(group[order], prepend=-1) | np.diff(tile[order], prepend=-1))
            for rows in np.split(order, starts[1:]) if len(order) else ():
                key = int(group[rows[0]]), int(tile[rows[0]])
                around, center = centers[key[0]], centers[key[0]][key[1]]
                beyond = r[rows, None] ** 2 - 2 * (x[rows] - center) @ (around - center).T
                found = np.append(beyond.max(axis=0), r[rows].max())
                most[key] = np.maximum(most.get(key, found), found)
        yield pa.RecordBatch.from_arrays([pa.array([gi for gi, _ in most], pa.int32()), pa.array([t for _, t in most], pa.int32()),
                                          pa.array([v.tolist() for v in most.values()], pa.list_(pa.float64()))], ["_gi", "_tile", "_most"])

    def largest(table: pa.Table) -> pa.Table:
        most = np.array(table.column("_most").to_pylist()).max(axis=0)
        return table.slice(0, 1).set_column(2, "_most", pa.array([most.tolist()], pa.list_(pa.float64())))

    shape = "_gi int, _tile int, _most array<double>"
    facts: dict[int, list] = {}
    for row in tiled.mapInArrow(measured, shape).groupBy("_gi", "_tile").applyInArrow(largest, shape).collect():
        facts.setdefault(row["_gi"], []).append((row["_tile"], row["_most"]))
    known = {gi: (centers[gi][[t for t, _ in rows]], np.array([most for _, most in rows])) for gi, rows in facts.items()}

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, tile, r = (batch.column(c).to_numpy() for c in ("_gi", "_tile", "_r"))
            x = batch.column("_vec").flatten().to_numpy(zero_copy_only=False).reshape(len(group), -1)
            reach = np.zeros(len(group))
            for gi in np.unique(group):
                others, most = known[gi]
                rows = np.flatnonzero(group == gi)
                for some in np.array_split(rows, -(-len(rows) // 1024)):
                    sq, beyond, last = squared_distances(x[some], others), most[:, tile[some]].T, 2 * r[some, None] * most[:, -1]
                    reach[some] = np.sqrt((sq + beyond + last + SLACK * (sq + np.abs(beyond) + last)).max(axis=1))
            yield batch.drop_columns(["_tile", "_r"]).append_column("_r", pa.array(reach))

    return tiled.mapInArrow(bounded, T.StructType([*points.schema, T.StructField("_r", T.DoubleType())]))


@dataclass
class Tiles:
    """Points with ``_tile`` and ``_part`` (a large tile is dealt out to several
    tasks), and each group's tile pairs by falling bound."""

    points: DataFrame
    cached: DataFrame
    parts: dict[tuple[int, int], int]
    pairs: dict[int, TilePairs]


def lay_tiles(points: DataFrame, sizes: dict[int, int]) -> Tiles:
    """Tiles of each group (``_gi``) with the given size; ``cached`` is for the caller to unpersist."""
    centers = draw_centers(points, sizes)
    tiled = with_tile(points, centers).persist(StorageLevel.MEMORY_AND_DISK)
    pairs, parts = {}, {}
    facts: dict[int, list] = {}
    for r in tiled.groupBy("_gi", "_tile").agg(F.count("*").alias("n"), F.max("_r").alias("r")).collect():
        facts.setdefault(r["_gi"], []).append((r["_tile"], r.n, r.r))
        parts[r["_gi"], r["_tile"]] = -(-r.n // TASK_POINTS)
    for gi, tiles in facts.items():
        place, n, radius = (np.array(v) for v in zip(*tiles, strict=True))
        found = tile_pairs(centers[gi][place], radius, n)
        pairs[gi] = TilePairs(place[found.a], place[found.b], found.bound, found.points)
    table = points.sparkSession.createDataFrame([(*key, n) for key, n in parts.items()], "_gi int, _tile int, _parts int")
    dealt = tiled.join(F.broadcast(table), ["_gi", "_tile"]).withColumn("_part", F.pmod(F.xxhash64("_id"), "_parts").cast("int"))
    return Tiles(dealt, tiled, parts, pairs)


def without_shared_tiles(pairs: TilePairs, most: int) -> TilePairs:
    """Up to ``most`` tile pairs of which no two have a tile in common, those with the largest bounds first."""
    used, chosen = set(), []
    for i, (a, b) in enumerate(zip(pairs.a.tolist(), pairs.b.tolist(), strict=True)):
        if len(chosen) == most:
            break
        if a not in used and b not in used:
            used.update((a, b))
            chosen.append(i)
    return pairs.where(np.array(chosen, int))


def _farthest(table: pa.Table) -> pa.Table:
    """The farthest pair among the points of two tiles, or within one."""
    side, ids = table.column("_side").to_numpy(), table.column("_id").to_numpy()
    x = table.column("_vec").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    side, ids, x = side[order], ids[order], x[order]
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if (side == 1).any() else left
    best = (-1.0, 0, 0)
    for some in np.array_split(left, -(-len(left) // 512) or 1):
        if len(some) and len(right):
            sq = squared_distances(x[some], x[right])
            sq[ids[some][:, None] == ids[right]] = -1  # within one tile
            at = np.argwhere(sq == sq.max())
            pairs = np.sort(np.stack([ids[some][at[:, 0]], ids[right][at[:, 1]]], axis=1), axis=1)
            a, b = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))[0]]
            best = min(best, (float(sq.max()), int(a), int(b)), key=lambda p: (-p[0], p[1], p[2]))
    found = best[0] >= 0
    return pa.table({"_gi": table.column("_gi")[:1] if found else pa.array([], pa.int32()), "sq": pa.array([best[0]] if found else [], pa.float64()),
                     "id_a": pa.array([best[1]] if found else [], pa.int64()), "id_b": pa.array([best[2]] if found else [], pa.int64())})


def meet(tiles: Tiles, chosen: dict[int, TilePairs], first_parts: bool = False) -> DataFrame | None:
    """The points of the chosen tile pairs, once for each pair they belong to.

    Adds ``_pair``, ``_side`` and ``_within`` (a tile's part meets itself, with
    side 0 only).  ``first_parts`` takes one part of each tile.
    """
    rows, key = [], 0
    for gi, pairs in chosen.items():
        for a, b in zip(pairs.a.tolist(), pairs.b.tolist(), strict=True):
            for i in range(1 if first_parts else tiles.parts[gi, a]):
                for j in range(i if a == b else 0, 1 if first_parts else tiles.parts[gi, b]):
                    within = (a, i) == (b, j)
                    rows.append((gi, a, i, key, 0, within))
                    if not within:
                        rows.append((gi, b, j, key, 1, within))
                    key += 1
    if not rows:
        return None
    spark = tiles.points.sparkSession
    table = spark.createDataFrame(rows, "_gi int, _tile int, _part int, _pair int, _side int, _within boolean")
    tasks = min(key, max(2 * spark.sparkContext.defaultParallelism, key // 32))
    return tiles.points.join(F.broadcast(table), ["_gi", "_tile", "_part"]).repartition(tasks, "_pair")


def _open(tiles: Tiles, chosen: dict[int, TilePairs]) -> dict[int, tuple]:
    """The farthest pair of each group among the chosen tile pairs."""
    met = meet(tiles, chosen)
    if met is None:
        return {}
    found = met.select("_gi", "_pair", "_side", "_id", "_vec").groupBy("_pair").applyInArrow(
        _farthest, "_gi int, sq double, id_a bigint, id_b bigint")
    best = found.groupBy("_gi").agg(F.min(F.struct((-F.col("sq")).alias("neg"), "id_a", "id_b")).alias("m")).collect()
    return {r["_gi"]: (-r.m.neg, r.m.id_a, r.m.id_b) for r in best}


def farthest_by_tiles(points: DataFrame, sizes: dict[int, int], known: dict[int, tuple]) -> tuple[dict[int, tuple], float]:
    """Farthest pair ``(sq, id_a, id_b)`` of each group (``_gi``), ties to the smallest ids.

    ``sizes`` has the groups' sizes and ``known`` a pair of each.  Also returns
    which share of all pairs had to be compared.
    """
    def better(p: tuple, q: tuple) -> tuple:
        return min(p, q, key=lambda t: (-t[0], t[1], t[2]))

    tiles = lay_tiles(points.select("_gi", "_id", "_vec"), sizes)
    try:
        best, compared = dict(known), 0
        first = 2 * points.sparkSession.sparkContext.defaultParallelism
        for some in (slice(0, first), slice(first, None)):
            chosen = {}
            for gi, p in tiles.pairs.items():
                rest = TilePairs(p.a[some], p.b[some], p.bound[some], p.points[some])
                chosen[gi] = rest.where(rest.bound >= np.sqrt(best[gi][0]))
                compared += int(chosen[gi].points.sum())
            for gi, pair in _open(tiles, chosen).items():
                best[gi] = better(best[gi], pair)
        return best, compared / max(1, sum(n * (n - 1) // 2 for n in sizes.values()))
    finally:
        tiles.cached.unpersist()
