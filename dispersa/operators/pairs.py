"""All-pairs distance work as a tiled equi-join.

Points are hashed into ``B`` tiles; every unordered pair of tiles
``(ta <= tb)`` becomes one join key.  A point in tile ``t`` is copied to the
keys ``(t, u)`` for ``u >= t`` on the left side and ``(v, t)`` for ``v <= t`` on
the right side, so each unordered pair of points meets under exactly one key.
The pairs are reduced in the same stage, so they are never shuffled; only the
``B``-fold copies of the points are.  The number of tiles grows with the group
size, which also splits a large group over many tasks.

:func:`self_pairs` joins single points, with each pair as a row.  :func:`tile_meetings`
joins whole tiles, which can then be much larger: far fewer copies are shuffled,
and NumPy compares the points of two tiles block by block.

The cost stays O(n^2 d): for large inputs use the sampled, k-center or coreset
operators instead.
"""

from __future__ import annotations

import bisect
import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.functions.vectors import sq_dist
from dispersa.operators.groups import IndexedPoints, index_points
from dispersa.operators.kernels import blocks, distance_bins, sum_of_distances
from dispersa.operators.ordering import with_sequence
from dispersa.operators.probes import squared_distances
from dispersa.session import reliable_checkpoint

TILE_ROWS = 4096
#: Coordinates in a tile that travels as one row (8 MB).
TILE_COORDINATES = 1 << 20


def tile_count(n: int, parallelism: int, tile_rows: int = TILE_ROWS) -> int:
    """Tiles for ``n`` points: enough to cap a tile at ``tile_rows`` rows and
    to give about ``parallelism`` tile pairs, never more than needed."""
    if n <= 512:
        return 1
    by_size = math.ceil(n / tile_rows)
    by_tasks = math.ceil(math.sqrt(6 * parallelism))
    return max(1, min(max(by_size, by_tasks), math.ceil(n / 64)))


def tile_plan(ip: IndexedPoints, parallelism: int, tile_rows: int = TILE_ROWS) -> dict[int, int]:
    """Tile count per group index."""
    return {g.gi: tile_count(g.n, parallelism, tile_rows) for g in ip.groups}


def with_tiles(df: DataFrame, tiles: dict[int, int]) -> DataFrame:
    """Attach ``_b``, the tile count of the row's group (``_gi``)."""
    values = set(tiles.values())
    if len(values) <= 1:
        return df.withColumn("_b", F.lit(values.pop() if values else 1))
    table = df.sparkSession.createDataFrame(sorted(tiles.items()), "_gi int, _b int")
    return df.join(F.broadcast(table), "_gi")


def tile_pair_partitions(df: DataFrame, tiles: dict[int, int]) -> int:
    """Shuffle partitions for the tile pairs: one per pair, at least twice the
    default parallelism."""
    pairs_ = sum(b * (b + 1) // 2 for b in tiles.values())
    return max(2 * df.sparkSession.sparkContext.defaultParallelism, min(pairs_, 20_000))


def self_pairs(df: DataFrame, id_col: str, vec_col: str, dim: int, tiles: dict[int, int]) -> DataFrame:
    """Every unordered pair of rows within the same ``_gi``: columns
    ``_gi, id_a, id_b, sq`` with ``id_a < id_b``.

    ``df`` must have ``_gi``, ``id_col`` and ``vec_col``; ids must be unique
    within a group.
    """
    base = with_tiles(df.select("_gi", F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec")), tiles)
    base = base.withColumn("_t", F.pmod(F.xxhash64("_id"), F.col("_b").cast("bigint")).cast("int"))
    # Coordinates travel as plain double columns: joined rows stay fixed-width
    # and the distance is compiled arithmetic on columns.
    xs = [F.col("_vec")[i].alias(f"x{i}") for i in range(dim)]
    left = base.select(
        F.col("_gi").alias("gl"), F.col("_t").alias("tl"),
        F.explode(F.sequence(F.col("_t"), F.col("_b") - 1)).alias("ul"),
        F.col("_id").alias("ia"), *[x.alias(f"a{i}") for i, x in enumerate(xs)],
    )
    right = base.select(
        F.col("_gi").alias("gr"), F.col("_t").alias("ur"),
        F.explode(F.sequence(F.lit(0), F.col("_t"))).alias("tr"),
        F.col("_id").alias("ib"), *[x.alias(f"b{i}") for i, x in enumerate(xs)],
    )
    # The shuffled points are small but the join is heavy: fix the partition
    # count (adaptive execution does not merge an explicit repartition), so
    # tile pairs spread over all cores.
    if sum(b * (b + 1) // 2 for b in tiles.values()) > 1:
        parts = tile_pair_partitions(df, tiles)
        left = left.repartition(parts, "gl", "tl", "ul")
        right = right.repartition(parts, "gr", "tr", "ur")
    joined = left.join(
        right,
        (F.col("gl") == F.col("gr")) & (F.col("tl") == F.col("tr")) & (F.col("ul") == F.col("ur")),
    ).where((F.col("tl") < F.col("ur")) | (F.col("ia") < F.col("ib")))
    terms = " + ".join(f"((a{i} - b{i}) * (a{i} - b{i}))" for i in range(dim)) if dim else "CAST(0.0 AS DOUBLE)"
    return joined.select(
        F.col("gl").alias("_gi"),
        F.least("ia", "ib").alias("id_a"),
        F.greatest("ia", "ib").alias("id_b"),
        F.expr(terms).alias("sq"),
    )


def _parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def tile_meetings(ip: IndexedPoints, id_col: str, vec_col: str) -> DataFrame:
    """One row for every unordered pair of tiles of a group, and for each tile
    with itself: ``_gi``, the points of one as ``ids_a, xs_a`` (coordinates
    one after the other) and of the other as ``ids_b, xs_b``, null for itself."""
    tiles = tile_plan(ip, _parallelism(ip.df), max(1, TILE_COORDINATES // max(1, ip.dim)))
    base = with_tiles(ip.df.select("_gi", F.col(id_col).cast("bigint").alias("_id"), F.col(vec_col).alias("_vec")), tiles)
    base = base.withColumn("_t", F.pmod(F.xxhash64("_id"), F.col("_b").cast("bigint")).cast("int"))
    whole = base.groupBy("_gi", "_b", "_t").agg(F.collect_list(F.struct("_id", "_vec")).alias("_rows")).select(
        "_gi", "_b", "_t", F.col("_rows._id").alias("ids"), F.flatten("_rows._vec").alias("xs"))
    copies = whole.select("_gi", "ids", "xs", "_t", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("_u")).select(
        F.struct("_gi", F.least("_t", "_u").alias("_ta"), F.greatest("_t", "_u").alias("_tb")).alias("_meeting"),
        (F.col("_u") < F.col("_t")).alias("_second"), "ids", "xs")
    met = copies.repartition(tile_pair_partitions(ip.df, tiles), "_meeting").groupBy("_meeting")
    side = {s: F.first(F.when(F.col("_second") == F.lit(s == "b"), F.struct("ids", "xs")), ignorenulls=True).alias(s) for s in "ab"}
    return met.agg(*side.values()).select("_meeting._gi", F.col("a.ids").alias("ids_a"), F.col("a.xs").alias("xs_a"),
                                          F.col("b.ids").alias("ids_b"), F.col("b.xs").alias("xs_b"))


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Group, ids and matrix of one tile, and ids and matrix of the other (None for a tile with itself)."""
    for batch in batches:
        for i in range(batch.num_rows):
            gi, ids_a, xs_a, ids_b, xs_b = (c[i] for c in batch.columns)
            sides = [(ids.values.to_numpy(), xs.values.to_numpy().reshape(len(ids), -1)) if ids.is_valid else (None, None)
                     for ids, xs in ((ids_a, xs_a), (ids_b, xs_b))]
            yield gi.as_py(), *sides[0], *sides[1]


def pairwise_distances(points: DataFrame, id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
    """``id_a, id_b, dist`` for every unordered pair with ``id_a < id_b``.

    n rows give n(n-1)/2 output rows; identical vectors pair at 0.0.
    """
    ip = index_points(points, id_col, vec_col)
    if ip.dim is None:
        return points.sparkSession.createDataFrame([], "id_a bigint, id_b bigint, dist double")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids_a, x, ids_b, y in _met(batches):
            ids, others = (ids_a, x) if y is None else (ids_b, y)
            for some, met in blocks(len(x), None if y is None else len(y)):
                p, q = np.broadcast_arrays(ids_a[some, None], ids[met])
                dist = np.sqrt(squared_distances(x[some], others[met]))
                once = np.triu_indices(len(dist), 1) if y is None and some == met else ...
                p, q, dist = (c[once].ravel() for c in (p, q, dist))
                yield pa.RecordBatch.from_arrays([*map(pa.array, (np.minimum(p, q), np.maximum(p, q), dist))], ["id_a", "id_b", "dist"])

    return tile_meetings(ip, id_col, vec_col).mapInArrow(listed, "id_a bigint, id_b bigint, dist double")


def pairwise_distance_histogram(points: DataFrame, id_col: str = "point_id", vec_col: str = "vec",
                                width: float = 1.0) -> DataFrame:
    """``bin, n_pairs`` with bin = floor(dist / width) over all unordered pairs."""
    ip = index_points(points, id_col, vec_col)
    if ip.dim is None:
        return points.sparkSession.createDataFrame([], "bin bigint, n_pairs bigint")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, x, _, y in _met(batches):
            yield pa.RecordBatch.from_arrays([*map(pa.array, distance_bins(x, y, width))], ["bin", "n"])

    bins = tile_meetings(ip, id_col, vec_col).mapInArrow(counted, "bin bigint, n bigint")
    return bins.groupBy("bin").agg(F.sum("n").alias("n_pairs"))


def mean_pairwise_distance(points: DataFrame, id_col: str = "point_id", vec_col: str = "vec",
                           group_col: str | None = None) -> DataFrame:
    """``n_points, mean_dist, shrunk_mean_dist`` (optionally per group).

    ``mean_dist`` = sum of pair distances / (n(n-1)/2); ``shrunk_mean_dist`` =
    the same sum / ((n^2-1)/2) = mean_dist * n/(n+1), the score that divides by
    (n^2-1)/2 instead of the pair count.  Both are null below two points.
    """
    ip = index_points(points, id_col, vec_col, group_col)
    spark = points.sparkSession
    if ip.dim is None:
        if group_col:
            return spark.createDataFrame([], f"`{group_col}` string, n_points bigint, mean_dist double, "
                                             "shrunk_mean_dist double")
        return spark.createDataFrame([(0, None, None)], "n_points bigint, mean_dist double, shrunk_mean_dist double")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gi, _, x, _, y in _met(batches):
            yield pa.RecordBatch.from_arrays([pa.array([gi], pa.int32()), pa.array([sum_of_distances(x, y)])], ["_gi", "part"])

    parts = tile_meetings(ip, id_col, vec_col).mapInArrow(summed, "_gi int, part double")
    sums = parts.groupBy("_gi").agg(F.sum("part").alias("_sum"))
    sizes = spark.createDataFrame(
        [(g.gi, g.value, g.n) for g in ip.groups],
        f"_gi int, _gv {ip.group_type.simpleString() if ip.group_type else 'int'}, n_points bigint",
    )
    out = sizes.join(F.broadcast(sums), "_gi", "left")
    n = F.col("n_points").cast("double")
    total = F.coalesce(F.col("_sum"), F.lit(0.0))
    mean = F.when(F.col("n_points") >= 2, total / (n * (n - 1) / 2))
    shrunk = F.when(F.col("n_points") >= 2, total / ((n * n - 1) / 2))
    cols = [F.col("_gv").alias(group_col)] if group_col else []
    return out.select(*cols, "n_points", mean.alias("mean_dist"), shrunk.alias("shrunk_mean_dist"))


def approx_mean_pairwise_distance(points: DataFrame, id_col: str = "point_id", vec_col: str = "vec",
                                  seed: int = 1237327, sample_pairs: int = 400_000) -> DataFrame:
    """``n_points, mean_dist_est``: mean distance over all unordered pairs,
    estimated from random pairs.

    Rows get positions 1..n in a seeded hash order (a random permutation).
    For each of R different random shifts s (1 <= s < n) the point at position
    i is paired with the one at position i + s (mod n), giving n random pairs
    per shift through an equi-join on unique positions, so there is no skew.
    R is chosen for about ``sample_pairs`` pairs, or all there are.
    """
    ip = index_points(points, id_col, vec_col)
    spark = points.sparkSession
    n = ip.n_total
    if n < 2 or ip.dim is None:
        return spark.createDataFrame([(n, None)], "n_points bigint, mean_dist_est double")
    rounds = max(1, math.ceil(sample_pairs / n))
    shifts = random.Random(seed).sample(range(1, n), min(rounds, n - 1))
    ranked = with_sequence(
        ip.df.select(F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec"),
                     F.xxhash64(F.lit(seed), F.col(id_col)).alias("_h")),
        [F.col("_h"), F.col("_id")], "_pos",
    )
    left = ranked.select(F.col("_pos").alias("pos_a"), F.col("_vec").alias("va"))
    shifted = ranked.select(
        F.explode(F.lit(shifts).cast("array<bigint>")).alias("_s"), "_pos", F.col("_vec").alias("vb")
    ).select(
        (F.pmod(F.col("_pos") - 1 - F.col("_s"), F.lit(n)) + 1).alias("pos_a"), "vb"
    )
    pairs = left.join(shifted, "pos_a")
    est = pairs.agg(F.avg(F.sqrt(sq_dist("va", "vb", ip.dim))).alias("mean_dist_est"))
    return est.select(F.lit(n).cast("bigint").alias("n_points"), "mean_dist_est")


def distance_to_next(points: DataFrame, id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
    """``<id_col>, next_id, sq_dist, dist``: each point against the point with
    the next higher id (no row for the largest id).

    The points are sorted once.  Each task compares its rows with the ones that
    follow them, and the last one with the first row of a later task; those
    first rows are all that tasks learn of each other.
    """
    ip = index_points(points, id_col, vec_col)
    if ip.n_total < 2:
        return points.sparkSession.createDataFrame([], f"{id_col} bigint, next_id bigint, sq_dist double, dist double")
    ordered = reliable_checkpoint(ip.df.select(F.col(id_col).cast("bigint").alias("_id"), F.col(vec_col).alias("_vec")).orderBy("_id"))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.slice(0, 1)
                return

    firsts = sorted((r["_id"], r["_vec"]) for r in ordered.mapInArrow(first, ordered.schema).collect())  # a row for each task

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("_vec").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)

    def compared(ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
        """Each row with the one after it."""
        sq = np.zeros(len(ids) - 1)
        for c in range(x.shape[1]):
            sq += (x[:-1, c] - x[1:, c]) ** 2
        return pa.RecordBatch.from_arrays([pa.array(ids[:-1]), pa.array(ids[1:]), pa.array(sq), pa.array(np.sqrt(sq))],
                                          ["_id", "next_id", "sq_dist", "dist"])

    def following(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows:
                ids, x = batch.column("_id").to_numpy(), matrix(batch)
                if last is not None:
                    ids, x = np.append(last[0], ids), np.vstack([last[1], x])
                yield compared(ids, x)
                last = ids[-1:], x[-1:]
        if last is not None and (at := bisect.bisect_right(firsts, last[0][0], key=lambda f: f[0])) < len(firsts):
            yield compared(np.append(last[0], firsts[at][0]), np.vstack([last[1], firsts[at][1]]))

    return ordered.mapInArrow(following, "_id bigint, next_id bigint, sq_dist double, dist double").withColumnRenamed("_id", id_col)
