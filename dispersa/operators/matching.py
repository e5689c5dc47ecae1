"""Greedy matching for max-sum dispersion (Hassin, Rubinstein and Tamir).

On an ordered list of points: if k is at least the list length, return it
all in order; otherwise floor(k/2) times take the remaining pair at the
largest distance (ties: earliest first point, then earliest second point),
emit its earlier then its later point and remove both; for odd k then emit the
first remaining point.  The result's pairwise distance sum is at least half
the best possible.

Distributed form.  Before the last pair is chosen at most k-2 points are gone,
so for every point a only its k-1 best *later* partners (by squared distance
desc, then list order) can ever be needed.  Each round is a grouped top-1 over
these candidates minus the removed points, which gives the same picks as the
sequential algorithm.

Small groups find the candidates by comparing all pairs.  Large ones are laid
out in tiles of nearby points (:mod:`dispersa.operators.tiles`), and most pairs
of tiles are never opened: q pairs are picked, and each of the first q-1 takes
away at most two of any 2q-1 pairs that share no point.  So the last pick is at
least as long as the shortest of these.  Such pairs are first looked for among
the outermost points.  A point's partner is one of these, or no farther away than
both points' distances to the middle together.  Where points form clusters, a
tighter bound comes from how far each tile reaches away from the others.  So most
points drop out before they are copied.  The most promising tile pairs of the rest
then give longer pairs, and only tile pairs that can hold one as long are opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa.operators.groups import IndexedPoints, best_rows, group_rows_schema, index_points
from dispersa.operators.kernels import PARTNER_SCHEMA, later_partners_kernel, long_pairs_kernel, vectors
from dispersa.operators.pairs import tile_count
from dispersa.operators.probes import squared_distances
from dispersa.operators.tiles import SLACK, Tiles, draw_centers, lay_tiles, meet, spread_out, with_reach, with_tile, without_shared_tiles

PARTNER_TILE_ROWS = 2048
#: Groups with more points are searched by tiles of nearby points.
TILED_FROM = 10_000
#: Outermost points of a group among which long pairs are looked for first.  Up to 1,000, Spark lets each
#: task drop all others before it shuffles them.
OUTERMOST = 1000
#: Tiles of a group, at most, that are measured as seen from each other.
FACING_TILES = 128


def _partner_candidates(ip: IndexedPoints, big: list[int], id_col: str, vec_col: str, ord_col: str,
                        keep: int) -> DataFrame:
    spark = ip.df.sparkSession
    par = spark.sparkContext.defaultParallelism
    tiles = {gi: tile_count(ip.by_gi[gi].n, par, PARTNER_TILE_ROWS) for gi in big}
    table = spark.createDataFrame(sorted(tiles.items()), "_gi int, _b int")
    base = ip.df.join(F.broadcast(table), "_gi").select(
        "_gi", F.col(id_col).alias("_id"), F.col(ord_col).cast("bigint").alias("_ord"),
        F.col(vec_col).alias("_vec"), "_b",
        F.pmod(F.xxhash64(F.col(id_col)), F.col("_b").cast("bigint")).cast("int").alias("_t"),
    )
    copies = base.select(
        "_gi", "_id", "_ord", "_vec", "_t", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("_u")
    ).select(
        "_gi", F.least("_t", "_u").alias("_ta"), F.greatest("_t", "_u").alias("_tb"),
        F.when(F.col("_u") >= F.col("_t"), F.lit(0)).otherwise(F.lit(1)).alias("_side"),
        "_id", "_ord", "_vec",
    )
    n_pairs = sum(b * (b + 1) // 2 for b in tiles.values())
    if n_pairs > 1:
        # Heavy per-key work on a small shuffle: fix the partition count so
        # adaptive execution does not merge the tile pairs into one task.
        copies = copies.repartition(max(2 * par, min(n_pairs, 20_000)), "_gi", "_ta", "_tb")
    return copies.groupBy("_gi", "_ta", "_tb").applyInArrow(later_partners_kernel(keep), PARTNER_SCHEMA)


def _outermost(away: DataFrame, needed: int) -> tuple[dict[int, tuple], dict[int, float]]:
    """Of each group (``_gi``) the points with the largest ``_r``: the smallest and the largest ``_r`` among
    them, and their vectors.  Also the smallest of ``needed`` long squared distances between them."""
    farthest = Window.partitionBy("_gi").orderBy(F.desc("_r"))
    outermost = away.select("_gi", "_vec", "_r").withColumn("_place", F.row_number().over(farthest)).where(
        F.col("_place") <= OUTERMOST).withColumn("_side", F.lit(0)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rims: dict[int, list] = {}
        for r in outermost.select("_gi", "_r", "_vec").collect():
            rims.setdefault(r["_gi"], []).append((r["_r"], r["_vec"]))
        lengths: dict[int, list] = {}
        for r in outermost.select("_gi", "_side", "_vec").groupBy("_gi").applyInArrow(
                long_pairs_kernel(needed, OUTERMOST), "_gi int, sq double").collect():
            lengths.setdefault(r["_gi"], []).append(r.sq)
    finally:
        outermost.unpersist()
    return ({gi: (min(r for r, _ in rows), max(r for r, _ in rows), np.array([v for _, v in rows])) for gi, rows in rims.items()},
            {gi: min(sq) for gi, sq in lengths.items() if len(sq) >= needed})


def outer_points(points: DataFrame, sizes: dict[int, int], picks: int) -> tuple[DataFrame, dict[int, float]]:
    """The points that can be in one of the first ``picks`` pairs of their group
    (``_gi``), and a squared distance that none of these pairs falls below."""
    drawn = draw_centers(points, sizes)
    middles = {gi: c.mean(axis=0, keepdims=True) for gi, c in drawn.items()}
    few = {gi: spread_out(c, min(FACING_TILES, int(sizes[gi] ** 0.5 / 4) + 1)) for gi, c in drawn.items()}
    rim, floors = _outermost(with_tile(points, middles), 2 * picks - 1)
    reach = with_reach(points, few)
    for gi, sq in _outermost(reach, 2 * picks - 1)[1].items():
        floors[gi] = max(floors.get(gi, 0.0), sq)
    least = {gi: np.sqrt(floors.get(gi, 0.0)) * (1 - SLACK) for gi in sizes}

    def far_reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = np.array([least[gi] for gi in batch.column("_gi").to_pylist()])
            yield batch.filter(pa.array(batch.column("_r").to_numpy() >= needed)).drop_columns(["_r"])

    columns = points.columns

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, r = batch.column("_gi").to_numpy(), batch.column("_r").to_numpy()
            stays = np.zeros(len(group), bool)
            for gi in np.unique(group):
                inner, outer, known = rim[gi]
                rows = np.flatnonzero((group == gi) & (r + outer >= least[gi]))
                stays[rows] = r[rows] + inner >= least[gi]  # with a partner that isn't among the outermost
                rows = rows[~stays[rows]]
                for some in np.array_split(rows, -(-len(rows) // 1024) or 1):
                    if len(some):
                        x = vectors(pa.chunked_array([batch.column("_vec").take(pa.array(some))]))
                        stays[some] = np.sqrt(squared_distances(x, known).max(axis=1)) >= least[gi]
            yield batch.filter(pa.array(stays)).select(columns)

    left = with_tile(reach.mapInArrow(far_reaching, points.schema), middles)
    return left.mapInArrow(reaching, points.schema), floors


def long_partners(tiles: Tiles, keep: int, picks: int, known: dict[int, float] | None = None) -> tuple[DataFrame, float]:
    """Candidates that can be among the first ``picks`` pairs, and which share of all pairs was compared for them.
    ``known`` has squared distances that these pairs don't fall below."""
    needed = 2 * picks - 1
    most = max(needed, 2 * tiles.points.sparkSession.sparkContext.defaultParallelism)
    first = {gi: without_shared_tiles(p, most) for gi, p in tiles.pairs.items()}
    from_each = max(-(-4 * needed // len(p.a)) for p in first.values())
    found = meet(tiles, first, first_parts=True).select("_gi", "_pair", "_side", "_vec").groupBy("_pair").applyInArrow(
        long_pairs_kernel(min(needed, from_each)), "_gi int, sq double")
    lengths: dict[int, list] = {}
    for r in found.collect():
        lengths.setdefault(r["_gi"], []).append(r.sq)
    floors = dict(known or {})
    for gi, sq in lengths.items():
        if len(sq) >= needed:
            floors[gi] = max(floors.get(gi, 0.0), sorted(sq, reverse=True)[needed - 1])
    chosen = {gi: p.where(p.bound >= np.sqrt(floors.get(gi, 0.0))) for gi, p in tiles.pairs.items()}
    met = meet(tiles, chosen).select(
        "_gi", F.col("_pair").alias("_ta"), F.when(F.col("_within"), F.col("_pair")).otherwise(-1).alias("_tb"), "_side", "_id", "_ord", "_vec")
    compared = sum(int(p.points.sum()) for part in (first, chosen) for p in part.values())
    return (met.groupBy("_gi", "_ta", "_tb").applyInArrow(later_partners_kernel(keep, floors), PARTNER_SCHEMA),
            compared / sum(int(p.points.sum()) for p in tiles.pairs.values()))


def _best_partners(found: DataFrame, keep: int) -> DataFrame:
    """Of what all tile pairs found for a point, the ``keep`` best."""
    w = Window.partitionBy("_gi", "a_id").orderBy(F.col("sq").desc(), F.col("b_ord").asc())
    return found.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep).drop("_r")


def greedy_matching_rows(points: DataFrame, k: int, id_col: str = "point_id", vec_col: str = "vec",
                         order_col: str | None = None, group_col: str | None = None,
                         indexed: IndexedPoints | None = None) -> tuple[IndexedPoints, dict]:
    """Run greedy matching; returns the indexed points and ``gi -> [(rank, id)]``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ord_col = order_col or id_col
    ip = indexed or index_points(points, id_col, vec_col, group_col, keep=tuple(c for c in {ord_col} if c != id_col))
    spark = points.sparkSession
    picks: dict[int, list] = {}
    small = [g.gi for g in ip.groups if g.n <= k]
    big = [g.gi for g in ip.groups if g.n > k]
    if small:
        rows = (
            ip.df.where(F.col("_gi").isin(small))
            .select("_gi", F.col(id_col).alias("id"), F.col(ord_col).alias("ord"))
            .collect()
        )
        for gi in small:
            mine = sorted((r["ord"], r["id"]) for r in rows if r["_gi"] == gi)
            picks[gi] = [(i + 1, pid) for i, (_, pid) in enumerate(mine)]
    if not big:
        return ip, picks
    many = {gi: ip.by_gi[gi].n for gi in big if k > 1 and ip.by_gi[gi].n > TILED_FROM}
    few = [gi for gi in big if gi not in many]
    keep, found, held = max(1, k - 1), [], []
    if few:
        found.append(_partner_candidates(ip, few, id_col, vec_col, ord_col, keep))
    if many:
        rows = ip.df if len(many) == len(ip.groups) else ip.df.where(F.col("_gi").isin(list(many)))
        outer, floors = outer_points(rows.select("_gi", F.col(id_col).alias("_id"), F.col(ord_col).cast("bigint").alias("_ord"),
                                                 F.col(vec_col).alias("_vec")), many, k // 2)
        held.append(outer.persist(StorageLevel.MEMORY_AND_DISK))
        tiles = lay_tiles(outer, {r["_gi"]: r["count"] for r in outer.groupBy("_gi").count().collect()})
        held.append(tiles.cached)
        found.append(long_partners(tiles, keep, k // 2, floors)[0])
    cands = _best_partners(reduce(DataFrame.unionByName, found), keep).persist(StorageLevel.MEMORY_AND_DISK)
    removed: dict[int, list] = {gi: [] for gi in big}
    for gi in big:
        picks[gi] = []
    try:
        for _ in range(k // 2):
            live = cands
            gone = [(gi, i) for gi, ids in removed.items() for i in ids]
            if gone:
                rem = F.broadcast(spark.createDataFrame(gone, "_rg int, _x bigint"))
                live = (
                    live.join(rem, (F.col("_gi") == F.col("_rg")) & (F.col("a_id") == F.col("_x")), "left_anti")
                    .join(rem, (F.col("_gi") == F.col("_rg")) & (F.col("b_id") == F.col("_x")), "left_anti")
                )
            for gi, p in best_rows(live, "sq", ["a_ord", "b_ord"]).items():
                rank = len(picks[gi])
                picks[gi].append((rank + 1, p["a_id"]))
                picks[gi].append((rank + 2, p["b_id"]))
                removed[gi].extend([p["a_id"], p["b_id"]])
        if k % 2 == 1:
            gone = [(gi, i) for gi, ids in removed.items() for i in ids]
            rest = ip.df.where(F.col("_gi").isin(big))
            if gone:
                rem = F.broadcast(spark.createDataFrame(gone, "_rg int, _x bigint"))
                rest = rest.join(rem, (F.col("_gi") == F.col("_rg")) & (F.col(id_col) == F.col("_x")), "left_anti")
            first = rest.groupBy("_gi").agg(
                F.min(F.struct(F.col(ord_col).alias("o"), F.col(id_col).alias("i"))).alias("f")
            ).collect()
            for row in first:
                gi = row["_gi"]
                picks[gi].append((len(picks[gi]) + 1, row["f"]["i"]))
    finally:
        for table in (cands, *held):
            table.unpersist()
    return ip, picks


def picks_to_df(ip: IndexedPoints, picks: dict, id_col: str) -> DataFrame:
    schema = group_rows_schema(ip, [T.StructField("rank", T.IntegerType()), T.StructField(id_col, T.LongType())])
    rows = []
    for g in ip.groups:
        for rank, pid in picks.get(g.gi, []):
            rows.append(((g.value,) if ip.group_col else ()) + (rank, pid))
    return ip.df.sparkSession.createDataFrame(rows, schema)


def greedy_matching(points: DataFrame, k: int, id_col: str = "point_id", vec_col: str = "vec",
                    order_col: str | None = None, group_col: str | None = None) -> DataFrame:
    """``[group,] rank, <id_col>``: k spread-out points per group by greedy
    matching, list order = ``order_col`` (default the id)."""
    ip, picks = greedy_matching_rows(points, k, id_col, vec_col, order_col, group_col)
    return picks_to_df(ip, picks, id_col)
