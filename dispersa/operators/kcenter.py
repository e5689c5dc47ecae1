"""Farthest-first traversal (Gonzalez k-center) as distributed rounds.

Center 1 of each group is its lowest-id point.  Each round lowers every
point's squared distance to its nearest chosen center (``min_sq``) against
the centers added since the last materialization, then a grouped top-1
aggregate picks the point with the largest ``min_sq`` (ties to the lowest id).
Only the winning row of each group reaches the driver; the next round's
centers travel back as a broadcast table keyed by group.  Chosen points stay
eligible at distance 0, and a group stops after k centers or once its largest
distance is 0.

Groups that surely fit in a task (``TASK_VALUES``) are traversed whole instead,
all of them in one job, so any number of blocks takes a single pass.  Beyond
that size a group is a key of the aggregation, not a task: one holding a third
of the rows is still reduced by partial aggregation across all partitions.

Rounds run eagerly (k + 1 small jobs).  ``min_sq`` is
materialized every ``refresh_every`` rounds (persisted, and written to the
checkpoint folder every ``checkpoint_every`` materializations), so each round
evaluates at most ``refresh_every`` distances per point and the lineage stays
short.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa.functions.vectors import prefer_unrolled, sq_dist_hof_sql, sq_dist_sql
from dispersa.operators.groups import IndexedPoints, best_rows, group_rows_schema, index_points
from dispersa.operators.kernels import vectors
from dispersa.operators.probes import collect_probes, per_probe, squared_distances
from dispersa.session import reliable_checkpoint


#: Coordinates (points x dimensions) of a group that one task may traverse alone: 32 MB.
TASK_VALUES = 4_000_000


@dataclass
class Center:
    rank: int
    id: int
    vec: list
    pick_dist: float | None
    radius_after: float | None = None


@dataclass
class TraversalResult:
    points: IndexedPoints
    centers: dict  # gi -> list[Center]

    def to_df(self, id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
        """``[group,] rank, <id_col>, <vec_col>, pick_dist, radius_after``."""
        ip = self.points
        schema = group_rows_schema(ip, [
            T.StructField("rank", T.IntegerType()),
            T.StructField(id_col, T.LongType()),
            T.StructField(vec_col, T.ArrayType(T.DoubleType())),
            T.StructField("pick_dist", T.DoubleType()),
            T.StructField("radius_after", T.DoubleType()),
        ])
        rows = []
        for g in ip.groups:
            for c in self.centers.get(g.gi, []):
                head = (g.value,) if ip.group_col else ()
                rows.append(head + (c.rank, c.id, [float(x) for x in c.vec], c.pick_dist, c.radius_after))
        return ip.df.sparkSession.createDataFrame(rows, schema)


def _traversal_kernel(k: int) -> Callable[[pa.Table], pa.Table]:
    """An ``applyInArrow`` function: up to ``k`` farthest-first centers of one whole group."""
    def centers(table: pa.Table) -> pa.Table:
        ids, x = table.column("_id").to_numpy(), vectors(table.column("_vec"))
        order = np.lexsort((*x.T[::-1], ids))
        ids, x = ids[order], np.asfortranarray(x[order])
        near, at, picked, radius = np.full(len(ids), np.inf), 0, [], []
        while True:
            picked.append(at)
            near = np.minimum(near, squared_distances(x, x[at:at + 1])[:, 0])
            at = int(near.argmax())  # ids ascend, so ties go to the lowest
            radius.append(float(np.sqrt(near[at])))
            if len(picked) == k or near[at] == 0:
                break
        return pa.table({"_gi": pa.array([table.column("_gi")[0].as_py()] * len(picked), pa.int32()),
                         "rank": pa.array(range(1, len(picked) + 1), pa.int32()), "_id": pa.array(ids[picked], pa.int64()),
                         "_vec": pa.array(x[picked].tolist(), pa.list_(pa.float64())),
                         "pick_dist": pa.array([None, *radius[:-1]], pa.float64()), "radius_after": pa.array(radius, pa.float64())})

    return centers


def _split_by_size(ip: IndexedPoints) -> tuple[list[int], list[int]]:
    """Groups that one task can hold, and larger ones."""
    small = [g.gi for g in ip.groups if g.n * max(1, ip.dim or 0) <= TASK_VALUES and ip.dim]
    return small, sorted({g.gi for g in ip.groups}.difference(small))


def _traversed_whole(ip: IndexedPoints, large: list[int], k: int, id_col: str, vec_col: str) -> DataFrame:
    """``_gi, rank, _id, _vec, pick_dist, radius_after`` of every group but the large ones."""
    rows = ip.df.where(~F.col("_gi").isin(large)) if large else ip.df
    rows = rows.select("_gi", F.col(id_col).cast("bigint").alias("_id"), F.col(vec_col).alias("_vec"))
    tasks = min(len(ip.groups), max(2 * rows.sparkSession.sparkContext.defaultParallelism, ip.n_total * ip.dim // TASK_VALUES))
    return rows.repartition(tasks, "_gi").groupBy("_gi").applyInArrow(
        _traversal_kernel(k), "_gi int, rank int, _id bigint, _vec array<double>, pick_dist double, radius_after double")


def center_table(points: DataFrame, k: int, id_col: str = "point_id", vec_col: str = "vec", group_col: str | None = None,
                 indexed: IndexedPoints | None = None) -> DataFrame:
    """``_gi, rank, <id_col>, <vec_col>``: each group's farthest-first centers as a
    table, lazily; ``_gi`` numbers the groups in ascending order.

    Centers reach the driver only for groups too large for a task.
    """
    ip = indexed or index_points(points, id_col, vec_col, group_col, first=False)
    small, large = _split_by_size(ip)
    found = []
    if small:
        found.append(_traversed_whole(ip, large, k, id_col, vec_col).select("_gi", "rank", F.col("_id").alias(id_col), F.col("_vec").alias(vec_col)))
    if large or not small:
        rest = ip.df.where(F.col("_gi").isin(large)).withColumnRenamed("_gi", "_group")
        found.append(farthest_first(rest, k, id_col, vec_col, "_group").to_df(id_col, vec_col).select(
            F.col("_group").alias("_gi"), "rank", id_col, vec_col))
    return reduce(DataFrame.unionByName, found)


def _pending_table(spark, live: list[int], pending: list[dict]) -> DataFrame:
    fields = [T.StructField("_gi", T.IntegerType())] + [
        T.StructField(f"_c{j}", T.ArrayType(T.DoubleType()), True) for j in range(len(pending))
    ]
    rows = [tuple([gi] + [step.get(gi) for step in pending]) for gi in live]
    return spark.createDataFrame(rows, T.StructType(fields))


def _centers_literal(step: dict, n_groups: int) -> str:
    """SQL array literal of one step's centers, indexed by ``_gi`` (nulls for
    groups without a new center)."""
    items = []
    for gi in range(n_groups):
        v = step.get(gi)
        items.append("CAST(NULL AS array<double>)" if v is None else
                     "array(" + ", ".join(repr(float(x)) + "D" for x in v) + ")")
    return "array(" + ", ".join(items) + ")"


def _lowered(base: DataFrame, spark, live: list[int], pending: list[dict], dim: int,
             literal_groups: int, n_groups: int, unroll: bool) -> DataFrame:
    """``base`` restricted to live groups, with ``_m`` lowered against the
    pending centers.

    Up to ``literal_groups`` groups each step's centers are one array literal
    indexed by ``_gi``; beyond that they are broadcast as a table keyed by
    ``_gi``.
    """
    rows = base if len(live) == n_groups else base.where(F.col("_gi").isin(live))
    steps = [step for step in pending if step]
    if not steps:
        return rows.select("_gi", "_id", "_vec", "_m")
    if n_groups <= literal_groups:
        cols = [F.expr(f"element_at({_centers_literal(step, n_groups)}, _gi + 1)").alias(f"_c{j}")
                for j, step in enumerate(steps)]
        cur = rows.select("_gi", "_id", "_vec", "_m", *cols)
    else:
        table = _pending_table(spark, live, steps)
        cur = rows.join(F.broadcast(table), "_gi")
    terms = [sq_dist_sql("_vec", f"_c{j}", dim) if unroll else sq_dist_hof_sql("_vec", f"_c{j}")
             for j in range(len(steps))]
    nearest = F.expr("least(_m, " + ", ".join(terms) + ")")
    return cur.select("_gi", "_id", "_vec", nearest.alias("_m"))


def farthest_first(points: DataFrame, k: int, id_col: str = "point_id", vec_col: str = "vec",
                   group_col: str | None = None, final_radius: bool = False,
                   refresh_every: int = 4, checkpoint_every: int = 4,
                   indexed: IndexedPoints | None = None, literal_groups: int = 32) -> TraversalResult:
    """Run farthest-first traversal for up to ``k`` centers per group.

    With ``final_radius`` one more round measures the covering radius after
    the last center (``radius_after`` of every center is filled in either way
    except the last one, which needs that extra round).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ip = indexed or index_points(points, id_col, vec_col, group_col)
    spark = points.sparkSession
    dim = ip.dim
    centers: dict[int, list[Center]] = {}
    status: dict[int, str] = {}
    small, large = _split_by_size(ip)
    if small:
        for r in _traversed_whole(ip, large, k, id_col, vec_col).orderBy("_gi", "rank").collect():
            known = final_radius or r["rank"] < k
            centers.setdefault(r["_gi"], []).append(
                Center(r["rank"], r["_id"], r["_vec"], r["pick_dist"], r["radius_after"] if known else None))
    if not large:
        return TraversalResult(ip, centers)
    for g in (ip.by_gi[gi] for gi in large):
        centers[g.gi] = [Center(1, g.first_id, g.first_vec, None)]
        status[g.gi] = "active" if k > 1 else ("final" if final_radius else "done")
    pending: list[dict] = [{gi: [float(x) for x in ip.by_gi[gi].first_vec] for gi in large}]

    base = ip.df.select("_gi", F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec"),
                        F.lit(None).cast("double").alias("_m"))
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    materialized = 0
    try:
        while True:
            live = [gi for gi, s in status.items() if s in ("active", "final")]
            if not live:
                break
            cur = _lowered(base, spark, live, pending, dim, literal_groups, len(ip.groups),
                           prefer_unrolled(ip.n_total, dim, refresh_every))
            refresh = len(pending) >= refresh_every
            if refresh:
                materialized += 1
                if materialized % checkpoint_every == 0:
                    cur = reliable_checkpoint(cur)
                else:
                    cur = cur.persist(StorageLevel.MEMORY_AND_DISK)
            step: dict = {}
            for gi, b in best_rows(cur, "_m", ["_id"]).items():
                m = b["_m"]
                r = math.sqrt(m)
                cs = centers[gi]
                cs[-1].radius_after = r
                if status[gi] == "active" and m > 0.0:
                    cs.append(Center(len(cs) + 1, b["_id"], list(b["_vec"]), r))
                    step[gi] = [float(x) for x in b["_vec"]]
                    if len(cs) >= k:
                        status[gi] = "final" if final_radius else "done"
                else:
                    status[gi] = "done"
            if refresh:
                base.unpersist()
                base = cur
                pending = []
            pending.append(step)
    finally:
        base.unpersist()
    return TraversalResult(ip, centers)


def kcenter(points: DataFrame, k: int, id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
    """``rank, <id_col>, <vec_col>``: farthest-first centers over the whole table.

    Raises ``ValueError`` when ``k`` exceeds the row count or ``k < 1``.
    """
    ip = index_points(points, id_col, vec_col)
    if k < 1 or k > ip.n_total:
        raise ValueError(f"k={k} must be between 1 and the number of points ({ip.n_total})")
    res = farthest_first(points, k, id_col, vec_col, indexed=ip)
    return res.to_df(id_col, vec_col).select("rank", id_col, vec_col)


def assign_to_centers(points: DataFrame, centers: list[Center], id_col: str = "point_id",
                      vec_col: str = "vec", dim: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``<id_col>, center_rank, center_id, dist`` (+ ``keep`` columns) for every point."""
    if dim is None:
        dim = len(centers[0].vec)
    ids = F.array(*[F.lit(c.id).cast("bigint") for c in centers])
    near = F.array_min(per_probe([(rank, c.vec) for rank, c in enumerate(centers, 1)], vec_col, dim))
    return points.select(F.col(id_col), *[F.col(c) for c in keep], near.alias("_n")).select(
        id_col, *keep,
        F.col("_n.p").cast("int").alias("center_rank"),
        F.element_at(ids, F.col("_n.p").cast("int")).alias("center_id"),
        F.sqrt("_n.sq").alias("dist"),
    )


def _whole_table_centers(points: DataFrame, k: int, id_col: str, vec_col: str,
                         final_radius: bool = False) -> tuple[IndexedPoints, list[Center]]:
    ip = index_points(points, id_col, vec_col)
    if k < 1 or k > ip.n_total:
        raise ValueError(f"k={k} must be between 1 and the number of points ({ip.n_total})")
    res = farthest_first(points, k, id_col, vec_col, final_radius=final_radius, indexed=ip)
    return ip, res.centers[0]


def kcenter_assignment(points: DataFrame, k: int, id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
    """``<id_col>, center_id, dist``: each point's nearest center (ties to the
    lower rank); centers are assigned to themselves at 0.0."""
    ip, cs = _whole_table_centers(points, k, id_col, vec_col)
    return assign_to_centers(points, cs, id_col, vec_col, ip.dim).select(id_col, "center_id", "dist")


def kcenter_radius(points: DataFrame, k: int, id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
    """``k, radius``: largest distance from any point to its nearest center."""
    ip, cs = _whole_table_centers(points, k, id_col, vec_col, final_radius=True)
    return points.sparkSession.createDataFrame([(k, cs[-1].radius_after)], "k int, radius double")


def kcenter_radius_curve(points: DataFrame, k: int, id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
    """``rank, <id_col>, radius_after``: covering radius after each pick."""
    ip, cs = _whole_table_centers(points, k, id_col, vec_col, final_radius=True)
    return points.sparkSession.createDataFrame(
        [(c.rank, c.id, c.radius_after) for c in cs], f"rank int, {id_col} bigint, radius_after double"
    )


def kcenter_picks(points: DataFrame, k: int, id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
    """``rank, <id_col>, pick_dist``: each center's distance to the nearest
    earlier center (null for rank 1); it never increases with rank."""
    ip, cs = _whole_table_centers(points, k, id_col, vec_col)
    return points.sparkSession.createDataFrame(
        [(c.rank, c.id, c.pick_dist) for c in cs], f"rank int, {id_col} bigint, pick_dist double"
    )


def kcenter_cluster_stats(points: DataFrame, k: int, id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
    """``rank, center_id, n_points, radius, mean_dist`` per k-center cluster."""
    ip, cs = _whole_table_centers(points, k, id_col, vec_col)
    assigned = assign_to_centers(points, cs, id_col, vec_col, ip.dim)
    stats = assigned.groupBy(F.col("center_rank").alias("rank"), "center_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.max("dist").alias("radius"), F.avg("dist").alias("mean_dist")
    )
    return stats.select("rank", "center_id", "n_points", "radius", "mean_dist")


def center_label_mix(points: DataFrame, k: int, label_col: str, id_col: str = "point_id",
                     vec_col: str = "vec") -> DataFrame:
    """``center_id, <label_col>, n``: class counts within each k-center cluster."""
    ip, cs = _whole_table_centers(points, k, id_col, vec_col)
    assigned = assign_to_centers(points, cs, id_col, vec_col, ip.dim, keep=(label_col,))
    return assigned.groupBy("center_id", label_col).agg(F.count(F.lit(1)).alias("n"))


def add_sites(points: DataFrame, sites: DataFrame, k: int, id_col: str = "point_id", vec_col: str = "vec",
              site_id: str = "probe_id", site_vec: str = "vec") -> DataFrame:
    """Extend a network of sites by up to ``k`` points, each the one farthest
    from its nearest site so far (ties to the lowest id).

    Returns ``rank, <id_col>, radius_after`` (largest distance left once it is
    added) and ``n_served`` (points nearest to it in the end; ties go to
    existing sites, then to lower ranks).  Stops early once every point is a site.
    """
    known = collect_probes(sites, site_id, site_vec)
    if k < 1 or not known:
        raise ValueError("k must be at least 1, and there must be a site to start from")
    dim = len(known[0][1])
    base = reliable_checkpoint(points.select(
        F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec"), F.array_min(per_probe(known, vec_col, dim))["sq"].alias("_old")))
    added: list[Center] = []
    while True:
        terms = ["_old", *(sq_dist_sql("_vec", c.vec, dim) for c in added)]
        left = base.select("_id", "_vec", F.expr(f"least({', '.join(terms)})" if added else "_old").alias("_m"))
        far = left.orderBy(F.desc("_m"), "_id").first()
        if added:
            added[-1].radius_after = math.sqrt(far["_m"])
        if far is None or far["_m"] == 0.0 or len(added) == k:
            break
        added.append(Center(len(added) + 1, far["_id"], list(far["_vec"]), math.sqrt(far["_m"])))
    spark = points.sparkSession
    rows = spark.createDataFrame([(c.rank, c.id, c.radius_after) for c in added],
                                 f"rank int, `{id_col}` bigint, radius_after double")
    if not added:
        return rows.withColumn("n_served", F.lit(0).cast("bigint"))
    new = F.array_min(per_probe([(c.rank, c.vec) for c in added], "_vec", dim))
    served = base.select("_old", new.alias("new")).where("new.sq < _old").groupBy(
        F.col("new.p").cast("int").alias("rank")).agg(F.count("*").alias("n"))
    return rows.join(F.broadcast(served), "rank", "left").select(
        "rank", id_col, "radius_after", F.coalesce("n", F.lit(0)).alias("n_served"))
