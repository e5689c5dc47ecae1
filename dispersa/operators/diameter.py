"""Exact and approximate diameter (largest pairwise distance) of point sets.

Exact diameter with pivot pruning, per group or over the whole table:

1. one aggregation gives each group's size and lowest-id point p0;
2. pass B finds p1, the point farthest from p0 (ties to the lowest id), the
   radius R0 = d(p0, p1) and the bounding box;
3. pass C finds p2, the point farthest from p1, R1 = d(p1, p2) and Rc, the
   largest distance to the box center c.  D0 = max(R0, R1) is a distance
   between two actual points, so D >= D0;
4. for any pivot q with radius Rq, d(a, b) <= d(a, q) + Rq, so a point can end
   a pair longer than D0 only if d(a, q) + Rq >= D0 for every pivot.  Only
   those candidates (with a relative slack for rounding) are paired;
5. a few candidates all meet through the tiled equi-join of
   :mod:`dispersa.operators.pairs`.  Many are put into tiles of nearby points,
   and only tile pairs that can hold a longer pair are opened
   (:mod:`dispersa.operators.tiles`).

In low dimension the candidates are a thin shell of the set.  In high
dimension the pivots may keep everything; then tiles save most pairs if the
points form clusters, and none if they are spread evenly over a sphere.
Every pass is a grouped aggregation with the per-group pivots in a broadcast
table, so a large group is reduced by partial aggregation, never by one task.

Approximations: :func:`sampled_diameter` (the farthest point from k random
draws, within [D/2, D]), :func:`kcenter_diameter` (exact diameter of k
farthest-first centers, within [D/2, D] for k >= 2) and
:func:`diameter_bounds` (two passes, bounds within a factor of two).
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa.functions.vectors import prefer_unrolled, sq_dist_hof_sql, sq_dist_sql
from dispersa.operators.groups import IndexedPoints, best_rows, group_rows_schema, index_points
from dispersa.operators.kcenter import farthest_first
from dispersa.operators.pairs import self_pairs, tile_count
from dispersa.operators.sampling import sample_rows
from dispersa.operators.tiles import farthest_by_tiles

SLACK = 1e-9          # relative rounding slack of the pruning test
DIRECT_PAIRS = 4_000_000  # below this many pairs in total, skip pruning
TILED_FROM = 6_000    # groups with more candidates are searched by tiles


def _attach(df: DataFrame, vectors: dict, numbers: dict | None = None) -> DataFrame:
    """Add per-group pivot columns (``name -> {gi: value}``) from a broadcast
    table with one row per group; rows of groups without a value get null."""
    columns, numbers = {**vectors, **(numbers or {})}, numbers or {}
    groups = sorted(set().union(*columns.values()))
    schema = ", ".join(["_gi int", *(f"`{c}` {'double' if c in numbers else 'array<double>'}" for c in columns)])
    rows = [(gi, *(None if (v := values.get(gi)) is None else float(v) if c in numbers else [float(x) for x in v]
                   for c, values in columns.items())) for gi in groups]
    return df.join(F.broadcast(df.sparkSession.createDataFrame(rows, schema)), "_gi", "left")


def _only(df: DataFrame, chosen: Collection[int], every: Collection[int]) -> DataFrame:
    """The rows of the chosen groups."""
    if len(chosen) == len(every):
        return df
    return df.join(F.broadcast(df.sparkSession.createDataFrame([(gi,) for gi in chosen], "_gi int")), "_gi", "left_semi")


def _sq(a: str, b: str, dim: int, unroll: bool) -> str:
    return sq_dist_sql(a, b, dim) if unroll else sq_dist_hof_sql(a, b)


def _better(p, q):
    """The better of two pairs ``(sq, id_a, id_b)``: larger sq, then smaller ids."""
    if p is None:
        return q
    if q is None:
        return p
    return min(p, q, key=lambda t: (-t[0], t[1], t[2]))


def _pair(sq, i, j):
    return (sq, min(i, j), max(i, j))


def farthest_pairs(ip: IndexedPoints, id_col: str, vec_col: str) -> dict:
    """``gi -> (sq, id_a, id_b)`` of each group's farthest pair (groups with
    fewer than two points are absent)."""
    spark = ip.df.sparkSession
    par = spark.sparkContext.defaultParallelism
    big = [g for g in ip.groups if g.n >= 2]
    if not big or ip.dim is None:
        return {}
    dim = ip.dim
    base = ip.df.select("_gi", F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec"))
    total_pairs = sum(g.n * (g.n - 1) // 2 for g in big)
    result: dict = {}
    if total_pairs <= DIRECT_PAIRS:
        pairs = self_pairs(_only(base, {g.gi for g in big}, ip.by_gi), "_id", "_vec", dim,
                           {g.gi: tile_count(g.n, par) for g in big})
        return {gi: (r["sq"], r["id_a"], r["id_b"]) for gi, r in best_rows(pairs, "sq", ["id_a", "id_b"]).items()}
    unroll = prefer_unrolled(ip.n_total, dim, 3)
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # pass B: farthest from p0, bounding box
        p0 = {g.gi: g.first_vec for g in big}
        b = _attach(base, {"_p0": p0}).withColumn("_d0", F.expr(_sq("_vec", "_p0", dim, unroll)))
        aggs = [F.min(F.col("_vec")[i]).alias(f"lo{i}") for i in range(dim)]
        aggs += [F.max(F.col("_vec")[i]).alias(f"hi{i}") for i in range(dim)]
        rows_b = best_rows(b.select("_gi", "_id", "_vec", "_d0"), "_d0", ["_id"], *aggs)
        p1, center, r0 = {}, {}, {}
        d0_pair = {}
        for g in big:
            r = rows_b[g.gi]
            p1[g.gi] = list(r["_vec"])
            r0[g.gi] = math.sqrt(r["_d0"])
            center[g.gi] = [(r[f"lo{i}"] + r[f"hi{i}"]) / 2.0 for i in range(dim)]
            d0_pair[g.gi] = _pair(r["_d0"], g.first_id, r["_id"])
        # pass C: farthest from p1, radius around the box center
        c = _attach(base, {"_p1": p1, "_c": center}).select(
            "_gi", "_id", "_vec",
            F.expr(_sq("_vec", "_p1", dim, unroll)).alias("_d1"),
            F.expr(_sq("_vec", "_c", dim, unroll)).alias("_dc"),
        )
        rows_c = best_rows(c.select("_gi", "_id", "_d1", "_dc"), "_d1", ["_id"], F.max("_dc").alias("rc"))
        r1, rc, lower = {}, {}, {}
        for g in big:
            r = rows_c[g.gi]
            r1[g.gi] = math.sqrt(r["_d1"])
            rc[g.gi] = math.sqrt(r["rc"])
            d0_pair[g.gi] = _better(d0_pair[g.gi], _pair(r["_d1"], rows_b[g.gi]["_id"], r["_id"]))
            lower[g.gi] = math.sqrt(d0_pair[g.gi][0])
        live = [g for g in big if lower[g.gi] > 0.0]
        for g in big:
            result[g.gi] = d0_pair[g.gi]
        if len(live) < len(big):  # where all points coincide, the two lowest ids are the pair
            same = _only(base, {g.gi for g in big if lower[g.gi] == 0.0}, ip.by_gi)
            lowest = same.groupBy("_gi").agg(F.min("_id").alias("_low"))
            for r in same.join(lowest, "_gi").where("_id > _low").groupBy("_gi").agg(
                    F.min("_low").alias("a"), F.min("_id").alias("b")).collect():
                result[r["_gi"]] = (0.0, r["a"], r["b"])
        if not live:
            return result
        # pass D: candidates that may end a pair longer than D0
        thr = {g.gi: lower[g.gi] * (1.0 - SLACK) for g in live}
        d = _attach(
            _only(base, {g.gi for g in live}, ip.by_gi),
            {"_p0": p0, "_p1": p1, "_c": center},
            {"_r0": r0, "_r1": r1, "_rc": rc, "_thr": thr},
        )
        keep = (
            (F.sqrt(F.expr(_sq("_vec", "_p0", dim, unroll))) + F.col("_r0") >= F.col("_thr"))
            & (F.sqrt(F.expr(_sq("_vec", "_p1", dim, unroll))) + F.col("_r1") >= F.col("_thr"))
            & (F.sqrt(F.expr(_sq("_vec", "_c", dim, unroll))) + F.col("_rc") >= F.col("_thr"))
        )
        cands = d.where(keep).select("_gi", "_id", "_vec").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sizes = {r["_gi"]: r["n"] for r in cands.groupBy("_gi").agg(F.count(F.lit(1)).alias("n")).collect()}
            few = {gi: n for gi, n in sizes.items() if n <= TILED_FROM}
            many = {gi: n for gi, n in sizes.items() if n > TILED_FROM}
            if few:
                pairs = self_pairs(_only(cands, few, sizes), "_id", "_vec", dim, {gi: tile_count(n, par) for gi, n in few.items()})
                for gi, r in best_rows(pairs, "sq", ["id_a", "id_b"]).items():
                    result[gi] = _better(result[gi], (r["sq"], r["id_a"], r["id_b"]))
            if many:
                result.update(farthest_by_tiles(_only(cands, many, sizes), many, {gi: result[gi] for gi in many})[0])
        finally:
            cands.unpersist()
    finally:
        base.unpersist()
    return result


def farthest_pair(points: DataFrame, id_col: str = "point_id", vec_col: str = "vec",
                  exclude: DataFrame | list | None = None) -> DataFrame:
    """``id_a, id_b, dist``: the most distant pair (ties to the smallest
    ``(id_a, id_b)``); no row below two points.

    ``exclude`` holds ids to ignore: a list, or a table with one column, of any size.
    """
    if isinstance(exclude, list):
        exclude = points.sparkSession.createDataFrame([(i,) for i in exclude], "_x bigint")
    pts = points if exclude is None else points.join(exclude.toDF("_x"), F.col(id_col) == F.col("_x"), "left_anti")
    ip = index_points(pts, id_col, vec_col)
    best = farthest_pairs(ip, id_col, vec_col).get(0)
    rows = [] if best is None else [(best[1], best[2], math.sqrt(best[0]))]
    return points.sparkSession.createDataFrame(rows, "id_a bigint, id_b bigint, dist double")


def second_farthest_pair(points: DataFrame, id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
    """The farthest pair after removing both points of the farthest pair."""
    first = farthest_pair(points, id_col, vec_col).collect()
    if not first:
        return points.sparkSession.createDataFrame([], "id_a bigint, id_b bigint, dist double")
    return farthest_pair(points, id_col, vec_col, exclude=[first[0]["id_a"], first[0]["id_b"]])


def exact_diameter(points: DataFrame, id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
    """``diameter``: the largest pairwise distance; 0.0 below two points."""
    ip = index_points(points, id_col, vec_col)
    best = farthest_pairs(ip, id_col, vec_col).get(0)
    return points.sparkSession.createDataFrame([(math.sqrt(best[0]) if best else 0.0,)], "diameter double")


def diameter_per_group(points: DataFrame, group_col: str, id_col: str = "point_id",
                       vec_col: str = "vec") -> DataFrame:
    """``<group_col>, n_points, diameter`` per group (null is one group);
    0.0 for a single point."""
    ip = index_points(points, id_col, vec_col, group_col)
    best = farthest_pairs(ip, id_col, vec_col)
    schema = group_rows_schema(ip, [T.StructField("n_points", T.LongType()), T.StructField("diameter", T.DoubleType())])
    rows = [(g.value, g.n, math.sqrt(best[g.gi][0]) if g.gi in best else 0.0) for g in ip.groups]
    return points.sparkSession.createDataFrame(rows, schema)


def diameter_bounds(points: DataFrame, id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
    """``lower_bound, upper_bound`` with lower <= D <= upper <= 2 lower.

    lower = d(p1, p2) where p1 is farthest from the lowest-id point p0 and p2
    farthest from p1 (an actual pair); upper = the smallest of 2 d(p0, p1),
    twice the largest distance to the bounding-box center, and the box
    diagonal.  Three aggregations over the data.
    """
    spark = points.sparkSession
    ip = index_points(points, id_col, vec_col)
    if ip.n_total < 2:
        return spark.createDataFrame([(0.0, 0.0)], "lower_bound double, upper_bound double")
    dim = ip.dim
    unroll = prefer_unrolled(ip.n_total, dim, 2)
    g = ip.groups[0]
    base = ip.df.select(F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec"))
    d0 = F.expr(sq_dist_sql("_vec", g.first_vec, dim) if unroll else _hof_lit("_vec", g.first_vec))
    aggs = [F.min(F.struct((-d0).alias("neg"), "_id", "_vec")).alias("f")]
    aggs += [F.min(F.col("_vec")[i]).alias(f"lo{i}") for i in range(dim)]
    aggs += [F.max(F.col("_vec")[i]).alias(f"hi{i}") for i in range(dim)]
    rb = base.agg(*aggs).collect()[0]
    r0 = math.sqrt(-rb["f"]["neg"])
    p1 = [float(x) for x in rb["f"]["_vec"]]
    lo = [rb[f"lo{i}"] for i in range(dim)]
    hi = [rb[f"hi{i}"] for i in range(dim)]
    center = [(a + b_) / 2.0 for a, b_ in zip(lo, hi)]
    diag = math.sqrt(sum((b_ - a) * (b_ - a) for a, b_ in zip(lo, hi)))
    rc_ = base.agg(
        F.max(F.expr(sq_dist_sql("_vec", p1, dim) if unroll else _hof_lit("_vec", p1))).alias("r1"),
        F.max(F.expr(sq_dist_sql("_vec", center, dim) if unroll else _hof_lit("_vec", center))).alias("rc"),
    ).collect()[0]
    r1 = math.sqrt(rc_["r1"])
    rc = math.sqrt(rc_["rc"])
    lower = max(r0, r1)
    upper = max(lower, min(2.0 * r0, 2.0 * rc, diag))
    return spark.createDataFrame([(lower, upper)], "lower_bound double, upper_bound double")


def _hof_lit(a: str, vec: list) -> str:
    lit = "array(" + ", ".join(repr(float(x)) + "D" for x in vec) + ")"
    return f"aggregate(zip_with(`{a}`, {lit}, (x, y) -> (x - y) * (x - y)), CAST(0.0 AS DOUBLE), (acc, v) -> acc + v)"


def _sampled_sq(points: DataFrame, ip: IndexedPoints, k: int, seed: int, id_col: str, vec_col: str) -> float:
    draws = sample_rows(points, k, seed, id_col, vec_col)
    dim = ip.dim
    unroll = prefer_unrolled(ip.n_total, dim, k)
    terms = [sq_dist_sql(vec_col, [float(x) for x in d[2]], dim) if unroll else _hof_lit(vec_col, d[2])
             for d in draws]
    far = F.expr("greatest(" + ", ".join(terms) + ")") if len(terms) > 1 else F.expr(terms[0])
    return points.agg(F.max(far).alias("m")).collect()[0]["m"] or 0.0


def _check_k(k: int, n: int) -> None:
    if k < 1 or k > n:
        raise ValueError(f"k={k} must be between 1 and the number of points ({n})")


def sampled_diameter(points: DataFrame, k: int, seed: int = 1237327, id_col: str = "point_id",
                     vec_col: str = "vec") -> DataFrame:
    """``k, diameter``: the largest distance from k seeded uniform draws (with
    replacement) to any point; within [D/2, D].  Raises when k > n."""
    ip = index_points(points, id_col, vec_col)
    _check_k(k, ip.n_total)
    m = _sampled_sq(points, ip, k, seed, id_col, vec_col)
    return points.sparkSession.createDataFrame([(k, math.sqrt(m))], "k int, diameter double")


def _kcenter_diameter_value(points: DataFrame, ip: IndexedPoints, k: int, id_col: str, vec_col: str) -> float:
    res = farthest_first(points, k, id_col, vec_col, indexed=ip)
    centers = res.to_df(id_col, vec_col).select(id_col, vec_col)
    cip = index_points(centers, id_col, vec_col)
    best = farthest_pairs(cip, id_col, vec_col).get(0)
    return math.sqrt(best[0]) if best else 0.0


def kcenter_diameter(points: DataFrame, k: int, id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
    """``k, diameter``: exact diameter of the k farthest-first centers
    (0.0 for one center); within [D/2, D] for k >= 2.  Raises when k > n."""
    ip = index_points(points, id_col, vec_col)
    _check_k(k, ip.n_total)
    return points.sparkSession.createDataFrame(
        [(k, _kcenter_diameter_value(points, ip, k, id_col, vec_col))], "k int, diameter double"
    )


def compare_diameters(points: DataFrame, k: int, seed: int = 1237327, id_col: str = "point_id",
                      vec_col: str = "vec") -> DataFrame:
    """``method, k, diameter`` for 'exact', 'sampled' and 'kcenter'."""
    ip = index_points(points, id_col, vec_col)
    _check_k(k, ip.n_total)
    best = farthest_pairs(ip, id_col, vec_col).get(0)
    exact = math.sqrt(best[0]) if best else 0.0
    sampled = math.sqrt(_sampled_sq(points, ip, k, seed, id_col, vec_col))
    kc = _kcenter_diameter_value(points, ip, k, id_col, vec_col)
    return points.sparkSession.createDataFrame(
        [("exact", k, exact), ("sampled", k, sampled), ("kcenter", k, kc)], "method string, k int, diameter double"
    )
