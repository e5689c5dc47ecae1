"""Diversity maximization through a block coreset (two-round MapReduce form).

Round 1 splits the points into L blocks and runs farthest-first traversal for
k centers in every block at once (:func:`dispersa.operators.kcenter.center_table`
with the block as group key), giving a coreset of at most k*L points.  With many
blocks, neighbouring coresets can be merged and reduced again, level by level.
Round 2 runs greedy matching on the coreset in (block, rank) order.  The coreset
stays a table throughout; the driver sees the k picks.  With L = 1 the
coreset has k points and matching returns it unchanged, so the result equals
the whole-table k-center.

The coreset method is not a constant-factor approximation in general (two
tight clusters can leave only L points of the tighter one in the coreset); the
factor of 2 holds for the matching step alone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa.operators.groups import index_points
from dispersa.operators.kcenter import center_table, farthest_first
from dispersa.operators.matching import greedy_matching, greedy_matching_rows
from dispersa.operators.pairs import mean_pairwise_distance
from dispersa.operators.probes import per_probe
from dispersa.session import reliable_checkpoint


def with_blocks(points: DataFrame, num_blocks: int, id_col: str = "point_id",
                block_col: str | None = None) -> tuple[DataFrame, str]:
    """Attach the block column: the caller's ``block_col``, else
    ``pmod(xxhash64(id), L)`` (independent of how the input is split)."""
    if num_blocks < 1:
        raise ValueError("num_blocks must be at least 1")
    if block_col is not None:
        return points, block_col
    return points.withColumn("block", F.pmod(F.xxhash64(F.col(id_col)), F.lit(num_blocks)).cast("int")), "block"


def check_feasible(n: int, k: int, num_blocks: int) -> None:
    if k < 1 or num_blocks < 1:
        raise ValueError("k and num_blocks must be at least 1")
    if num_blocks > n or k > n // num_blocks:
        raise ValueError(f"infeasible: k={k}, L={num_blocks} for {n} points (needs k <= floor(n/L), L <= n)")


def kcenter_coreset(points: DataFrame, k: int, num_blocks: int, id_col: str = "point_id",
                    vec_col: str = "vec", block_col: str | None = None) -> DataFrame:
    """``block, rank, <id_col>, <vec_col>``: up to k farthest-first centers per
    block; empty blocks add nothing."""
    pts, bcol = with_blocks(points, num_blocks, id_col, block_col)
    ip = index_points(pts, id_col, vec_col, bcol, first=False)
    names = points.sparkSession.createDataFrame([(g.gi, g.value) for g in ip.groups], T.StructType(
        [T.StructField("_gi", T.IntegerType()), T.StructField("block", ip.group_type)]))
    return center_table(pts, k, id_col, vec_col, indexed=ip).join(F.broadcast(names), "_gi").select(
        F.col("block").cast("int").alias("block"), "rank", id_col, vec_col)


def coreset_with_delegates(points: DataFrame, k: int, num_blocks: int, id_col: str = "point_id",
                           vec_col: str = "vec", block_col: str | None = None) -> DataFrame:
    """``<id_col>, block, center_rank, is_center``: each block's k-center
    coreset, and up to k - 1 further points of each center (lowest ids).

    Delegates keep dense regions represented, so that matching on the coreset
    stays within a constant factor of the best selection.
    """
    pts, bcol = with_blocks(points, num_blocks, id_col, block_col)
    ip = index_points(pts, id_col, vec_col, bcol)
    check_feasible(ip.n_total, k, num_blocks)
    found = farthest_first(pts, k, id_col, vec_col, group_col=bcol, indexed=ip).centers
    centers = points.sparkSession.createDataFrame(
        [(g.gi, g.value, [(c.rank, [float(x) for x in c.vec]) for c in found[g.gi]], [c.id for c in found[g.gi]])
         for g in ip.groups], "_gi int, block int, centers array<struct<p: bigint, v: array<double>>>, ids array<bigint>")
    members = ip.df.join(F.broadcast(centers), "_gi").select(
        F.col(id_col), "block", F.array_min(per_probe(F.col("centers"), vec_col, ip.dim))["p"].cast("int").alias("center_rank"),
        F.array_contains("ids", F.col(id_col)).alias("is_center"))
    order = Window.partitionBy("block", "center_rank").orderBy(F.desc("is_center"), id_col)
    return members.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")


def merged_coreset(points: DataFrame, k: int, num_blocks: int, id_col: str, vec_col: str, block_col: str | None = None,
                   merge: int | None = None) -> DataFrame:
    """``_gi, rank, <id_col>, <vec_col>, _ord``: the blocks' coresets, ``_ord`` in (block, rank) order.

    With ``merge``, coresets are put together ``merge`` at a time and reduced to
    k centers again until at most that many are left, so that matching sees no
    more than ``merge * k`` points however many blocks there are.
    """
    pts, bcol = with_blocks(points, num_blocks, id_col, block_col)
    if merge is not None and merge < 2:
        raise ValueError("merge must be at least 2")
    ip = index_points(pts, id_col, vec_col, bcol, first=False)
    check_feasible(ip.n_total, k, num_blocks)
    core, left = center_table(pts, k, id_col, vec_col, indexed=ip), len(ip.groups)
    while merge and left > merge:
        core = reliable_checkpoint(core).withColumn("_part", F.floor(F.col("_gi") / merge).cast("int"))
        core, left = center_table(core.drop("_gi", "rank"), k, id_col, vec_col, "_part"), -(-left // merge)
    return core.withColumn("_ord", F.col("_gi").cast("bigint") * k + F.col("rank"))


def match_coreset(spark, rows: list, k: int, id_col: str, vec_col: str) -> list:
    """Greedy matching on coreset rows in (block, rank) order → ``[(rank, id)]``."""
    schema = T.StructType([
        T.StructField(id_col, T.LongType()), T.StructField(vec_col, T.ArrayType(T.DoubleType())),
        T.StructField("_ord", T.LongType()),
    ])
    data = [(pid, vec, i) for i, (_, _, pid, vec) in enumerate(rows)]
    core = spark.createDataFrame(data, schema)
    ip, picks = greedy_matching_rows(core, k, id_col, vec_col, order_col="_ord")
    return picks.get(0, [])


def maximize_diversity(points: DataFrame, k: int, num_blocks: int, id_col: str = "point_id",
                       vec_col: str = "vec", block_col: str | None = None, merge: int | None = None) -> DataFrame:
    """``rank, <id_col>``: k mutually distant points by coreset + matching.

    ``merge`` reduces the coresets of many blocks level by level; see
    :func:`merged_coreset`.  Raises ``ValueError`` when ``k > floor(n/L)`` or ``L > n``.
    """
    core = merged_coreset(points, k, num_blocks, id_col, vec_col, block_col, merge).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return greedy_matching(core, k, id_col, vec_col, order_col="_ord")
    finally:
        core.unpersist()


def selection_score(points: DataFrame, selection: DataFrame, id_col: str = "point_id",
                    vec_col: str = "vec") -> DataFrame:
    """``n_points, mean_dist, shrunk_mean_dist`` of the selected rows.

    The selection (k rows) is broadcast into a semi-join against the points.
    """
    chosen = points.join(F.broadcast(selection.select(id_col).distinct()), id_col, "left_semi")
    return mean_pairwise_distance(chosen, id_col, vec_col)


def diversity_score(points: DataFrame, k: int, num_blocks: int, id_col: str = "point_id",
                    vec_col: str = "vec", block_col: str | None = None) -> DataFrame:
    """Score of :func:`maximize_diversity`: ``n_points, mean_dist, shrunk_mean_dist``."""
    sel = maximize_diversity(points, k, num_blocks, id_col, vec_col, block_col)
    return selection_score(points, sel, id_col, vec_col)


def diversity_scores_by_k(points: DataFrame, ks: list[int], num_blocks: int, id_col: str = "point_id",
                          vec_col: str = "vec", block_col: str | None = None) -> DataFrame:
    """``k, n_points, mean_dist`` of the coreset selection for every feasible k.

    Farthest-first picks are prefix-consistent, so one traversal for the
    largest feasible k gives every smaller coreset (its first k ranks per
    block).
    """
    spark = points.sparkSession
    n = points.count()
    feasible = sorted(k for k in set(ks) if k >= 1 and num_blocks <= n and k <= n // num_blocks)
    out = []
    if feasible:
        core = merged_coreset(points, max(feasible), num_blocks, id_col, vec_col, block_col).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for k in feasible:
                part = core.where(F.col("rank") <= k)
                score = selection_score(part, greedy_matching(part, k, id_col, vec_col, order_col="_ord"), id_col, vec_col).first()
                out.append((k, score["n_points"], score["mean_dist"]))
        finally:
            core.unpersist()
    return spark.createDataFrame(out, "k int, n_points bigint, mean_dist double")


def compare_diversity_methods(points: DataFrame, k: int, num_blocks: int, id_col: str = "point_id",
                              vec_col: str = "vec", block_col: str | None = None) -> DataFrame:
    """``method, n_points, mean_dist`` for 'kcenter', 'matching' and
    'coreset_matching' on the same points."""
    selections = {
        "kcenter": farthest_first(points, k, id_col, vec_col).to_df(id_col, vec_col),
        "matching": greedy_matching(points, k, id_col, vec_col),
        "coreset_matching": maximize_diversity(points, k, num_blocks, id_col, vec_col, block_col),
    }
    scores = [(method, selection_score(points, chosen, id_col, vec_col).first()) for method, chosen in selections.items()]
    return points.sparkSession.createDataFrame([(method, s["n_points"], s["mean_dist"]) for method, s in scores],
                                               "method string, n_points bigint, mean_dist double")
