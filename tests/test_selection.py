"""Farthest-first traversal, greedy matching, coreset selection and diameters
on small hand-built point sets, checked against brute force in NumPy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispersa.operators import diameter, diversity, kcenter, matching, pairs, sampling

# Eight planar points with a known diameter (ids are line numbers).
F2 = [(0, 0), (3, 4), (6, 8), (6, 0), (0, 8), (3, 0), (1, 1), (10, 0)]


def pts(spark, coords, ids=None):
    ids = list(range(len(coords))) if ids is None else ids
    rows = [(i, [float(x) for x in c]) for i, c in zip(ids, coords)]
    return spark.createDataFrame(rows, "point_id bigint, vec array<double>")


def sq(a, b):
    acc = 0.0
    for x, y in zip(a, b):
        acc += (x - y) * (x - y)
    return acc


def brute_kcenter(points: dict, k: int) -> list:
    ids = sorted(points)
    centers = [ids[0]]
    m = {i: sq(points[i], points[ids[0]]) for i in ids}
    while len(centers) < k:
        best = max(ids, key=lambda i: (m[i], -i))
        if m[best] == 0.0:
            break
        centers.append(best)
        for i in ids:
            m[i] = min(m[i], sq(points[i], points[best]))
    return centers


def brute_matching(order: list, points: dict, k: int) -> list:
    if k >= len(order):
        return list(order)
    left = list(order)
    out = []
    for _ in range(k // 2):
        best = None
        for a in range(len(left)):
            for b in range(a + 1, len(left)):
                d = sq(points[left[a]], points[left[b]])
                if best is None or d > best[0]:
                    best = (d, a, b)
        _, a, b = best
        out += [left[a], left[b]]
        left = [x for i, x in enumerate(left) if i not in (a, b)]
    if k % 2 == 1:
        out.append(left[0])
    return out


@pytest.mark.parametrize("k,centers", [(2, [0, 2]), (3, [0, 2, 7]), (4, [0, 2, 7, 4])])
def test_kcenter_plane(spark, k, centers):
    got = [r.point_id for r in kcenter.kcenter(pts(spark, F2), k).orderBy("rank").collect()]
    assert got == centers


def test_kcenter_assignment_ties_to_lower_rank(spark):
    df = kcenter.kcenter_assignment(pts(spark, F2), 3)
    got = {r.point_id: (r.center_id, round(r.dist, 6)) for r in df.collect()}
    assert [got[i][0] for i in range(8)] == [0, 0, 2, 7, 2, 0, 0, 7]
    assert [got[i][1] for i in range(8)] == [0.0, 5.0, 0.0, 4.0, 6.0, 3.0, round(math.sqrt(2), 6), 0.0]


@pytest.mark.parametrize("k,expected", [(2, [4, 7]), (3, [4, 7, 0]), (4, [4, 7, 0, 2]), (9, list(range(8)))])
def test_greedy_matching_plane(spark, k, expected):
    got = [r.point_id for r in matching.greedy_matching(pts(spark, F2), k).orderBy("rank").collect()]
    assert got == expected


@pytest.mark.parametrize("k,expected", [(2, [0, 2]), (3, [4, 7, 0]), (4, [4, 7, 0, 2])])
def test_coreset_matching_plane(spark, k, expected):
    df = pts(spark, F2).withColumn("block", (F.col("point_id") % 2).cast("int"))
    got = [r.point_id for r in diversity.maximize_diversity(df, k, 2, block_col="block").orderBy("rank").collect()]
    assert got == expected


def test_coreset_infeasible(spark):
    df = pts(spark, F2).withColumn("block", (F.col("point_id") % 2).cast("int"))
    with pytest.raises(ValueError):
        diversity.maximize_diversity(df, 5, 2, block_col="block")


def test_unit_square_ties(spark):
    square = [(0, 0), (1, 0), (0, 1), (1, 1)]
    fp = diameter.farthest_pair(pts(spark, square)).collect()[0]
    assert (fp.id_a, fp.id_b) == (0, 3)
    assert [r.point_id for r in kcenter.kcenter(pts(spark, square), 3).orderBy("rank").collect()] == [0, 3, 1]
    assert [r.point_id for r in matching.greedy_matching(pts(spark, square), 3).orderBy("rank").collect()] == [0, 3, 1]
    m = pairs.mean_pairwise_distance(pts(spark, square)).collect()[0]
    assert m.mean_dist == pytest.approx(1.138071, abs=1e-6)
    assert m.shrunk_mean_dist == pytest.approx(0.910457, abs=1e-6)


def test_degenerate_sets(spark):
    empty = spark.createDataFrame([], "point_id bigint, vec array<double>")
    assert diameter.exact_diameter(empty).collect()[0].diameter == 0.0
    assert diameter.farthest_pair(empty).collect() == []
    with pytest.raises(ValueError):
        kcenter.kcenter(empty, 1)
    one = pts(spark, [(1, 2)])
    assert diameter.exact_diameter(one).collect()[0].diameter == 0.0
    m = pairs.mean_pairwise_distance(one).collect()[0]
    assert m.mean_dist is None and m.shrunk_mean_dist is None
    same = pts(spark, [(5, 5)] * 3)
    assert [r.point_id for r in kcenter.kcenter(same, 2).collect()] == [0]
    assert [r.point_id for r in matching.greedy_matching(same, 2).orderBy("rank").collect()] == [0, 1]
    line = pts(spark, [(0,), (9,), (4,), (4,), (4,)])
    assert [r.point_id for r in kcenter.kcenter(line, 4).orderBy("rank").collect()] == [0, 1, 2]
    assert [r.point_id for r in matching.greedy_matching(line, 4).orderBy("rank").collect()] == [0, 1, 2, 3]
    with pytest.raises(ValueError):
        kcenter.kcenter(pts(spark, F2), 9)


def test_invalid_points_rejected(spark):
    bad = spark.createDataFrame([(0, [1.0, float("nan")]), (1, [0.0, 0.0])], "point_id bigint, vec array<double>")
    with pytest.raises(ValueError):
        diameter.exact_diameter(bad)
    mixed = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0, 3.0])], "point_id bigint, vec array<double>")
    with pytest.raises(ValueError):
        kcenter.kcenter(mixed, 1)


def test_coreset_is_not_a_factor_four(spark):
    # Two tight clusters: the coreset keeps only two points of the tighter one.
    coords = [(i * 1e-5,) for i in range(80)] + [(1 + i * 1e-9,) for i in range(80)]
    df = pts(spark, coords).withColumn("block", (F.col("point_id") % 2).cast("int"))
    got = [r.point_id for r in diversity.maximize_diversity(df, 40, 2, block_col="block").collect()]
    vec = {i: c for i, c in enumerate(coords)}
    total = sum(math.sqrt(sq(vec[a], vec[b])) for i, a in enumerate(got) for b in got[i + 1:])
    assert len([i for i in got if i >= 80]) == 2
    assert total == pytest.approx(76.208, abs=1e-3)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_sets_match_brute_force(spark, seed):
    rng = random.Random(seed)
    n, d = 150, 3
    coords = [tuple(round(rng.uniform(-5, 5), 1) for _ in range(d)) for _ in range(n)]
    coords += coords[:10]  # repeated vectors under new ids
    ids = rng.sample(range(-1000, 100000), len(coords))
    vec = dict(zip(ids, coords))
    df = pts(spark, coords, ids)
    k = 7
    got_c = [r.point_id for r in kcenter.kcenter(df, k).orderBy("rank").collect()]
    assert got_c == brute_kcenter(vec, k)
    got_m = [r.point_id for r in matching.greedy_matching(df, k).orderBy("rank").collect()]
    assert got_m == brute_matching(sorted(ids), vec, k)
    arr = np.array([vec[i] for i in sorted(ids)])
    diff = arr[:, None, :] - arr[None, :, :]
    dmax = float(np.sqrt((diff ** 2).sum(-1)).max())
    assert diameter.exact_diameter(df).collect()[0].diameter == pytest.approx(dmax, rel=1e-12)
    lo, hi = diameter.diameter_bounds(df).collect()[0]
    assert lo <= dmax + 1e-9 and dmax <= hi + 1e-9 and hi <= 2 * lo + 1e-9
    s = diameter.sampled_diameter(df, 5, 11).collect()[0].diameter
    assert dmax / 2 - 1e-9 <= s <= dmax + 1e-9
    kd = diameter.kcenter_diameter(df, 4).collect()[0].diameter
    assert dmax / 2 - 1e-9 <= kd <= dmax + 1e-9


def test_pruned_diameter_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    coords = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(600)] + [(40.0, 3.0), (-35.0, -1.0)]
    df = pts(spark, coords)
    direct = diameter.farthest_pair(df).collect()[0]
    monkeypatch.setattr(diameter, "DIRECT_PAIRS", 10)
    pruned = diameter.farthest_pair(df).collect()[0]
    assert (pruned.id_a, pruned.id_b) == (direct.id_a, direct.id_b) == (600, 601)
    zones = df.withColumn("zone", (F.col("point_id") % 3).cast("string"))
    per = {r.zone: r.diameter for r in diameter.diameter_per_group(zones, "zone").collect()}
    monkeypatch.setattr(diameter, "DIRECT_PAIRS", 10 ** 9)
    direct_per = {r.zone: r.diameter for r in diameter.diameter_per_group(zones, "zone").collect()}
    assert per == direct_per


def test_sampling_exact_k_and_repeatable(spark):
    df = pts(spark, F2)
    a = sampling.sample_with_replacement(df, 20, 3).orderBy("draw").collect()
    b = sampling.sample_with_replacement(df.repartition(5), 20, 3).orderBy("draw").collect()
    assert len(a) == 20 and [r.point_id for r in a] == [r.point_id for r in b]
    assert len({r.point_id for r in a}) < 20  # with 8 rows and 20 draws, repeats occur


def test_traversal_radius_and_prefix(spark):
    rng = random.Random(9)
    coords = [(rng.uniform(0, 10), rng.uniform(0, 10)) for _ in range(200)]
    df = pts(spark, coords)
    curve = kcenter.kcenter_radius_curve(df, 10).orderBy("rank").collect()
    radii = [r.radius_after for r in curve]
    assert all(a >= b for a, b in zip(radii, radii[1:]))
    picks = kcenter.kcenter_picks(df, 10).orderBy("rank").collect()
    assert picks[0].pick_dist is None
    assert [r.pick_dist for r in picks[1:]] == pytest.approx(radii[:-1])
    assert kcenter.kcenter_radius(df, 10).collect()[0].radius == pytest.approx(radii[-1])


def test_grouped_traversal_matches_per_group(spark):
    rng = random.Random(4)
    coords = [(rng.uniform(0, 10), rng.uniform(0, 10)) for _ in range(120)]
    df = pts(spark, coords).withColumn("g", F.when(F.col("point_id") % 3 == 0, F.lit(None)).otherwise(
        (F.col("point_id") % 3).cast("string")))
    res = kcenter.farthest_first(df, 5, group_col="g").to_df()
    vec = dict(enumerate(coords))
    for g in (None, "1", "2"):
        members = {i: vec[i] for i in vec if (i % 3 == 0 and g is None) or (i % 3 != 0 and str(i % 3) == g)}
        rows = res.where(F.col("g").isNull() if g is None else F.col("g") == g).orderBy("rank").collect()
        assert [r.point_id for r in rows] == brute_kcenter(members, 5)
    got = matching.greedy_matching(df, 5, group_col="g").collect()
    for g in (None, "1", "2"):
        members = {i: vec[i] for i in vec if (i % 3 == 0 and g is None) or (i % 3 != 0 and str(i % 3) == g)}
        mine = [r.point_id for r in sorted((r for r in got if r.g == g), key=lambda r: r.rank)]
        assert mine == brute_matching(sorted(members), members, 5)


def test_flagship_on_shared_embeddings(spark, data_root):
    import os

    emb = spark.read.parquet(os.path.join(data_root, "sf0.001", "embeddings.parquet")).select(
        F.col("vec_id"), F.col("embedding").cast("array<double>").alias("vec"))
    blocked = emb.withColumn("blk", F.pmod("vec_id", F.lit(4)).cast("int"))
    sel = diversity.maximize_diversity(blocked, 8, 4, "vec_id", "vec", "blk").orderBy("rank").collect()
    assert [r.vec_id for r in sel] == [2, 54, 1, 161, 63, 311, 0, 152]
    score = diversity.selection_score(emb, spark.createDataFrame([(r.vec_id,) for r in sel], "vec_id bigint"),
                                      "vec_id").collect()[0]
    assert score.mean_dist == pytest.approx(1.437180, abs=1e-6)
    assert score.shrunk_mean_dist == pytest.approx(1.277493, abs=1e-6)
    centers = [r.vec_id for r in kcenter.kcenter(emb, 8, "vec_id").orderBy("rank").collect()]
    assert centers == [0, 310, 74, 334, 357, 488, 46, 174]
    picks = [r.vec_id for r in matching.greedy_matching(emb, 8, "vec_id").orderBy("rank").collect()]
    assert picks == [108, 348, 91, 420, 2, 54, 171, 255]


def test_farthest_pair_of_coincident_points(spark):
    """The same answer below and above the size at which far points are pruned first."""
    for n in (100, 3000):
        assert tuple(diameter.farthest_pair(pts(spark, [(1, 2)] * n, range(5, 5 + n))).first()) == (5, 6, 0.0)


def test_float_vectors_are_widened(spark):
    rng = np.random.default_rng(1)
    arr = rng.random((30, 4), dtype=np.float32)
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(arr)], "point_id bigint, vec array<float>")
    wide = arr.astype(float)
    want = np.sqrt(((wide[:, None] - wide[None]) ** 2).sum(-1)).max()
    assert diameter.farthest_pair(df).first().dist == pytest.approx(want, rel=1e-14)


@pytest.mark.parametrize("n", [2, 40, 3000])
def test_estimated_mean_distance(spark, n):
    arr = np.random.default_rng(n).standard_normal((n, 3))
    exact = np.sqrt(((arr[:, None] - arr[None]) ** 2).sum(-1)).sum() / (n * (n - 1))
    got = pairs.approx_mean_pairwise_distance(pts(spark, arr)).first()
    assert got.n_points == n and abs(got.mean_dist_est - exact) <= 0.01 * exact
