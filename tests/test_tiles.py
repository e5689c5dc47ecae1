"""Farthest pairs by tiles, many groups and many probes, against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from dispersa.operators import diameter, diversity, groups, kcenter, matching, pairs, probes, tiles


def table(spark, vectors, ids=None, group=None):
    ids = range(len(vectors)) if ids is None else ids
    rows = [(int(i), [float(x) for x in v], int(g)) for i, v, g in zip(ids, vectors, group if group is not None else [0] * len(vectors))]
    return spark.createDataFrame(rows, "point_id bigint, vec array<double>, _gi int")


def brute_farthest(vectors):
    """The largest squared distance, and the smallest pair of places that has it."""
    best = (-1.0, 0, 0)
    for i in range(len(vectors)):
        sq = np.zeros(len(vectors) - i)
        for c in range(vectors.shape[1]):
            sq += (vectors[i:, c] - vectors[i, c]) ** 2
        if sq.max() > best[0]:
            best = (float(sq.max()), i, i + int(sq.argmax()))
    return best


@pytest.mark.parametrize("task_points", [4096, 100])
def test_clustered_points_leave_most_pairs_closed(spark, monkeypatch, task_points):
    """Made-up clusters in eight dimensions, with some rows twice."""
    monkeypatch.setattr(tiles, "TASK_POINTS", task_points)
    rng = np.random.default_rng(1)
    centers = rng.standard_normal((6, 8)) * 10
    x = np.round(centers[rng.integers(0, 6, 7000)] + rng.standard_normal((7000, 8)), 3)
    x[6500:] = x[:500]
    points = table(spark, x).withColumnRenamed("point_id", "_id").withColumnRenamed("vec", "_vec")
    far = int(((x - x[0]) ** 2).sum(axis=1).argmax())  # a long pair to begin with, as two passes over the points find it
    sq = probes.squared_distances(x[far:far + 1], x)[0]
    found, share = tiles.farthest_by_tiles(points, {0: len(x)}, {0: (float(sq.max()), *sorted((far, int(sq.argmax()))))})
    assert found[0] == brute_farthest(x)
    assert share < 0.1


def test_diameter_beyond_the_plane_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(diameter, "TILED_FROM", 500)
    monkeypatch.setattr(diameter, "DIRECT_PAIRS", 1000)
    rng = np.random.default_rng(2)
    x = rng.standard_normal((1500, 8))
    x[700:1400] /= np.linalg.norm(x[700:1400], axis=1, keepdims=True) / 3  # on a sphere, where nothing can be pruned
    group = np.repeat([0, 1, 2], [700, 700, 100])
    points = table(spark, x, group=group).withColumnRenamed("_gi", "g")
    got = {r.g: (r.n_points, r.diameter) for r in diameter.diameter_per_group(points, "g").collect()}
    want = {g: (int((group == g).sum()), brute_farthest(x[group == g])[0] ** 0.5) for g in (0, 1, 2)}
    assert got == want


def test_every_method_of_the_comparison_against_all_distances(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 5))
    rows = {r.method: r for r in diameter.compare_diameters(table(spark, x), 6).collect()}
    exact = brute_farthest(x)[0] ** 0.5
    picks, near = [0], ((x - x[0]) ** 2).sum(axis=1)
    while len(picks) < 6:
        picks.append(int(near.argmax()))
        near = np.minimum(near, ((x - x[picks[-1]]) ** 2).sum(axis=1))
    assert rows["exact"].diameter == pytest.approx(exact)
    assert rows["kcenter"].diameter == pytest.approx(brute_farthest(x[picks])[0] ** 0.5)
    assert exact / 2 <= rows["sampled"].diameter <= exact * (1 + 1e-12)


def test_ten_thousand_probes(spark):
    rng = np.random.default_rng(4)
    x, p = np.round(rng.uniform(0, 50, (300, 3)), 1), np.round(rng.uniform(0, 50, (10_000, 3)), 1)
    p[9000:] = p[:1000]  # at the same places
    points, ps = table(spark, x), table(spark, p, range(100, 10_100)).toDF("probe_id", "vec", "g")
    sq = probes.squared_distances(x, p)
    near = {r.point_id: (r.probe_id, r.dist) for r in probes.nearest_probe(points, ps).collect()}
    assert near == {i: (int(sq[i].argmin()) + 100, float(np.sqrt(sq[i].min()))) for i in range(300)}
    far = {r.probe_id: (r.farthest_point_id, r.max_dist) for r in probes.probe_eccentricity(points, ps).collect()}
    assert far == {j + 100: (int(sq[:, j].argmax()), float(np.sqrt(sq[:, j].max()))) for j in range(10_000)}
    every = probes.cross_distances(points, ps)
    assert every.count() == 3_000_000 and every.where("dist < 0").count() == 0
    one = {r.probe_id: r.dist for r in every.where("point_id = 7").collect()}
    assert one == {j + 100: float(np.sqrt(sq[7, j])) for j in range(10_000)}


def test_many_groups_are_not_sorted(spark):
    rows = spark.range(200_000).selectExpr("cast(id % 1000 as int) as _gi", "id as _id", "double(pmod(xxhash64(id), 97)) as v", "array(double(id)) as _vec")
    best = groups.best_rows(rows, "v", ["_id"])
    want = {r["_gi"]: (r.v, r.i) for r in rows.groupBy("_gi").agg({"v": "max"}).withColumnRenamed("max(v)", "v").join(rows, ["_gi", "v"])
            .groupBy("_gi", "v").agg({"_id": "min"}).withColumnRenamed("min(_id)", "i").collect()}
    assert {gi: (-r["_neg"], r["_id"]) for gi, r in best.items()} == want and len(want) == 1000


@pytest.mark.parametrize("n", [2, 3, 5000])
def test_each_point_meets_the_next(spark, n):
    rng = np.random.default_rng(6)
    x, ids = rng.standard_normal((n, 3)), rng.permutation(10 * n)[:n] - n
    got = {r.point_id: (r.next_id, r.sq_dist) for r in pairs.distance_to_next(table(spark, x, ids).repartition(7)).collect()}
    order = np.argsort(ids)
    sq = [float((d[0] * d[0] + d[1] * d[1]) + d[2] * d[2]) for d in x[order][:-1] - x[order][1:]]
    assert got == {int(a): (int(b), s) for a, b, s in zip(ids[order], ids[order][1:], sq)}


def test_a_million_excluded_ids(spark):
    x = np.array([[0.0], [100.0], [3.0], [50.0], [7.0]])
    points = table(spark, x, [1, 2, 3, 4, 2_000_000])
    excluded = spark.range(2, 1_000_002).where("id <> 3")
    assert [tuple(r) for r in diameter.farthest_pair(points, exclude=excluded).collect()] == [(1, 2_000_000, 7.0)]
    assert [tuple(r) for r in diameter.farthest_pair(points, exclude=[2, 4]).collect()] == [(1, 2_000_000, 7.0)]


def brute_matching(x, k):
    """Places of the picked points, by the full matrix of distances."""
    sq = probes.squared_distances(x, x)
    sq[np.tril_indices(len(x))] = -1
    picks = []
    for _ in range(k // 2):
        a, b = np.unravel_index(sq.argmax(), sq.shape)
        picks += [int(a), int(b)]
        for i in (a, b):
            sq[i], sq[:, i] = -1, -1
    return picks + ([min(set(range(len(x))).difference(picks))] if k % 2 else [])


@pytest.mark.parametrize(("k", "task_points"), [(2, 4096), (9, 100), (40, 4096)])
def test_matching_by_tiles_picks_the_same_pairs(spark, monkeypatch, k, task_points):
    """Made-up clusters with ties: a third of the rows is there twice."""
    monkeypatch.setattr(tiles, "TASK_POINTS", task_points)
    monkeypatch.setattr(matching, "TILED_FROM", 500)
    rng = np.random.default_rng(7)
    x = np.round(rng.standard_normal((6, 8))[rng.integers(0, 6, 2400)] * 10 + rng.standard_normal((2400, 8)), 1)
    x[1600:] = x[:800]
    group = np.repeat([0, 1, 2], [1400, 900, 100])
    got = matching.greedy_matching(table(spark, x, group=group).withColumnRenamed("_gi", "g"), k, group_col="g").orderBy("g", "rank").collect()
    for g in (0, 1, 2):
        places = np.flatnonzero(group == g)
        assert [r.point_id for r in got if r.g == g] == places[brute_matching(x[places], k)].tolist()


def test_matching_leaves_most_tile_pairs_closed(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((6, 8))[rng.integers(0, 6, 12_000)] * 10 + rng.standard_normal((12_000, 8))
    points = table(spark, x).selectExpr("_gi", "point_id as _id", "point_id as _ord", "vec as _vec")
    laid = tiles.lay_tiles(points, {0: len(x)})
    found, share = matching.long_partners(laid, 7, 4)
    assert share < 0.2
    assert found.count() < 7 * len(x)
    laid.cached.unpersist()


def test_matching_drops_inner_points_before_they_are_copied(spark):
    """Points around one middle: the tiles' bounds close few tile pairs there."""
    x = np.random.default_rng(10).standard_normal((12_000, 16))
    points = table(spark, x).selectExpr("_gi", "point_id as _id", "point_id as _ord", "vec as _vec")
    outer, floors = matching.outer_points(points, {0: len(x)}, 4)
    left = {r["_id"] for r in outer.select("_id").collect()}
    picks = brute_matching(x, 8)
    assert left.issuperset(picks) and len(left) < len(x) / 10
    assert floors[0] <= probes.squared_distances(x[picks[-2:-1]], x[picks[-1:]])[0, 0]
    got = matching.greedy_matching(table(spark, x).drop("_gi"), 8).orderBy("rank").collect()
    assert [r.point_id for r in got] == picks


def test_matching_drops_points_that_reach_no_far_cluster(spark):
    """Made-up clusters at about the same distance from the middle, which alone says little there."""
    rng = np.random.default_rng(11)
    directions = rng.standard_normal((8, 16))
    directions *= 12 / np.linalg.norm(directions, axis=1, keepdims=True)
    x = directions[rng.integers(0, 8, 6000)] + rng.standard_normal((6000, 16)) / 2
    x[5000:] = x[:1000]
    group = np.repeat([0, 1], [5500, 500])
    points = table(spark, x, group=group).selectExpr("_gi", "point_id as _id", "point_id as _ord", "vec as _vec")
    outer, floors = matching.outer_points(points, {0: 5500, 1: 500}, 4)
    left = {r["_id"] for r in outer.where("_gi = 0").select("_id").collect()}
    picks = brute_matching(x[:5500], 8)
    assert left.issuperset(picks) and len(left) < 5500 / 10
    assert 0 < floors[0] <= probes.squared_distances(x[picks[-2:-1]], x[picks[-1:]])[0, 0]
    assert {r["_id"] - 5500 for r in outer.where("_gi = 1").select("_id").collect()}.issuperset(brute_matching(x[5500:], 8))


def test_no_point_is_farther_than_its_reach(spark):
    rng = np.random.default_rng(12)
    x = np.round(rng.standard_normal((5, 4))[rng.integers(0, 5, 3000)] * 20 + rng.standard_normal((3000, 4)), 1)
    x[0] = 1e6  # one misread, far from all others
    points = table(spark, x).selectExpr("_gi", "point_id as _id", "vec as _vec")
    reach = {r["_id"]: r["_r"] for r in tiles.with_reach(points, {0: np.unique(x[:40], axis=0)}).collect()}
    farthest = np.sqrt(probes.squared_distances(x, x).max(axis=1))
    found = np.array([reach[i] for i in range(3000)])
    assert (found >= farthest).all() and np.median(found / farthest) < 1.2


def test_traversal_in_tasks_equals_rounds(spark, monkeypatch):
    rng = np.random.default_rng(9)
    x = np.round(rng.uniform(0, 9, (600, 2)))  # many ties and repeated places
    group = np.repeat([0, 1, 2], [400, 190, 10])
    points = table(spark, x, rng.permutation(600), group).withColumnRenamed("_gi", "g")
    results = []
    for values in (kcenter.TASK_VALUES, 400, 0):  # all groups in tasks, some, none
        monkeypatch.setattr(kcenter, "TASK_VALUES", values)
        results.append([[tuple(r) for r in found.collect()] for found in (
            kcenter.farthest_first(points, 12, group_col="g").to_df().orderBy("g", "rank"),
            kcenter.farthest_first(points, 12, group_col="g", final_radius=True).to_df().orderBy("g", "rank"),
            kcenter.center_table(points, 12, group_col="g").orderBy("_gi", "rank"))])
    assert results[0] == results[1] == results[2] and len(results[0][2]) > 24


def test_a_thousand_blocks_merged_level_by_level(spark):
    rng = np.random.default_rng(10)
    x = rng.standard_normal((12_000, 3))
    x[77], x[5000] = (90, 0, 0), (-90, 0, 0)
    points = table(spark, x)
    core = diversity.merged_coreset(points, 4, 1000, "point_id", "vec", merge=10)
    assert core.groupBy("_gi").count().where("count > 4").isEmpty() and 4 <= core.count() <= 40
    picks = [r.point_id for r in diversity.maximize_diversity(points, 4, 1000, merge=10).orderBy("rank").collect()]
    assert picks[:2] == [77, 5000] and len(set(picks)) == 4
    sizes = {r.block: r["count"] for r in diversity.with_blocks(points, 1000)[0].groupBy("block").count().collect()}
    plain = {r.block: r["count"] for r in diversity.kcenter_coreset(points, 4, 1000).groupBy("block").count().collect()}
    assert plain == {block: min(4, n) for block, n in sizes.items()} and len(plain) == 1000


@pytest.mark.parametrize("offset", [0.0, 1e6])
def test_whole_tiles_reduce_every_pair_exactly(spark, monkeypatch, offset):
    """Lattice points, many of them equal, have many distances on the edge of a bin."""
    rng = np.random.default_rng(3)
    x = np.vstack([rng.integers(0, 9, (700, 3)), rng.normal(0, 1e-5, (300, 3))]) + offset
    monkeypatch.setattr(pairs, "TILE_COORDINATES", 1000)
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "point_id bigint, vec array<double>")
    i, j = np.triu_indices(len(x), 1)
    dist = np.sqrt(((x[i] - x[j]) ** 2).sum(axis=1))
    bins, n = np.unique(np.floor(dist), return_counts=True)
    assert sorted(map(tuple, pairs.pairwise_distance_histogram(points).collect())) == list(zip(bins.tolist(), n.tolist(), strict=True))
    assert pairs.mean_pairwise_distance(points).first().mean_dist == pytest.approx(dist.mean(), rel=1e-11)
    listed = pairs.pairwise_distances(points).toPandas().sort_values(["id_a", "id_b"])
    assert (listed.id_a == i).all() and (listed.id_b == j).all() and (listed.dist == dist).all()


def test_large_tiles_keep_copies_few(spark):
    """Each point is copied once for each tile, so tiles must not be small."""
    points = spark.range(300_000).selectExpr("id as point_id", "array(double(id), 0d, 0d, 0d) as vec")
    met = pairs.tile_meetings(pairs.index_points(points, "point_id", "vec"), "point_id", "vec")
    copies, most = met.selectExpr("sum(size(ids_a) + if(ids_b is null, 0, size(ids_b)))", "max(size(ids_a))").first()
    assert copies <= 40 * 300_000 and most <= pairs.TILE_COORDINATES // 4
