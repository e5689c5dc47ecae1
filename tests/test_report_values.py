"""Reports whose result SQL cannot state, against plain Python on small tables."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest

from conftest import duck
from test_selection import brute_kcenter, brute_matching, sq

from dispersa.plans import counting, jobs, lines, points
from dispersa.streaming import jobs as streams


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def features(folder):
    return {i: (vec, species) for i, vec, species in duck(folder).execute("SELECT point_id, vec, species FROM feature_points").fetchall()}


@pytest.fixture(scope="module")
def vecs(features):
    return {i: vec for i, (vec, _) in features.items()}


def mean_dist(ids, vecs):
    apart = [math.dist(vecs[a], vecs[b]) for a, b in combinations(ids, 2)]
    return sum(apart) / len(apart)


def coreset(vecs, k):
    return [i for b in range(4) for i in brute_kcenter({i: v for i, v in vecs.items() if i % 4 == b}, k)]


def test_coreset_and_selection_scores(spark, folder, vecs):
    got = points.kcenter_coreset(spark, folder).orderBy("block", "rank").collect()
    assert [r.point_id for r in got] == coreset(vecs, 8)
    assert [(r.block, r["rank"]) for r in got] == [(b, r) for b in range(4) for r in range(1, 9)]
    scores = {r.k: (r.n_points, r.mean_dist) for r in points.diversity_scores_by_k(spark, folder).collect()}
    feasible = [k for k in (2, 4, 8, 16, 32) if k <= len(vecs) // 4]
    assert scores == {k: (k, pytest.approx(mean_dist(brute_matching(coreset(vecs, k), vecs, k), vecs))) for k in feasible}
    methods = {r.method: r.mean_dist for r in points.compare_diversity_methods(spark, folder).collect()}
    picks = {"kcenter": brute_kcenter(vecs, 8), "matching": brute_matching(sorted(vecs), vecs, 8),
             "coreset_matching": brute_matching(coreset(vecs, 8), vecs, 8)}
    assert methods == {m: pytest.approx(mean_dist(ids, vecs)) for m, ids in picks.items()}


def test_clusters_around_centers(spark, folder, features, vecs):
    centers = brute_kcenter(vecs, 8)
    near = {i: min(centers, key=lambda c: sq(vecs[i], vecs[c])) for i in vecs}  # ties: the first center
    members = {c: [math.dist(vecs[i], vecs[c]) for i in vecs if near[i] == c] for c in centers}
    got = {r["rank"]: tuple(r)[1:] for r in points.kcenter_cluster_stats(spark, folder).collect()}
    assert got == {rank: (c, len(members[c]), pytest.approx(max(members[c])), pytest.approx(sum(members[c]) / len(members[c])))
                   for rank, c in enumerate(centers, 1)}
    mix = {(r.center_id, r.species): r.n for r in points.center_species_mix(spark, folder).collect()}
    assert mix == Counter((near[i], species) for i, (_, species) in features.items())


def test_jobs_over_point_lines(spark, folder):
    valid = {r[0]: r[1] for r in duck(folder).execute(lines.VALID_POINT_LINES_SQL).fetchall()}
    far = jobs.diameter_report(spark, folder).first()
    centers = brute_kcenter(valid, 8)
    exact, among_centers = (max(math.dist(valid[a], valid[b]) for a, b in combinations(ids, 2)) for ids in (valid, centers))
    assert (far.n_points, far.exact_diameter, far.kcenter_diameter) == (len(valid), pytest.approx(exact), pytest.approx(among_centers))
    assert exact / 2 <= far.sampled_diameter <= exact * (1 + 1e-12)
    chosen = jobs.diversity_report(spark, folder).orderBy("rank").collect()
    want = brute_matching(coreset(valid, 8), valid, 8)
    assert [r.point_id for r in chosen] == want
    mean = mean_dist(want, valid)
    assert all((r.mean_dist, r.shrunk_mean_dist) == (pytest.approx(mean), pytest.approx(mean * 8 / 9)) for r in chosen)


def test_distinct_ids_are_close(spark, folder):
    exact = {r[0]: r[1] for r in duck(folder).execute(counting.DISTINCT_IDS_PER_CLASS_SQL).fetchall()}
    got = {r[0]: r[1] for r in counting.approx_distinct_ids_per_class(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[c] - n) <= max(1, 0.1 * n) for c, n in exact.items())


def test_streamed_selection(spark, folder, vecs, scratch):
    table = spark.read.parquet(f"{folder}/feature_points.parquet")
    table.coalesce(1).write.parquet(f"{scratch}/arrived")
    got = streams.stream_diversity(spark, f"{scratch}/arrived", table.schema, f"{scratch}/job", 8).orderBy("rank").collect()
    want = brute_matching(brute_kcenter(vecs, 16), vecs, 8)
    assert [r.point_id for r in got] == want
    assert got[0].mean_dist == pytest.approx(mean_dist(want, vecs))
