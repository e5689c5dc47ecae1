"""Clusters and whitened vectors against plain versions that look at everything."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from dispersa.llm import clustering, whitening

INF = float("inf")
SCHEMA = "vec_id long, embedding array<float>, cluster string, vector string"
#: Rows made up to be left out.
ODD = [(9001, None), (9002, []), (9003, [None] * 8), (9004, [float("nan")] * 8), (9005, [1.0] * 7 + [-INF]), (9006, [1.0] * 5)]


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA).repartition(5)


def floored(vector) -> list[int]:
    return [int(np.floor(64 * float(np.float32(x)))) for x in vector]


def brute_clusters(rows, k, rounds):
    """Every vector against every centroid, in Python's whole numbers."""
    points = [(i, floored(v)) for i, v in rows]
    first = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in points if i is not None)[:k]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in points:
            members.setdefault(nearest(v)[1], []).append(v)
        for j, own in members.items():
            centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *nearest(v)) for i, v in points]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(d for _, d, _ in found)
    return sorted(((i, j, d, sum(e for _, e, other in found if other == j), total, sha[j]) for i, d, j in found), key=repr)


@pytest.mark.parametrize("k, rounds", [(5, 4), (16, 3), (1, 2), (400, 1)])
def test_clusters_equal_a_full_scan(spark, k, rounds):
    rng = np.random.default_rng(5)
    centers = rng.standard_normal((5, 8))
    rows = [(i, (centers[i % 5] + 0.2 * rng.standard_normal(8)).tolist()) for i in range(150)]
    rows += [(1000 + i, [0.5] * 8) for i in range(60)] + [(3, [0.0] * 8), (None, [0.1] * 8), (2000, [4e5, -4e5] * 4)]
    got = clustering.cluster_vectors(table(spark, rows + ODD), k=k, rounds=rounds, dimensions=8)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_clusters(rows, k, rounds)


def test_no_vectors_to_cluster_or_whiten(spark):
    for rows in ([], ODD[:5]):
        assert clustering.cluster_vectors(table(spark, rows)).count() == 0
        assert whitening.whiten(table(spark, rows)).count() == 0


def test_bounds_hold_and_loosen_less_than_centroids_move():
    rng = np.random.default_rng(6)
    less = 0
    for _ in range(200):
        before = rng.standard_normal((4, 3)) * 5
        after = before + rng.standard_normal((4, 3)) * rng.choice([0, 0.1, 3], (4, 1))
        radii = rng.uniform(0, 4, 4)
        loosened = clustering.loosening(before, after, radii)
        for own in range(4):
            inside = rng.standard_normal((500, 3))
            inside *= (radii[own] * rng.uniform(0.5, 1, (500, 1))) / np.linalg.norm(inside, axis=1, keepdims=True)
            nearer = [np.linalg.norm(before[own] + inside - before[j], axis=1) - np.linalg.norm(before[own] + inside - after[j], axis=1)
                      for j in range(4) if j != own]
            assert np.max(nearer) <= loosened[own]
            moved = max(np.linalg.norm(after[j] - before[j]) for j in range(4) if j != own)
            less += loosened[own] < 0.9 * moved
    assert less > 300


def test_settled_vectors_are_not_scanned_again():
    rng = np.random.default_rng(7)
    centers = rng.integers(-900, 900, (6, 16))
    x = np.repeat(centers, 300, axis=0) + rng.integers(-60, 60, (1800, 16))
    import pandas as pd
    rows = pd.DataFrame({"vec_id": range(len(x)), "vector": list(x), "cluster": 0, "distance": 0, "others": -INF})
    rows, scanned = clustering.assign(rows, centers, np.zeros(6))
    assert scanned.all()
    radii = np.sqrt(rows.groupby("cluster")["distance"].max().to_numpy())
    after = centers + rng.integers(-30, 30, centers.shape)
    moved, scanned = clustering.assign(rows, after, clustering.loosening(centers, after, radii))
    assert scanned.mean() < 0.05
    assert (moved["cluster"] == clustering.squared_distances(x, after).argmin(axis=1)).all()


@pytest.mark.parametrize("kind", ["spread", "equal variances", "flat", "single"])
def test_whitening_equals_a_full_decomposition(spark, kind):
    rng = np.random.default_rng(8)
    if kind == "equal variances":  # every direction has the same, so any basis will do
        vectors = np.vstack([np.eye(6), -np.eye(6)]) * 3
    else:
        vectors = {"spread": rng.standard_normal((200, 6)) * [9, 5, 4, 3, 2, 1], "single": np.ones((1, 6)),
                   "flat": rng.standard_normal((50, 1)) * np.ones(6)}[kind]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500 + i, vectors[0].tolist()) for i in range(30)] + [(None, vectors[0].tolist())]
    got = {r.vec_id: r for r in whitening.whiten(table(spark, rows + ODD), k=4).collect()}
    assert len(got) == len(rows)
    x = {i: [v + 1_000_000 for v in floored(v)] for i, v in rows}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    centered = fit - fit.mean(axis=0)
    values, basis = np.linalg.eigh(centered.T @ centered / n)
    real = [c for c in range(5, 1, -1) if values[c] > 1e-6]
    for i, v in x.items():
        r = got[i]
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(v, sums)) and r.identity_error < 1e-9
        assert len(r.whitened) == len(real) == len(r.explained)
        assert np.allclose(r.explained, [values[c] / values.sum() for c in real])
        if kind == "spread":
            want = [(np.array(v) - fit.mean(axis=0)) @ basis[:, c] / values[c] ** 0.5 for c in real]
            assert np.allclose(np.abs(r.whitened), np.abs(want), atol=1e-8)


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(1, [500_000.0, 0.0]), (2, [-500_000.0, 0.0])] + [(3 + i, [0.0, float(i)]) for i in range(100)]
    got = {r.vec_id: r.deviation for r in whitening.whiten(table(spark, rows)).collect()}
    n, x = len(rows), [floored(v) for _, v in rows]
    sums = [sum(c) for c in zip(*x)]
    exact = {i: sum((n * a - s) ** 2 for a, s in zip(v, sums)) for (i, _), v in zip(rows, x)}
    assert got == {i: d if d < 2**63 else None for i, d in exact.items()} and None in got.values() or max(exact.values()) < 2**63


def test_eigenvalues_are_counted_and_numbered_right():
    rng = np.random.default_rng(9)
    for size in (1, 2, 7, 30):
        basis = np.linalg.qr(rng.standard_normal((size, size)))[0]
        values = np.sort(rng.choice([0, 1, 1 + 1e-6, 5, 9], size))[::-1].astype(float)
        matrix = (basis * values) @ basis.T
        assert [whitening.count_above(matrix, s) for s in (-1, 0.5, 3, 7, 10)] == [(values > s).sum() for s in (-1, 0.5, 3, 7, 10)]
        found, vectors = whitening.leading_eigenpairs(matrix, size)
        assert np.allclose(found, values[values > 0], atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-10) and np.allclose(vectors @ vectors.T, np.eye(len(found)))
