"""Clusters around centroids, with bounds that save most distance computations.

Each vector carries a lower bound on its distance to every centroid but its
own.  When centroids move, the bound loosens, though by less than they moved:
a cluster lies in a sphere, and what counts is how much nearer another centroid
can have come to any point of that sphere.  A vector that is still nearer to
its own centroid than the bound says stays where it is.  The others are
compared with all centroids.

Vectors are whole numbers, so distances, sums and centroids are exact and don't
depend on how the table is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.text import column
from dispersa.llm.vectors import complete, whole_steps
from dispersa.session import reliable_checkpoint

#: Bounds are rounded away from a wrong decision by this share.
SLACK = 1e-9
STATE = "vec_id long, vector array<int>, cluster int, distance long, others double"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors (rows) to centroids (columns)."""
    small = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < 1 << 20
    x, c = (a.astype(float if small else np.int64) for a in (vectors, centroids))  # floats are exact here, and faster
    return ((x**2).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c**2).sum(axis=1)).astype(np.int64)


def loosening(before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """By how much the bounds of each cluster loosen when centroids move.

    In the plane through a sphere's center and another centroid's old and new
    place, let m be the middle between these two places.  A point seen from m at
    an angle a to the move gets nearer by at most cos(a) times the move, so the
    point of the sphere with the smallest angle decides.
    """
    moves = after - before
    lengths = np.sqrt((moves**2).sum(axis=1))
    directions = moves / np.maximum(lengths, 1e-300)[:, None]
    out = np.zeros(len(before))
    for own, radius in enumerate(radii):
        seen = before[own] - (before + after) / 2
        apart = np.sqrt((seen**2).sum(axis=1))
        along = (seen * directions).sum(axis=1)
        center = np.arctan2(np.sqrt(np.maximum(apart**2 - along**2, 0)), along)
        sphere = np.where(apart > radius, np.arcsin(np.minimum(radius / np.maximum(apart, 1e-300), 1)), np.pi)
        nearer = lengths * np.maximum(np.cos(np.maximum(center - sphere, 0)), 0)
        nearer[own] = 0
        out[own] = nearer.max() + SLACK * (lengths.max() + apart.max())
    return out


def assign(vectors: pd.DataFrame, centroids: np.ndarray, loosened: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
    """New ``cluster``, ``distance`` (squared) and ``others`` (lower bound on the
    distance to all other centroids) of vectors, and which were compared with all."""
    x = np.stack(vectors["vector"]).astype(np.int64)
    cluster = vectors["cluster"].to_numpy().copy()
    distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
    others = vectors["others"].to_numpy() - loosened[cluster]
    unclear = np.sqrt(distance) * (1 + SLACK) >= others
    if unclear.any():
        every = squared_distances(x[unclear], centroids)
        cluster[unclear] = every.argmin(axis=1)  # the first of equals
        distance[unclear] = every.min(axis=1)
        every[np.arange(len(every)), cluster[unclear]] = np.iinfo(np.int64).max
        others[unclear] = np.sqrt(every.min(axis=1)) * (1 - SLACK) if len(centroids) > 1 else np.inf
    return vectors.assign(cluster=cluster, distance=distance, others=others), unclear


def _assigned(state: DataFrame, centroids: np.ndarray, loosened: np.ndarray) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield assign(frame, centroids, loosened)[0]

    return state.mapInPandas(run, STATE)


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centroids' next places, and the radius of each cluster around the present ones."""
    k, d = centroids.shape

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, farthest = np.zeros((k, d + 1), np.int64), np.zeros(k, np.int64)
        for frame in frames:
            if len(frame):
                x = np.stack(frame["vector"]).astype(np.int64)
                cluster = frame["cluster"].to_numpy()
                np.maximum.at(farthest, cluster, frame["distance"].to_numpy())
                for own in np.unique(cluster):
                    members = x[cluster == own]
                    totals[own, 0] += len(members)
                    totals[own, 1:] += members.sum(axis=0)
        used = np.flatnonzero(totals[:, 0])
        yield pd.DataFrame({"cluster": np.repeat(used, d + 1), "place": np.tile(np.arange(d + 1), len(used)),
                            "total": totals[used].ravel(), "farthest": np.repeat(farthest[used], d + 1)})

    sums = state.mapInPandas(partial, "cluster int, place int, total long, farthest long").groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.max("farthest").alias("farthest")).collect()
    found = {(r.cluster, r.place): int(r.total) for r in sums}
    after, radii = centroids.copy(), np.zeros(k)
    for r in sums:
        radii[r.cluster] = np.sqrt(r.farthest) * (1 + SLACK)
        if r.place:
            after[r.cluster, r.place - 1] = found[r.cluster, r.place] // found[r.cluster, 0]
    return after, radii


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, steps: float = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign vectors to ``k`` clusters after ``rounds`` rounds of moving centroids.

    Components are counted in whole steps, ``steps`` to one.  The first
    centroids are the vectors whose id and ``seed`` have the smallest SHA-256.
    Each round assigns every vector to its nearest centroid (the lower number of
    equals) and moves each centroid to the mean of its vectors, rounded down;
    one without vectors stays.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in steps),
    ``cluster_inertia`` and ``inertia`` (distances added up over the cluster and
    over all, null beyond 64 bits) and ``centroid_sha256`` of the final
    centroid's components.  Vectors that are null, have another number of
    components or hold a null or non-finite one are left out.  Rows that repeat
    an id each count; rows without id can't be a first centroid.  With fewer
    than ``k`` vectors there are fewer clusters.
    """
    vector = column(vector_col)
    points = vectors.where(complete(vector) & (F.size(vector) == dimensions)).select(
        column(id_col).cast("long").alias("vec_id"), whole_steps(vector, steps).alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = points.where("vec_id is not null").orderBy(draw, "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), dimensions)
    state = points.where(F.lit(bool(first))).selectExpr(
        "vec_id", "vector", "0 as cluster", "0L as distance", "double('-infinity') as others")
    loosened = np.zeros(len(centroids))
    for _ in range(rounds if first else 0):
        state = reliable_checkpoint(_assigned(state, centroids, loosened))
        after, radii = _moved(state, centroids)
        loosened, centroids = loosening(centroids, after, radii), after
    final = reliable_checkpoint(_assigned(state, centroids, loosened).select("vec_id", "cluster", "distance"))
    inertia = {r.cluster: int(r.total) for r in final.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}

    def held(total: int) -> int | None:
        return total if total < 1 << 63 else None

    facts = [(own, held(total), held(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[own])).encode()).hexdigest())
             for own, total in inertia.items()]
    about = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(about), "cluster").select(  # one row for each cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
