"""Distances from every point to a reference set of probe points.

The probe set is checked against ``max_probes`` and travels to the tasks beside
the code.  A NumPy kernel compares each Arrow batch of points with the probes, a
chunk at a time, so memory stays the same however many probes there are.  Every
operator here is a single pass over the points: no join, no shuffle of the
points (the per-probe aggregates shuffle one partial row per probe and task).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa.functions.vectors import check_dim, vec_literal

MAX_PROBES = 1_000_000
#: Distances held at a time by a task.
CHUNK = 1 << 20


def collect_probes(probes: DataFrame, id_col: str = "probe_id", vec_col: str = "vec",
                   max_probes: int = MAX_PROBES) -> list[tuple[int, list]]:
    """The probe set as ``[(id, vec)]`` sorted by id, after checking its size
    and that all vectors have one dimension and finite values."""
    rows = probes.select(id_col, vec_col).limit(max_probes + 1).collect()
    if len(rows) > max_probes:
        raise ValueError(f"more than {max_probes} probes; every task holds them all")
    out = sorted((r[id_col], [float(x) for x in r[vec_col]]) for r in rows)
    dims = {len(v) for _, v in out}
    if len(dims) > 1:
        raise ValueError("probes have mixed dimensions")
    if any(x != x or x in (float("inf"), float("-inf")) for _, v in out for x in v):
        raise ValueError("probes hold non-finite coordinates")
    return out


def _checked(points: DataFrame, vec_col: str, dim: int) -> DataFrame:
    return points.withColumn(vec_col, F.col(vec_col).cast("array<double>")).withColumn(vec_col, check_dim(vec_col, dim))


def per_probe(probes: list | Column, vec_col: str, dim: int) -> Column:
    """Array of ``(sq, p)``: squared distance to each probe, and its id.

    The probes are a column of ``(p, v)`` structs or a list, which becomes one
    constant array; the compiled code stays small however many there are.
    """
    if not isinstance(probes, Column):
        probes = F.array(*[F.struct(F.lit(pid).cast("bigint").alias("p"), vec_literal(vec).alias("v")) for pid, vec in probes])
    return F.transform(probes, lambda q: F.struct(
        sum(((F.col(vec_col)[i] - q["v"][i]) * (F.col(vec_col)[i] - q["v"][i]) for i in range(1, dim)),
            (F.col(vec_col)[0] - q["v"][0]) * (F.col(vec_col)[0] - q["v"][0])).alias("sq"), q["p"].alias("p")))


def squared_distances(points: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Squared distance of each point (row) to each probe (column), summed
    coordinate by coordinate as the column expressions do."""
    out = np.zeros((len(points), len(probes)))
    for x, p in zip(points.T, probes.T, strict=True):
        apart = x[:, None] - p
        out += apart * apart
    return out


def _chunks(batches: Iterator[pa.RecordBatch], vec_col: str, probes: np.ndarray) -> Iterator[tuple[pa.RecordBatch, Iterator]]:
    """Each batch with the squared distances to its probes: pairs of the first probe's place and a matrix."""
    for batch in batches:
        if batch.num_rows:
            points = batch.column(vec_col).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            width = max(1, CHUNK // batch.num_rows)
            yield batch, ((i, squared_distances(points, probes[i:i + width])) for i in range(0, len(probes), width))


def _arrays(ps: list) -> tuple[np.ndarray, np.ndarray]:
    return np.array([pid for pid, _ in ps], np.int64), np.array([vec for _, vec in ps], float).reshape(len(ps), -1)


def cross_distances(points: DataFrame, probes: DataFrame, id_col: str = "point_id", vec_col: str = "vec",
                    probe_id: str = "probe_id", probe_vec: str = "vec") -> DataFrame:
    """``<id_col>, probe_id, dist`` for every (point, probe) pair."""
    ps = collect_probes(probes, probe_id, probe_vec)
    if not ps:
        return points.sparkSession.createDataFrame([], f"{id_col} bigint, probe_id bigint, dist double")
    ids, vectors = _arrays(ps)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parts in _chunks(batches, "_vec", vectors):
            for first, sq in parts:
                rows = np.repeat(np.arange(len(sq)), sq.shape[1])
                yield pa.RecordBatch.from_arrays([
                    batch.column("_id").take(pa.array(rows)), pa.array(np.tile(ids[first:first + sq.shape[1]], len(sq))),
                    pa.array(np.sqrt(sq.ravel()))], ["_id", "probe_id", "dist"])

    pts = _checked(points.select(F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec")), "_vec", vectors.shape[1])
    schema = T.StructType([T.StructField("_id", pts.schema["_id"].dataType), T.StructField("probe_id", T.LongType()),
                           T.StructField("dist", T.DoubleType())])
    return pts.mapInArrow(compared, schema).withColumnRenamed("_id", id_col)


def nearest_probe(points: DataFrame, probes: DataFrame, id_col: str = "point_id", vec_col: str = "vec",
                  probe_id: str = "probe_id", probe_vec: str = "vec", keep: tuple[str, ...] = ()) -> DataFrame:
    """``<id_col>, probe_id, dist`` of each point's closest probe (ties,
    including co-located probes, to the lowest probe id)."""
    ps = collect_probes(probes, probe_id, probe_vec)
    if not ps:
        raise ValueError("no probes")
    return nearest_of(points, ps, id_col, vec_col, keep)


def nearest_of(points: DataFrame, ps: list, id_col: str = "point_id", vec_col: str = "vec",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Nearest of an already collected probe list ``[(id, vec)]``, sorted by id."""
    ids, vectors = _arrays(ps)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parts in _chunks(batches, "_vec", vectors):
            best, place = np.full(batch.num_rows, np.inf), np.zeros(batch.num_rows, int)
            for first, sq in parts:
                found = sq.argmin(axis=1)  # the first of equals
                least = sq[np.arange(len(sq)), found]
                nearer = least < best
                best, place = np.where(nearer, least, best), np.where(nearer, found + first, place)
            others = [c for i, c in enumerate(batch.columns) if batch.schema.names[i] != "_vec"]
            yield pa.RecordBatch.from_arrays([*others, pa.array(ids[place]), pa.array(np.sqrt(best))],
                                             [*(n for n in batch.schema.names if n != "_vec"), "probe_id", "dist"])

    pts = _checked(points.select(id_col, *keep, F.col(vec_col).alias("_vec")), "_vec", vectors.shape[1])
    schema = T.StructType([*pts.drop("_vec").schema.fields, T.StructField("probe_id", T.LongType()), T.StructField("dist", T.DoubleType())])
    return pts.mapInArrow(nearest, schema)


def probe_cluster_stats(points: DataFrame, probes: DataFrame, id_col: str = "point_id", vec_col: str = "vec",
                        probe_id: str = "probe_id", probe_vec: str = "vec") -> DataFrame:
    """``probe_id, n_points, max_dist, mean_dist`` for every probe (0 and
    nulls when no point is nearest to it)."""
    ps = collect_probes(probes, probe_id, probe_vec)
    near = nearest_of(points, ps, id_col, vec_col)
    stats = near.groupBy("probe_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.max("dist").alias("max_dist"), F.avg("dist").alias("mean_dist")
    )
    every = points.sparkSession.createDataFrame([(pid,) for pid, _ in ps], "probe_id bigint")
    return every.join(stats, "probe_id", "left").select(
        "probe_id", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"), "max_dist", "mean_dist"
    )


def probe_eccentricity(points: DataFrame, probes: DataFrame, id_col: str = "point_id", vec_col: str = "vec",
                       probe_id: str = "probe_id", probe_vec: str = "vec") -> DataFrame:
    """``probe_id, max_dist, farthest_point_id``: each probe's farthest point
    (ties to the lowest point id)."""
    ps = collect_probes(probes, probe_id, probe_vec)
    if not ps:
        return points.sparkSession.createDataFrame([], "probe_id bigint, max_dist double, farthest_point_id bigint")
    ids, vectors = _arrays(ps)

    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, who = np.full(len(ids), -1.0), np.zeros(len(ids), np.int64)
        for batch, parts in _chunks(batches, "_vec", vectors):
            found = batch.column("_id").to_numpy(zero_copy_only=False)
            order = np.argsort(found, kind="stable")
            for first, sq in parts:
                here = slice(first, first + sq.shape[1])
                at = sq[order].argmax(axis=0)  # the lowest id of equals
                most, point = sq[order[at], np.arange(sq.shape[1])], found[order[at]]
                better = (most > best[here]) | ((most == best[here]) & (point < who[here]))
                best[here], who[here] = np.where(better, most, best[here]), np.where(better, point, who[here])
        if best[0] >= 0:
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(best), pa.array(who)], ["probe_id", "sq", "point"])

    pts = _checked(points.select(F.col(id_col).cast("bigint").alias("_id"), F.col(vec_col).alias("_vec")), "_vec", vectors.shape[1])
    each = pts.mapInArrow(farthest, "probe_id bigint, sq double, point bigint")  # a row per probe and task
    return each.groupBy("probe_id").agg(F.max(F.struct("sq", (-F.col("point")).alias("least"))).alias("m")).select(
        "probe_id", F.sqrt("m.sq").alias("max_dist"), (-F.col("m.least")).alias("farthest_point_id"))
