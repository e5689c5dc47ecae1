"""Nearest neighbours by shifted space-filling curves.

Vectors are projected onto a few random directions and put in the order of a
Hilbert curve through that space, several times with other directions and
shifts.  Neighbours on a curve are candidates.  Each query's windows are merged
and reranked on the original vectors.

In many dimensions true neighbours can be far apart on every curve.  So the
k-th distance found serves as a bound, within which an exact check then looks
for what the windows missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispersa.llm.text import column
from dispersa.session import reliable_checkpoint

#: Directions in a projection and bits of each: keys have 8 * 7 bits.
DIRECTIONS, BITS = 8, 7
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions of integer points (one a row) on the Hilbert curve.

    From the highest bit down, the octant a point lies in says how the curve
    is turned within it: the lower bits of the axes are flipped or exchanged.
    The bits are then read as a Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in x:
            inside = axis >> bit & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inside, low, swap)
            axis ^= swap
    key = np.zeros(x.shape[1], np.int64)
    parity = np.zeros_like(key)
    for bit in reversed(range(bits)):
        for axis in x:
            parity ^= axis >> bit & 1
            key = key << 1 | parity
    return key


def curve_keys(vectors: np.ndarray, curves: int, seed: int) -> np.ndarray:
    """A key for each vector (row) and curve (column)."""
    keys = np.empty((len(vectors), curves), np.int64)
    lengths = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    for c in range(curves):
        random = np.random.default_rng([seed, c])
        directions = random.standard_normal((vectors.shape[1], DIRECTIONS))
        # the projections of a unit vector lie almost all within 4 standard deviations
        place = (vectors / lengths) @ directions * (vectors.shape[1] ** 0.5 / np.linalg.norm(directions, axis=0)) / 10 + 0.5
        place += random.uniform(-0.1, 0.1, DIRECTIONS)
        keys[:, c] = hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1))
    return keys


def distances(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def best(query_id: int, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest of a query's candidates, without itself."""
    other = ids != query_id
    ids, scores = ids[other], scores[other]
    order = np.lexsort((ids, scores))[:k]
    return pd.DataFrame({"query_id": np.full(len(order), query_id), "vec_id": ids[order], "score": scores[order]})


def _joined(frames: list[pd.DataFrame]) -> pd.DataFrame:
    none = pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})
    return pd.concat([none, *frames], ignore_index=True)


def _top(found: DataFrame, k: int) -> DataFrame:
    """Each query's k nearest different candidates, with their rank."""
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn(
        "rank", F.expr("row_number() over (partition by query_id order by score, vec_id)")).where(F.col("rank") <= k)


def search_windows(points: DataFrame, k: int, curves: int, window: int, seed: int) -> DataFrame:
    """Nearest candidates among each query's neighbours on the curves."""
    @F.pandas_udf("array<long>")
    def keys(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(curve_keys(np.stack(vectors), curves, seed)) if len(vectors) else [], dtype=object)

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, done = None, 0  # rows before ``done`` have been searched for
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            yield near(held, done, len(held) - window)
            first = max(0, len(held) - 2 * window)
            done = max(done, len(held) - window) - first
            held = held.iloc[first:].reset_index(drop=True)
        if held is not None:
            yield near(held, done, len(held))

    def near(rows: pd.DataFrame, start: int, end: int) -> pd.DataFrame:
        ids, curve, out = rows["vec_id"].to_numpy(), rows["curve"].to_numpy(), []
        for at in np.flatnonzero(rows["query"].to_numpy()[start:max(start, end)]) + start:
            some = slice(max(0, at - window), at + window + 1)
            same = curve[some] == curve[at]
            vectors = np.stack(rows["vector"].iloc[some])[same]
            out.append(best(ids[at], ids[some][same], distances(rows["vector"].iloc[at], vectors), k))
        return _joined(out)

    ordered = points.select("vec_id", "vector", "query", F.posexplode(keys("vector")).alias("curve", "key"))
    return ordered.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id").mapInPandas(
        searched, FOUND)


def search_rest(points: DataFrame, bounds: DataFrame, k: int, query_block: int, row_block: int) -> DataFrame:
    """Candidates within each query's bound, found by comparing blocks of
    queries with blocks of rows.  ``bounds`` has ``vec_id`` and ``bound``."""
    queries = points.where("query").join(bounds, "vec_id", "left").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("wanted"), F.coalesce("bound", F.lit(float("inf"))).alias("bound"))
    n_rows, n_queries = points.count(), queries.count()
    rows_in, queries_in = -(-max(n_rows, 1) // row_block), -(-max(n_queries, 1) // query_block)

    def block(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(n)).cast("int")

    def compared(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return _joined([])
        ids, vectors, wanted = rows["vec_id"].to_numpy(), np.stack(rows["vector"]), np.stack(queries["wanted"])
        squares, out = (vectors**2).sum(axis=1), []
        for at, (query_id, bound) in enumerate(zip(queries["query_id"], queries["bound"], strict=True)):
            # a quick formula rules most rows out; its error is far below the slack
            scale = squares.max() + (wanted[at] ** 2).sum()
            near = np.flatnonzero(squares - 2 * vectors @ wanted[at] + (wanted[at] ** 2).sum() <= bound**2 + 1e-9 * scale)
            out.append(best(query_id, ids[near], distances(wanted[at], vectors[near]), k))
        return _joined(out)

    left = queries.select("*", block("query_id", queries_in).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(rows_in - 1))).alias("r"))
    right = points.select("vec_id", "vector", block("vec_id", rows_in).alias("r"),
                          F.explode(F.sequence(F.lit(0), F.lit(queries_in - 1))).alias("q"))
    return left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInPandas(compared, FOUND)


def nearest(vectors: DataFrame, queries: Column, k: int = 10, curves: int = 6, window: int = 200, check: bool = True,
            id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 7, query_block: int = 1000,
            row_block: int = 5000) -> DataFrame:
    """The ``k`` nearest rows of each row for which ``queries`` is true.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    Euclidean distance), ties in order of ``vec_id``; fewer than ``k`` if there
    are no more.  Vectors that are null, zero or hold a null or non-finite
    component take no part, nor do rows without id.  Every vector must have
    the same length.  Without ``check``, only the windows are searched.
    """
    vector = column(vector_col)
    usable = (column(id_col).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    points = reliable_checkpoint(vectors.where(usable).select(
        column(id_col).cast("long").alias("vec_id"), vector.cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("query")))
    found = reliable_checkpoint(_top(search_windows(points, k, curves, window, seed), k))
    if check:
        bounds = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
        rest = search_rest(points, bounds, k, query_block, row_block)
        found = _top(found.drop("rank").unionByName(rest), k)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
