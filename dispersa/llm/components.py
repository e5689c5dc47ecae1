"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.session import reliable_checkpoint

#: Links that one task joins by itself, in about 200 MB.
ONE_TASK = 2_000_000


def reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that links ``a``-``b`` join, and the smallest node that each can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    least = np.arange(len(nodes))
    while (apart := least[a] != least[b]).any():
        low, high = np.sort([least[a][apart], least[b][apart]], axis=0)
        np.minimum.at(least, high, low)
        while (least[least] != least).any():
            least = least[least]
    return nodes, nodes[least]


def _joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each node of the links that a task holds, with the smallest node it can reach."""
    links = [f for f in frames if len(f)]
    if links:
        table = pd.concat(links)
        b, a = reachable(table["a"].to_numpy(), table["b"].to_numpy())
        yield pd.DataFrame({"a": a, "b": b})[a != b]


def connected_components(links: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """Smallest reachable id of every node that has a link.

    ``links`` has two long columns, ``a`` and ``b``, in any order, with repeats
    and self-links allowed.  Returns ``node`` and ``component``, without the
    nodes that are their own component's smallest id.

    Every task first joins the links it holds, so that a hub sends on one link
    for each node and task.  Up to ``one_task`` links are then joined in a single
    task.  More are rewired until each node hangs on the smallest id it can
    reach: larger neighbours move to a node's smallest neighbour, then smaller
    ones do.  The number of rounds grows with the logarithm of the longest path.
    A large hub's links do meet in one join there, which adaptive execution splits.
    """
    edges = reliable_checkpoint(links.select("a", "b").mapInPandas(_joined, "a long, b long"))
    if edges.count() <= one_task:
        return reliable_checkpoint(edges.coalesce(1).mapInPandas(_joined, "a long, b long")).select(
            F.col("b").alias("node"), F.col("a").alias("component"))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        far = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # every link now runs from its larger end (b) to its smaller end (a)
        least = far.groupBy("b").agg(F.min("a").alias("m"))
        near = far.join(least, "b")
        edges = reliable_checkpoint(_ordered(
            near.select("a", F.col("m").alias("b")).unionByName(near.select(F.col("b").alias("a"), F.col("m").alias("b")))))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = state


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, smaller id first, without self-links."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
