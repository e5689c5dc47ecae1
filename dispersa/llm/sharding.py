"""Placing documents on storage shards through a tree of weights.

The tree has regions, racks and shards.  A document descends it: at each level
every child draws a number from the document's id and the child's name, scaled
by the child's weight, and the smallest draw wins.  A child is chosen as often
as its share of the weight.  When a weight grows, only the draws of that child
change, so documents move into that subtree and nowhere else.

Capacity is added as a region of its own.  Then a larger cluster takes
documents only into its new shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispersa.llm.text import column
from dispersa.session import reliable_checkpoint

#: region -> rack -> {shard: weight}
Tree = list[list[dict[int, float]]]


def regular_tree(shards: int, racks_per_region: int = 3, shards_per_rack: int = 4) -> Tree:
    """Shards from 0 on in racks and regions of equal size, all with the same weight."""
    racks = [{s: 1.0 for s in range(i, min(i + shards_per_rack, shards))} for i in range(0, shards, shards_per_rack)]
    return [racks[i:i + racks_per_region] for i in range(0, len(racks), racks_per_region)]


def add_shards(tree: Tree, more: int = 1, weight: float = 1.0) -> Tree:
    """The tree with ``more`` new shards, each in a region of its own, so that
    documents move into them and nowhere else, however large the tree was."""
    first = 1 + max(s for region in tree for rack in region for s in rack)
    return tree + [[{s: weight}] for s in range(first, first + more)]


def _drawn(key: Column, children: Column) -> Column:
    """The child with the smallest weighted draw; ``children`` is an array of
    structs with ``name`` and ``weight`` and whatever hangs below."""
    def draw(child: Column) -> Column:
        # 53 bits of the hash as a number between 0 and 1, without either
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"), child.alias("child"))

    return F.array_min(F.transform(children, draw))["child"]


def _literal(tree: Tree) -> Column:
    """The tree as nested arrays, with the weights summed upwards."""
    def node(name: str, weight: float, **below: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"),
                        *[c.alias(k) for k, c in below.items()])

    return F.array(*[
        node(f"region {r}", sum(sum(rack.values()) for rack in region), racks=F.array(*[
            node(f"rack {r}.{k}", sum(rack.values()), shards=F.array(*[
                node(f"shard {s}", weight, shard=F.lit(s)) for s, weight in rack.items()]))
            for k, rack in enumerate(region)]))
        for r, region in enumerate(tree)])


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key, decided by nothing but the key and the tree."""
    region = _drawn(key, _literal(tree))
    rack = _drawn(key, region["racks"])
    return _drawn(key, rack["shards"])["shard"]


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard and a place in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 more),
    ``text_crc32`` (0 for null or empty texts), ``law`` (``key``: the id and
    the tree decide), ``shard``, ``slot`` (counted from 0 without gaps in each
    shard) and ``grown_shard`` (the shard under the ``grown`` tree).  Rows
    with the same id share a shard, null ids included, and each has a slot.
    """
    text = F.coalesce(column(text_col), F.lit("")).cast("binary")
    key = column(id_col)
    placed = reliable_checkpoint(docs.select(
        key.alias("doc_id"), (F.octet_length(text) + F.lit(8).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), shard_of(key, tree).alias("shard"),
        (F.lit(None).cast("int") if grown is None else shard_of(key, grown)).alias("grown_shard"),
    )).withColumn("part", F.spark_partition_id())
    # slots count on from partition to partition, so no task holds a whole shard
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.expr("coalesce(sum(n) over (partition by shard order by part "
                    "rows between unbounded preceding and 1 preceding), 0)")
    within = F.expr("row_number() over (partition by shard, part order by doc_id)")
    return placed.withColumn("nth", within).join(
        counts.select("shard", "part", before.alias("before")), ["shard", "part"]
    ).select("doc_id", "size", "text_crc32", "law", "shard", (F.col("before") + F.col("nth") - 1).alias("slot"), "grown_shard")
