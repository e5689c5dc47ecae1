"""Per-group point statistics and dense group indexes.

Grouped distance operators (per block, per species, per zone, per file) first
run one aggregation that yields, for every group, its size, its lowest-id
point, its dimension range and how many rows hold a null or non-finite
coordinate.  The groups are then numbered densely (``_gi``) so per-round tables
of centers or pivots can be keyed by a small integer.  The number of groups is
checked against a bound before anything is collected or broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa.functions.vectors import is_valid_vec

MAX_GROUPS = 1_000_000


def hashed() -> Column:
    """An aggregate to put beside ``min`` of a struct.  Alone, that makes Spark
    sort all rows by group; beside a collecting one it hashes the groups."""
    return F.collect_set(F.lit(1)).alias("_hashed")


def collect_hashed(aggregated: DataFrame) -> list[Row]:
    """Collect an aggregate that has ``hashed()`` beside it.

    A task with many groups would still fall back to sorting its rows.  It holds
    one row for each group, which is less, so the limit is lifted meanwhile.
    """
    conf, name = aggregated.sparkSession.conf, "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    before = conf.get(name)
    conf.set(name, str(MAX_GROUPS))
    try:
        return aggregated.collect()
    finally:
        conf.set(name, before)


@dataclass
class GroupInfo:
    value: object
    gi: int
    n: int
    first_id: int
    first_vec: list
    min_dim: int
    max_dim: int
    n_invalid: int


@dataclass
class IndexedPoints:
    """Points with a dense group index ``_gi`` and their group statistics."""

    df: DataFrame              # columns: _gi, <id_col>, <vec_col>, plus kept columns
    groups: list[GroupInfo]
    dim: int | None            # common dimension, None when empty
    group_col: str | None
    group_type: T.DataType | None
    by_gi: dict = field(default_factory=dict)

    def __post_init__(self):
        self.by_gi = {g.gi: g for g in self.groups}

    @property
    def n_total(self) -> int:
        return sum(g.n for g in self.groups)


def index_points(points: DataFrame, id_col: str, vec_col: str, group_col: str | None = None,
                 keep: tuple[str, ...] = (), max_groups: int = MAX_GROUPS,
                 validate: bool = True, first: bool = True) -> IndexedPoints:
    """Aggregate per-group statistics and attach a dense group index.  Without
    ``first`` no point is fetched: ``first_id`` and ``first_vec`` stay empty.

    Raises ``ValueError`` when ``validate`` is set and any vector is null, holds
    a null or non-finite value, or the dimensions differ; distances over such
    rows would be meaningless (NaN wins every maximum in Spark's ordering).
    """
    points = points.withColumn(vec_col, F.col(vec_col).cast("array<double>"))
    g = F.col(group_col) if group_col else F.lit(0)
    stats = collect_hashed(
        points.groupBy(g.alias("_g"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct(F.col(id_col).alias("id"), F.col(vec_col).alias("vec")) if first else F.lit(None)).alias("first"), hashed(),
            F.min(F.size(vec_col)).alias("min_dim"),
            F.max(F.size(vec_col)).alias("max_dim"),
            F.sum(F.when(is_valid_vec(vec_col), 0).otherwise(1)).alias("n_invalid"),
        )
        .orderBy(F.col("_g").asc_nulls_first())
        .limit(max_groups + 1)
    )
    if len(stats) > max_groups:
        raise ValueError(f"more than {max_groups} groups; raise max_groups to allow it")
    groups = [GroupInfo(r["_g"], i, r["n"], r["first"] and r["first"]["id"], list((r["first"] and r["first"]["vec"]) or []),
                        r["min_dim"], r["max_dim"], r["n_invalid"])
              for i, r in enumerate(stats)]
    dims = {g_.min_dim for g_ in groups} | {g_.max_dim for g_ in groups}
    if validate:
        if any(g_.n_invalid for g_ in groups):
            raise ValueError("points hold null, NaN or infinite coordinates")
        if len(dims) > 1:
            raise ValueError(f"points have mixed dimensions {sorted(dims)}")
    dim = next(iter(dims)) if len(dims) == 1 else None
    group_type = points.schema[group_col].dataType if group_col else None
    cols = [F.col(id_col), F.col(vec_col)] + [F.col(c) for c in keep]
    if group_col is None:
        df = points.select(F.lit(0).alias("_gi"), *cols)
    else:
        spark = points.sparkSession
        schema = T.StructType([T.StructField("_gv", group_type, True), T.StructField("_gi", T.IntegerType())])
        lookup = spark.createDataFrame([(g_.value, g_.gi) for g_ in groups], schema)
        needed = points.select(*dict.fromkeys([id_col, vec_col, *keep]), F.col(group_col).alias("_group_value"))
        df = needed.join(F.broadcast(lookup), F.col("_group_value").eqNullSafe(F.col("_gv"))).select("_gi", *cols)
    return IndexedPoints(df, groups, dim, group_col, group_type)


def best_rows(df: DataFrame, value: str, ties: list[str], *others: Column) -> dict:
    """``gi -> row`` with the largest ``value`` of each ``_gi``, ties to the
    lowest ``ties``; ``others`` are further aggregates to put beside it."""
    rest = [c for c in df.columns if c not in ("_gi", *ties)]
    top = df.groupBy("_gi").agg(F.min(F.struct((-F.col(value)).alias("_neg"), *ties, *rest)).alias("_top"), hashed(), *others)
    return {r["_gi"]: r for r in collect_hashed(top.select("*", "_top.*").drop("_top"))}


def group_rows_schema(ip: IndexedPoints, fields: list[T.StructField]) -> T.StructType:
    """Schema for a result keyed by the original group column (if any)."""
    head = [T.StructField(ip.group_col, ip.group_type, True)] if ip.group_col else []
    return T.StructType(head + fields)
