"""Structured Streaming jobs over folders of arriving Parquet files.

Every job reads a landing folder with ``spark.readStream`` (files are taken
in arrival order, ``max_files`` per micro-batch), keeps a checkpoint under
``work_dir/checkpoint`` so a restarted query resumes where it stopped, and
runs with ``availableNow`` so one call processes everything that has arrived.

- :func:`stream_class_counts` parses record lines, quarantines invalid ones
  and upserts per-batch class counts into a versioned histogram; it also
  records the most frequent class after every batch.
- :func:`stream_nearest_probe` appends (point, nearest probe, distance) rows
  to a Parquet table through Spark's exactly-once file sink.
- :func:`stream_probe_cluster_stats` keeps per-probe counts and radii in
  Spark's state store and emits updated rows per micro-batch.
- :func:`stream_diameter`, :func:`stream_kcenter` and
  :func:`stream_diversity` keep a bounded summary (an anchor pair, k centers,
  a coreset) whose size does not depend on the stream length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispersa.functions.vectors import sq_dist_sql
from dispersa.operators.diversity import match_coreset
from dispersa.operators.groups import index_points
from dispersa.operators.kcenter import farthest_first
from dispersa.operators.pairs import mean_pairwise_distance
from dispersa.operators.probes import collect_probes, nearest_of
from dispersa.sources.ingest import merge_counts
from dispersa.sources.lines import parse_record_lines
from dispersa.streaming.state import latest_state, previous_state, write_state

RECORD_LINE_SCHEMA = T.StructType([
    T.StructField("line_uid", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def _run(query_builder, checkpoint: str, max_batches: int | None = None) -> None:
    """Start a streaming query and wait for it; with ``max_batches`` stop
    after that many micro-batches (the checkpoint lets a later run resume)."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if max_batches is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return
    q = writer.trigger(processingTime="0 seconds").start()
    try:
        while True:
            progress = q.recentProgress
            done = [p for p in progress if p.get("numInputRows", 0) > 0]
            if len(done) >= max_batches or q.exception() is not None:
                break
            q.awaitTermination(0.2)
    finally:
        q.stop()


def _source(spark: SparkSession, source_dir: str, schema: T.StructType, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)


# --------------------------------------------------------------- class counts

def stream_class_counts(spark: SparkSession, source_dir: str, work_dir: str, max_files: int = 1,
                        max_batches: int | None = None) -> DataFrame:
    """Running class counts of valid record lines: ``label, n``.

    Writes per batch: ``quarantine/batch=<id>`` (invalid lines with reason),
    ``counts/batch=<id>`` (the full histogram so far) and
    ``leader/batch=<id>`` (most frequent class so far, ties to the smallest
    label).  Returns the newest histogram.
    """
    work_dir = work_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_record_lines(batch).persist()
        try:
            parsed.where(F.col("reason").isNotNull()).select("line_uid", "file_name", "line_no", "reason") \
                .write.mode("overwrite").parquet(f"{work_dir}/quarantine/batch={batch_id}")
            inc = parsed.where(F.col("reason").isNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
            prev = previous_state(spark, f"{work_dir}/counts", batch_id)
            write_state(merge_counts(prev, inc), f"{work_dir}/counts", batch_id)
            snap = spark.read.parquet(f"{work_dir}/counts/batch={batch_id}")
            leader = snap.orderBy(F.col("n").desc(), F.col("label").asc_nulls_first()).limit(1)
            write_state(leader, f"{work_dir}/leader", batch_id)
        finally:
            parsed.unpersist()

    src = _source(spark, source_dir, RECORD_LINE_SCHEMA, max_files)
    _run(src.writeStream.foreachBatch(process), f"{work_dir}/checkpoint", max_batches)
    snap = latest_state(spark, f"{work_dir}/counts")
    return snap if snap is not None else spark.createDataFrame([], "label string, n bigint")


def stream_most_frequent_class(spark: SparkSession, source_dir: str, work_dir: str, max_files: int = 1,
                               max_batches: int | None = None) -> DataFrame:
    """The most frequent class of the stream so far: one row ``label, n``."""
    stream_class_counts(spark, source_dir, work_dir, max_files, max_batches)
    leader = latest_state(spark, f"{work_dir.rstrip('/')}/leader")
    return leader if leader is not None else spark.createDataFrame([], "label string, n bigint")


# --------------------------------------------------------------------- probes

def stream_nearest_probe(spark: SparkSession, source_dir: str, schema: T.StructType, probes: DataFrame,
                         work_dir: str, id_col: str = "point_id", vec_col: str = "vec", max_files: int = 1,
                         max_batches: int | None = None) -> DataFrame:
    """Append ``<id_col>, probe_id, dist`` for every arriving point to
    ``work_dir/assignments`` (exactly once, through the file sink's log)."""
    work_dir = work_dir.rstrip("/")
    ps = collect_probes(probes)
    near = nearest_of(_source(spark, source_dir, schema, max_files), ps, id_col, vec_col)
    out = f"{work_dir}/assignments"
    _run(near.writeStream.format("parquet").option("path", out).outputMode("append"),
         f"{work_dir}/checkpoint", max_batches)
    return spark.read.parquet(out)


def stream_probe_cluster_stats(spark: SparkSession, source_dir: str, schema: T.StructType, probes: DataFrame,
                               work_dir: str, id_col: str = "point_id", vec_col: str = "vec",
                               max_files: int = 1, max_batches: int | None = None) -> DataFrame:
    """Running ``probe_id, n_points, max_dist`` per probe with at least one
    point.  Spark's state store keeps the totals; each micro-batch's updated
    rows replace those probes' rows in a versioned snapshot."""
    work_dir = work_dir.rstrip("/")
    ps = collect_probes(probes)
    stats = nearest_of(_source(spark, source_dir, schema, max_files), ps, id_col, vec_col) \
        .groupBy("probe_id").agg(F.count(F.lit(1)).alias("n_points"), F.max("dist").alias("max_dist"))
    state_dir = f"{work_dir}/stats"

    def process(updates: DataFrame, batch_id: int) -> None:
        prev = previous_state(spark, state_dir, batch_id)
        merged = updates if prev is None else prev.join(
            F.broadcast(updates.select("probe_id")), "probe_id", "left_anti").unionByName(updates)
        write_state(merged, state_dir, batch_id)

    _run(stats.writeStream.outputMode("update").foreachBatch(process), f"{work_dir}/checkpoint", max_batches)
    snap = latest_state(spark, state_dir)
    return snap if snap is not None else spark.createDataFrame([], "probe_id bigint, n_points bigint, max_dist double")


# ------------------------------------------------------------------- diameter

DIAMETER_STATE = ("n_points bigint, anchor_id bigint, anchor array<double>, far_id bigint, "
                  "far array<double>, far_sq double, best_sq double")


def stream_diameter(spark: SparkSession, source_dir: str, schema: T.StructType, work_dir: str,
                    id_col: str = "point_id", vec_col: str = "vec", max_files: int = 1,
                    max_batches: int | None = None) -> DataFrame:
    """``n_points, diameter_est`` with D/2 <= diameter_est <= D.

    State (one row): the anchor (lowest id of the first batch), the point
    farthest from it so far, and the best pair distance seen.  Every point is
    compared with the anchor (so the estimate is at least D/2) and with the
    current far point; all compared pairs are real, so it never exceeds D.
    """
    work_dir = work_dir.rstrip("/")
    state_dir = f"{work_dir}/state"

    def process(batch: DataFrame, batch_id: int) -> None:
        pts = batch.select(F.col(id_col).alias("_id"), F.col(vec_col).alias("_vec"))
        prev = previous_state(spark, state_dir, batch_id)
        st = prev.collect()[0] if prev is not None else None
        if st is None:
            first = pts.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("_id", "_vec")).alias("f")).collect()[0]
            if first["n"] == 0:
                return
            st = {"n_points": 0, "anchor_id": first["f"]["_id"], "anchor": list(first["f"]["_vec"]),
                  "far_id": first["f"]["_id"], "far": list(first["f"]["_vec"]), "far_sq": 0.0, "best_sq": 0.0}
        else:
            st = st.asDict()
        dim = len(st["anchor"])
        da = F.expr(sq_dist_sql("_vec", st["anchor"], dim))
        df_ = F.expr(sq_dist_sql("_vec", st["far"], dim))
        r = pts.agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.struct(da.alias("sq"), (-F.col("_id")).alias("neg"), "_id", "_vec")).alias("fa"),
            F.max(df_).alias("mf"),
        ).collect()[0]
        if r["n"] == 0:
            write_state(spark.createDataFrame([st], DIAMETER_STATE), state_dir, batch_id)
            return
        fa = r["fa"]
        best = max(st["best_sq"], fa["sq"], r["mf"] or 0.0)
        if fa["sq"] > st["far_sq"]:
            st.update(far_id=fa["_id"], far=list(fa["_vec"]), far_sq=fa["sq"])
        st.update(n_points=st["n_points"] + r["n"], best_sq=best)
        write_state(spark.createDataFrame([st], DIAMETER_STATE), state_dir, batch_id)

    _run(_source(spark, source_dir, schema, max_files).writeStream.foreachBatch(process),
         f"{work_dir}/checkpoint", max_batches)
    snap = latest_state(spark, state_dir)
    if snap is None:
        return spark.createDataFrame([(0, 0.0)], "n_points bigint, diameter_est double")
    return snap.select("n_points", F.sqrt("best_sq").alias("diameter_est"))


# ----------------------------------------------------------- centers, coreset

SUMMARY_STATE = "rank int, point_id bigint, vec array<double>, radius double"


def _summarize(spark: SparkSession, batch: DataFrame, prev: DataFrame | None, size: int,
               id_col: str, vec_col: str) -> DataFrame | None:
    """Farthest-first summary of (previous summary + batch), with a covering
    radius bound carried through the triangle inequality."""
    pts = batch.select(F.col(id_col).alias("point_id"), F.col(vec_col).alias("vec"), F.lit(0.0).alias("radius"))
    cand = pts if prev is None else prev.drop("rank").unionByName(pts)
    cand = cand.persist()
    try:
        ip = index_points(cand, "point_id", "vec")
        if ip.n_total == 0:
            return None
        res = farthest_first(cand, min(size, ip.n_total), "point_id", "vec", indexed=ip)
        centers = res.centers[0]
        dim = ip.dim
        near = [F.expr(sq_dist_sql("vec", [float(x) for x in c.vec], dim)) for c in centers]
        nearest = near[0] if len(near) == 1 else F.least(*near)
        bound = cand.agg(F.max(F.sqrt(nearest) + F.col("radius")).alias("r")).collect()[0]["r"] or 0.0
    finally:
        cand.unpersist()
    rows = [(rank, c.id, [float(x) for x in c.vec], bound) for rank, c in enumerate(centers, 1)]
    return spark.createDataFrame(rows, SUMMARY_STATE)


def stream_kcenter(spark: SparkSession, source_dir: str, schema: T.StructType, work_dir: str, k: int,
                   id_col: str = "point_id", vec_col: str = "vec", max_files: int = 1,
                   max_batches: int | None = None) -> DataFrame:
    """``rank, point_id, vec, covering_radius``: k well-spread centers of the
    stream so far, kept in O(k) state.

    Each micro-batch runs farthest-first traversal over the batch plus the
    current centers; ``covering_radius`` is an upper bound on the distance
    from any point seen to its nearest center (previous bounds are carried
    through the triangle inequality).
    """
    work_dir = work_dir.rstrip("/")
    state_dir = f"{work_dir}/centers"

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = previous_state(spark, state_dir, batch_id)
        new = _summarize(spark, batch, prev, k, id_col, vec_col)
        if new is not None:
            write_state(new, state_dir, batch_id)
        elif prev is not None:
            write_state(prev, state_dir, batch_id)

    _run(_source(spark, source_dir, schema, max_files).writeStream.foreachBatch(process),
         f"{work_dir}/checkpoint", max_batches)
    snap = latest_state(spark, state_dir)
    if snap is None:
        return spark.createDataFrame([], "rank int, point_id bigint, vec array<double>, covering_radius double")
    return snap.orderBy("rank").withColumnRenamed("radius", "covering_radius")


def stream_diversity(spark: SparkSession, source_dir: str, schema: T.StructType, work_dir: str, k: int,
                     coreset_factor: int = 2, id_col: str = "point_id", vec_col: str = "vec",
                     max_files: int = 1, max_batches: int | None = None) -> DataFrame:
    """``rank, point_id, mean_dist``: k mutually distant points of the stream.

    The state is a farthest-first coreset of ``coreset_factor * k`` points,
    refreshed per micro-batch from the batch plus the current coreset; the
    selection is greedy matching on the final coreset in pick order.
    """
    work_dir = work_dir.rstrip("/")
    state_dir = f"{work_dir}/coreset"
    size = max(k, coreset_factor * k)

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = previous_state(spark, state_dir, batch_id)
        new = _summarize(spark, batch, prev, size, id_col, vec_col)
        if new is not None:
            write_state(new, state_dir, batch_id)
        elif prev is not None:
            write_state(prev, state_dir, batch_id)

    _run(_source(spark, source_dir, schema, max_files).writeStream.foreachBatch(process),
         f"{work_dir}/checkpoint", max_batches)
    snap = latest_state(spark, state_dir)
    if snap is None:
        return spark.createDataFrame([], "rank int, point_id bigint, mean_dist double")
    core = snap.orderBy("rank").collect()
    rows = [(0, r["rank"], r["point_id"], list(r["vec"])) for r in core]
    picks = match_coreset(spark, rows, k, "point_id", "vec")
    vecs = {r["point_id"]: list(r["vec"]) for r in core}
    chosen = spark.createDataFrame([(pid, vecs[pid]) for _, pid in picks], "point_id bigint, vec array<double>")
    mean = mean_pairwise_distance(chosen).collect()[0]["mean_dist"]
    return spark.createDataFrame([(rank, pid, mean) for rank, pid in picks],
                                 "rank int, point_id bigint, mean_dist double")
