"""Line parsing, validation, class counting laws, incremental loading and the
streaming jobs, on small rows built by the tests (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math
import os
import time

import pytest
from pyspark.sql import functions as F

from dispersa.operators import counts, partitioning, sketches
from dispersa.plans import jobs
from dispersa.plans import lines as reports
from dispersa.sources import ingest
from dispersa.sources import lines as L
from dispersa.streaming import jobs as streams

UTC = dt.timezone.utc


def record_lines(spark, values, arrivals=None):
    arrivals = arrivals or [dt.datetime(2026, 1, 1, 12, tzinfo=UTC)] * len(values)
    rows = [(1000 + i, f"f{arrivals[i].day}", i, v, arrivals[i]) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_uid bigint, file_name string, line_no bigint, value string, "
                                       "arrived_at timestamp")


def point_lines(spark, values):
    rows = [(2000 + i, "p", i, v, dt.datetime(2026, 1, 1, tzinfo=UTC)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_uid bigint, file_name string, line_no bigint, value string, "
                                       "arrived_at timestamp")


def test_record_line_rules(spark):
    values = ["7 a extra", "7  a", "3000000000 a", "7", "x a", "", "+5 b ", "-0 c", " 7 a", "7\ta",
              "99999999999999999999 a", "-9223372036854775808 z", "   "]
    parsed = {r.line_uid - 1000: (r.id, r.label, r.reason)
              for r in L.parse_record_lines(record_lines(spark, values)).collect()}
    assert parsed[0][:2] == (7, "a") and parsed[0][2] is None
    assert parsed[1][:2] == (7, "") and parsed[1][2] is None
    assert parsed[2][:2] == (3000000000, "a")
    assert parsed[3][2] == "missing_label"
    assert parsed[4][2] == "bad_id"
    assert parsed[5][2] == "empty"
    assert parsed[6][:2] == (5, "b")
    assert parsed[7][:2] == (0, "c")
    assert parsed[8][2] == "bad_id"
    assert parsed[9][2] == "missing_label"
    assert parsed[10][2] == "bad_id"
    assert parsed[11][:2] == (-9223372036854775808, "z")
    assert parsed[12][2] == "missing_label"


def test_strict_record_reader_fails_on_dirty_input(spark):
    good = record_lines(spark, ["1 a", "2 b"])
    assert [r.id for r in L.read_labeled_records(good).collect()] == [1, 2]
    with pytest.raises(Exception):
        L.read_labeled_records(record_lines(spark, ["1 a", "x b"])).count()


def test_strict_record_report_reads_the_clean_feed(spark, scratch):
    record_lines(spark, ["x b"]).write.parquet(f"{scratch}/record_lines.parquet")
    record_lines(spark, ["1 a", "+5  b", "1 a"]).write.parquet(f"{scratch}/record_feed.parquet")
    assert sorted(map(tuple, reports.read_labeled_records(spark, scratch).collect())) == [(1000, 1, "a"), (1001, 5, ""), (1002, 1, "a")]
    record_lines(spark, ["7"]).write.mode("append").parquet(f"{scratch}/record_feed.parquet")
    with pytest.raises(Exception, match="missing_label"):
        reports.read_labeled_records(spark, scratch).count()


def test_point_line_rules(spark):
    values = ["1,2,", "1e0, 2", "1,,2", "x,y", "", "1,NaN", "1,2,3,4,5,6,7,8", "1,2,3,4,5,6,7,Infinity",
              ".5,5.,-1E-3,+2,0,0,0,0", ",,,"]
    parsed = {r.line_uid - 2000: (r.vec, r.reason) for r in L.parse_point_lines(point_lines(spark, values)).collect()}
    assert parsed[0] == ([1.0, 2.0], None)
    assert parsed[1] == ([1.0, 2.0], None)
    assert parsed[2][1] == "bad_number" and parsed[3][1] == "bad_number"
    assert parsed[4][1] == "empty"
    assert parsed[5][1] is None and parsed[5][0][1] != parsed[5][0][1]
    strict = {r.line_uid - 2000: r.reason for r in L.parse_point_lines(point_lines(spark, values), dim=8).collect()}
    assert strict[0] == "wrong_dimension" and strict[6] is None and strict[7] == "non_finite"
    assert strict[8] is None and strict[9] == "wrong_dimension"
    with pytest.raises(Exception):
        L.read_points(point_lines(spark, ["1,2", "1,,2"])).count()


def test_strict_point_report_reads_the_clean_feed(spark, scratch):
    point_lines(spark, ["1,,2"]).write.parquet(f"{scratch}/point_lines.parquet")
    point_lines(spark, ["1,2,", "1e0, Infinity,3"]).write.parquet(f"{scratch}/point_feed.parquet")
    assert sorted(map(tuple, reports.read_points(spark, scratch).collect())) == [(2000, [1, 2]), (2001, [1, math.inf, 3])]
    point_lines(spark, ["x"]).write.mode("append").parquet(f"{scratch}/point_feed.parquet")
    with pytest.raises(Exception, match="bad_number"):
        reports.read_points(spark, scratch).count()


def test_text_files_line_numbers(spark, scratch):
    # Made-up record files for the test.
    os.makedirs(f"{scratch}/in")
    for name, n in (("a.txt", 2500), ("b.txt", 7)):
        with open(f"{scratch}/in/{name}", "w") as fh:
            fh.write("\n".join(f"{i} c{i % 3}" for i in range(n)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = L.read_text_lines(spark, f"{scratch}/in").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for r in got:
        assert int(r.value.split(" ")[0]) == r.line_no
    assert len(got) == 2507


def test_text_lines_survive_other_splits(spark, scratch):
    """The files are split otherwise when the table is read than when it was made."""
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as fh:
        fh.write("".join(f"{i} c\n" for i in range(50_000)))
    lines = L.read_text_lines(spark, f"{scratch}/in")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        got = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.line_no for r in got) == list(range(50_000))
    assert all(r.value == f"{r.line_no} c" for r in got)


def test_numbers_with_a_line_break_are_malformed(spark):
    # Made-up corrupt lines: a line break of some kind after the number.
    breaks = ["\r", "\n", "\u2028", "\u0085"]
    records = L.parse_record_lines(record_lines(spark, [f"12{b} a" for b in breaks])).collect()
    points = L.parse_point_lines(point_lines(spark, [f"1,2{b}" for b in breaks])).collect()
    assert {r.reason for r in records} == {"bad_id"} and {r.reason for r in points} == {"bad_number"}


def test_counting_laws(spark):
    # Labeled records with a tie (F1), including a negative id.
    rows = [(0, "b"), (1, "a"), (2, "c"), (3, "a"), (4, "b"), (5, "a"), (6, "b"), (7, "C"), (-1, "c"), (8, None)]
    df = spark.createDataFrame(rows, "record_id bigint, label string")
    base = sorted((tuple(r) for r in counts.class_counts(df).collect()), key=repr)
    for k in (1, 2, 4, 7):
        assert sorted((tuple(r) for r in counts.class_counts_bucketed(df, k).collect()), key=repr) == base
    assert sorted((tuple(r) for r in counts.class_counts(df.repartition(3)).collect()), key=repr) == base
    assert [tuple(r) for r in counts.most_frequent_class(df).collect()] == [("a", 3)]
    ranked = counts.sorted_class_counts(df).orderBy("rank").collect()
    assert [r.label for r in ranked] == [None, "C", "a", "b", "c"]
    buckets = {r.record_id: r.bucket for r in partitioning.assign_buckets(df, 4).collect()}
    assert buckets[-1] == 3
    assert partitioning.max_partition_size(df, 4).collect()[0].max_rows == 3
    placed = partitioning.rebalance_by_bucket(df, 4)
    per = placed.select(F.spark_partition_id().alias("p"), F.pmod("record_id", F.lit(4)).alias("b")).collect()
    assert all(r.p == r.b for r in per)
    empty = spark.createDataFrame([], "record_id bigint, label string")
    assert counts.most_frequent_class(empty).collect() == []
    assert partitioning.max_partition_size(empty, 4).collect()[0].max_rows == 0


def test_rows_dealt_out_stay_beside_rows_with_the_same_text(spark):
    """They compress well that way; dealt out by their hash they would not."""
    df = spark.range(0, 8002, 1, 4).selectExpr("id % 4001 as record_id", "concat('a class ', pmod(xxhash64(id), 20)) as `the.label`")
    placed = partitioning.rebalance(df, 3)
    assert placed.columns == df.columns
    parts: dict[int, list] = {}
    for r in placed.select(F.spark_partition_id(), "record_id", "`the.label`").collect():
        parts.setdefault(r[0], []).append((r[1], r[2]))
    assert sorted(row for rows in parts.values() for row in rows) == sorted(map(tuple, df.collect()))
    assert sorted(parts) == [0, 1, 2] and all(abs(len(rows) - 8002 / 3) <= 4 for rows in parts.values())
    assert all(sum(a[1] != b[1] for a, b in zip(rows, rows[1:])) < 4 * 20 for rows in parts.values())
    unsorted = df.selectExpr("record_id", "map('a', record_id) as m")  # maps have no order
    assert partitioning.partition_sizes(partitioning.rebalance(unsorted, 3)).agg(F.count("*"), F.sum("n_rows")).first() == (3, 8002)


def test_sketch_bounds(spark):
    # A skewed made-up class column: one class holds a third of the rows.
    data = [(i, "hot" if i % 3 == 0 else f"c{i % 97}") for i in range(30000)] + [(i, None) for i in range(50)]
    df = spark.createDataFrame(data, "record_id bigint, label string").repartition(6)
    exact = {r.label: r.n for r in counts.class_counts(df).collect()}
    n = sum(exact.values())
    est = {r.label: r.n_est for r in sketches.approx_class_counts(df).collect()}
    assert set(est) == set(exact)
    assert all(exact[k] <= est[k] <= exact[k] + 0.001 * n for k in exact)
    heavy = {r.label: r.n_est for r in sketches.approx_heavy_classes(df).collect()}
    assert "hot" in heavy and abs(heavy["hot"] - exact["hot"]) <= 0.005 * n
    assert all(exact[k] >= 0.04 * n for k in heavy)
    # Fewer counters than classes.
    small = {r.label: r.n_est for r in sketches.approx_heavy_classes(
        df, support=0.3, exclude_below=0.2, num_counters=20).collect()}
    assert set(small) == {"hot"} and abs(small["hot"] - exact["hot"]) <= n / 42 + 1


def test_ingest_resumes_exactly_once(spark, scratch):
    days = [dt.datetime(2026, 1, d, 8, tzinfo=UTC) for d in (1, 1, 2, 3, 3, 3)]
    lines = record_lines(spark, ["1 a", "2 b", "x", "3 a", "4 c", ""], days)
    table = f"{scratch}/records"
    first = ingest.ingest_record_lines(spark, lines, table, max_batches=1)
    assert sorted(r.id for r in first.collect()) == [1, 2]
    again = ingest.ingest_record_lines(spark, lines, table)
    assert sorted(r.id for r in again.collect()) == [1, 2, 3, 4]
    replay = ingest.ingest_record_lines(spark, lines, table)
    assert sorted(r.id for r in replay.collect()) == [1, 2, 3, 4]
    hist_dir = f"{scratch}/hist"
    ingest.upsert_class_counts(spark, lines, hist_dir, max_batches=2)
    final = ingest.upsert_class_counts(spark, lines, hist_dir)
    assert sorted(tuple(r) for r in final.collect()) == [("a", 2), ("b", 1), ("c", 1)]
    assert sorted(tuple(r) for r in ingest.upsert_class_counts(spark, lines, hist_dir).collect()) == \
        [("a", 2), ("b", 1), ("c", 1)]


def test_ingest_takes_files_in_any_order(spark, scratch):
    days = [dt.datetime(2026, 1, d, 8, tzinfo=UTC) for d in (5, 5, 2, 5)]
    lines = record_lines(spark, ["1 a", "2 b", "3 a", "x"], days)
    lines = lines.withColumn("file_name", F.concat(F.lit("f"), F.split("value", " ")[0]))
    one, later, early = lines.where("value = '1 a'"), lines.where("value <> '3 a'"), lines.where("value = '3 a'")
    table, hist = f"{scratch}/records", f"{scratch}/hist"
    for offered, ids, counted in ((one, [1], {"a": 1}), (later, [1, 2], {"a": 1, "b": 1}), (early, [1, 2, 3], {"a": 2, "b": 1}),
                                  (later, [1, 2, 3], {"a": 2, "b": 1}), (one, [1, 2, 3], {"a": 2, "b": 1})):
        assert sorted(r.id for r in ingest.ingest_record_lines(spark, offered, table).collect()) == ids
        assert dict(ingest.upsert_class_counts(spark, offered, hist).collect()) == counted


@pytest.mark.parametrize("broken", ["progress", "data", "quarantine"])
def test_ingest_goes_on_after_a_broken_write(spark, scratch, broken):
    """A write that broke off leaves a folder without its success mark."""
    lines = record_lines(spark, ["1 a", "2 b"], [dt.datetime(2026, 1, 5, tzinfo=UTC)] * 2)
    os.makedirs(f"{scratch}/records/{broken}/batch=0/_temporary")
    assert sorted(r.id for r in ingest.ingest_record_lines(spark, lines, f"{scratch}/records").collect()) == [1, 2]
    assert ingest.ingest_record_lines(spark, lines, f"{scratch}/records").count() == 2


def _land(df, folder, parts):
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 100
    for i, part in enumerate(parts):
        tmp = f"{folder}_tmp{i}"
        df.where(part).coalesce(1).write.parquet(tmp)
        name = [n for n in os.listdir(tmp) if n.endswith(".parquet")][0]
        dst = f"{folder}/f{i:03d}.parquet"
        os.rename(f"{tmp}/{name}", dst)
        os.utime(dst, (base + i, base + i))


def test_stream_counts_restart(spark, scratch):
    days = [dt.datetime(2026, 1, 1 + i % 4, tzinfo=UTC) for i in range(40)]
    vals = [f"{i} {'general' if i % 3 else 'x'}" if i % 7 else "bad line" for i in range(40)]
    lines = record_lines(spark, vals, days)
    _land(lines, f"{scratch}/land", [F.dayofmonth("arrived_at") == d for d in (1, 2, 3, 4)])
    work = f"{scratch}/job"
    streams.stream_class_counts(spark, f"{scratch}/land", work, max_batches=2)
    final = streams.stream_class_counts(spark, f"{scratch}/land", work)
    want = {r.label: r.n for r in counts.class_counts(L.validate_record_lines(lines)[0]).collect()}
    assert {r.label: r.n for r in final.collect()} == want
    top = streams.stream_most_frequent_class(spark, f"{scratch}/land", work).collect()
    assert top[0].label == "general"


def test_stream_points(spark, scratch):
    import random

    rng = random.Random(3)
    rows = [(i, [rng.uniform(0, 50), rng.uniform(0, 50)], dt.datetime(2026, 1, 1 + i % 3, tzinfo=UTC))
            for i in range(300)]
    geo = spark.createDataFrame(rows, "point_id bigint, vec array<double>, recorded_at timestamp")
    probes = spark.createDataFrame([(101, [10.0, 10.0]), (102, [40.0, 40.0]), (103, [10.0, 10.0])],
                                   "probe_id bigint, vec array<double>")
    _land(geo, f"{scratch}/geo", [F.dayofmonth("recorded_at") == d for d in (1, 2, 3)])
    schema = geo.schema
    near = streams.stream_nearest_probe(spark, f"{scratch}/geo", schema, probes, f"{scratch}/np", max_batches=1)
    near = streams.stream_nearest_probe(spark, f"{scratch}/geo", schema, probes, f"{scratch}/np")
    got = sorted((r.point_id, r.probe_id) for r in near.collect())
    assert len(got) == 300 and all(p in (101, 102) for _, p in got)
    stats = streams.stream_probe_cluster_stats(spark, f"{scratch}/geo", schema, probes, f"{scratch}/ps")
    assert sum(r.n_points for r in stats.collect()) == 300
    est = streams.stream_diameter(spark, f"{scratch}/geo", schema, f"{scratch}/dm").collect()[0]
    import numpy as np

    arr = np.array([r[1] for r in rows])
    d = float(np.sqrt(((arr[:, None] - arr[None]) ** 2).sum(-1)).max())
    assert est.n_points == 300 and d / 2 <= est.diameter_est <= d + 1e-9
    centers = streams.stream_kcenter(spark, f"{scratch}/geo", schema, f"{scratch}/kc", 4).collect()
    assert [c.rank for c in centers] == [1, 2, 3, 4]
    # the traversal starts at the lowest id, and each center is the farthest from those before it
    assert centers[0].point_id == min(c.point_id for c in centers)
    gaps = [min(math.dist(c.vec, d.vec) for d in centers[:i]) for i, c in enumerate(centers) if i]
    assert gaps == sorted(gaps, reverse=True)
    worst = max(min(np.sqrt(((arr[i] - np.array(c.vec)) ** 2).sum()) for c in centers) for i in range(300))
    assert worst <= centers[0].covering_radius + 1e-9


def test_class_frequency_job_writes_tables(spark, scratch):
    lines = record_lines(spark, ["1 a", "2 b", "3 a", "x", "", "5 b", "6 a"])
    lines.write.parquet(f"{scratch}/lines")
    out = f"{scratch}/out"
    hist = jobs.class_frequency_job(spark, f"{scratch}/lines", 4, out).orderBy("rank").collect()
    assert [(r.rank, r.label, r.n, r.most_frequent) for r in hist] == [(1, "a", 3, True), (2, "b", 2, False)]
    report = spark.read.parquet(f"{out}/report").collect()[0]
    assert report.n_invalid == 2 and report.n_valid == 5 and report.max_partition_rows == 2
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
