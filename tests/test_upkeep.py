"""Jobs on labels, sites and daily selections, against brute force on small
rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from test_selection import brute_kcenter, brute_matching, pts

from dispersa.operators import diversity, isolation, kcenter, labels, partitioning
from dispersa.plans import upkeep
from dispersa.sources import export

PLANE = [(random.Random(i).gauss(0, 4), random.Random(-i).gauss(0, 4)) for i in range(1, 120)] + [(0.0, 0.0)] * 9 + [(50.0, 50.0), (52.0, 50.0)]


def lonely(points, radius=2.0, neighbours=3):
    near = {i: sum(j != i and math.dist(p, q) <= radius for j, q in enumerate(points)) for i, p in enumerate(points)}
    return {i: n for i, n in near.items() if n < neighbours}


def test_isolated_points(spark):
    found = isolation.isolated_points(pts(spark, PLANE), 2.0, 3).collect()
    assert {r.point_id: r.n_neighbours for r in found} == lonely(PLANE)
    assert isolation.isolated_points(pts(spark, []), 2.0, 3).count() == 0


def test_trimmed_diameter_and_new_sites(spark, scratch):
    gone = lonely(PLANE)
    kept = {i: p for i, p in enumerate(PLANE) if i not in gone}
    row = upkeep.trimmed_diameter(pts(spark, PLANE), f"{scratch}/a").first()
    assert row.n_isolated == len(gone) and row.diameter == pytest.approx(max(math.dist(p, q) for p in PLANE for q in PLANE))
    assert row.trimmed_diameter == pytest.approx(max(math.dist(p, q) for p in kept.values() for q in kept.values()))
    sites = [(1.0, 1.0), (-3.0, 2.0)]
    probes = pts(spark, sites).withColumnRenamed("point_id", "probe_id")
    left = {i: min(math.dist(p, s) for s in sites) for i, p in kept.items()}
    nearest, want = dict.fromkeys(kept, 0), []
    for rank in range(1, 5):
        new = max(left, key=lambda i: (left[i], -i))
        for i, p in kept.items():
            if (d := math.dist(p, kept[new])) < left[i]:
                left[i], nearest[i] = d, rank
        want.append((rank, new, max(left.values())))
    got = sorted(upkeep.expand_sites(pts(spark, PLANE), probes, 4, f"{scratch}/b").collect())
    assert [(r.rank, r.point_id) for r in got] == [w[:2] for w in want]
    assert [r.radius_after for r in got] == pytest.approx([w[2] for w in want])
    assert [r.n_served for r in got] == [list(nearest.values()).count(r) for r in range(1, 5)]
    assert kcenter.add_sites(pts(spark, sites), probes, 3).count() == 0


def test_coreset_with_delegates(spark):
    points = pts(spark, PLANE).selectExpr("*", "cast(point_id % 2 as int) as block")
    got = {(r.point_id, r.block, r.center_rank, r.is_center)
           for r in diversity.coreset_with_delegates(points, 4, 2, block_col="block").collect()}
    want = set()
    for block in (0, 1):
        own = {i: p for i, p in enumerate(PLANE) if i % 2 == block}
        centers = brute_kcenter(own, 4)
        members = {c: [] for c in centers}
        for i in sorted(set(own) - set(centers)):
            members[min(centers, key=lambda c: (math.dist(own[i], own[c]), centers.index(c)))].append(i)
        for rank, c in enumerate(centers, 1):
            want |= {(c, block, rank, True), *((i, block, rank, False) for i in members[c][:3])}
    assert got == want


RECORDS = [(1, "News", "a", 1), (1, "news ", "a", 2), (1, None, "b", 3), (2, "NEWS", "b", 1), (2, "News", "b", 1), (3, None, "b", 1),
           (4, "", "a", 1), (5, "caf\u00e9", "a", 1), (6, "cafe\u0301", "a", 1), (6, "cafe\u0301", "a", 1), (-7, "two words", "a", 1)]


@pytest.fixture
def records(spark):
    return spark.createDataFrame([(i, label, s, dt.datetime(2026, 1, d)) for i, label, s, d in RECORDS],
                                 "record_id long, label string, source string, loaded_at timestamp")


def test_spellings(records):
    got = {r.label: (r.n, r.class_name, r.class_n) for r in labels.merge_spellings(records).collect()}
    assert got["NEWS"] == (1, "News", 4) and got["news "] == (1, "News", 4) and got[None] == (2, None, 2) and got[""] == (1, "", 1)
    assert got["caf\u00e9"] == (1, "cafe\u0301", 3)


def test_settled_classes(records, scratch):
    got = {r.label: (r.n_records, r.n_overruled) for r in upkeep.resolve_classes(records, scratch).collect()}
    assert got["news "] == (1, 0) and got["News"] == (0, 2) and got["NEWS"] == (1, 0) and got[None] == (1, 1)
    assert sum(n for n, _ in got.values()) == 7


def test_source_drift(records):
    got = {r.source: r.drift for r in labels.source_drift(records).collect()}
    count = [[sum(r[1] == label and r[2] in s for r in RECORDS) for label in {r[1] for r in RECORDS}] for s in ("a", "b", "ab")]
    for source, own in zip("ab", count):
        assert got[source] == pytest.approx(sum(abs(x / sum(own) - y / len(RECORDS)) for x, y in zip(own, count[2])) / 2)
    assert labels.source_drift(records.where("source = 'a'")).first().drift == 0.0


def test_even_partitions(spark):
    sizes = partitioning.balance(spark.range(0, 1000, 1, 3), 4).collect()
    assert sorted(r.partition for r in sizes) == [0, 1, 2, 3] and all(abs(r.n_rows - 250) <= 3 for r in sizes)
    assert [r.n_rows for r in partitioning.balance(spark.range(0), 2).collect()] == [0, 0]


def test_text_round_trips(spark, records, scratch):
    vectors = [(0.1 + 0.2, -0.0), (1e-17, 12345678901.25), (3.0, 3.0), (3.0, 3.0)]
    export.write_point_files(pts(spark, vectors, [9, 2, 5, 7]), f"{scratch}/points")
    got = sorted(export.read_point_files(spark, f"{scratch}/points").collect())
    assert [(r.id, tuple(r.vec)) for r in got] == list(enumerate([vectors[1], vectors[2], vectors[3], vectors[0]]))
    export.write_record_files(records, f"{scratch}/records", f"{scratch}/aside")
    fits = [r[:2] for r in RECORDS if r[1] and " " not in r[1]]
    assert sorted(map(tuple, export.read_record_files(spark, f"{scratch}/records").collect())) == sorted(fits)
    assert spark.read.parquet(f"{scratch}/aside").count() == len(RECORDS) - len(fits)


def test_daily_selection_resumes(spark, scratch):
    draw = random.Random(5)
    rows = [(10 * f + n, f"f{f}", ",".join(str(draw.gauss(0, 5)) for _ in range(8)), dt.datetime(2026, 1, 1 + f % 3, 9))
            for f in range(6) for n in range(6)]
    schema = "line_uid long, file_name string, value string, arrived_at timestamp"
    for name, files in (("some", "f0 f1 f3"), ("all", "f0 f1 f2 f3 f4 f5")):
        spark.createDataFrame([r for r in rows if r[1] in files], schema).write.parquet(f"{scratch}/{name}")
    upkeep.daily_diversity(spark, f"{scratch}/some", 4, f"{scratch}/table").collect()
    for _ in range(2):
        got = sorted(upkeep.daily_diversity(spark, f"{scratch}/all", 4, f"{scratch}/table").collect())
        listed, points = [], {r[0]: [float(x) for x in r[2].split(",")] for r in rows}
        for day in (1, 2, 3):
            listed += brute_kcenter({r[0]: points[r[0]] for r in rows if r[3].day == day}, 4)
            want = brute_matching(listed, points, 4)
            own = [r for r in got if r.day.day == day]
            assert [r.point_id for r in own] == want
            assert own[0].mean_dist == pytest.approx(sum(math.dist(points[a], points[b]) for a in want for b in want) / 12)
    spark.createDataFrame([(99, "bad", "1,2,x", dt.datetime(2026, 1, 9))], schema).write.parquet(f"{scratch}/bad")
    with pytest.raises(Exception, match="unparseable"):
        upkeep.daily_diversity(spark, f"{scratch}/bad", 4, f"{scratch}/table")
