"""Reports compared with their DuckDB statements on the shared tables
(sf0.01 and the small copy with nulls, repeats and repeated keys)."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, duck
from dispersa.plans import counting, ingest, jobs, lines, points

CASES = [
    ("class_counts", counting.class_counts, counting.CLASS_COUNTS_SQL),
    ("class_counts_bucketed", counting.class_counts_bucketed, counting.CLASS_COUNTS_SQL),
    ("bucket_class_counts", counting.bucket_class_counts, counting.BUCKET_CLASS_COUNTS_SQL),
    ("sorted_class_counts", counting.sorted_class_counts, counting.SORTED_CLASS_COUNTS_SQL),
    ("most_frequent_class", counting.most_frequent_class, counting.MOST_FREQUENT_CLASS_SQL),
    ("class_shares", counting.class_shares, counting.CLASS_SHARES_SQL),
    ("hot_classes", counting.hot_classes, counting.HOT_CLASSES_SQL),
    ("distinct_ids_per_class", counting.distinct_ids_per_class, counting.DISTINCT_IDS_PER_CLASS_SQL),
    ("class_counts_per_source", counting.class_counts_per_source, counting.CLASS_COUNTS_PER_SOURCE_SQL),
    ("conflicting_record_ids", counting.conflicting_record_ids, counting.CONFLICTING_RECORD_IDS_SQL),
    ("daily_class_counts", counting.daily_class_counts, counting.DAILY_CLASS_COUNTS_SQL),
    ("assign_buckets", counting.assign_buckets, counting.ASSIGN_BUCKETS_SQL),
    ("bucket_sizes", counting.bucket_sizes, counting.BUCKET_SIZES_SQL),
    ("max_partition_size", counting.max_partition_size, counting.MAX_PARTITION_SIZE_SQL),
    ("rebalance_by_bucket", counting.rebalance_by_bucket, counting.RECORDS_UNCHANGED_SQL),
    ("rebalance_round_robin", counting.rebalance_round_robin, counting.RECORDS_UNCHANGED_SQL),
    ("profile_points", points.profile_points, points.PROFILE_POINTS_SQL),
    ("pairwise_distances", points.pairwise_distances, points.PAIRWISE_DISTANCES_SQL),
    ("pairwise_distance_histogram", points.pairwise_distance_histogram, points.PAIRWISE_DISTANCE_HISTOGRAM_SQL),
    ("mean_pairwise_distance", points.mean_pairwise_distance, points.MEAN_PAIRWISE_DISTANCE_SQL),
    ("exact_diameter", points.exact_diameter, points.EXACT_DIAMETER_SQL),
    ("farthest_pair", points.farthest_pair, points.FARTHEST_PAIR_SQL),
    ("second_farthest_pair", points.second_farthest_pair, points.SECOND_FARTHEST_PAIR_SQL),
    ("diameter_per_zone", points.diameter_per_zone, points.DIAMETER_PER_ZONE_SQL),
    ("distance_to_next_point", points.distance_to_next_point, points.DISTANCE_TO_NEXT_POINT_SQL),
    ("cross_distances", points.cross_distances, points.CROSS_DISTANCES_SQL),
    ("nearest_probe", points.nearest_probe, points.NEAREST_PROBE_SQL),
    ("probe_cluster_stats", points.probe_cluster_stats, points.PROBE_CLUSTER_STATS_SQL),
    ("probe_eccentricity", points.probe_eccentricity, points.PROBE_ECCENTRICITY_SQL),
    ("read_labeled_records", lines.read_labeled_records, lines.READ_LABELED_RECORDS_SQL),
    ("read_points", lines.read_points, lines.READ_POINTS_SQL),
    ("validate_record_lines", lines.validate_record_lines, lines.VALIDATE_RECORD_LINES_SQL),
    ("record_file_quality", lines.record_file_quality, lines.RECORD_FILE_QUALITY_SQL),
    ("validate_point_lines", lines.validate_point_lines, lines.VALIDATE_POINT_LINES_SQL),
    ("point_file_quality", lines.point_file_quality, lines.POINT_FILE_QUALITY_SQL),
    ("profile_point_lines", lines.profile_point_lines, lines.PROFILE_POINT_LINES_SQL),
    ("diameter_per_point_file", lines.diameter_per_point_file, lines.DIAMETER_PER_POINT_FILE_SQL),
    ("class_frequency_job", jobs.class_frequency_report, lines.CLASS_FREQUENCY_SQL),
    ("class_counts_upsert", ingest.class_counts_upsert, lines.VALID_LINE_CLASS_COUNTS_SQL),
    ("ingest_record_lines", ingest.ingest_record_lines, lines.VALID_RECORD_LINES_SQL),
    ("ingest_point_lines", ingest.ingest_point_lines, lines.VALID_POINT_LINES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, folder_name, name, report, sql):
    folder = os.path.join(data_root, folder_name)
    con = duck(folder)
    table = {"profile_points": "feature_points"}.get(name)
    needed = table or ("record_lines" if "record" in name or "class_frequency" in name or "upsert" in name
                       else "point_lines" if "point_" in name else None)
    if needed and not os.path.exists(os.path.join(folder, f"{needed}.parquet")):
        pytest.skip(f"{needed} missing in {folder_name}")
    assert_same(report(spark, folder), con, sql)
