"""Distance, diameter and selection reports over the point tables of a folder.

``feature_points`` (16-dimensional, with a species class) feeds the selection
reports; ``geo_points`` (planar positions in km, with a zone) and the fixed
``geo_probes`` feed the diameter and probe reports.  Each function takes
``(spark, folder)``.  Standard settings: k = 8, L = 4 blocks with block =
point_id mod L, seed 1237327; the planar site reports use k = 16, L = 16.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispersa import tables
from dispersa.operators import (
    diameter,
    diversity,
    kcenter,
    matching,
    pairs,
    probes,
    profile,
    sampling,
)

K = 8
BLOCKS = 4
SEED = 1237327
SITES_K = 16
SITES_BLOCKS = 16
CURVE_K = 16
SCORE_KS = [2, 4, 8, 16, 32]


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "feature_points")


def _geo(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "geo_points")


def _probes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "geo_probes")


def _blocked(points: DataFrame, num_blocks: int) -> DataFrame:
    return points.withColumn("block", F.pmod(F.col("point_id"), F.lit(num_blocks)).cast("int"))


# ------------------------------------------------------------ feature points

def profile_points(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_points(_features(spark, folder), K, BLOCKS)


def pairwise_distances(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.pairwise_distances(_features(spark, folder))


def pairwise_distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.pairwise_distance_histogram(_features(spark, folder))


def mean_pairwise_distance(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.mean_pairwise_distance(_features(spark, folder))


def approx_mean_pairwise_distance(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.approx_mean_pairwise_distance(_features(spark, folder), seed=SEED)


def kcenter_centers(spark: SparkSession, folder: str) -> DataFrame:
    return kcenter.kcenter(_features(spark, folder), K)


def kcenter_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return kcenter.kcenter_assignment(_features(spark, folder), K)


def kcenter_radius(spark: SparkSession, folder: str) -> DataFrame:
    return kcenter.kcenter_radius(_features(spark, folder), K)


def kcenter_radius_curve(spark: SparkSession, folder: str) -> DataFrame:
    return kcenter.kcenter_radius_curve(_features(spark, folder), CURVE_K)


def kcenter_cluster_stats(spark: SparkSession, folder: str) -> DataFrame:
    return kcenter.kcenter_cluster_stats(_features(spark, folder), K)


def center_species_mix(spark: SparkSession, folder: str) -> DataFrame:
    return kcenter.center_label_mix(_features(spark, folder), K, "species")


def kcenter_coreset(spark: SparkSession, folder: str) -> DataFrame:
    core = diversity.kcenter_coreset(_blocked(_features(spark, folder), BLOCKS), K, BLOCKS, block_col="block")
    return core.select("block", "rank", "point_id")


def kcenter_coreset_by_species(spark: SparkSession, folder: str) -> DataFrame:
    res = kcenter.farthest_first(_features(spark, folder), K, group_col="species")
    return res.to_df().select("species", "rank", "point_id")


def greedy_matching(spark: SparkSession, folder: str) -> DataFrame:
    return matching.greedy_matching(_features(spark, folder), K)


def diversity_per_species(spark: SparkSession, folder: str) -> DataFrame:
    return matching.greedy_matching(_features(spark, folder), K, group_col="species")


def maximize_diversity(spark: SparkSession, folder: str) -> DataFrame:
    return diversity.maximize_diversity(_blocked(_features(spark, folder), BLOCKS), K, BLOCKS, block_col="block")


def diversity_score(spark: SparkSession, folder: str) -> DataFrame:
    return diversity.diversity_score(_blocked(_features(spark, folder), BLOCKS), K, BLOCKS, block_col="block")


def diversity_scores_by_k(spark: SparkSession, folder: str) -> DataFrame:
    return diversity.diversity_scores_by_k(_blocked(_features(spark, folder), BLOCKS), SCORE_KS, BLOCKS,
                                           block_col="block")


def compare_diversity_methods(spark: SparkSession, folder: str) -> DataFrame:
    return diversity.compare_diversity_methods(_blocked(_features(spark, folder), BLOCKS), K, BLOCKS,
                                               block_col="block")


# ---------------------------------------------------------------- geo points

def exact_diameter(spark: SparkSession, folder: str) -> DataFrame:
    return diameter.exact_diameter(_geo(spark, folder))


def farthest_pair(spark: SparkSession, folder: str) -> DataFrame:
    return diameter.farthest_pair(_geo(spark, folder))


def second_farthest_pair(spark: SparkSession, folder: str) -> DataFrame:
    return diameter.second_farthest_pair(_geo(spark, folder))


def diameter_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    return diameter.diameter_per_group(_geo(spark, folder), "zone")


def diameter_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return diameter.diameter_bounds(_geo(spark, folder))


def sampled_diameter(spark: SparkSession, folder: str) -> DataFrame:
    return diameter.sampled_diameter(_geo(spark, folder), K, SEED)


def kcenter_diameter(spark: SparkSession, folder: str) -> DataFrame:
    return diameter.kcenter_diameter(_geo(spark, folder), K)


def compare_diameters(spark: SparkSession, folder: str) -> DataFrame:
    return diameter.compare_diameters(_geo(spark, folder), K, SEED)


def sample_with_replacement(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.sample_with_replacement(_geo(spark, folder), K, SEED)


def geo_kcenter(spark: SparkSession, folder: str) -> DataFrame:
    return kcenter.kcenter_picks(_geo(spark, folder), SITES_K)


def geo_diverse_sites(spark: SparkSession, folder: str) -> DataFrame:
    return diversity.maximize_diversity(_blocked(_geo(spark, folder), SITES_BLOCKS), SITES_K, SITES_BLOCKS,
                                        block_col="block")


def distance_to_next_point(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.distance_to_next(_geo(spark, folder))


def cross_distances(spark: SparkSession, folder: str) -> DataFrame:
    return probes.cross_distances(_geo(spark, folder), _probes(spark, folder))


def nearest_probe(spark: SparkSession, folder: str) -> DataFrame:
    return probes.nearest_probe(_geo(spark, folder), _probes(spark, folder))


def probe_cluster_stats(spark: SparkSession, folder: str) -> DataFrame:
    return probes.probe_cluster_stats(_geo(spark, folder), _probes(spark, folder))


def probe_eccentricity(spark: SparkSession, folder: str) -> DataFrame:
    return probes.probe_eccentricity(_geo(spark, folder), _probes(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB statements of what each report returns, where SQL can state it
# (tables as views by name); tests compare the Spark reports with them.

PROFILE_POINTS_SQL = """
SELECT count(*) AS n_points, CAST(min(len(vec)) AS INTEGER) AS min_dim, CAST(max(len(vec)) AS INTEGER) AS max_dim,
       count(*) FILTER (WHERE vec IS NULL OR len(list_filter(vec, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0)
         AS n_invalid,
       (4 <= count(*) AND 8 <= count(*) // 4) AS feasible
FROM feature_points
"""

PAIRWISE_DISTANCES_SQL = """
SELECT a.point_id AS id_a, b.point_id AS id_b, list_distance(a.vec, b.vec) AS dist
FROM feature_points a JOIN feature_points b ON a.point_id < b.point_id
"""

PAIRWISE_DISTANCE_HISTOGRAM_SQL = """
SELECT CAST(floor(list_distance(a.vec, b.vec)) AS BIGINT) AS bin, count(*) AS n_pairs
FROM feature_points a JOIN feature_points b ON a.point_id < b.point_id GROUP BY 1
"""

MEAN_PAIRWISE_DISTANCE_SQL = """
WITH s AS (SELECT sum(list_distance(a.vec, b.vec)) AS total
           FROM feature_points a JOIN feature_points b ON a.point_id < b.point_id),
     c AS (SELECT count(*) AS n FROM feature_points)
SELECT n AS n_points,
       CASE WHEN n >= 2 THEN total / (n * (n - 1) / 2.0) END AS mean_dist,
       CASE WHEN n >= 2 THEN total / ((n * n - 1) / 2.0) END AS shrunk_mean_dist
FROM c, s
"""

EXACT_DIAMETER_SQL = """
SELECT coalesce(max(list_distance(a.vec, b.vec)), 0.0) AS diameter
FROM geo_points a JOIN geo_points b ON a.point_id < b.point_id
"""

FARTHEST_PAIR_SQL = """
SELECT a.point_id AS id_a, b.point_id AS id_b, list_distance(a.vec, b.vec) AS dist
FROM geo_points a JOIN geo_points b ON a.point_id < b.point_id
ORDER BY dist DESC, id_a, id_b LIMIT 1
"""

SECOND_FARTHEST_PAIR_SQL = """
WITH first AS (
  SELECT a.point_id AS x, b.point_id AS y
  FROM geo_points a JOIN geo_points b ON a.point_id < b.point_id
  ORDER BY list_distance(a.vec, b.vec) DESC, x, y LIMIT 1),
rest AS (SELECT * FROM geo_points WHERE point_id NOT IN (SELECT x FROM first UNION ALL SELECT y FROM first))
SELECT a.point_id AS id_a, b.point_id AS id_b, list_distance(a.vec, b.vec) AS dist
FROM rest a JOIN rest b ON a.point_id < b.point_id
ORDER BY dist DESC, id_a, id_b LIMIT 1
"""

DIAMETER_PER_ZONE_SQL = """
SELECT z.zone, z.n AS n_points, coalesce(d.diameter, 0.0) AS diameter
FROM (SELECT zone, count(*) AS n FROM geo_points GROUP BY zone) z
LEFT JOIN (SELECT a.zone, max(list_distance(a.vec, b.vec)) AS diameter
           FROM geo_points a JOIN geo_points b
             ON a.zone IS NOT DISTINCT FROM b.zone AND a.point_id < b.point_id
           GROUP BY a.zone) d
  ON z.zone IS NOT DISTINCT FROM d.zone
"""

DISTANCE_TO_NEXT_POINT_SQL = """
SELECT point_id, next_id, sq_dist, sqrt(sq_dist) AS dist FROM (
  SELECT point_id, next_id,
         list_reduce(list_transform(range(1, len(vec) + 1), lambda i: (vec[i] - nvec[i]) * (vec[i] - nvec[i])),
                     lambda a, b: a + b) AS sq_dist
  FROM (SELECT point_id, vec, lead(point_id) OVER w AS next_id, lead(vec) OVER w AS nvec
        FROM geo_points WINDOW w AS (ORDER BY point_id)))
WHERE next_id IS NOT NULL
"""

CROSS_DISTANCES_SQL = """
SELECT g.point_id, p.probe_id, list_distance(g.vec, p.vec) AS dist FROM geo_points g CROSS JOIN geo_probes p
"""

NEAREST_PROBE_SQL = """
SELECT point_id, probe_id, dist FROM (
  SELECT g.point_id, p.probe_id, list_distance(g.vec, p.vec) AS dist,
         row_number() OVER (PARTITION BY g.point_id ORDER BY list_distance(g.vec, p.vec), p.probe_id) AS r
  FROM geo_points g CROSS JOIN geo_probes p)
WHERE r = 1
"""

PROBE_CLUSTER_STATS_SQL = """
WITH near AS (
  SELECT point_id, probe_id, dist FROM (
    SELECT g.point_id, p.probe_id, list_distance(g.vec, p.vec) AS dist,
           row_number() OVER (PARTITION BY g.point_id ORDER BY list_distance(g.vec, p.vec), p.probe_id) AS r
    FROM geo_points g CROSS JOIN geo_probes p)
  WHERE r = 1)
SELECT p.probe_id, count(n.point_id) AS n_points, max(n.dist) AS max_dist, avg(n.dist) AS mean_dist
FROM geo_probes p LEFT JOIN near n ON p.probe_id = n.probe_id GROUP BY p.probe_id
"""

PROBE_ECCENTRICITY_SQL = """
SELECT probe_id, dist AS max_dist, point_id AS farthest_point_id FROM (
  SELECT p.probe_id, g.point_id, list_distance(g.vec, p.vec) AS dist,
         row_number() OVER (PARTITION BY p.probe_id ORDER BY list_distance(g.vec, p.vec) DESC, g.point_id) AS r
  FROM geo_points g CROSS JOIN geo_probes p)
WHERE r = 1
"""

PROBE_COUNTS_AND_RADII_SQL = """
SELECT probe_id, count(*) AS n_points, max(dist) AS max_dist FROM (
  SELECT g.point_id, p.probe_id, list_distance(g.vec, p.vec) AS dist,
         row_number() OVER (PARTITION BY g.point_id ORDER BY list_distance(g.vec, p.vec), p.probe_id) AS r
  FROM geo_points g CROSS JOIN geo_probes p)
WHERE r = 1 GROUP BY probe_id
"""
