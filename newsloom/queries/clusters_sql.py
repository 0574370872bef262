"""DuckDB reference SQL for the exact neighbour and clustering queries, using brute-force pairwise distances."""

from newsloom.queries import common_sql as common

_PAIRWISE_DISTANCES_CTE = f"""{common.POINTS_CTE},
pairs AS (
    SELECT a.article_id, b.article_id AS other, list_distance(a.v, b.v) AS distance
    FROM points a, points b)"""


def _dbscan_labels_cte(min_neighbours: int) -> str:
    return f"""{_PAIRWISE_DISTANCES_CTE},
near AS (SELECT article_id, other FROM pairs WHERE distance <= 0.5),
cores AS (SELECT article_id AS core FROM near GROUP BY ALL HAVING count(*) >= {min_neighbours}),
reached(core, source) AS (
    SELECT core, core FROM cores
    UNION
    SELECT other, source FROM reached JOIN near ON article_id = core
    WHERE other > source AND other IN (SELECT core FROM cores)),
numbered AS (
    SELECT core, dense_rank() OVER (ORDER BY min(source)) - 1 AS number FROM reached GROUP BY core),
labels AS (
    SELECT article_id, coalesce(min(number), -1)::INT AS cluster,
           CASE WHEN count(*) >= {min_neighbours} THEN 'core'
                WHEN count(number) > 0 THEN 'border' ELSE 'noise' END AS kind
    FROM near LEFT JOIN numbered ON other = core GROUP BY article_id)"""


_SILHOUETTES_CTE = """
group_means AS (
    SELECT own.article_id, own.label, others.label AS other_label, avg(distance) AS mean
    FROM pairs JOIN grouped own USING (article_id) JOIN grouped others ON other = others.article_id
    WHERE own.article_id != other GROUP BY ALL),
silhouettes AS (
    SELECT label, if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS score
    FROM (SELECT article_id, label, min(mean) FILTER (label = other_label) AS a,
                 min(mean) FILTER (label != other_label) AS b
          FROM grouped LEFT JOIN group_means USING (article_id, label) GROUP BY ALL))"""

NEAREST_CENTROID_ASSIGNMENT = f"""
WITH {common.CENTROID_ASSIGNMENTS_CTE}
SELECT * EXCLUDE category, category IS NOT DISTINCT FROM centre_category AS is_own FROM assigned"""

CLUSTER_CATEGORY_CROSSTAB = f"""
WITH {common.CENTROID_ASSIGNMENTS_CTE}
SELECT cluster, name AS category, count(*) FILTER (assigned.category = name) AS n_points,
       n_points / count(*) AS share
FROM assigned, (SELECT DISTINCT category AS name FROM points WHERE category IS NOT NULL)
WHERE assigned.category IS NOT NULL GROUP BY cluster, name"""

SILHOUETTE_EXACT = f"""
WITH {_PAIRWISE_DISTANCES_CTE},
grouped AS (SELECT article_id, category AS label FROM points WHERE category IS NOT NULL),
{_SILHOUETTES_CTE}
SELECT label AS category, count(*) AS n_points, avg(score) AS silhouette,
       (SELECT avg(score) FROM silhouettes) AS overall
FROM silhouettes GROUP BY label"""

RADIUS_NEIGHBOUR_COUNTS = f"""
WITH {_PAIRWISE_DISTANCES_CTE}
SELECT article_id, count(*) AS n_neighbours, count(*) >= 10 AS is_core,
       first(other ORDER BY distance, other) FILTER (other != article_id) AS nearest_id,
       min(distance) FILTER (other != article_id) AS nearest_distance
FROM pairs WHERE distance <= 0.5 GROUP BY article_id"""

DBSCAN_CLUSTERS = f"WITH RECURSIVE {_dbscan_labels_cte(10)} SELECT * FROM labels"

DBSCAN_SUMMARY = f"""
WITH RECURSIVE {_dbscan_labels_cte(5)},
grouped AS (SELECT article_id, cluster AS label FROM labels WHERE cluster >= 0),
{_SILHOUETTES_CTE},
counts AS (
    SELECT count(*) AS n_points, count(DISTINCT cluster) FILTER (cluster >= 0) AS n_clusters,
           count(*) FILTER (cluster < 0) AS n_noise
    FROM labels)
SELECT *, n_noise / nullif(n_points, 0) AS noise_share,
       CASE WHEN n_clusters > 1 AND n_points - n_noise > n_clusters
            THEN (SELECT avg(score) FROM silhouettes) END AS silhouette
FROM counts"""

DBSCAN_CLUSTER_KEYWORDS = f"""
WITH RECURSIVE {_dbscan_labels_cte(10)}, {common.ARCHIVE_TFIDF_CTE},
scores AS (
    SELECT cluster, term, sum(weight) AS score
    FROM weights JOIN labels USING (article_id) WHERE cluster >= 0 GROUP BY ALL)
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY round(score, 6) DESC, term)::INT AS rank,
       term, score
FROM scores QUALIFY rank <= 10"""

SAME_CATEGORY_NEIGHBOURS = f"""
WITH {common.POINTS_CTE}
SELECT article_id,
       row_number() OVER (PARTITION BY article_id ORDER BY distance, neighbour_id)::INT AS rank,
       category, neighbour_id, distance
FROM (SELECT a.article_id, category, b.article_id AS neighbour_id, list_distance(a.v, b.v) AS distance
      FROM points a JOIN points b USING (category) WHERE a.article_id != b.article_id)
QUALIFY rank <= 5"""
