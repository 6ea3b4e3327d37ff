"""DuckDB reference SQL for the `evaluation` queries."""

from itinera.plans.common_sql import (
    CENTRES,
    NEAREST_CENTRES,
    POINTS,
    euclidean_distance,
    null_if_missing,
)

_DISPERSION_CTE = f"""
WITH {POINTS}, {CENTRES},
spread AS (
    SELECT theme, centre, count(*) AS points, sum(pow({euclidean_distance("vector", "centre")}, 2)) AS inertia,
        avg({euclidean_distance("vector", "centre")}) AS scatter
    FROM points JOIN centres USING (theme) GROUP BY theme, centre)"""
_PHRASES_FROM_CLAUSE = (
    f"FROM phrase_vectors WHERE theme >= 0 AND {null_if_missing('phrase')} IS NOT NULL"
)

INERTIA_SQL = f"{_DISPERSION_CTE} SELECT theme, points, inertia, sum(inertia) OVER () AS total_inertia FROM spread"

CALINSKI_HARABASZ_SQL = f"""{_DISPERSION_CTE},
overall AS (SELECT list(x ORDER BY axis) FROM (SELECT axis, avg(x) AS x FROM coordinates GROUP BY axis)),
sums AS (
    SELECT coalesce(sum(s.points), 0)::BIGINT AS points, count(*) AS clusters, coalesce(sum(inertia), 0) AS within_sum,
        coalesce(sum(s.points * pow({euclidean_distance("centre", "(FROM overall)")}, 2)), 0) AS between_sum
    FROM spread s)
SELECT *, CASE WHEN clusters NOT BETWEEN 2 AND points - 1 THEN NULL WHEN within_sum = 0 THEN 1
    ELSE (between_sum / (clusters - 1)) / (within_sum / (points - clusters)) END AS score
FROM sums"""

DAVIES_BOULDIN_SQL = f"""{_DISPERSION_CTE},
ratios AS (
    SELECT a.theme, a.scatter, {euclidean_distance("a.centre", "b.centre")} AS gap,
        if(gap = 0, 0, (a.scatter + b.scatter) / gap) AS ratio
    FROM spread a LEFT JOIN spread b ON a.theme <> b.theme)
SELECT theme, min(scatter) AS scatter, max(ratio) AS worst_ratio, avg(max(ratio)) OVER () AS score
FROM ratios GROUP BY theme"""

SILHOUETTE_SQL = f"""
WITH {POINTS},
means AS (
    SELECT p.doc_id, p.theme, q.theme AS other,
        avg({euclidean_distance("p.vector", "q.vector")}) FILTER (p.doc_id <> q.doc_id) AS mean
    FROM points p, points q WHERE p.theme IS NOT NULL AND q.theme IS NOT NULL GROUP BY ALL),
ends AS (
    SELECT doc_id, theme, min(mean) FILTER (other = theme) AS a, min(mean) FILTER (other <> theme) AS b
    FROM means GROUP BY ALL),
scores AS (
    SELECT theme, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END AS s
    FROM ends)
SELECT theme, count(*) AS points, avg(s) AS silhouette, (SELECT avg(s) FROM scores) AS overall
FROM scores GROUP BY theme"""

SIZES_SQL = """
SELECT theme, count(*) AS cluster_size, row_number() OVER (ORDER BY count(*) DESC, theme)::INTEGER AS rank,
    count(*) FILTER (theme >= 0) OVER () AS clusters,
    (SELECT count(*) FROM phrase_vectors WHERE theme = -1) AS noise_rows
FROM phrase_vectors WHERE theme IS NOT NULL GROUP BY theme"""

MEMBERS_SQL = f"""
SELECT theme, row_number() OVER (PARTITION BY theme ORDER BY doc_id) AS member_no, doc_id, phrase {_PHRASES_FROM_CLAUSE}"""

FIRST_PHRASES_SQL = f"""
SELECT theme, row_number() OVER (PARTITION BY theme ORDER BY min(doc_id))::INTEGER AS rank, phrase,
    min(doc_id) AS first_doc_id
{_PHRASES_FROM_CLAUSE} GROUP BY theme, phrase QUALIFY rank <= 20"""

NEAREST_THEMES_SQL = f"""
WITH {POINTS}, {CENTRES}, {NEAREST_CENTRES} SELECT doc_id, theme, distance FROM nearest WHERE given IS NULL"""
