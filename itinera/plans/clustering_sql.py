"""Brute-force DuckDB reference SQL for the exact queries in `clustering`. Intended for small tables only."""

from itinera.plans.common_sql import PAYMENTS, POINTS, TRIPS, euclidean_distance
from itinera.plans.text_sql import URGENT_CORPUS_SQL

_PAIRS_CTE = f"""{POINTS},
pairs AS (
    SELECT a.doc_id, b.doc_id AS neighbour_id, {euclidean_distance("a.vector", "b.vector")} AS distance
    FROM points a, points b)"""

NEAREST_NEIGHBOURS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY distance, neighbour_id)::INTEGER AS rank,
    neighbour_id, distance
FROM pairs QUALIFY rank <= 99"""

DISTANCE_CURVE_SQL = f"""
WITH {_PAIRS_CTE}
SELECT row_number() OVER (ORDER BY min(distance)) AS rank, min(distance) AS distance
FROM pairs WHERE doc_id <> neighbour_id GROUP BY doc_id"""

CORE_POINTS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT doc_id, count(*) AS neighbours, count(*) >= 99 AS is_core FROM pairs WHERE distance <= 0.075 GROUP BY doc_id"""

DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_PAIRS_CTE},
near AS MATERIALIZED (SELECT doc_id, neighbour_id FROM pairs WHERE distance <= 0.075),
cores AS (SELECT doc_id FROM near GROUP BY doc_id HAVING count(*) >= 99),
links AS MATERIALIZED (SELECT * FROM near WHERE doc_id IN (FROM cores) AND neighbour_id IN (FROM cores)),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM links GROUP BY doc_id HAVING doc_id = min(neighbour_id)
    UNION SELECT neighbour_id, origin FROM reached JOIN links USING (doc_id)),
numbered AS (
    SELECT doc_id AS neighbour_id, dense_rank() OVER (ORDER BY min(origin)) - 1 AS number FROM reached GROUP BY doc_id)
SELECT doc_id, coalesce(min(number), -1)::INTEGER AS cluster,
    CASE WHEN count(*) >= 99 THEN 'core' WHEN min(number) IS NULL THEN 'noise' ELSE 'border' END AS kind
FROM near LEFT JOIN numbered USING (neighbour_id) GROUP BY doc_id"""

# The columns of `urgency_themes_with_spend` that do not depend on the clusters.
PRICED_TEXTS_SQL = f"""
WITH {TRIPS}, {PAYMENTS}
SELECT process AS id_processo, text, coalesce(sum(paid), 0)::DOUBLE AS paid
FROM trips JOIN ({URGENT_CORPUS_SQL}) USING (row_id) LEFT JOIN payments USING (process) GROUP BY ALL"""
