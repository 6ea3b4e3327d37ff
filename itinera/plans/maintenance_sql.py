"""DuckDB reference SQL for the `maintenance` queries."""

from itinera.plans.common_sql import (
    LATEST_FEE_REQUESTS,
    LEG_PLACES,
    LEGS,
    PAYMENTS,
    PLACES,
    PROCESS_ID_EXPR,
    TICKET_PLACES,
    TICKETS,
    TRIPS,
    label,
)
from itinera.plans.loading_sql import TABLE_TOTALS_SQL

SERIAL_IDS_SQL = f"""
WITH {TRIPS}, {PAYMENTS}
SELECT row_id, row_number() OVER (ORDER BY row_id) AS id, viagem_id
FROM payments JOIN (SELECT process, row_number() OVER (ORDER BY row_id) AS viagem_id FROM trips) USING (process)"""

ROWS_AFTER_DELETION_SQL = f"""
WITH {TRIPS}, {TICKETS}, {LEGS}, {PAYMENTS}
SELECT table_name, row_id, process AS id_processo FROM (
    SELECT 'viagem' AS table_name, row_id, process FROM trips
    UNION ALL SELECT 'passagem', row_id, process FROM tickets
    UNION ALL SELECT 'trecho', row_id, process FROM legs
    UNION ALL SELECT 'pagamento', row_id, process FROM payments)
ANTI JOIN (SELECT {PROCESS_ID_EXPR} AS process FROM delete_requests) USING (process)"""

SERVICE_FEES_SQL = f"""
WITH {TRIPS}, {TICKETS}, {LATEST_FEE_REQUESTS}
SELECT row_id, fare::DOUBLE AS valor, percentual,
    coalesce(fare::DECIMAL(28, 2) * trunc(percentual / 100)::INTEGER, fee)::DOUBLE AS taxa_servico,
    coalesce(fare::DECIMAL(24, 2) * percentual * 0.01, fee)::DOUBLE AS taxa_corrigida
FROM tickets LEFT JOIN winners ON id_passagem = row_id"""

CLAMPED_AMOUNTS_SQL = f"""
WITH {TRIPS}, {TICKETS}, {PAYMENTS}
SELECT 'passagem' AS table_name, row_id, greatest(fare, 0)::DOUBLE AS valor, greatest(fee, 0)::DOUBLE AS taxa_servico,
    fare < 0 OR fee < 0 AS changed
FROM tickets
UNION ALL SELECT 'pagamento', row_id, greatest(paid, 0)::DOUBLE, NULL, paid < 0 FROM payments"""

NULLIFIED_PLACES_SQL = f"""
WITH {PLACES}
SELECT id, nullif(p.cidade, 'Sem Informação') AS cidade, nullif(p.estado, 'Sem Informação') AS estado,
    nullif(p.pais, 'Sem Informação') AS pais, 'Sem Informação' IN (p.cidade, coalesce(p.estado, ''), p.pais) AS changed
FROM places p"""

MERGED_PLACES_SQL = f"""
SELECT row_number() OVER (ORDER BY min(row_id) NULLS LAST, cidade, estado NULLS FIRST, pais) AS id,
    cidade, estado, pais, min(row_id) IS NULL AS is_new
FROM ({TICKET_PLACES} UNION ALL SELECT NULL, cidade, estado, pais FROM ({LEG_PLACES}))
GROUP BY cidade, estado, pais"""

NAMED_OBJECT_TOTALS_SQL = f"""
WITH {TRIPS}, {TICKETS}, {LEGS}, {PAYMENTS},
moments AS (SELECT unnest(['loaded', 'after_delete']) AS moment),
objects(object_name, kind, source, priced) AS (VALUES
    ('viagem', 'table', 'trips', false), ('passagem', 'table', 'tickets', true), ('trecho', 'table', 'legs', false),
    ('pagamento', 'table', 'payments', true), ('viagens_servidores', 'view', 'details', true),
    ('pagamentos_viagem', 'routine', 'payments', true)),
members AS (
    SELECT 'trips' AS source, process, 0 AS amount FROM trips
    UNION ALL SELECT 'tickets', process, fare FROM tickets
    UNION ALL SELECT 'legs', process, 0 FROM legs
    UNION ALL SELECT 'payments', process, paid FROM payments
    UNION ALL SELECT 'details', process, fare FROM tickets WHERE {label("origem_ida")} IS NOT NULL),
present AS (
    SELECT 'loaded' AS moment, * FROM members
    UNION ALL SELECT 'after_delete', * FROM members
    ANTI JOIN (SELECT {PROCESS_ID_EXPR} AS process FROM delete_requests) USING (process))
SELECT moment, object_name, kind, count(process) AS row_count,
    if(priced, coalesce(sum(amount), 0), NULL)::DOUBLE AS total_valor
FROM (FROM moments, objects) LEFT JOIN present USING (moment, source) GROUP BY moment, object_name, kind, priced
UNION ALL SELECT moment, table_name, 'table', row_count, total_valor
FROM moments, ({TABLE_TOTALS_SQL}) WHERE table_name NOT IN (SELECT object_name FROM objects)"""
