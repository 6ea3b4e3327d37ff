"""DuckDB reference SQL for the `loading` queries."""

from itinera.plans.common_sql import (
    AGENCIES,
    LEGS,
    PARENTS,
    PAYMENTS,
    PLACES,
    POSTS_AND_SERVANTS,
    TICKETS,
    TRIPS,
    label,
    null_if_missing,
)

TABLE_TOTALS_SQL = f"""
WITH {TRIPS}, {TICKETS}, {LEGS}, {PAYMENTS}, {PLACES}, {AGENCIES}, {PARENTS}, {POSTS_AND_SERVANTS}
SELECT 'local' AS table_name, count(*) AS row_count, NULL::DOUBLE AS total_valor FROM places
UNION ALL SELECT 'orgao_superior', count(DISTINCT codigo), NULL FROM named_parents
UNION ALL SELECT 'orgao_subordinado', count(*), NULL FROM agencies
UNION ALL SELECT 'cargo', count(*), NULL FROM posts WHERE table_name = 'cargo'
UNION ALL SELECT 'funcao', count(*), NULL FROM posts WHERE table_name = 'funcao'
UNION ALL SELECT 'servidor', count(*), NULL FROM servants
UNION ALL SELECT 'viagem', count(*), NULL FROM trips
UNION ALL SELECT 'passagem', count(*), coalesce(sum(fare), 0) FROM tickets
UNION ALL SELECT 'trecho', count(*), NULL FROM legs
UNION ALL SELECT 'pagamento', count(*), coalesce(sum(paid), 0) FROM payments"""

PLACES_SQL = f"WITH {PLACES} SELECT * FROM places"

PARENT_AGENCIES_SQL = f"WITH {PARENTS} SELECT codigo, min(nome) AS nome FROM named_parents GROUP BY codigo"

AGENCIES_SQL = f"WITH {AGENCIES} SELECT * FROM agencies"

POSTS_AND_ROLES_SQL = f"WITH {POSTS_AND_SERVANTS} SELECT * FROM posts"

SERVANTS_SQL = f"WITH {POSTS_AND_SERVANTS} SELECT * FROM servants"

TRIPS_SQL = f"""
WITH {TRIPS}
SELECT process AS id_processo, row_id, pcdp AS numero_proposta, status AS situacao, urgent AS urgente,
    {null_if_missing("justificativa_urgencia")} AS justificativa_urgencia, first_day AS data_inicio, last_day AS data_fim,
    {null_if_missing("motivo")} AS motivo, nome, {null_if_missing("cpf")} AS cpf,
    if(agency IS NULL, NULL, {null_if_missing("cargo")}) AS cargo, if(agency IS NULL, NULL, {null_if_missing("funcao")}) AS funcao
FROM trips"""

TICKETS_SQL = f"""
WITH {TRIPS}, {TICKETS}
SELECT row_id, process AS id_processo, transport AS meio_transporte,
    {label("origem_ida")} AS origem_ida, {label("destino_ida")} AS destino_ida,
    {label("origem_volta")} AS origem_volta, {label("destino_volta")} AS destino_volta,
    fare::DOUBLE AS valor, fee::DOUBLE AS taxa_servico, issued AS data_hora_emissao
FROM tickets"""

LEGS_SQL = f"""
WITH {TRIPS}, {LEGS}
SELECT row_id, process AS id_processo, {label("origem")} AS origem, departure AS data_origem,
    {label("destino")} AS destino, arrival AS data_destino, transport AS meio_transporte,
    per_diems::DOUBLE AS numero_diarias, coalesce(missao = 'Sim', false) AS missao
FROM legs"""

PAYMENTS_SQL = f"""
WITH {TRIPS}, {PAYMENTS}
SELECT row_id, process AS id_processo, payer AS orgao_pagador_id, kind AS tipo_pagamento, paid::DOUBLE AS valor
FROM payments"""

EXPORTED_TOTALS_SQL = f"""
WITH {TRIPS}, {PAYMENTS}
SELECT payer AS orgao_pagador_id, kind AS tipo_pagamento, count(*) AS payments, sum(paid)::DOUBLE AS total_valor
FROM payments GROUP BY payer, kind"""
