"""DuckDB reference SQL for the queries in `reports`."""

from itinera.plans.common_sql import (
    AGENCIES,
    LEGS,
    PARENTS,
    PAYMENTS,
    POSTS_AND_SERVANTS,
    TICKETS,
    TRIPS,
    parse_amount,
    label,
    null_if_missing,
)

_BASE_CTES = f"WITH {TRIPS}, {TICKETS}, {PAYMENTS}, {AGENCIES}"
_AGENCY_PAYMENTS_SUBQUERY = """(
    SELECT process, a.nome, paid, urgent, coalesce(ticket_count, 0) AS ticket_count
    FROM payments p JOIN agencies a ON a.codigo = p.payer JOIN trips USING (process)
    LEFT JOIN (SELECT process, count(*) AS ticket_count FROM tickets GROUP BY process) USING (process))"""


def _top_agencies(
    alias: str, measure: str, from_clause: str, sql_type: str = "BIGINT"
) -> str:
    return f"""{_BASE_CTES}
    SELECT row_number() OVER (ORDER BY {measure} DESC, nome)::INTEGER AS rank, upper(nome) AS orgao,
        {measure}::{sql_type} AS {alias}
    FROM {from_clause} GROUP BY nome HAVING {measure} > 0 QUALIFY rank <= 10"""


def _top_travellers(measure: str) -> str:
    return f"""{_BASE_CTES}
    SELECT row_number() OVER (ORDER BY {measure} DESC, v.nome, a.nome)::INTEGER AS rank, v.nome,
        upper(a.nome) AS orgao, {measure} AS qtd_viagens
    FROM trips v JOIN tickets USING (process) JOIN agencies a ON a.codigo = v.agency
    WHERE {null_if_missing("cargo")} IS NOT NULL GROUP BY v.nome, a.nome QUALIFY rank <= 10"""


def _mean_fare_sql(condition: str = "true") -> str:
    total_cents = f"(100 * sum(fare) FILTER ({condition}))::HUGEINT"
    ticket_count = f"count(*) FILTER ({condition})"
    return f"(sign({total_cents}) * ((2 * abs({total_cents}) + {ticket_count}) // (2 * {ticket_count})))::DOUBLE / 100"


def _is_sao_paulo_sql(role: str) -> str:
    return f"(cidade_{role} = 'São Paulo' AND uf_{role} = 'São Paulo' AND pais_{role} = 'Brasil')"


def _details(post_expr: str, hour_format: str, place_exprs: list[str]) -> str:
    roles = ("origem_ida", "destino_ida", "origem_volta", "destino_volta")
    return f"""
    SELECT process AS id_processo, v.pcdp AS numero_proposta,
        if(status = 'REALIZADA', 'REALIZADA', 'NÃO REALIZADA') AS situacao, if(urgent, 'SIM', 'NÃO') AS urgente,
        strftime(first_day, '%d/%m/%Y') AS data_inicio, strftime(last_day, '%d/%m/%Y') AS data_fim,
        upper(v.nome) AS nome_servidor, upper({post_expr}) AS nome_cargo, upper(a.nome) AS nome_orgao,
        strftime(issued, '%d/%m/%Y {hour_format}:%M:%S') AS data_hora_emissao_passagem,
        {", ".join(f"{place_expr} AS {role}" for place_expr, role in zip(place_exprs, roles))},
        fare::DOUBLE AS valor, fee::DOUBLE AS taxa_servico, (fare + fee)::DOUBLE AS soma_total_valores
    FROM tickets JOIN trips v USING (process)"""


_DESTINATIONS_SUBQUERY = " UNION ALL ".join(
    f"""SELECT row_id, process, fare, {label(role)} AS destino FROM tickets
    WHERE cidade_{role} <> 'Sem Informação' AND destino IS NOT NULL"""
    for role in ("destino_ida", "destino_volta")
)

SPEND_PER_TICKET_SQL = _top_agencies(
    "gasto_total", "sum(paid * ticket_count)", _AGENCY_PAYMENTS_SUBQUERY, "DOUBLE"
)
SPEND_SQL = _top_agencies(
    "gasto_total",
    "sum(paid)",
    f"{_AGENCY_PAYMENTS_SUBQUERY} WHERE ticket_count > 0",
    "DOUBLE",
)
URGENT_PAYMENT_COUNTS_SQL = _top_agencies(
    "total_urgencias", "count(*)", f"{_AGENCY_PAYMENTS_SUBQUERY} WHERE urgent"
)
URGENT_TICKET_COUNTS_SQL = _top_agencies(
    "total_urgencias",
    "sum(ticket_count)",
    f"(SELECT DISTINCT process, nome, ticket_count FROM {_AGENCY_PAYMENTS_SUBQUERY} WHERE urgent)",
)
TRAVELLERS_BY_TICKETS_SQL = _top_travellers("count(*)")
TRAVELLERS_BY_TRIPS_SQL = _top_travellers("count(DISTINCT process)")

TOP_DESTINATIONS_SQL = f"""{_BASE_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, destino)::INTEGER AS rank, destino, count(*) AS quantidade
FROM ({_DESTINATIONS_SUBQUERY}) GROUP BY destino QUALIFY rank <= 10"""

AVERAGE_FARES_SQL = f"""{_BASE_CTES}
SELECT {_mean_fare_sql(_is_sao_paulo_sql("origem_ida"))} AS media,
    {_mean_fare_sql(_is_sao_paulo_sql("destino_ida") + " OR " + _is_sao_paulo_sql("destino_volta"))} AS media_corrigida
FROM tickets"""

FARES_BY_DESTINATION_SQL = f"""{_BASE_CTES}
SELECT destino, urgent AS urgente, count(*) AS tickets, {_mean_fare_sql()} AS media
FROM (SELECT DISTINCT * FROM ({_DESTINATIONS_SUBQUERY})) JOIN trips USING (process) GROUP BY destino, urgent"""

PUBLISHED_REPORTS_SQL = f"""
SELECT 'top_agencies_by_spend' AS report, rank, orgao AS label, NULL::VARCHAR AS detail, gasto_total AS measure
FROM ({SPEND_PER_TICKET_SQL})
UNION ALL SELECT 'top_agencies_by_urgency', rank, orgao, NULL, total_urgencias FROM ({URGENT_PAYMENT_COUNTS_SQL})
UNION ALL SELECT 'top_travellers', rank, nome, orgao, qtd_viagens FROM ({TRAVELLERS_BY_TICKETS_SQL})
UNION ALL SELECT 'top_destinations', rank, destino, NULL, quantidade FROM ({TOP_DESTINATIONS_SQL})
UNION ALL SELECT 'average_fare_to', 1, NULL, NULL, media FROM ({AVERAGE_FARES_SQL})"""

URGENT_TRIP_PAYMENTS_SQL = f"""{_BASE_CTES}
SELECT process AS id_processo, kind AS tipo_pagamento, paid::DOUBLE AS valor
FROM payments WHERE process IN (SELECT process FROM trips WHERE urgent)"""

CLASSIC_TRIP_DETAILS_SQL = f"""{_BASE_CTES}, {POSTS_AND_SERVANTS},
firsts AS (
    SELECT row_id, min(row_id) OVER (PARTITION BY nome, cpf, cargo, funcao, agency) AS first_row
    FROM people WHERE nome IS NOT NULL),
servant_numbers AS (SELECT row_id, dense_rank() OVER (ORDER BY first_row) AS number FROM firsts),
post_numbers AS (SELECT *, row_number() OVER (ORDER BY id) AS number FROM posts WHERE table_name = 'cargo')
{_details("c.nome", "%I", [label("origem_ida")] * 4)}
JOIN servant_numbers s ON s.row_id = v.row_id LEFT JOIN post_numbers c USING (number)
LEFT JOIN agencies a ON a.codigo = c.orgao_id
WHERE {label("origem_ida")} IS NOT NULL"""

_TRIP_POST_EXPR = f"if(agency IS NULL, NULL, {null_if_missing('cargo')})"
_TICKET_PLACE_EXPRS = [
    f"coalesce({label(end + way)}, ' -  - ')"
    for way in ("_ida", "_volta")
    for end in ("origem", "destino")
]
TRIP_DETAILS_SQL = f"""{_BASE_CTES} {_details(_TRIP_POST_EXPR, "%H", _TICKET_PLACE_EXPRS)}
LEFT JOIN agencies a ON a.codigo = if({_TRIP_POST_EXPR} IS NULL, NULL, agency)"""

TRIP_COSTS_SQL = f"""{_BASE_CTES}, {LEGS}
SELECT process AS id_processo, coalesce(t.n, 0) AS tickets, coalesce(t.total, 0)::DOUBLE AS ticket_cost,
    coalesce(l.n, 0) AS legs, coalesce(l.total, 0)::DOUBLE AS per_diems,
    coalesce(p.n, 0) AS payments, coalesce(p.total, 0)::DOUBLE AS paid
FROM trips
LEFT JOIN (SELECT process, count(*) AS n, sum(fare + fee) AS total FROM tickets GROUP BY ALL) t USING (process)
LEFT JOIN (SELECT process, count(*) AS n, sum(per_diems) AS total FROM legs GROUP BY ALL) l USING (process)
LEFT JOIN (SELECT process, count(*) AS n, sum(paid) AS total FROM payments GROUP BY ALL) p USING (process)"""

UNRECONCILED_TOTALS_SQL = f"""{_BASE_CTES},
stated AS (
    SELECT process, 'DIARIAS' AS kind, {parse_amount("valor_diarias")} AS total FROM trips
    UNION ALL SELECT process, 'PASSAGEM', {parse_amount("valor_passagens")} FROM trips
    UNION ALL SELECT process, 'RESTITUICAO', {parse_amount("valor_devolucao")} FROM trips
    UNION ALL SELECT process, 'SERVICO_CORRELATO_SEGURO', {parse_amount("valor_outros_gastos")} FROM trips),
compared AS (
    SELECT process, kind, total, coalesce(sum(paid), 0) AS booked
    FROM stated LEFT JOIN payments USING (process, kind) GROUP BY ALL)
SELECT process AS id_processo, kind AS tipo_pagamento, total::DOUBLE AS declared, booked::DOUBLE AS paid,
    (booked - total)::DOUBLE AS difference
FROM compared WHERE total IS NULL OR total <> booked"""

MONTHLY_SPEND_SQL = f"""{_BASE_CTES}, {PARENTS},
parents AS (SELECT codigo AS orgao_superior, min(nome) AS parent_name FROM named_parents GROUP BY codigo)
SELECT level, date_trunc('month', first_day)::DATE AS month,
    if(level = 'total', NULL, a.orgao_superior) AS orgao_superior, if(level = 'agency', payer, NULL) AS orgao_id,
    CASE level WHEN 'agency' THEN a.nome WHEN 'parent' THEN parent_name END AS nome,
    count(DISTINCT process) AS trips, count(DISTINCT process) FILTER (urgent) AS urgent_trips,
    sum(paid)::DOUBLE AS paid, sum(if(urgent, paid, 0))::DOUBLE AS urgent_paid
FROM (SELECT process, payer, paid, unnest(['agency', 'parent', 'total']) AS level FROM payments)
JOIN (SELECT process, first_day, urgent FROM trips) USING (process)
LEFT JOIN agencies a ON a.codigo = payer LEFT JOIN parents USING (orgao_superior)
GROUP BY ALL"""
