"""DuckDB reference SQL for the `quality` queries."""

from itinera.plans.common_sql import (
    AGENCIES,
    LEG_ROWS,
    PARENTS,
    PAYMENT_ROWS,
    PAYMENT_TYPE_EXPR,
    POSTS_AND_SERVANTS,
    STATUS_EXPR,
    TICKET_ROWS,
    TRANSPORT_EXPR,
    TRIPS,
    parse_amount,
    parse_code,
    parse_date,
    label,
    minutes,
    null_if_missing,
)

_EXTRACT_KINDS = ("trip", "ticket", "leg", "payment")
_CHILD_TABLE_CTE_NAMES = {
    "passagem": "ticket_rows",
    "trecho": "leg_rows",
    "pagamento": "payment_rows",
}
_ALL_ROWS_CTES = f"{TRIPS}, {TICKET_ROWS}, {LEG_ROWS}, {PAYMENT_ROWS}"

COLUMN_PROFILES_SQL = " UNION ALL ".join(f"""
    SELECT '{kind}_extract' AS table_name, column_name, count(*) AS row_count,
        count(*) - count({null_if_missing("cell")}) AS missing_count,
        count(*) FILTER (cell IN ('Sem Informação', 'Sem informação')) AS placeholder_count,
        count(DISTINCT {null_if_missing("cell")}) AS distinct_count, max(length({null_if_missing("cell")}))::INTEGER AS max_length
    FROM {kind}_extract UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    GROUP BY column_name""" for kind in _EXTRACT_KINDS)

SUSPICIOUS_AGENCIES_SQL = f"""
WITH {AGENCIES}, {PARENTS}
SELECT 'code_minus_1' AS reason, * FROM mentions WHERE codigo = -1
UNION ALL SELECT 'code_minus_3', * FROM mentions WHERE codigo = -3
UNION ALL SELECT 'no_name', * FROM mentions WHERE nome IS NULL
UNION ALL SELECT 'parent_minus_1', *, NULL FROM parent_mentions WHERE codigo = -1"""

_REQUIRED_COLUMNS = {
    "trip": "id_processo pcdp nome situacao data_inicio data_fim",
    "ticket": "id_processo valor_passagem taxa_servico",
    "leg": "id_processo data_origem data_destino cidade_origem pais_origem cidade_destino pais_destino",
    "payment": "id_processo codigo_orgao_pagador valor",
}
_NON_NULL_VALUE_RULES = (
    ("trip", "situacao", "unknown_token", f"{STATUS_EXPR} IS NULL"),
    ("trip", "data_inicio", "unreadable", f"{parse_date('data_inicio')} IS NULL"),
    ("trip", "data_fim", "unreadable", f"{parse_date('data_fim')} IS NULL"),
    (
        "trip",
        "justificativa_urgencia",
        "too_long",
        "length(justificativa_urgencia) > 1000",
    ),
    ("trip", "motivo", "too_long", "length(motivo) > 1000"),
    ("ticket", "meio_transporte", "unknown_token", f"{TRANSPORT_EXPR} IS NULL"),
    (
        "ticket",
        "valor_passagem",
        "unreadable",
        f"{parse_amount('valor_passagem')} IS NULL",
    ),
    ("ticket", "taxa_servico", "unreadable", f"{parse_amount('taxa_servico')} IS NULL"),
    (
        "ticket",
        "data_emissao",
        "unreadable",
        f"{parse_date('data_emissao')} IS NULL AND {null_if_missing('hora_emissao')} NOTNULL",
    ),
    (
        "ticket",
        "hora_emissao",
        "unreadable",
        f"{minutes('hora_emissao')} ISNULL AND {null_if_missing('data_emissao')} NOTNULL",
    ),
    ("leg", "meio_transporte", "unknown_token", f"{TRANSPORT_EXPR} IS NULL"),
    ("leg", "data_origem", "unreadable", f"{parse_date('data_origem')} IS NULL"),
    ("leg", "data_destino", "unreadable", f"{parse_date('data_destino')} IS NULL"),
    (
        "leg",
        "numero_diarias",
        "unreadable",
        f"{parse_amount('numero_diarias')} IS NULL",
    ),
    ("payment", "tipo_pagamento", "unknown_token", f"{PAYMENT_TYPE_EXPR} IS NULL"),
    (
        "payment",
        "codigo_orgao_pagador",
        "unreadable",
        f"{parse_code('codigo_orgao_pagador')} IS NULL",
    ),
    ("payment", "valor", "unreadable", f"{parse_amount('valor')} IS NULL"),
)
_CELL_VALIDATION_RULES = [
    *(
        (kind, column, "missing", f"{null_if_missing(column)} IS NULL")
        for kind in _EXTRACT_KINDS
        for column in _REQUIRED_COLUMNS[kind].split()
    ),
    *(
        (kind, column, rule, f"{null_if_missing(column)} NOTNULL AND {predicate}")
        for kind, column, rule, predicate in _NON_NULL_VALUE_RULES
    ),
]
INVALID_CELLS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{kind}_extract' AS table_name, row_id, '{column}' AS column_name, '{rule}' AS rule
    FROM {kind}_extract WHERE {predicate}"""
    for kind, column, rule, predicate in _CELL_VALIDATION_RULES
)

DUPLICATE_KEYS_SQL = f"""
WITH {TRIPS}, {AGENCIES}, {PARENTS}
SELECT table_name, key_value, count(*) AS copies FROM (
    SELECT 'viagem' AS table_name, process AS key_value FROM trip_rows WHERE process IS NOT NULL
    UNION ALL SELECT 'orgao_superior', codigo::VARCHAR FROM named_parents
    UNION ALL SELECT 'orgao_subordinado', codigo::VARCHAR FROM named)
GROUP BY ALL HAVING count(*) > 1"""

_IN_AGENCIES_PREDICATE = "IN (SELECT codigo FROM agencies)"
# Per foreign key: table, column, source rows, key expression, and a predicate checking that the referenced row exists.
_FOREIGN_KEYS = (
    (
        "orgao_subordinado",
        "orgao_superior",
        "agencies",
        "orgao_superior",
        "IN (SELECT codigo FROM named_parents)",
    ),
    (
        "cargo",
        "orgao_id",
        "posts WHERE table_name = 'cargo'",
        "orgao_id",
        _IN_AGENCIES_PREDICATE,
    ),
    (
        "funcao",
        "orgao_id",
        "posts WHERE table_name = 'funcao'",
        "orgao_id",
        _IN_AGENCIES_PREDICATE,
    ),
    (
        "pagamento",
        "orgao_pagador_id",
        "payment_rows WHERE sound",
        "payer",
        _IN_AGENCIES_PREDICATE,
    ),
    ("servidor", "cargo_id", "servants", "cargo", "NOTNULL"),
    ("servidor", "funcao_id", "servants", "funcao", "NOTNULL"),
    ("viagem", "servidor_id", "trips", "nome", "NOTNULL"),
    *(
        (
            t,
            "viagem_id",
            f"{_CHILD_TABLE_CTE_NAMES[t]} WHERE sound",
            "process",
            "IN (SELECT process FROM trips)",
        )
        for t in _CHILD_TABLE_CTE_NAMES
    ),
    *(
        (
            table,
            f"local_{endpoint}{direction}_id",
            f"{_CHILD_TABLE_CTE_NAMES[table]} WHERE sound",
            label(endpoint + direction),
            "NOTNULL",
        )
        for table, direction in (
            ("passagem", "_ida"),
            ("passagem", "_volta"),
            ("trecho", ""),
        )
        for endpoint in ("origem", "destino")
    ),
)
ORPHANS_SQL = (
    f"WITH {_ALL_ROWS_CTES}, {AGENCIES}, {PARENTS}, {POSTS_AND_SERVANTS} "
    + " UNION ALL ".join(
        f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(pointer) AS checked,
        count(pointer) FILTER (NOT found) AS orphans
    FROM (SELECT {key_expr} AS pointer, {key_expr} {exists_predicate} AS found FROM {source})"""
        for table, column, source, key_expr, exists_predicate in _FOREIGN_KEYS
    )
)

REJECTED_ROWS_SQL = f"""
WITH {_ALL_ROWS_CTES},
parts AS (
    SELECT 'ticket_extract' AS table_name, row_id, process, sound FROM ticket_rows
    UNION ALL SELECT 'leg_extract', row_id, process, sound FROM leg_rows
    UNION ALL SELECT 'payment_extract', row_id, process, sound FROM payment_rows)
SELECT 'trip_extract' AS table_name, row_id, process AS id_processo, if(sound, 'superseded', 'unsound') AS reason
FROM trip_rows WHERE row_id NOT IN (SELECT row_id FROM trips)
UNION ALL
SELECT table_name, row_id, process,
    CASE WHEN NOT sound THEN 'unsound' WHEN process IN (SELECT process FROM trip_rows) THEN 'rejected_trip'
        ELSE 'unknown_trip' END
FROM parts WHERE NOT sound OR process NOT IN (SELECT process FROM trips)"""
