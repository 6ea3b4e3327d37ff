"""Shared DuckDB SQL fragments. They import nothing from the library, so they can validate it independently."""


def null_if_missing(column: str) -> str:
    return f"(CASE WHEN {column} NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN {column} END)"


def parse_code(column: str) -> str:
    return f"(CASE WHEN regexp_full_match({column}, '-?[0-9]{{1,9}}') THEN try_cast({column} AS INTEGER) END)"


def parse_amount(column: str) -> str:
    return f"""(CASE WHEN regexp_full_match({column}, '-?[0-9]{{1,12}}([,.][0-9]{{1,2}})?')
        THEN try_cast(replace({column}, ',', '.') AS DECIMAL(18, 2)) END)"""


def parse_date(column: str) -> str:
    return f"""(CASE WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND {column} NOT LIKE '%0000'
        THEN try_strptime({column}, '%d/%m/%Y')::DATE END)"""


def minutes(column: str) -> str:
    hour, minute = (
        f"try_cast(split_part({column}, ':', {part}) AS INTEGER)" for part in (1, 2)
    )
    return f"""(CASE WHEN regexp_full_match({column}, '[0-9]{{1,2}}:[0-9]{{1,2}}') AND {hour} < 24 AND {minute} < 60
        THEN 60 * {hour} + {minute} END)"""


def parse_enum(column: str, allowed_values: str) -> str:
    normalised = f"replace(strip_accents(upper({column})), ' ', '_')"
    return f"(CASE WHEN list_contains(string_split('{allowed_values}', ' '), {normalised}) THEN {normalised} END)"


def label(role: str) -> str:
    city, state, country = (
        null_if_missing(f"{prefix}_{role}") for prefix in ("cidade", "uf", "pais")
    )
    return f"({city} || ' - ' || coalesce({state}, '') || ' - ' || {country})"


def places(table: str, *roles: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT row_id, cidade_{role} AS cidade, {null_if_missing(f"uf_{role}")} AS estado, pais_{role} AS pais
        FROM {table} WHERE {label(role)} IS NOT NULL"""
        for role in roles
    )


def normalise_text(text: str) -> str:
    """Build SQL that case-folds text and strips accents. Correct for Latin-1, except fractions and spacing accents."""
    return f"replace(lower(strip_accents(translate({text}, 'ªº' || chr(160), 'ao '))), 'ß', 'ss')"


def stopwords(verbatim_condition: str) -> str:
    return f"""stopwords AS (
        SELECT DISTINCT word FROM (
            SELECT CASE WHEN {verbatim_condition} THEN word ELSE replace({normalise_text("word")}, ' ', '') END AS word FROM stop_lists)
        WHERE word <> '')"""


def euclidean_distance(left: str, right: str) -> str:
    return f"list_distance({left}, {right})"


PROCESS_ID_EXPR = f"""(CASE WHEN regexp_full_match(id_processo, '[0-9]+')
    THEN coalesce(nullif(ltrim(id_processo, '0'), ''), '0') ELSE {null_if_missing("id_processo")} END)"""
STATUS_EXPR = parse_enum("situacao", "REALIZADA NAO_REALIZADA")
TRANSPORT_EXPR = parse_enum(
    "meio_transporte",
    "AEREO RODOVIARIO FLUVIAL VEICULO_PROPRIO VEICULO_OFICIAL MARITIMO FERROVIARIO INVALIDO",
)
PAYMENT_TYPE_EXPR = parse_enum(
    "replace(tipo_pagamento, ':', '')",
    "PASSAGEM DIARIAS SERVICO_CORRELATO_SEGURO RESTITUICAO",
)
TICKET_PLACES = places(
    "ticket_extract", "origem_ida", "destino_ida", "origem_volta", "destino_volta"
)
LEG_PLACES = places("leg_extract", "origem", "destino")

TRIPS = f"""trip_rows AS (
    SELECT *, {PROCESS_ID_EXPR} AS process, {STATUS_EXPR} AS status, coalesce(urgente = 'SIM', false) AS urgent,
        {parse_date("data_inicio")} AS first_day, {parse_date("data_fim")} AS last_day, {parse_code("orgao_solicitante")} AS agency,
        process IS NOT NULL AND {null_if_missing("pcdp")} IS NOT NULL AND {null_if_missing("nome")} IS NOT NULL AND status IS NOT NULL
            AND first_day IS NOT NULL AND last_day IS NOT NULL
            AND coalesce(length(justificativa_urgencia), 0) <= 1000 AND coalesce(length(motivo), 0) <= 1000 AS sound
    FROM trip_extract),
trips AS (SELECT * FROM trip_rows WHERE sound QUALIFY row_id = max(row_id) OVER (PARTITION BY process))"""

TICKET_ROWS = f"""ticket_rows AS (
    SELECT *, {PROCESS_ID_EXPR} AS process, {TRANSPORT_EXPR} AS transport, {parse_amount("valor_passagem")} AS fare,
        {parse_amount("taxa_servico")} AS fee, {parse_date("data_emissao")} + to_minutes({minutes("hora_emissao")}) AS issued,
        process IS NOT NULL AND fare IS NOT NULL AND fee IS NOT NULL
            AND (transport IS NOT NULL OR {null_if_missing("meio_transporte")} IS NULL)
            AND (issued IS NOT NULL OR {null_if_missing("data_emissao")} IS NULL OR {null_if_missing("hora_emissao")} IS NULL) AS sound
    FROM ticket_extract)"""
LEG_ROWS = f"""leg_rows AS (
    SELECT *, {PROCESS_ID_EXPR} AS process, {TRANSPORT_EXPR} AS transport, {parse_amount("numero_diarias")} AS per_diems,
        {parse_date("data_origem")} AS departure, {parse_date("data_destino")} AS arrival,
        process IS NOT NULL AND departure IS NOT NULL AND arrival IS NOT NULL
            AND {label("origem")} IS NOT NULL AND {label("destino")} IS NOT NULL
            AND (transport IS NOT NULL OR {null_if_missing("meio_transporte")} IS NULL)
            AND (per_diems IS NOT NULL OR {null_if_missing("numero_diarias")} IS NULL) AS sound
    FROM leg_extract)"""
PAYMENT_ROWS = f"""payment_rows AS (
    SELECT *, {PROCESS_ID_EXPR} AS process, {parse_code("codigo_orgao_pagador")} AS payer, {PAYMENT_TYPE_EXPR} AS kind,
        {parse_amount("valor")} AS paid,
        process IS NOT NULL AND payer IS NOT NULL AND paid IS NOT NULL
            AND (kind IS NOT NULL OR {null_if_missing("tipo_pagamento")} IS NULL) AS sound
    FROM payment_extract)"""

_VALID_WITH_TRIP_FILTER = "WHERE sound AND process IN (SELECT process FROM trips)"
TICKETS = (
    f"{TICKET_ROWS}, tickets AS (SELECT * FROM ticket_rows {_VALID_WITH_TRIP_FILTER})"
)
LEGS = f"{LEG_ROWS}, legs AS (SELECT * FROM leg_rows {_VALID_WITH_TRIP_FILTER})"
PAYMENTS = f"{PAYMENT_ROWS}, payments AS (SELECT * FROM payment_rows {_VALID_WITH_TRIP_FILTER})"

PLACES = f"""places AS (
    SELECT row_number() OVER (ORDER BY min(row_id), cidade, estado NULLS FIRST, pais) AS id, cidade, estado, pais
    FROM ({TICKET_PLACES} UNION ALL {LEG_PLACES}) GROUP BY cidade, estado, pais)"""

AGENCIES = f"""mentions AS (
    SELECT DISTINCT {parse_code("c")} AS codigo, {null_if_missing("n")} AS nome, {parse_code("p")} AS orgao_superior FROM (
        SELECT codigo_orgao_pagador AS c, nome_orgao_pagador AS n, codigo_orgao_superior AS p FROM payment_extract
        UNION SELECT codigo_unidade_gestora_pagadora, nome_unidade_gestora_pagadora, codigo_orgao_superior
            FROM payment_extract
        UNION SELECT orgao_solicitante, nome_orgao_solicitante, orgao_superior FROM trip_extract)),
named AS (SELECT * FROM mentions WHERE codigo IS NOT NULL AND nome IS NOT NULL),
agencies AS (
    SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY nome, orgao_superior NULLS LAST) = 1)"""

PARENTS = f"""parent_mentions AS (
    SELECT DISTINCT {parse_code("c")} AS codigo, {null_if_missing("n")} AS nome FROM (
        SELECT codigo_orgao_superior AS c, nome_orgao_superior AS n FROM payment_extract
        UNION SELECT orgao_superior, nome_orgao_superior FROM trip_extract)),
named_parents AS (SELECT * FROM parent_mentions WHERE codigo IS NOT NULL AND nome <> 'Sem informação')"""

POSTS_AND_SERVANTS = f"""people AS (
    SELECT row_id, {null_if_missing("nome")} AS nome, {null_if_missing("cpf")} AS cpf, {null_if_missing("cargo")} AS cargo,
        {null_if_missing("funcao")} AS funcao, {parse_code("orgao_solicitante")} AS agency
    FROM trip_extract),
posts AS (
    SELECT table_name, min(row_id) AS id, title AS nome, agency AS orgao_id
    FROM (SELECT 'cargo' AS table_name, cargo AS title, * FROM people UNION ALL SELECT 'funcao', funcao, * FROM people)
    WHERE title IS NOT NULL AND agency IS NOT NULL GROUP BY table_name, title, agency),
servants AS (
    SELECT id, nome, cpf, if(agency IS NULL, NULL, cargo) AS cargo, if(agency IS NULL, NULL, funcao) AS funcao,
        if(p.cargo IS NULL AND p.funcao IS NULL, NULL, agency) AS orgao_id
    FROM (SELECT min(row_id) AS id, nome, cpf, cargo, funcao, agency FROM people GROUP BY ALL) p
    WHERE nome IS NOT NULL)"""

LATEST_FEE_REQUESTS = """winners AS (
    SELECT *, count(*) OVER (PARTITION BY id_passagem) AS requests
    FROM (SELECT DISTINCT * FROM fee_requests WHERE percentual IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id_passagem ORDER BY requested_at DESC, request_id DESC) = 1)"""

URGENT_TEXTS = rf"""urgent AS (
    SELECT row_id, {parse_code("orgao_solicitante")} AS orgao_id,
        regexp_replace({normalise_text(null_if_missing("justificativa_urgencia"))}, '<[^>\n]*>', '', 'g') AS bare
    FROM trip_extract WHERE urgente = 'SIM')"""
CONTENT_WORDS = f"""{URGENT_TEXTS}, {stopwords("list_name = 'dominio'")},
all_words AS (
    SELECT row_id, orgao_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM (SELECT *, regexp_extract_all(bare, '[a-z]+') AS words FROM urgent)),
content_words AS (SELECT * FROM all_words ANTI JOIN stopwords USING (word))"""

POINTS = """points AS MATERIALIZED (
    SELECT doc_id, vector, theme FROM phrase_vectors
    WHERE len(vector) = 50 AND len(list_filter(vector, lambda x: isfinite(x))) = 50)"""
CENTRES = """coordinates AS (
    SELECT theme, unnest(vector) AS x, generate_subscripts(vector, 1) AS axis FROM points WHERE theme IS NOT NULL),
centres AS (
    SELECT theme, list(x ORDER BY axis) AS centre
    FROM (SELECT theme, axis, avg(x) AS x FROM coordinates GROUP BY ALL) GROUP BY theme)"""
NEAREST_CENTRES = f"""nearest AS (
    SELECT doc_id, p.theme AS given, c.theme, {euclidean_distance("vector", "centre")} AS distance
    FROM points p JOIN centres c ON c.theme >= 0
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY distance, c.theme) = 1)"""
