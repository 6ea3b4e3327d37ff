"""Parse raw extract rows into typed records linked by natural keys.

A trip's natural key is its process id. Places, posts, roles and civil servants use a struct of their identifying values.
All transformations are row-level and support both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame

from itinera.functions import cells
from itinera.layouts import LEG, PAYMENT, TICKET, TRIP, Layout
from itinera.schema import DECLARED_TOTALS, LEGS, PAYMENTS, TICKETS, TRIPS

PROCESS_ID = cells.process_id("id_processo")
IS_URGENT = cells.parse_flag("urgente", "SIM")

# Source extract layout for each table that stores one row per accepted extract row.
SOURCE_LAYOUTS = {
    TRIPS.name: TRIP,
    TICKETS.name: TICKET,
    LEGS.name: LEG,
    PAYMENTS.name: PAYMENT,
}

_TRIP_DETAIL_COLUMNS = {
    TICKET: {
        "meio_transporte": TICKET.value("meio_transporte"),
        "valor": TICKET.value("valor_passagem"),
        "taxa_servico": TICKET.value("taxa_servico"),
        "data_hora_emissao": cells.parse_timestamp("data_emissao", "hora_emissao"),
    },
    LEG: {
        "data_origem": LEG.value("data_origem"),
        "data_destino": LEG.value("data_destino"),
        "meio_transporte": LEG.value("meio_transporte"),
        "numero_diarias": LEG.value("numero_diarias"),
        "missao": cells.parse_flag("missao", "Sim"),
    },
    PAYMENT: {
        "orgao_pagador_id": PAYMENT.value("codigo_orgao_pagador"),
        "tipo_pagamento": PAYMENT.value("tipo_pagamento"),
        "valor": PAYMENT.value("valor"),
    },
}


def with_servant_id(trip_extract_df: DataFrame) -> DataFrame:
    """Add `servidor_id`, a composite natural key of person, post, role and requesting agency.

    Posts and roles are scoped to an agency. If the agency code cannot be parsed, their foreign keys are null, but their
    names stay in the key to distinguish servants.
    """

    def build_agency_scoped_key(name_col: str) -> str:
        key_expr = f"named_struct('nome', {name_col}, 'orgao_id', _agency)"
        return f"IF(_agency IS NOT NULL AND {cells.is_present(name_col)}, {key_expr}, NULL)"

    servant_key = f"""named_struct(
        'cpf', {cells.text("cpf")}, 'nome', {cells.text("nome")},
        'cargo_id', {build_agency_scoped_key("cargo")}, 'funcao_id', {build_agency_scoped_key("funcao")}, 'orgao_id', _agency,
        'unlinked', IF(_agency IS NULL, array({cells.text("cargo")}, {cells.text("funcao")}), NULL))"""
    with_agency_df = trip_extract_df.selectExpr(
        "*", f"{cells.code('orgao_solicitante')} AS _agency"
    )
    return with_agency_df.selectExpr("*", f"{servant_key} AS servidor_id").drop(
        "_agency"
    )


def servant_fingerprint_sql(servant_key: str) -> str:
    """Return the SQL expression that hashes a servant's natural key, used by later loads to match the stored row."""
    return f"md5(to_json({servant_key}))"


def typed_trips(valid_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Parse already validated trip rows, adding any SQL expressions in `extra_exprs` as columns."""
    return with_servant_id(valid_df).selectExpr(
        "row_id",
        "pcdp AS numero_proposta",
        f"{IS_URGENT} AS urgente",
        "servidor_id",
        *(
            f"{TRIP.value(name)} AS {name}"
            for name in (
                "id_processo",
                "situacao",
                "justificativa_urgencia",
                "data_inicio",
                "data_fim",
                "motivo",
            )
        ),
        *(f"{cells.amount(name)} AS {name}" for name in DECLARED_TOTALS),
        *extra_exprs,
    )


def trip_versions(trip_extract_df: DataFrame) -> DataFrame:
    """Parse all valid trip rows without deduplicating. A republished trip has one row per version."""
    return typed_trips(trip_extract_df.where(TRIP.is_sound))


def typed_parts(valid_df: DataFrame, layout: Layout, trip_key_expr: str) -> DataFrame:
    """Parse already validated ticket, leg or payment rows. `trip_key_expr` is the SQL expression for `viagem_id`."""
    return valid_df.selectExpr(
        "row_id AS id",
        "row_id",
        f"{trip_key_expr} AS viagem_id",
        *(f"{cells.place(role)} AS local_{role}_id" for role in layout.place_roles),
        *(f"{expr} AS {name}" for name, expr in _TRIP_DETAIL_COLUMNS[layout].items()),
    )


def sound_parts(extract_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse all valid ticket, leg or payment rows, without checking that their trip exists."""
    return typed_parts(
        extract_df.where(layout.is_sound), layout, layout.value("id_processo")
    )
