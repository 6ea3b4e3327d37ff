"""Schemas of the ten warehouse tables: column types, defaults and constraints.

Names are Portuguese, as in the published data: *viagem* trip, *passagem* ticket, *trecho* leg, *pagamento* payment,
*órgão* agency, *servidor* public servant, *cargo* post, *função* role, *local* place.
"""

from dataclasses import dataclass

from itinera.functions.cells import AMOUNT_TYPE

# Enum values for trip status, transport mode and payment type, mapped to their usual spelling in the source files.
STATUSES = {"REALIZADA": "Realizada", "NAO_REALIZADA": "Não realizada"}
TRANSPORTS = {
    "AEREO": "Aéreo",
    "RODOVIARIO": "Rodoviário",
    "FLUVIAL": "Fluvial",
    "VEICULO_PROPRIO": "Veículo Próprio",
    "VEICULO_OFICIAL": "Veículo Oficial",
    "MARITIMO": "Marítimo",
    "FERROVIARIO": "Ferroviário",
    "INVALIDO": "Inválido",
}
PAYMENT_TYPES = {
    "PASSAGEM": "PASSAGEM",
    "DIARIAS": "DIÁRIAS",
    "SERVICO_CORRELATO_SEGURO": "Serviço correlato: seguro",
    "RESTITUICAO": "RESTITUIÇÃO",
}

# Maps each of a trip's declared total columns to the payment type it should reconcile with.
DECLARED_TOTALS = {
    "valor_diarias": "DIARIAS",
    "valor_passagens": "PASSAGEM",
    "valor_devolucao": "RESTITUICAO",
    "valor_outros_gastos": "SERVICO_CORRELATO_SEGURO",
}

MAX_TEXT_LENGTH = 1000

# Enough precision and scale to hold any integer percentage of any fare without rounding.
FEE_TYPE = "decimal(24,4)"

# Sentinel default that resolves to the timestamp of the load that writes the row.
LOAD_TIME = "load time"


@dataclass(frozen=True)
class Attribute:
    """A column definition.

    `default` is a SQL expression or `LOAD_TIME`. For a foreign key, `target` names the referenced table. A `required`
    column may still be null in rows that match the SQL predicate `null_excused`.
    """

    name: str
    type: str
    required: bool = False
    null_excused: str = "false"
    unique: bool = False
    default: str = "NULL"
    target: str | None = None
    members: tuple[str, ...] = ()
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first attribute is the primary key.

    The table is partitioned by trip if `trip_key` is set, or otherwise by primary key range if it `grows` with the data.
    If requests look up rows by an alternate key, `found_by`, a directory table maps that key to the trip.
    """

    name: str
    attributes: tuple[Attribute, ...]
    trip_key: str | None = None
    found_by: str | None = None
    grows: bool = False

    @property
    def key(self) -> str:
        return self.attributes[0].name

    @property
    def directory(self) -> str:
        return f"{self.name}_directory"

    @property
    def foreign_keys(self) -> list[Attribute]:
        return [attribute for attribute in self.attributes if attribute.target]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{attribute.name} {attribute.type}" for attribute in self.attributes
        )


CREATED_AT = Attribute("data_hora_criacao", "timestamp_ntz", default=LOAD_TIME)
_ID_ATTR = Attribute("id", "bigint", required=True, unique=True)
_CODE_ATTR = Attribute("codigo", "int", required=True, unique=True)
_NAME_ATTR = Attribute("nome", "string", required=True)
_AGENCY_FK = Attribute("orgao_id", "int", required=True, target="orgao_subordinado")
_TRIP_FK = Attribute("viagem_id", "bigint", required=True, target="viagem")
_TRANSPORT_ATTR = Attribute("meio_transporte", "string", members=tuple(TRANSPORTS))
# Audit columns: the source row in the extract, and whether a write-time rule modified the row.
_SOURCE_ROW_ID_ATTR = Attribute("row_id", "bigint")
_CHANGED_ATTR = Attribute("changed", "boolean", required=True, default="false")

PLACES = Table(
    "local",
    (
        _ID_ATTR,
        CREATED_AT,
        Attribute("cidade", "string", required=True, null_excused="changed"),
        Attribute("estado", "string"),
        Attribute("pais", "string", required=True, null_excused="changed"),
        _CHANGED_ATTR,
    ),
)
PARENT_AGENCIES = Table("orgao_superior", (_CODE_ATTR, CREATED_AT, _NAME_ATTR))
AGENCIES = Table(
    "orgao_subordinado",
    (
        _CODE_ATTR,
        CREATED_AT,
        _NAME_ATTR,
        Attribute("orgao_superior", "int", target="orgao_superior"),
    ),
)
POSTS = Table("cargo", (_ID_ATTR, CREATED_AT, _NAME_ATTR, _AGENCY_FK))
ROLES = Table("funcao", (_ID_ATTR, CREATED_AT, _NAME_ATTR, _AGENCY_FK))
SERVANTS = Table(
    "servidor",
    (
        _ID_ATTR,
        CREATED_AT,
        Attribute("cpf", "string"),
        _NAME_ATTR,
        Attribute("cargo_id", "bigint", target="cargo"),
        Attribute("funcao_id", "bigint", target="funcao"),
        # Hash of the servant's natural key, which includes the agency.
        Attribute("fingerprint", "string"),
    ),
    grows=True,
)
TRIPS = Table(
    "viagem",
    (
        _ID_ATTR,
        CREATED_AT,
        Attribute("id_processo", "string", required=True, unique=True),
        Attribute("numero_proposta", "string", required=True),
        Attribute("situacao", "string", required=True, members=tuple(STATUSES)),
        Attribute("urgente", "boolean", required=True, default="false"),
        Attribute("justificativa_urgencia", "string", max_length=MAX_TEXT_LENGTH),
        Attribute("servidor_id", "bigint", required=True, target="servidor"),
        Attribute("data_inicio", "date", required=True),
        Attribute("data_fim", "date", required=True),
        Attribute("motivo", "string", max_length=MAX_TEXT_LENGTH),
        *(Attribute(name, AMOUNT_TYPE) for name in DECLARED_TOTALS),
        _SOURCE_ROW_ID_ATTR,
    ),
    trip_key="id",
    found_by="id_processo",
)
TICKETS = Table(
    "passagem",
    (
        _ID_ATTR,
        CREATED_AT,
        _TRIP_FK,
        Attribute("local_origem_ida_id", "bigint", target="local"),
        Attribute("local_destino_ida_id", "bigint", target="local"),
        Attribute("local_origem_volta_id", "bigint", target="local"),
        Attribute("local_destino_volta_id", "bigint", target="local"),
        _TRANSPORT_ATTR,
        Attribute("valor", AMOUNT_TYPE, required=True, default="0"),
        Attribute("taxa_servico", FEE_TYPE, required=True, default="0"),
        Attribute("data_hora_emissao", "timestamp_ntz"),
        _SOURCE_ROW_ID_ATTR,
        _CHANGED_ATTR,
    ),
    trip_key="viagem_id",
    found_by="row_id",
)
LEGS = Table(
    "trecho",
    (
        _ID_ATTR,
        CREATED_AT,
        _TRIP_FK,
        Attribute("local_origem_id", "bigint", required=True, target="local"),
        Attribute("data_origem", "date", required=True),
        Attribute("local_destino_id", "bigint", required=True, target="local"),
        Attribute("data_destino", "date", required=True),
        _TRANSPORT_ATTR,
        Attribute("numero_diarias", AMOUNT_TYPE),
        Attribute("missao", "boolean", required=True, default="false"),
        _SOURCE_ROW_ID_ATTR,
    ),
    trip_key="viagem_id",
)
PAYMENTS = Table(
    "pagamento",
    (
        _ID_ATTR,
        CREATED_AT,
        _TRIP_FK,
        Attribute("orgao_pagador_id", "int", required=True, target="orgao_subordinado"),
        Attribute("tipo_pagamento", "string", members=tuple(PAYMENT_TYPES)),
        Attribute("valor", AMOUNT_TYPE, required=True, default="0"),
        _SOURCE_ROW_ID_ATTR,
        _CHANGED_ATTR,
    ),
    trip_key="viagem_id",
)

# In dependency order: each table references only earlier ones.
TABLES = {
    table.name: table
    for table in (
        PLACES,
        PARENT_AGENCIES,
        AGENCIES,
        POSTS,
        ROLES,
        SERVANTS,
        TRIPS,
        TICKETS,
        LEGS,
        PAYMENTS,
    )
}

# Deleting a trip cascades to its rows in these child tables.
TRIP_CHILD_TABLES = (TICKETS, LEGS, PAYMENTS)
