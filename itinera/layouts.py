"""Layouts of the four raw extracts: their columns in file order, and the validation rules for storing a row."""

from dataclasses import dataclass
from typing import NamedTuple

from itinera.functions import cells
from itinera.schema import MAX_TEXT_LENGTH, PAYMENT_TYPES, STATUSES, TRANSPORTS


class FieldType(NamedTuple):
    """A field's parser, and the rule violated when a value is present but does not match the expected format."""

    form: cells.CellParser
    rule: str | None = None


TEXT = FieldType(cells.text)
PROCESS_ID = FieldType(cells.process_id)
SHORT_TEXT = FieldType(cells.bounded_text_parser(MAX_TEXT_LENGTH), "too_long")
CODE = FieldType(cells.code, "unreadable")
AMOUNT = FieldType(cells.amount, "unreadable")
DATE = FieldType(cells.date, "unreadable")
TIME = FieldType(cells.time_of_day, "unreadable")
STATUS = FieldType(cells.enum_parser(STATUSES), "unknown_token")
TRANSPORT = FieldType(cells.enum_parser(TRANSPORTS), "unknown_token")
PAYMENT_TYPE = FieldType(
    cells.enum_parser(PAYMENT_TYPES, ignoring=":"), "unknown_token"
)


@dataclass(frozen=True)
class Field:
    """One column of an extract. If `partner` names another column, it is only validated when both are present."""

    name: str
    kind: FieldType = TEXT
    required: bool = False
    partner: str | None = None

    @property
    def value(self) -> str:
        """SQL expression for the field's typed value in a valid row."""
        value_expr = self.kind.form.convert(self.name)
        return (
            value_expr
            if self.required
            else f"IF({cells.is_present(self.name)}, {value_expr}, NULL)"
        )

    @property
    def passes(self) -> str:
        """SQL predicate that is true if the value passes validation; never null."""
        format_check = self.kind.form.matches(self.name)
        if self.required:
            return f"({self.name} IS NOT NULL AND {format_check})"
        skip_conditions = [
            f"NOT {cells.is_present(name)}"
            for name in (self.name, self.partner)
            if name
        ]
        return f"({' OR '.join(skip_conditions)} OR {format_check})"

    @property
    def broken_rule(self) -> str:
        """SQL expression for the name of the violated rule, or null if the value is valid."""
        rule_expr = (
            f"IF({cells.is_present(self.name)}, '{self.kind.rule}', 'missing')"
            if self.kind.rule
            else "'missing'"
        )
        return f"IF({self.passes}, NULL, {rule_expr})"


@dataclass(frozen=True, eq=False)
class Layout:
    """An extract's schema. Its DataFrame has `row_id` (the record's unique position) and a string column per field."""

    kind: str
    fields: tuple[Field, ...]
    place_roles: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"{self.kind}_extract"

    @property
    def quarantine_table(self) -> str:
        return f"{self.kind}_quarantine"

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def checked_fields(self) -> list[Field]:
        return [field for field in self.fields if field.required or field.kind.rule]

    @property
    def is_sound(self) -> str:
        """SQL predicate that is true if every field in the row passes validation; never null."""
        return "(" + " AND ".join(field.passes for field in self.checked_fields) + ")"

    def value(self, name: str) -> str:
        """Return the SQL expression for the named field's typed value in a valid row."""
        return self.fields[self.names.index(name)].value


def _place_fields(role: str, required: bool = False) -> tuple[Field, ...]:
    return (
        Field(f"pais_{role}", required=required),
        Field(f"uf_{role}"),
        Field(f"cidade_{role}", required=required),
    )


TRIP = Layout(
    "trip",
    (
        Field("id_processo", PROCESS_ID, required=True),
        Field("pcdp", required=True),
        Field("situacao", STATUS, required=True),
        Field("urgente"),
        Field("justificativa_urgencia", SHORT_TEXT),
        Field("orgao_superior"),
        Field("nome_orgao_superior"),
        Field("orgao_solicitante"),
        Field("nome_orgao_solicitante"),
        Field("cpf"),
        Field("nome", required=True),
        Field("cargo"),
        Field("funcao"),
        Field("descricao_funcao"),
        Field("data_inicio", DATE, required=True),
        Field("data_fim", DATE, required=True),
        Field("destinos"),
        Field("motivo", SHORT_TEXT),
        Field("valor_diarias"),
        Field("valor_passagens"),
        Field("valor_devolucao"),
        Field("valor_outros_gastos"),
    ),
)

TICKET = Layout(
    "ticket",
    (
        Field("id_processo", PROCESS_ID, required=True),
        Field("pcdp"),
        Field("meio_transporte", TRANSPORT),
        *_place_fields("origem_ida"),
        *_place_fields("destino_ida"),
        *_place_fields("origem_volta"),
        *_place_fields("destino_volta"),
        Field("valor_passagem", AMOUNT, required=True),
        Field("taxa_servico", AMOUNT, required=True),
        Field("data_emissao", DATE, partner="hora_emissao"),
        Field("hora_emissao", TIME, partner="data_emissao"),
    ),
    place_roles=("origem_ida", "destino_ida", "origem_volta", "destino_volta"),
)

LEG = Layout(
    "leg",
    (
        Field("id_processo", PROCESS_ID, required=True),
        Field("pcdp"),
        Field("sequencia_trecho"),
        Field("data_origem", DATE, required=True),
        *_place_fields("origem", required=True),
        Field("data_destino", DATE, required=True),
        *_place_fields("destino", required=True),
        Field("meio_transporte", TRANSPORT),
        Field("numero_diarias", AMOUNT),
        Field("missao"),
    ),
    place_roles=("origem", "destino"),
)

PAYMENT = Layout(
    "payment",
    (
        Field("id_processo", PROCESS_ID, required=True),
        Field("pcdp"),
        Field("codigo_orgao_superior"),
        Field("nome_orgao_superior"),
        Field("codigo_orgao_pagador", CODE, required=True),
        Field("nome_orgao_pagador"),
        Field("codigo_unidade_gestora_pagadora"),
        Field("nome_unidade_gestora_pagadora"),
        Field("tipo_pagamento", PAYMENT_TYPE),
        Field("valor", AMOUNT, required=True),
    ),
)

LAYOUTS = (TRIP, TICKET, LEG, PAYMENT)
