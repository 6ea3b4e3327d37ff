"""Test reports on a small dataset with hand-computed expected results."""

import pyarrow.parquet as pq
import pytest

from itinera.jobs.publish import publish_reports
from itinera.layouts import PAYMENT, TICKET, TRIP
from itinera.operators.travel.tables import DraftTables
from itinera.plans.reports import approx_agency_travellers
from tests.brute_force import NULL_VALUES
from tests.rows import (
    BRASILIA,
    LISBON,
    SAO_PAULO,
    make_extract_df,
    make_payment,
    make_ticket,
    make_trip,
    tuples,
)


@pytest.fixture(scope="module")
def tables(spark) -> DraftTables:
    rows = {
        TRIP: [
            make_trip(
                "1",
                urgente="SIM",
                cargo="Técnico",
                orgao_solicitante="12",
                nome_orgao_solicitante="Órgão B",
            ),
            make_trip("2", nome="Bruno"),
            make_trip("3", urgente="SIM", nome="Caio", cargo=None),
        ],
        TICKET: [
            make_ticket("1", (BRASILIA, SAO_PAULO, SAO_PAULO, BRASILIA)),
            make_ticket(
                "1", (SAO_PAULO, LISBON), valor_passagem="300", taxa_servico="0"
            ),
            make_ticket("2", valor_passagem="50", taxa_servico="-2"),
        ],
        PAYMENT: [
            make_payment("1", "400"),
            make_payment("1", "100"),
            make_payment("2", "50", "12"),
            make_payment("3", "70", "12"),
        ],
    }
    rows[PAYMENT].append(make_payment("2", "-10", "12"))
    return DraftTables(
        {layout: make_extract_df(spark, layout, rows[layout]) for layout in rows}
    )


def test_republishing_overwrites_reports_and_registers_view(spark, tables, warehouse):
    first_run = tuples(publish_reports(tables, warehouse))
    assert (
        tuples(publish_reports(tables, warehouse)) == first_run and len(first_run) == 10
    )
    assert warehouse.read("top_destinations").count() == 3
    assert tuples(spark.sql("SELECT soma_total_valores FROM viagens_servidores")) == [
        (48,),
        (105,),
        (300,),
    ]


def test_approximate_traveller_counts_are_within_tolerance(spark, medium_folder):
    travellers_by_agency = {}
    for row in pq.read_table(f"{medium_folder}/trip_extract.parquet").to_pylist():
        if (
            row["nome"] not in NULL_VALUES
            and (row["orgao_solicitante"] or "").lstrip("-").isdigit()
        ):
            for agency in (int(row["orgao_solicitante"]), None):
                travellers_by_agency.setdefault(agency, []).append(
                    (row["nome"], None if row["cpf"] in NULL_VALUES else row["cpf"])
                )
    estimates = approx_agency_travellers(spark, medium_folder).collect()
    assert {row.orgao_id: row.row_count for row in estimates} == {
        agency: len(travellers) for agency, travellers in travellers_by_agency.items()
    }
    for row in estimates:
        assert row.travellers == pytest.approx(
            len(set(travellers_by_agency[row.orgao_id])), rel=0.05, abs=2
        )
