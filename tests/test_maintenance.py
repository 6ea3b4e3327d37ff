import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from itinera.jobs.load import load_extracts
from itinera.layouts import LEG, PAYMENT, TICKET, TRIP
from itinera.plans.maintenance import merge_new_places
from itinera.sources.warehouse import Warehouse
from tests.rows import (
    BRASILIA,
    LISBON,
    UNKNOWN,
    make_extract_df,
    make_df,
    make_leg,
    make_payment,
    make_ticket,
    make_trip,
    tuples,
)

NEW_YEAR = datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def template(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("template")
    rows = {
        TRIP: [make_trip("1"), make_trip("2", nome="Bruno"), make_trip("3")],
        TICKET: [
            make_ticket("1"),
            make_ticket("1", (BRASILIA, LISBON)),
            make_ticket("2", valor_passagem="50", taxa_servico="-2"),
        ],
        LEG: [make_leg("1"), make_leg("2")],
        PAYMENT: [make_payment("1"), make_payment("2", "-10"), make_payment("3")],
    }
    extracts = {
        layout: make_extract_df(spark, layout, rows[layout], first_row_id=11)
        for layout in rows
    }
    load_extracts(extracts, Warehouse(spark, str(root)), validate=False)
    return root


@pytest.fixture
def stored(template, warehouse) -> Warehouse:
    shutil.copytree(template, warehouse.root)
    return warehouse


def counts(warehouse: Warehouse) -> list[int]:
    return [
        warehouse.read(name).count()
        for name in ("viagem", "passagem", "trecho", "pagamento")
    ]


def make_fee_request_df(spark, ticket_row_id: int, percent: int):
    return make_df(
        spark,
        request_id=[1],
        id_passagem=[ticket_row_id],
        percentual=[percent],
        requested_at=[NEW_YEAR],
    )


def stored_bytes(paths) -> int:
    return sum(
        file.stat().st_size for path in paths for file in Path(path).glob("*.parquet")
    )


def test_merged_places_remain_flagged_as_new_on_rerun(spark, small_folder, warehouse):
    first_run, second_run = (
        tuples(merge_new_places(spark, small_folder, warehouse.root)) for _ in range(2)
    )
    assert first_run == second_run and any(row[-1] for row in second_run)
