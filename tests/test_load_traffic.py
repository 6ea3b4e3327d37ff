"""Test the shuffle volume of a load when none of its lookup tables can be broadcast."""

import pytest

from itinera.jobs.load import load_extracts
from itinera.layouts import LEG, PAYMENT, TICKET, TRIP
from itinera.operators.travel.quality import unique_findings
from itinera.operators.travel.tables import TravelTables
from itinera.plans import reports
from itinera.schema import LEGS, PAYMENTS, TICKETS, TRIPS
from itinera.sources.warehouse import Warehouse
from tests.rows import (
    make_extract_df,
    make_extract_table,
    make_leg,
    make_payment,
    make_ticket,
    make_trip,
    tuples,
    write_tables,
)
from tests.traffic import generate_incompressible_text, measure_stage_metric

ROWS, NAME_BYTES = 300, 1000


def test_trip_traveller_join_does_not_shuffle_names(spark, warehouse, no_broadcast):
    trips = [
        make_trip(str(n), nome=generate_incompressible_text(NAME_BYTES, n))
        for n in range(ROWS)
    ]
    extracts = {
        TRIP: make_extract_df(spark, TRIP, trips),
        PAYMENT: make_extract_df(spark, PAYMENT, [make_payment("1")]),
    }
    shuffle_bytes = measure_stage_metric(
        spark,
        lambda: load_extracts(extracts, warehouse, [TRIPS, PAYMENTS], validate=False),
    )
    assert shuffle_bytes < 2.5 * ROWS * NAME_BYTES
    assert warehouse.read(TRIPS.name).where("servidor_id = row_id").count() == ROWS


def test_legs_are_joined_to_places_once(spark, warehouse, no_broadcast):
    legs = [
        make_leg(
            "1",
            [
                (generate_incompressible_text(NAME_BYTES, n), None, "Brasil"),
                ("Lisboa", None, "Portugal"),
            ],
        )
        for n in range(ROWS)
    ]
    extracts = {
        TRIP: make_extract_df(spark, TRIP, [make_trip("1")]),
        LEG: make_extract_df(spark, LEG, legs),
    }
    shuffle_bytes = measure_stage_metric(
        spark, lambda: load_extracts(extracts, warehouse, [LEGS], validate=False)
    )
    assert shuffle_bytes < 6.5 * ROWS * NAME_BYTES
    assert (
        warehouse.read(LEGS.name).select("local_origem_id").dropna().distinct().count()
        == ROWS
    )


def test_tickets_are_joined_to_places_once(spark, warehouse, no_broadcast):
    tickets = [
        make_ticket(
            "1",
            [
                (generate_incompressible_text(NAME_BYTES, n), None, "Brasil"),
                ("Lisboa", None, "Portugal"),
            ],
        )
        for n in range(ROWS)
    ]
    extracts = {
        TRIP: make_extract_df(spark, TRIP, [make_trip("1")]),
        TICKET: make_extract_df(spark, TICKET, tickets),
    }
    shuffle_bytes = measure_stage_metric(
        spark, lambda: load_extracts(extracts, warehouse, [TICKETS], validate=False)
    )
    assert shuffle_bytes < 8.5 * ROWS * NAME_BYTES
    assert (
        warehouse.read(TICKETS.name)
        .select("local_origem_ida_id")
        .dropna()
        .distinct()
        .count()
        == ROWS
    )


def folder_of_long_names(path) -> str:
    trips = [
        make_trip(
            str(n), nome=generate_incompressible_text(NAME_BYTES, n), urgente="SIM"
        )
        for n in range(ROWS)
    ]
    rows = {
        TRIP: trips,
        TICKET: [make_ticket("1")],
        LEG: [make_leg("1")],
        PAYMENT: [make_payment("1")],
    }
    return write_tables(
        path,
        {layout.table: make_extract_table(layout, rows[layout]) for layout in rows},
    )


def test_urgent_trip_payments_query_does_not_join_on_names(
    spark, tmp_path, no_broadcast
):
    folder = folder_of_long_names(tmp_path)
    results = []
    shuffle_bytes = measure_stage_metric(
        spark, lambda: results.extend(tuples(reports.trip_payments(spark, folder)))
    )
    assert shuffle_bytes < 2.5 * ROWS * NAME_BYTES
    assert results == [("1", "DIARIAS", 10.0)]


def test_reports_are_published_without_joining_on_names(spark, tmp_path, no_broadcast):
    folder = folder_of_long_names(tmp_path)
    results = []
    shuffle_bytes = measure_stage_metric(
        spark,
        lambda: results.extend(
            reports.load_and_publish_reports(spark, folder).collect()
        ),
    )
    assert shuffle_bytes < 7.5 * ROWS * NAME_BYTES
    assert [row.label for row in results if row.report == "top_travellers"] == [
        generate_incompressible_text(NAME_BYTES, 1)
    ]


@pytest.mark.parametrize("serial_ids", [False, True])
def test_trip_text_is_shuffled_once_and_output_matches_broadcast_join(
    spark, configure, serial_ids
):
    date_fields = [
        dict.fromkeys(["data_inicio", "data_fim"], f"{n % 28 + 1}/{n % 3 + 1}/2022")
        for n in range(ROWS)
    ]
    trips = [
        make_trip(
            str(n),
            nome=f"Name {n % 7}",
            motivo=generate_incompressible_text(NAME_BYTES, n),
            **date_fields[n],
        )
        for n in range(ROWS)
    ]
    extracts = {
        TRIP: make_extract_df(
            spark,
            TRIP,
            [
                *trips,
                make_trip("0"),
                make_trip("1", data_inicio="never"),
                make_trip(None),
            ],
        )
    }
    load_results = []

    def run_load() -> None:
        load_results.append(
            load_extracts(
                extracts,
                Warehouse(spark),
                [TRIPS],
                serial_ids=serial_ids,
                validate=False,
            )
        )

    run_load()
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert measure_stage_metric(spark, run_load) < 1.9 * ROWS * NAME_BYTES
    broadcast_rows, shuffle_rows = (
        tuples(tables[TRIPS.name].drop("data_hora_criacao")) for tables in load_results
    )
    assert shuffle_rows == broadcast_rows and len(shuffle_rows) == ROWS


def test_duplicate_ids_are_counted_exactly_without_shuffling_one_row_per_id(spark):
    edge_case_ids = [
        (key,)
        for key in (
            None,
            None,
            -65,
            -64,
            -1,
            0,
            63,
            63,
            64,
            -(2**63),
            2**63 - 1,
            2**63 - 1,
        )
    ]
    ids = spark.range(-10_000, 10_000).union(
        spark.createDataFrame(edge_case_ids, "id bigint")
    )
    results = []
    findings = unique_findings(TravelTables(lambda _: ids), [PAYMENTS])
    assert (
        measure_stage_metric(
            spark, lambda: results.extend(tuples(findings)), "shuffleWriteRecords"
        )
        < 1000
    )
    assert results == [(PAYMENTS.name, "id", "unique", 20_010, 8)]
