"""Test that incremental loads, in batches or from a file stream, produce the same tables as a full load."""

import csv
import io
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from itinera.layouts import LEG, PAYMENT, TICKET, TRIP
from itinera.operators.travel.records import SOURCE_LAYOUTS
from itinera.plans.streams import stream_files_to_tables
from itinera.schema import TABLES
from itinera.sources.warehouse import Warehouse
from tests.rows import make_leg, make_payment, make_ticket, make_trip, tuples
from tests.test_streaming import write_input_file


def contents(warehouse: Warehouse) -> dict[str, dict]:
    """Return each table's rows by key, omitting IDs and load timestamps and resolving surrogate foreign keys to rows."""
    rows_by_table = {}
    for table in TABLES.values():
        fk_lookups = {
            key.name: rows_by_table[key.target]
            for key in table.foreign_keys
            if TABLES[key.target].key == "id"
        }
        rows = (
            warehouse.read(table.name).drop("data_hora_criacao").toArrow().to_pylist()
        )
        rows_by_table[table.name] = {
            row[table.key]: repr(
                [
                    fk_lookups[n][v] if n in fk_lookups and v else v
                    for n, v in row.items()
                    if n != "id"
                ]
            )
            for row in rows
        }
        assert len(rows_by_table[table.name]) == len(rows)
    return rows_by_table


def reasons(warehouse: Warehouse) -> list:
    quarantine_dfs = (
        warehouse.read(layout.quarantine_table) for layout in SOURCE_LAYOUTS.values()
    )
    return [tuples(df.select("row_id", "reason")) for df in quarantine_dfs]


def make_csv_file(
    file_id: int, day: int, layout, rows: list[dict], trailing_text: str = ""
) -> dict:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(
        [layout.names, *(map(row.get, layout.names) for row in rows)]
    )
    content = (buffer.getvalue() + trailing_text).encode("latin-1")
    return {
        "file_id": file_id,
        "layout": layout.kind,
        "received_at": datetime(2022, 5, day),
        "content": content,
    }


def test_stream_merges_out_of_order_files_and_recovers_from_failed_commit(
    spark, tmp_path, warehouse
):
    def ingest_batch(batch_no: int, *files: dict) -> list[tuple]:
        write_input_file(
            tmp_path, "extract_files", batch_no, pa.Table.from_pylist(files)
        )
        return tuples(stream_files_to_tables(spark, str(tmp_path), warehouse.root))

    payment_rows = [
        make_payment("01"),
        make_payment("1"),
        make_payment("2", "-3"),
        make_payment("1", "x"),
    ]
    payments = make_csv_file(1, 1, PAYMENT, payment_rows, "too;few\n")
    trips = make_csv_file(
        2,
        9,
        TRIP,
        [
            make_trip("1", nome="Ana"),
            make_trip("1", nome="Bia"),
            make_trip("2", pcdp=None),
        ],
    )
    assert ingest_batch(
        0, payments, trips, make_csv_file(3, 1, LEG, [make_leg("2")])
    ) == [("1", 2, 2, "Bia", 0, 0, 2, 0, 20.0)]
    original_trip_id = warehouse.read("viagem").first().id

    older_trips = make_csv_file(
        4, 2, TRIP, [make_trip("1", nome="Caio"), make_trip("2")]
    )
    second_batch = (
        payments,
        older_trips,
        make_csv_file(5, 3, TICKET, [make_ticket("2")] * 2),
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(Warehouse, "commit", lambda *_: 1 / 0)
        ingest_batch(1, *second_batch)
    results = tuples(stream_files_to_tables(spark, str(tmp_path), warehouse.root))
    assert results == [
        ("1", 2, 2, "Bia", 0, 0, 2, 0, 20.0),
        ("2", 4, 2, "Ana", 2, 1, 1, 4, -3.0),
    ]
    assert (
        warehouse.read("viagem").where("id_processo = '1'").first().id
        == original_trip_id
    )
    assert tuples(
        warehouse.read("payment_quarantine").select("file_id", "record_no", "reason")
    ) == [(1, 4, "unsound")]
    assert tuples(warehouse.read("malformed_records").select("file_id", "record")) == [
        (1, "too;few")
    ]
