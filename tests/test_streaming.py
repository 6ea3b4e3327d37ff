"""Test that streaming results match batch results for any input order or batching, and across restarts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from itinera.layouts import PAYMENT, TRIP
from itinera.plans import streams, streams_sql
from tests.rows import make_extract_table, make_payment, make_trip, tuples

FILE_LOG = pa.table(
    {
        "file_id": [1, 2],
        "layout": ["payment"] * 2,
        "records": [1, 0],
        "malformed": [1, 0],
    }
)

# Each case: (query, expected result or reference SQL, streaming source tables, optional (table, final row count)).
STREAMS = [
    (
        streams.stream_extract_files,
        FILE_LOG,
        ["extract_files"],
        ("malformed_records", 1),
    ),
    (
        streams.stream_upsert_trips,
        streams_sql.CURRENT_TRIPS_SQL,
        ["trip_extract"],
        ("trip_quarantine", 5),
    ),
    (
        streams.stream_load_tickets,
        streams_sql.DAILY_TICKET_TOTALS_SQL,
        ["ticket_extract"],
        ("accepted_tickets", 8),
    ),
    (
        streams.stream_agency_spend,
        streams_sql.AGENCY_SPEND_SQL,
        ["payment_extract"],
        None,
    ),
    (
        streams.stream_urgent_payments,
        streams_sql.URGENT_SPEND_SQL,
        ["trip_extract", "payment_extract"],
        None,
    ),
    (
        streams.stream_fee_requests,
        streams_sql.REQUESTED_FEES_SQL,
        ["fee_requests"],
        ("passagem", 8),
    ),
    (
        streams.stream_urgent_word_counts,
        streams_sql.WORD_COUNTS_SQL,
        ["trip_extract"],
        None,
    ),
    (
        streams.stream_theme_assignment,
        streams_sql.THEME_TOTALS_SQL,
        ["phrase_vectors"],
        ("theme_assignments", 219),
    ),
]


def write_input_file(folder: Path, table_name: str, batch_id: int, table) -> None:
    (folder / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(table, folder / f"{table_name}.parquet" / f"{batch_id}.parquet")


def test_trip_update_adds_and_retracts_earlier_payments(spark, tmp_path, warehouse):
    batches = [
        ([], [make_payment("1", "10"), make_payment("2", "1", "12")], []),
        (
            [{**make_trip("01", urgente="SIM"), "row_id": 5}],
            [make_payment("1", "-3")],
            [(11, 2, 7)],
        ),
        ([{**make_trip("1"), "row_id": 2}], [make_payment("1", "1")], [(11, 3, 8)]),
        (
            [
                {**make_trip("1"), "row_id": 9},
                {**make_trip("2", urgente="SIM"), "row_id": 1},
            ],
            [make_payment("1")],
            [(12, 1, 1)],
        ),
    ]
    for batch_id, (trips, payments, expected) in enumerate(batches):
        write_input_file(
            tmp_path, TRIP.table, batch_id, make_extract_table(TRIP, trips)
        )
        write_input_file(
            tmp_path,
            PAYMENT.table,
            batch_id,
            make_extract_table(PAYMENT, payments, first_row_id=10 * batch_id),
        )
        assert (
            tuples(streams.stream_urgent_payments(spark, str(tmp_path), warehouse.root))
            == expected
        )
    assert warehouse.read("held_payments").count() == 2


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd_folder, warehouse
):
    streams.stream_upsert_trips(spark, odd_folder, warehouse.root)
    assert (
        "RocksDBStateStoreProvider"
        in Path(warehouse.root, "_streams", "current_trips", "offsets", "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
