"""Tests for how much data jobs shuffle, store and collect to the driver."""

import random

import numpy as np
import pytest

from itinera.jobs.load import load_folder
from itinera.layouts import LEG, PAYMENT, TICKET, TRIP
from itinera.plans.quality import check_foreign_keys, quarantine_rejected_rows
from itinera.schema import PAYMENTS, TRIPS
from tests.rows import (
    make_extract_table,
    make_leg,
    make_payment,
    make_ticket,
    make_trip,
    tuples,
    write_tables,
)
from tests.traffic import measure_stage_metric

TEXT_BYTES = 1_000_000


@pytest.fixture(scope="module")
def wordy_folder(tmp_path_factory) -> str:
    """Write 1,000 trips with `TEXT_BYTES` of reason text in total, one republished trip, and a few child rows."""
    # Use random hex digits as the reason text so that it does not compress.
    rng = random.Random(0)
    date_ranges = [
        {"data_inicio": f"01/{month}/2022", "data_fim": f"02/{month}/2022"}
        for month in (3, 9)
    ]
    trips = [
        make_trip(str(n), motivo=rng.randbytes(500).hex(), **date_ranges[n % 2])
        for n in range(1000)
    ]
    rows = {
        TRIP: [*trips, make_trip("0"), make_trip("x", nome=None)],
        TICKET: [make_ticket("1")],
        LEG: [make_leg("1"), make_leg("x")],
    }
    rows[PAYMENT] = [make_payment("1"), make_payment("y")]
    tables = {layout.table: make_extract_table(layout, rows[layout]) for layout in rows}
    return write_tables(tmp_path_factory.mktemp("wordy"), tables)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quarantine_does_not_shuffle_valid_rows(spark, wordy_folder, no_broadcast):
    rejected = []
    assert (
        measure_stage_metric(
            spark,
            lambda: rejected.extend(
                tuples(quarantine_rejected_rows(spark, wordy_folder))
            ),
        )
        < TEXT_BYTES / 2
    )
    assert sorted(rejected) == [
        ("leg_extract", 3, "x", "rejected_trip"),
        ("payment_extract", 3, "y", "unknown_trip"),
        ("trip_extract", 1, "0", "superseded"),
        ("trip_extract", 2003, "x", "unsound"),
    ]


def test_load_shuffles_trip_text_only_for_join_and_write(
    spark, wordy_folder, warehouse, no_broadcast
):
    shuffle_bytes = measure_stage_metric(
        spark,
        lambda: load_folder(
            wordy_folder, warehouse, [TRIP, PAYMENT], [TRIPS, PAYMENTS]
        ),
    )
    assert shuffle_bytes < 2.8 * TEXT_BYTES
    assert [warehouse.read(table.name).count() for table in (TRIPS, PAYMENTS)] == [
        1000,
        1,
    ]


def test_foreign_key_check_does_not_broadcast_referenced_tables(spark, wordy_folder):
    plan = get_executed_plan(check_foreign_keys(spark, wordy_folder))
    assert "SortMergeJoin [target" in plan and "BroadcastHashJoin [target" not in plan
