"""Tests for shuffle behaviour during deletes."""

from itinera.jobs.load import load_extracts
from itinera.layouts import PAYMENT, TRIP
from itinera.schema import PAYMENTS, TRIPS
from tests.rows import make_extract_df, make_payment, make_trip
from tests.traffic import generate_incompressible_text

TRIP_COUNT, REASON_BYTES = 400, 1000


def load_wordy_trips(spark, warehouse) -> None:
    trips = [
        make_trip(str(n), motivo=generate_incompressible_text(REASON_BYTES, n))
        for n in range(TRIP_COUNT)
    ]
    extracts = {
        TRIP: make_extract_df(spark, TRIP, trips),
        PAYMENT: make_extract_df(
            spark, PAYMENT, [make_payment("1"), make_payment("2")]
        ),
    }
    load_extracts(extracts, warehouse, [TRIPS, PAYMENTS], validate=False)


def test_delete_retains_bloom_filter_false_positives(
    spark, warehouse, no_broadcast, monkeypatch
):
    monkeypatch.setattr("itinera.operators.joins.FILTER_WORDS", 1)
    with warehouse.change() as transaction:
        transaction.replace(
            "rows", spark.range(200).selectExpr("id", "nullif(id % 100, 99) AS owner")
        )
        transaction.delete("rows", spark.range(30).toDF("owner"), "owner", spread="id")
    assert sorted(row.id for row in warehouse.read("rows").collect()) == [
        n for n in range(200) if n % 100 >= 30
    ]
