"""Queries that run a streaming job over all available input, then read its output table.

Rerunning a query with the same `target` processes only the files that arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from itinera.jobs.intake import LOG_TABLE, TRIP_SOURCES_TABLE
from itinera.jobs.load import load_folder
from itinera.jobs.maintenance import winning_fee_requests
from itinera.layouts import PAYMENT, TICKET, TRIP
from itinera.operators.text.stopwords import merge_stop_lists
from itinera.operators.travel.tables import TravelTables
from itinera.operators.travel.views import trip_inventory
from itinera.operators.vectors.points import filter_valid_vectors
from itinera.plans.evaluation import CENTRES_TABLE, store_theme_centres
from itinera.schema import TICKETS
from itinera.session import run_concurrently
from itinera.sources.folder import read_table, stream_table
from itinera.sources.warehouse import Warehouse
from itinera.streaming import text, travel
from itinera.streaming.sink import Sink

_TOTAL_AMOUNT_EXPR = "double(total_valor) AS total_valor"


def stream_extract_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest each delivered file exactly once and return the ingestion log."""
    warehouse = Warehouse(spark, target)
    travel.take_in_files(
        stream_table(spark, folder, "extract_files"), Sink(warehouse)
    ).awaitTermination()
    return warehouse.read(LOG_TABLE)


def stream_files_to_tables(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge delivered files into the ten travel tables and return each trip's source, traveller and totals."""
    warehouse = Warehouse(spark, target)
    travel.merge_files_into_tables(
        stream_table(spark, folder, "extract_files"), Sink(warehouse)
    ).awaitTermination()
    tables = TravelTables(warehouse.snapshot().read)
    sources = tables[TRIP_SOURCES_TABLE].selectExpr(
        "process AS id_processo", "origin.file_id", "origin.record_no"
    )
    return sources.join(trip_inventory(tables), "id_processo")


def stream_upsert_trips(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert new and republished trips, quarantine invalid rows, and return the current trips."""
    sink = Sink(Warehouse(spark, target))
    trips = stream_table(spark, folder, TRIP.table)
    queries = travel.upsert_trips(trips, sink), travel.quarantine_unsound_rows(
        trips, TRIP, sink
    )
    run_concurrently(spark, [query.awaitTermination for query in queries])
    return sink.warehouse.read(travel.CURRENT_TRIPS)


def stream_load_tickets(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load incoming tickets, applying the write-time rules, and return their totals by issue date."""
    warehouse = Warehouse(spark, target)
    trips = read_table(spark, folder, TRIP.table)
    travel.load_tickets(
        stream_table(spark, folder, TICKET.table), trips, Sink(warehouse)
    ).awaitTermination()
    totals = warehouse.read(travel.DAILY_TICKET_TOTALS)
    return totals.selectExpr(
        "issue_date", "tickets", _TOTAL_AMOUNT_EXPR, "double(total_taxa) AS total_taxa"
    )


def stream_agency_spend(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update and return running payment totals by paying agency and payment type."""
    warehouse = Warehouse(spark, target)
    travel.aggregate_agency_spend(
        stream_table(spark, folder, PAYMENT.table), Sink(warehouse)
    ).awaitTermination()
    return warehouse.read(travel.AGENCY_SPEND).selectExpr(
        "* EXCEPT (total_valor)", _TOTAL_AMOUNT_EXPR
    )


def stream_urgent_payments(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream both trips and payments, and return running payment totals for urgent trips by agency."""
    warehouse = Warehouse(spark, target)
    trips, payments = (
        stream_table(spark, folder, layout.table) for layout in (TRIP, PAYMENT)
    )
    travel.aggregate_urgent_spend(trips, payments, Sink(warehouse)).awaitTermination()
    return (
        warehouse.read(travel.URGENT_SPEND)
        .where("payments > 0")
        .selectExpr("orgao_pagador_id", "payments", _TOTAL_AMOUNT_EXPR)
    )


def stream_fee_requests(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply incoming fee requests to the stored tickets and return the tickets that received a request."""
    warehouse = Warehouse(spark, target)
    if TICKETS.name not in warehouse.snapshot().tables:
        load_folder(folder, warehouse, [TRIP, TICKET], [TICKETS])
    travel.apply_fee_requests(
        stream_table(spark, folder, "fee_requests"), Sink(warehouse)
    ).awaitTermination()
    snapshot = warehouse.snapshot()
    fees = snapshot.read(TICKETS.name).selectExpr(
        "row_id AS id_passagem", "double(taxa_servico) AS taxa_servico"
    )
    return (
        winning_fee_requests(snapshot.read(travel.FEE_REQUESTS))
        .drop("percentual")
        .join(fees, "id_passagem")
    )


def stream_urgent_word_counts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update and return running word counts for the cleaned justifications of urgent trips."""
    warehouse = Warehouse(spark, target)
    stopwords = merge_stop_lists(read_table(spark, folder, "stop_lists"))
    text.count_urgent_words(
        stream_table(spark, folder, TRIP.table), stopwords, Sink(warehouse)
    ).awaitTermination()
    return warehouse.read(text.WORD_COUNTS)


def stream_theme_assignment(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Assign incoming vectors to the stored theme centroids (fitted on the first run) and return totals by theme."""
    warehouse = Warehouse(spark, target)
    if CENTRES_TABLE not in warehouse.snapshot().tables:
        store_theme_centres(spark, folder, warehouse)
    points = filter_valid_vectors(stream_table(spark, folder, "phrase_vectors")).select(
        "doc_id", "vector", "theme"
    )
    text.assign_themes(
        points, warehouse.read(CENTRES_TABLE), Sink(warehouse)
    ).awaitTermination()
    totals = warehouse.read(text.THEME_TOTALS)
    return totals.selectExpr(
        "cluster AS theme",
        "points",
        "total_distance / points AS mean_distance",
        "agreeing",
    )
