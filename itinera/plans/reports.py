"""Reports computed directly from the extracts. The underlying operators also work on stored tables.

Where a report has two variants, the unsuffixed one keeps the classic counting rules behind the historically published
figures, and the `_corrected` one computes the metric its name describes.
"""

from pyspark.sql import DataFrame, SparkSession

from itinera.jobs.load import load_folder
from itinera.jobs.publish import publish_reports
from itinera.layouts import PAYMENT, TICKET, TRIP, Layout
from itinera.operators.travel import reports, views
from itinera.operators.travel.tables import DraftTables
from itinera.schema import DECLARED_TOTALS, PAYMENTS, TRIPS
from itinera.sources.folder import read_extracts, read_table
from itinera.sources.warehouse import Warehouse


def publish_travel_reports(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the five standard reports and the trip detail view from one load, and return the report rows."""
    tables = _tables(spark, folder, TRIP, TICKET, PAYMENT)
    unused_columns = ["justificativa_urgencia", "motivo", *DECLARED_TOTALS]
    tables.stage(
        "viagem", "passagem", "pagamento", "orgao_subordinado", without=unused_columns
    )
    return publish_reports(tables, Warehouse(spark, target))


def load_and_publish_reports(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the standard reports from the ten stored tables, loading them first unless they exist in `target`."""
    warehouse = Warehouse(spark, target)
    return publish_reports(load_folder(folder, warehouse), warehouse)


def top_agencies_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten agencies by spend, counting each payment once per ticket on its trip."""
    return reports.top_agencies_by_spend(
        _tables(spark, folder, TRIP, TICKET, PAYMENT), classic=True
    )


def top_agencies_by_spend_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten agencies by spend on trips with tickets, counting each payment once."""
    return reports.top_agencies_by_spend(_tables(spark, folder, TRIP, TICKET, PAYMENT))


def top_agencies_by_urgency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten agencies by number of payments for urgent trips."""
    return reports.top_agencies_by_urgency(
        _tables(spark, folder, TRIP, PAYMENT), classic=True
    )


def top_agencies_by_urgency_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten agencies by number of tickets on the urgent trips they paid for."""
    return reports.top_agencies_by_urgency(
        _tables(spark, folder, TRIP, TICKET, PAYMENT)
    )


def top_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten travellers by number of tickets."""
    return reports.top_travellers(
        _tables(spark, folder, TRIP, TICKET, PAYMENT), classic=True
    )


def top_travellers_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten travellers by number of trips with at least one ticket."""
    return reports.top_travellers(_tables(spark, folder, TRIP, TICKET, PAYMENT))


def top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent ticket destinations, outbound and return combined."""
    return reports.top_destinations(_tables(spark, folder, TRIP, TICKET))


def average_fare_to(
    spark: SparkSession, folder: str, place: reports.Place = reports.SAO_PAULO
) -> DataFrame:
    """Return the average fare for a place, both by origin (the classic rule) and by actual destination."""
    return reports.average_fares(_tables(spark, folder, TRIP, TICKET), place)


def fares_by_destination_and_urgency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average fare of urgent and non-urgent trips for each destination."""
    return reports.fares_by_destination_and_urgency(
        _tables(spark, folder, TRIP, TICKET)
    )


def trip_payments(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the stored payments for urgent trips, and register the lookup as the SQL function `pagamentos_viagem`."""
    tables = load_folder(
        folder, Warehouse(spark, target), [TRIP, PAYMENT], [TRIPS, PAYMENTS]
    )
    views.register_trip_payments(tables)
    return views.trip_payments(
        tables, tables["viagem"].where("urgente").select("id", "id_processo")
    ).drop("id")


def trip_details(spark: SparkSession, folder: str) -> DataFrame:
    """The classic ticket detail view, quirks included, registered as `viagens_servidores`."""
    tables = DraftTables(
        read_extracts(spark, folder, TRIP, TICKET, PAYMENT), serial_ids=True
    )
    return views.register_trip_details(tables, classic=True, salted=True)


def trip_details_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket with its trip, traveller, agency and places, registered as `viagens_servidores_corrigida`."""
    return views.register_trip_details(
        _tables(spark, folder, TRIP, TICKET, PAYMENT), salted=True
    )


def trip_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate tickets, legs and payments to one row per trip, without double counting from join fan-out."""
    return reports.trip_cost_summary(_tables(spark, folder))


def reconcile_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the declared trip totals that do not match the recorded payments."""
    return reports.unreconciled_totals(_tables(spark, folder, TRIP, PAYMENT))


def monthly_spend_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly total and urgent spend by paying agency, by parent agency and overall."""
    return reports.monthly_spend(_tables(spark, folder, TRIP, PAYMENT))


def approx_agency_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of travellers per agency and overall."""
    return reports.estimated_travellers(read_table(spark, folder, TRIP.table))


def _tables(spark: SparkSession, folder: str, *layouts: Layout) -> DraftTables:
    return DraftTables(read_extracts(spark, folder, *layouts))
