"""Table maintenance queries. Each loads the tables it needs, updates them and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions.money import percent_of
from itinera.jobs import maintenance
from itinera.jobs.catalog import DATABASE, create_database, object_totals
from itinera.jobs.load import load_folder, get_load_time
from itinera.jobs.merge import merge_places
from itinera.layouts import LEG, PAYMENT, TICKET, TRIP
from itinera.operators.joins import union_all
from itinera.operators.ranking import with_sequence_number
from itinera.operators.travel import screening
from itinera.operators.travel.arrangement import Arrangement
from itinera.operators.travel.tables import TravelTables
from itinera.operators.travel.views import with_trip
from itinera.schema import PAYMENTS, PLACES, TICKETS, TRIP_CHILD_TABLES, TRIPS
from itinera.sources.folder import read_extracts, read_table
from itinera.sources.scratch import checkpointed
from itinera.sources.warehouse import Warehouse


def assign_serial_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign auto-increment-style IDs (1 to n, in file order) to trips and payments, and link them by those IDs."""
    extracts = read_extracts(spark, folder, TRIP, PAYMENT)
    process_index = screening.build_process_index(
        extracts[TRIP], Arrangement(serial_ids=True)
    )
    validated_df = screening.validate_extract(extracts[PAYMENT], PAYMENT, process_index)
    payments = checkpointed(
        screening.accepted_rows(validated_df, PAYMENT).select("row_id", "viagem_id")
    )
    return with_sequence_number(payments, ["row_id"], "id").select(
        "row_id", "id", "viagem_id"
    )


def cascade_delete_trips(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Delete the requested trips with their tickets, legs and payments, and return the remaining rows."""
    warehouse = Warehouse(spark, target)
    load_folder(folder, warehouse, tables=[TRIPS, *TRIP_CHILD_TABLES])
    maintenance.delete_trips(warehouse, read_table(spark, folder, "delete_requests"))
    tables = TravelTables(warehouse.snapshot().read)
    child_dfs = [
        tables[t.name].selectExpr(
            f"'{t.name}' AS table_name", "row_id", "id", "viagem_id"
        )
        for t in TRIP_CHILD_TABLES
    ]
    trips = tables["viagem"].selectExpr(
        "'viagem' AS table_name", "row_id", "id_processo"
    )
    return trips.unionByName(
        with_trip(tables, union_all(child_dfs), "id_processo").select(trips.columns)
    )


def publish_travel_catalog(
    spark: SparkSession,
    folder: str,
    database: str = DATABASE,
    target: str | None = None,
) -> DataFrame:
    """Create and load a named database, and summarise its objects from a new session before and after the deletions.

    The summaries are also stored, so a rerun on the same `target` returns the same rows.
    """
    warehouse = Warehouse(spark, target)

    def get_or_create_totals(stage: str) -> DataFrame:
        if f"totals_{stage}" not in warehouse.snapshot().tables:
            with warehouse.change() as transaction:
                transaction.replace(f"totals_{stage}", object_totals(spark, database))
        return warehouse.read(f"totals_{stage}").selectExpr(f"'{stage}' AS moment", "*")

    create_database(warehouse, database)
    load_folder(folder, warehouse)
    totals_after_load = get_or_create_totals("loaded")
    maintenance.delete_trips(warehouse, read_table(spark, folder, "delete_requests"))
    return totals_after_load.union(get_or_create_totals("after_delete"))


def set_service_fees(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply fee requests with the classic whole-multiples rule, and return each fee with the exact percentage fee."""
    warehouse = Warehouse(spark, target)
    requests = read_table(spark, folder, "fee_requests")
    load_folder(folder, warehouse, [TRIP, TICKET], [TICKETS])
    maintenance.set_service_fees(warehouse, requests, whole_multiples=True)
    latest_requests = maintenance.winning_fee_requests(requests).selectExpr(
        "id_passagem AS row_id", "percentual"
    )
    tickets = warehouse.read(TICKETS.name).join(latest_requests, "row_id", "left")
    corrected_fee = (
        F.coalesce(percent_of("valor", "percentual"), "taxa_servico")
        .cast("double")
        .alias("taxa_corrigida")
    )
    fare, fee = (F.col(name).cast("double") for name in ("valor", "taxa_servico"))
    return tickets.select("row_id", fare, "percentual", fee, corrected_fee)


def clamp_negative_amounts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load tickets and payments with the write-time rules enabled, clamping negative amounts to zero."""
    warehouse = Warehouse(spark, target)
    maintenance.enable_write_rules(warehouse)
    tables = load_folder(
        folder, warehouse, [TRIP, TICKET, PAYMENT], [TICKETS, PAYMENTS]
    )
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            "row_id",
            "double(valor) AS valor",
            f"double({fee_expr}) AS taxa_servico",
            "changed",
        )
        for name, fee_expr in (("passagem", "taxa_servico"), ("pagamento", "NULL"))
    )


def nullify_unknown_places(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load places, then enable the write-time rule that replaces the "no information" placeholder with null."""
    warehouse = Warehouse(spark, target)
    load_folder(folder, warehouse, [TICKET, LEG], [PLACES])
    maintenance.enable_write_rules(warehouse)
    return warehouse.read(PLACES.name).select(
        "id", "cidade", "estado", "pais", "changed"
    )


def merge_new_places(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load places from tickets, then merge in those from legs without changing existing IDs or adding duplicates."""
    warehouse = Warehouse(spark, target)
    load_folder(folder, warehouse, [TICKET], [PLACES])
    merge_places(warehouse, read_extracts(spark, folder, LEG))
    is_new = (
        f"data_hora_criacao <> TIMESTAMP_NTZ '{get_load_time(warehouse)}' AS is_new"
    )
    return warehouse.read(PLACES.name).selectExpr(
        "id", "cidade", "estado", "pais", is_new
    )
