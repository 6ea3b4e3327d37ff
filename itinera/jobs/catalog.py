"""Register the ten travel tables, the ticket detail views and the payments function in the catalog for SQL access."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from itinera.jobs.maintenance import create_tables
from itinera.operators.joins import union_all
from itinera.operators.travel import views
from itinera.operators.travel.arrangement import Arrangement
from itinera.schema import LOAD_TIME, PAYMENTS, TABLES, TICKETS, TRIPS
from itinera.session import create_isolated_session
from itinera.sources import catalog
from itinera.sources.warehouse import Warehouse

DATABASE = "viagens"
BUCKETS = 4


def create_database(
    warehouse: Warehouse,
    database: str = DATABASE,
    storage_config: Arrangement = Arrangement(buckets=BUCKETS),
) -> None:
    """Register a warehouse's ten tables in the session catalog and create the views and the payments function.

    Existing objects with these names are replaced. Every later warehouse commit is visible to all sessions that share
    the catalog. Call this before loading to get bucketed tables; a loaded warehouse keeps its existing storage config.
    """
    spark = warehouse.spark
    qualify = partial(catalog.identifier, database)
    storage_config = storage_config.settled_in(warehouse)
    create_tables(warehouse)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {qualify()}")
    with warehouse.change() as txn:
        for table in TABLES.values():
            declared_defaults = {
                column.name: column.default
                for column in table.attributes
                if column.default != "NULL"
            }
            defaults = {
                name: "localtimestamp()" if value == LOAD_TIME else value
                for name, value in declared_defaults.items()
            }
            catalog.register_table(txn, database, table.name, defaults)
        txn.marks[catalog.CATALOG_MARKER] = {
            "database": database,
            "tables": list(TABLES),
        }
    for view, classic in (
        (views.CLASSIC_DETAILS_VIEW, True),
        (views.DETAILS_VIEW, False),
    ):
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualify(view)} AS {views.trip_details_sql(database, classic)}"
        )
    function_definition = views.payments_routine(
        qualify(PAYMENTS.name), "bigint", storage_config
    )
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {qualify(views.PAYMENTS_FUNCTION)}{function_definition}"
    )


def object_totals(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Return (object_name, kind, row_count, total_valor) for each catalog object, queried from a new session.

    The payments function is applied to all trips.
    """
    session = create_isolated_session(spark)
    view_name = views.CLASSIC_DETAILS_VIEW
    function_name = views.PAYMENTS_FUNCTION
    # Spark resolves table-valued functions only in the current database.
    session.sql(f"USE {catalog.identifier(database)}")
    objects = [
        *(
            (
                name,
                "table",
                catalog.identifier(name),
                name in (TICKETS.name, PAYMENTS.name),
            )
            for name in TABLES
        ),
        (view_name, "view", view_name, True),
        (
            function_name,
            "routine",
            f"{TRIPS.name} AS trips, LATERAL {function_name}(trips.id)",
            True,
        ),
    ]
    return union_all(
        session.sql(
            f"""SELECT '{name}' AS object_name, '{kind}' AS kind, count(*) AS row_count,
                double({"coalesce(sum(CAST(valor AS decimal(18, 2))), 0)" if has_amount else "NULL"}) AS total_valor
            FROM {source}"""
        )
        for name, kind, source, has_amount in objects
    )
