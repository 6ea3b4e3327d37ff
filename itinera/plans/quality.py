"""Data quality checks on the extracts, and reporting of the rows a load rejects."""

from pyspark.sql import DataFrame, SparkSession

from itinera.layouts import LAYOUTS, PAYMENT, TRIP, Layout
from itinera.operators.joins import union_all
from itinera.operators.travel import quality, screening
from itinera.operators.travel.agencies import suspicious_agencies
from itinera.operators.travel.tables import DraftTables
from itinera.schema import TABLES
from itinera.session import run_concurrently
from itinera.sources.folder import read_extracts
from itinera.sources.warehouse import Warehouse


def profile_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing, placeholder and distinct values in every column of the four extracts."""
    return union_all(
        quality.profile_columns(df, layout)
        for layout, df in read_extracts(spark, folder).items()
    )


def audit_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placeholder and unnamed agencies in the extracts, before any filtering."""
    return suspicious_agencies(read_extracts(spark, folder, TRIP, PAYMENT))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cell that violates a not-null, format, enum or length constraint of the stored tables."""
    return union_all(
        quality.broken_cells(df, layout)
        for layout, df in read_extracts(spark, folder).items()
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the process IDs and agency codes that would violate a unique key if the load did not deduplicate them."""
    return quality.contested_keys(read_extracts(spark, folder, TRIP, PAYMENT))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned rows for each of the sixteen foreign keys, before rows of unknown trips are quarantined."""
    findings = quality.foreign_key_findings(
        DraftTables(read_extracts(spark, folder)), list(TABLES.values())
    )
    return findings.selectExpr(
        "table_name", "column_name", "checked", "violations AS orphans"
    )


def quarantine_rejected_rows(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return every extract row that a load would reject, with the rejection reason."""
    extracts = read_extracts(spark, folder)
    process_index = screening.build_process_index(extracts[TRIP])
    with Warehouse(spark, target).change() as transaction:

        def quarantine(layout: Layout) -> DataFrame:
            transaction.replace(
                layout.quarantine_table,
                screening.find_rejected_rows(extracts[layout], layout, process_index),
            )
            quarantined_df = transaction.read(layout.quarantine_table)
            return quarantined_df.selectExpr(
                f"'{layout.table}' AS table_name",
                "row_id",
                "process AS id_processo",
                "reason",
            )

        return union_all(
            run_concurrently(
                spark, [lambda layout=layout: quarantine(layout) for layout in LAYOUTS]
            )
        )
