"""Ingest delivered extract files into one table per layout, a quarantine table for malformed records and a file log."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.jobs.merge import merge_into
from itinera.layouts import LAYOUTS, TRIP, Layout
from itinera.operators.joins import lookup
from itinera.operators.ranking import with_sequence_number
from itinera.operators.travel.records import PROCESS_ID
from itinera.session import run_concurrently
from itinera.sources import deliveries
from itinera.sources.partitioning import range_partitioning
from itinera.sources.scratch import cached
from itinera.sources.warehouse import Transaction, Warehouse

LOG_TABLE = "file_log"
MALFORMED_TABLE = "malformed_records"

# Maps each stored trip's `process` key to the lineage (`origin`) of its source record.
TRIP_SOURCES_TABLE = "trip_sources"
NEXT_ROW_WATERMARK = "next record"
_LINEAGE_COLUMNS = ["received_at", "file_id", "record_no"]
_FILE_ID_PARTITIONING = range_partitioning("file_id", 1024)


def records_table_name(layout: Layout) -> str:
    """Return the name of the table that holds a layout's well-formed records."""
    return f"{layout.kind}_records"


def take_in_files(files_df: DataFrame, warehouse: Warehouse) -> None:
    """Ingest each `file_id` exactly once, regardless of duplicate deliveries or reruns."""
    with warehouse.change() as change:
        append_new_files(files_df, change)


def append_new_files(delivered: DataFrame, change: Transaction) -> None:
    """Append the records of each new file to the table for its layout."""
    with _new_records(delivered, change) as records_df:
        tables = {
            records_table_name(layout): deliveries.named_fields(records_df, layout)
            for layout in LAYOUTS
        }
        run_concurrently(
            change.spark,
            [
                partial(change.append, name, df, _FILE_ID_PARTITIONING)
                for name, df in tables.items()
            ],
        )


def merge_new_files(delivered: DataFrame, change: Transaction) -> None:
    """Merge the records of each new file into the ten related tables; see `merge_into`.

    For each trip, the latest valid record by (received_at, file_id, record_no) wins, regardless of processing order.
    Every record gets the next sequential `row_id`. A late-arriving trip record, older than the stored one, has its
    `row_id` negated so that it cannot overwrite the stored record.
    """
    with _new_records(delivered, change) as records_df:
        received_times_df = delivered.groupBy("file_id").agg(
            F.min("received_at").alias("received_at")
        )
        timestamped_df = lookup(
            records_df.where("well_formed"), received_times_df, "file_id", "record_no"
        )
        start_row_id = change.marks.get(NEXT_ROW_WATERMARK, 1)
        numbered_df = with_sequence_number(
            timestamped_df, _LINEAGE_COLUMNS, "row_id", start_row_id
        )
    change.marks[NEXT_ROW_WATERMARK] = start_row_id + numbered_df.count()
    extracts = {
        layout: deliveries.named_fields(numbered_df, layout, "received_at", "row_id")
        for layout in LAYOUTS
    }

    trips_df = extracts[TRIP].selectExpr("*", f"{PROCESS_ID} AS process")
    lineage_df = trips_df.select("process", F.struct(*_LINEAGE_COLUMNS).alias("origin"))
    change.create(TRIP_SOURCES_TABLE, lineage_df.schema, range_partitioning("process"))
    with_lineage_df = lookup(
        trips_df, change.read(TRIP_SOURCES_TABLE, trips_df), "process", "row_id"
    )
    is_late = F.struct(*_LINEAGE_COLUMNS) < F.col("origin")
    with cached(
        with_lineage_df.withColumn(
            "row_id", F.when(is_late, -F.col("row_id")).otherwise(F.col("row_id"))
        )
    ) as ranked_df:
        updates_by_process = ranked_df.where(f"row_id > 0 AND {TRIP.is_sound}").groupBy(
            "process"
        )
        change.upsert(
            TRIP_SOURCES_TABLE,
            updates_by_process.agg(F.max(F.struct(*_LINEAGE_COLUMNS)).alias("origin")),
            ["process"],
        )
        merge_into(change, extracts | {TRIP: ranked_df.drop("process", "origin")})


@contextmanager
def _new_records(delivered: DataFrame, change: Transaction) -> Iterator[DataFrame]:
    """Yield the records of files not yet logged, deduplicated by `file_id`, and update the log and quarantine tables."""
    files_df = delivered.select("file_id", "layout", "content").dropDuplicates(
        ["file_id"]
    )
    if LOG_TABLE in change.tables:
        files_df = files_df.join(
            change.read(LOG_TABLE, delivered), "file_id", "left_anti"
        )
    with cached(deliveries.split_records(files_df)) as records_df:
        change.append(
            LOG_TABLE,
            deliveries.build_file_log(files_df, records_df),
            range_partitioning("file_id"),
        )
        change.append(
            MALFORMED_TABLE,
            deliveries.malformed_records(records_df),
            _FILE_ID_PARTITIONING,
        )
        yield records_df
