"""Load the four raw extracts into the ten normalised tables.

Every extract row is either stored or quarantined with a reason. Ids are generated up front and depend only on the
extracts, so the tables can be written concurrently. They are committed in three stages, and a rerun against the same
warehouse resumes after the last committed stage.
"""

from collections import ChainMap
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.layouts import LAYOUTS, TRIP, Layout
from itinera.operators.joins import (
    JoinSpec,
    lookup,
    lookup_all,
    lookup_in_ranges,
    union_all,
)
from itinera.operators.ranking import with_sequence_number
from itinera.operators.sizing import is_broadcastable, with_size_stats
from itinera.operators.travel import agencies, quality, screening, storage
from itinera.operators.travel.arrangement import Arrangement
from itinera.operators.travel.records import (
    SOURCE_LAYOUTS,
    servant_fingerprint_sql,
    trip_versions,
    with_servant_id,
)
from itinera.operators.travel.tables import DraftTables, StoredTables, TravelTables
from itinera.schema import (
    AGENCIES,
    PARENT_AGENCIES,
    PLACES,
    POSTS,
    ROLES,
    SERVANTS,
    TABLES,
    TRIP_CHILD_TABLES,
    TRIPS,
    Table,
)
from itinera.session import in_background, run_concurrently
from itinera.sources.folder import fingerprint_files, read_extracts
from itinera.sources.scratch import staged
from itinera.sources.warehouse import Transaction, Warehouse

# On commit, each stage records a completion marker under its name in the warehouse.
STAGES = {
    "load places": (PLACES,),
    "load trips": (PARENT_AGENCIES, AGENCIES, POSTS, ROLES, SERVANTS, TRIPS),
    "load trip parts": TRIP_CHILD_TABLES,
}
CONFLICTS_TABLE = "agency_conflicts"
FINDINGS_TABLE = "load_findings"

_LOOKUP_TABLES = (PLACES.name, POSTS.name, ROLES.name, SERVANTS.name)
_AGENCY_TABLES = {
    PARENT_AGENCIES: agencies.parent_agencies,
    AGENCIES: agencies.agencies,
}


def load_extracts(
    extracts: Mapping[Layout, DataFrame],
    warehouse: Warehouse,
    tables: Collection[Table] = tuple(TABLES.values()),
    *,
    label: str = "",
    serial_ids: bool = False,
    validate: bool = True,
) -> StoredTables:
    """Load `tables` (all ten by default) into the warehouse and return the stored tables.

    Also writes a quarantine table per extract, the agency codes with conflicting names or parents and, if `validate`
    is set, the results of every constraint check. Violations do not fail the load. `label` identifies the input, so a
    load of different extracts is not treated as a restart. For `serial_ids`, see `DraftTables` and, for trips,
    `Arrangement`.
    """
    request = {
        "label": label,
        "serial_ids": serial_ids,
        "tables": sorted(table.name for table in tables),
    }
    markers = warehouse.snapshot().marks
    stage_markers = [markers[stage] for stage in STAGES if stage in markers]
    run_info = (
        stage_markers[0]
        if stage_markers
        else {"request": request, "loaded_at": datetime.now().isoformat()}
    )
    if run_info["request"] != request:
        raise ValueError(
            f"{warehouse.root} already holds a different load, {run_info['request']}; merge later deliveries"
        )
    arrangement = Arrangement(serial_ids=serial_ids).settled_in(warehouse)
    if arrangement.serial_ids != serial_ids:
        raise ValueError(f"{warehouse.root} was created with other ids: {arrangement}")

    requested_stages = {
        stage: [table for table in members if table in tables]
        for stage, members in STAGES.items()
    }
    pending_stages = {
        stage: members
        for stage, members in requested_stages.items()
        if members and stage not in markers
    }
    transactions = {stage: warehouse.begin() for stage in pending_stages}
    pending_tables = [table for members in pending_stages.values() for table in members]
    loaded_at = datetime.fromisoformat(run_info["loaded_at"])
    writer = _TableWriter(
        DraftTables(extracts, serial_ids), pending_tables, loaded_at, arrangement
    )
    write_tasks = [
        partial(writer.write, transactions[stage], pending_stages[stage])
        for stage in pending_stages
    ]
    with in_background(warehouse.spark, write_tasks) as futures:
        for stage, future in zip(pending_stages, futures):
            future.result()
            if validate and future is futures[-1]:
                _validate(warehouse, transactions[stage], pending_stages[stage], tables)
            transactions[stage].marks[stage] = run_info
            warehouse.commit(transactions[stage])
    return StoredTables(warehouse.snapshot())


def load_folder(
    folder: str,
    warehouse: Warehouse,
    layouts: Sequence[Layout] = LAYOUTS,
    tables: Collection[Table] | None = None,
) -> StoredTables:
    """Load all tables from a folder, or a subset without validation. Changed files are not treated as a restart."""
    spark = warehouse.spark
    label = fingerprint_files(
        spark, [f"{folder}/{layout.table}.parquet" for layout in layouts]
    )
    extracts = read_extracts(spark, folder, *layouts)
    return load_extracts(
        extracts,
        warehouse,
        tables or TABLES.values(),
        label=label,
        validate=tables is None,
    )


def get_load_time(warehouse: Warehouse) -> datetime:
    """Return the initial load's start time: the creation timestamp of all its rows, but not of rows merged later."""
    markers = warehouse.snapshot().marks
    return datetime.fromisoformat(
        next(markers[stage]["loaded_at"] for stage in STAGES if stage in markers)
    )


def table_totals(tables: TravelTables) -> DataFrame:
    """Return the row count of each of the ten tables, and the exact sum of `valor` where that column exists."""

    def aggregate_table(table: Table) -> DataFrame:
        has_amounts = any(attribute.name == "valor" for attribute in table.attributes)
        return tables[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"double({'coalesce(sum(valor), 0)' if has_amounts else 'NULL'}) AS total_valor",
        )

    return union_all(map(aggregate_table, TABLES.values()))


def _validate(
    warehouse: Warehouse,
    final_txn: Transaction,
    uncommitted: list[Table],
    tables: Collection[Table],
) -> None:
    """Validate all `tables` and write the findings to `final_txn`, which contains the `uncommitted` tables."""
    snapshot = warehouse.snapshot()
    stored_tables = TravelTables(
        lambda name: (final_txn if TABLES[name] in uncommitted else snapshot).read(name)
    )
    final_txn.replace(FINDINGS_TABLE, quality.findings(stored_tables, list(tables)))


class _TableWriter:
    """Writes staging tables to the warehouse, replacing natural keys with surrogate keys."""

    def __init__(
        self,
        staging: DraftTables,
        tables: list[Table],
        loaded_at: datetime,
        arrangement: Arrangement,
    ):
        self._draft = staging
        self._arrangement = arrangement
        self._loaded_at = loaded_at
        self._stores_servants = SERVANTS in tables
        required_tables = {table.name for table in tables} | {
            key.target for table in tables for key in table.foreign_keys
        }
        id_tables = [
            name for name in (*_LOOKUP_TABLES, TRIPS.name) if name in required_tables
        ]
        servant_tables = [
            name
            for name in id_tables
            if name in (POSTS.name, ROLES.name, SERVANTS.name)
        ]

        def generate_ids(names: list[str]) -> dict[str, DataFrame]:
            if len(names) > 1:
                staging.condense_servants()
            return dict(
                zip(
                    names,
                    run_concurrently(
                        staging.spark, [partial(self._number, name) for name in names]
                    ),
                )
            )

        table_groups = [
            servant_tables,
            *([name] for name in id_tables if name not in servant_tables),
        ]
        self._ids = ChainMap(
            *run_concurrently(
                staging.spark, [partial(generate_ids, names) for names in table_groups]
            )
        )

    def write(self, txn: Transaction, tables: list[Table]) -> None:
        """Write one stage's tables, along with their quarantine and conflict tables."""
        write_tasks = [
            partial(self._write_table, txn, table)
            for table in tables
            if table not in _AGENCY_TABLES
        ]
        if agency_tables := [table for table in tables if table in _AGENCY_TABLES]:
            write_tasks.append(partial(self._write_agencies, txn, agency_tables))
        run_concurrently(txn.spark, write_tasks)

    def _number(self, table_name: str) -> DataFrame:
        if table_name == TRIPS.name:
            return screening.build_process_index(
                self._draft.extracts[TRIP], self._arrangement
            )
        if table_name == SERVANTS.name and not self._stores_servants:
            return with_size_stats(self._draft.servant_numbers())
        return with_size_stats(self._draft.numbered(table_name))

    def _write_table(self, txn: Transaction, table: Table) -> None:
        if table.name in _LOOKUP_TABLES:
            self._insert(
                txn, table, self._ids[table.name].withColumn("id", F.col("number"))
            )
        else:
            self._write_screened(txn, table, SOURCE_LAYOUTS[table.name])

    def _write_agencies(self, txn: Transaction, tables: list[Table]) -> None:
        layouts = [
            layout
            for layout in agencies.PARENT_COLUMNS
            if layout in self._draft.extracts
        ]
        scan_tasks = [
            partial(
                staged, agencies.agency_columns(self._draft.extracts[layout], layout)
            )
            for layout in layouts
        ]
        agency_dfs = dict(zip(layouts, run_concurrently(txn.spark, scan_tasks)))
        write_tasks = [
            partial(self._insert, txn, table, _AGENCY_TABLES[table](agency_dfs))
            for table in tables
        ]
        write_conflicts = partial(
            txn.replace, CONFLICTS_TABLE, agencies.agency_conflicts(agency_dfs)
        )
        run_concurrently(txn.spark, [*write_tasks, write_conflicts])

    def _write_screened(self, txn: Transaction, table: Table, layout: Layout) -> None:
        def write_valid_rows() -> None:
            if layout is TRIP:
                self._insert_trips(txn)
            else:
                storage.insert(txn, table, self._parts(table), self._loaded_at)

        def quarantine_rejected_rows() -> None:
            rejected_df = screening.find_rejected_rows(
                self._draft.extracts[layout], layout, self._ids[TRIPS.name]
            )
            screening.write_quarantine(txn, layout, rejected_df)

        run_concurrently(txn.spark, [write_valid_rows, quarantine_rejected_rows])

    def _insert_trips(self, txn: Transaction) -> None:
        """Insert trips with their foreign keys resolved, shuffling the long text columns only once.

        Id lookups too large to broadcast are joined to the key columns only. The result is then joined back to the
        text columns in trip id order, which is also the partition order.
        """
        extract_df = self._draft.extracts[TRIP]
        process_index_df = self._ids[TRIPS.name]
        trip_ids_df = process_index_df.where("trip_row IS NOT NULL").selectExpr(
            "trip_row AS row_id", "viagem_id AS id"
        )
        servant_ids_df = self._ids[SERVANTS.name].selectExpr(
            "unhex(fingerprint) AS servant", "number AS servidor_id"
        )

        def resolve_ids(df: DataFrame) -> DataFrame:
            keyed_df = df.withColumn(
                "servant", F.unhex(F.expr(servant_fingerprint_sql("servidor_id")))
            ).drop("servidor_id")
            return lookup(
                lookup(keyed_df, servant_ids_df, "servant", "row_id").drop("servant"),
                trip_ids_df,
                "row_id",
                None,
                "inner",
            )

        if is_broadcastable(trip_ids_df) and is_broadcastable(servant_ids_df):
            return storage.insert(
                txn, TRIPS, resolve_ids(trip_versions(extract_df)), self._loaded_at
            )
        sort_cols = (
            ["row_id"] if self._arrangement.serial_ids else ["data_inicio", "row_id"]
        )
        dated_df = with_servant_id(extract_df).withColumn(
            "data_inicio", F.expr(TRIP.value("data_inicio"))
        )
        keys_df = resolve_ids(dated_df.select(*sort_cols, "servidor_id"))
        trips_df = lookup_in_ranges(
            trip_versions(extract_df).drop("servidor_id"), keys_df, sort_cols
        )
        storage.insert(
            txn, TRIPS, trips_df, self._loaded_at, not self._arrangement.buckets
        )

    def _parts(self, table: Table) -> DataFrame:
        """Return tickets, legs or payments with foreign keys resolved, place ids first to reduce the shuffle size."""
        child_df = self._draft[table.name]
        df = screening.of_stored_trips(
            self._linked(table, child_df), self._ids[TRIPS.name], child_df
        )
        return (
            with_sequence_number(df, ["row_id"], "id")
            if self._draft.serial_ids
            else df.withColumn("id", df.row_id)
        )

    def _insert(self, txn: Transaction, table: Table, df: DataFrame) -> None:
        storage.insert(txn, table, self._linked(table, df), self._loaded_at)

    def _linked(self, table: Table, df: DataFrame) -> DataFrame:
        lookups = {
            key.name: self._ids[key.target]
            for key in table.foreign_keys
            if key.target in _LOOKUP_TABLES
        }
        joins = [
            JoinSpec(ids_df.selectExpr(f"id AS {key}", f"number AS _{key}"), [key])
            for key, ids_df in lookups.items()
        ]
        return (
            lookup_all(df, joins, ["row_id"])
            .drop(*lookups)
            .withColumnsRenamed({f"_{k}": k for k in lookups})
        )
