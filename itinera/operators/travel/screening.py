"""Validate extract rows and split them into accepted rows and rejected rows with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions import cells
from itinera.layouts import TRIP, Layout
from itinera.operators.joins import JoinSpec, lookup, lookup_all, split_by_keys
from itinera.operators.ranking import with_sequence_number
from itinera.operators.sizing import is_broadcastable
from itinera.operators.travel.arrangement import Arrangement
from itinera.operators.travel.records import (
    PROCESS_ID,
    sound_parts,
    typed_parts,
    typed_trips,
)
from itinera.sources.partitioning import range_partitioning
from itinera.sources.scratch import staged
from itinera.sources.warehouse import Transaction


def build_process_index(
    trip_extract_df: DataFrame, arrangement: Arrangement | None = None
) -> DataFrame:
    """Return one row per `process` in the trip extract, with `trip_row` (its last valid row, if any) and `viagem_id`.

    The id is assigned by `arrangement`. Omit it for trips that will not be stored to use the row id instead.
    """
    processes_df = (
        trip_extract_df.selectExpr(
            f"{PROCESS_ID} AS process",
            f"IF({TRIP.is_sound}, row_id, NULL) AS row",
            "data_inicio",
        )
        .where("process IS NOT NULL")
        .groupBy("process")
        .agg(
            F.max("row").alias("trip_row"),
            F.expr(f"max_by({cells.date.convert('data_inicio')}, row) AS first_day"),
        )
    )
    if arrangement is None:
        return staged(
            processes_df.selectExpr("process", "trip_row", "trip_row AS viagem_id")
        )
    order_by = ["trip_row"] if arrangement.serial_ids else ["first_day", "trip_row"]
    numbered_df = with_sequence_number(
        processes_df, [*map(F.asc_nulls_last, order_by), "process"], "number"
    )
    trip_id_expr = f"IF(trip_row IS NULL, NULL, {arrangement.trip_id('number', 'first_day')}) AS viagem_id"
    return staged(numbered_df.selectExpr("process", "trip_row", trip_id_expr))


def write_quarantine(txn: Transaction, layout: Layout, rejected_df: DataFrame) -> None:
    """Append the output of `rejected_rows` to the extract's quarantine table, range-partitioned by process."""
    txn.append(layout.quarantine_table, rejected_df, range_partitioning("process"))


def validate_extract(
    extract_df: DataFrame, layout: Layout, process_index_df: DataFrame
) -> DataFrame:
    """Add `process`, `viagem_id` and a rejection `reason` (null if accepted) to every extract row.

    Reasons in order of precedence: `unsound` (fails validation); `superseded` (trip with a later valid row);
    `unknown_trip` (ticket, leg or payment whose process has no trip row); `rejected_trip` (only invalid trip rows).
    """
    keyed_df = extract_df.selectExpr("*", f"{PROCESS_ID} AS process")
    joined_df = lookup(
        keyed_df,
        process_index_df.selectExpr("*", "true AS listed"),
        "process",
        spread="row_id",
    )
    if layout is TRIP:
        trip_cases = "WHEN row_id < trip_row THEN 'superseded'"
    else:
        trip_cases = "WHEN listed IS NULL THEN 'unknown_trip' WHEN trip_row IS NULL THEN 'rejected_trip'"
    reason_expr = (
        f"CASE WHEN NOT {layout.is_sound} THEN 'unsound' {trip_cases} END AS reason"
    )
    return joined_df.selectExpr(
        *extract_df.columns, "process", "viagem_id", reason_expr
    )


def accepted_rows(validated_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the accepted rows as typed records with an `id`. Trip details also carry their trip's id."""
    accepted_df = validated_df.where("reason IS NULL")
    return (
        typed_trips(accepted_df, "viagem_id AS id")
        if layout is TRIP
        else typed_parts(accepted_df, layout, "viagem_id")
    )


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their raw values, `process` and `reason`."""
    return validated_df.where("reason IS NOT NULL").drop("viagem_id")


def unsound_rows(extract_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the subset of rejected rows that fail row-level validation. Supports streaming DataFrames."""
    return extract_df.where(f"NOT {layout.is_sound}").selectExpr(
        "*", f"{PROCESS_ID} AS process", "'unsound' AS reason"
    )


def find_rejected_rows(
    extract_df: DataFrame, layout: Layout, process_index_df: DataFrame
) -> DataFrame:
    """Return the rejected rows of an extract, in the format of `rejected_rows`.

    If the index is too large to broadcast, validate only the keys and shuffle just the few raw rows that match them.
    """
    if is_broadcastable(process_index_df):
        return rejected_rows(validate_extract(extract_df, layout, process_index_df))
    valid_df = extract_df.where(layout.is_sound).selectExpr(
        "*", f"{PROCESS_ID} AS process"
    )
    lookup_df = process_index_df.selectExpr("process", "trip_row", "true AS listed")
    if layout is TRIP:
        versions_df = lookup(
            valid_df.select("row_id", "process"),
            lookup_df,
            "process",
            "row_id",
            "inner",
        )
        join_key = "row_id"
        rejected_keys_df = versions_df.where("row_id < trip_row").withColumn(
            "reason", F.lit("superseded")
        )
    else:
        orphans_df = lookup(
            valid_df.select("process").distinct(), lookup_df, "process", None
        ).where("trip_row IS NULL")
        join_key = "process"
        rejected_keys_df = orphans_df.withColumn(
            "reason", F.expr("IF(listed, 'rejected_trip', 'unknown_trip')")
        )
    rejected_keys_df = staged(rejected_keys_df.select(join_key, "reason"))
    candidates_df = (
        valid_df
        if is_broadcastable(rejected_keys_df)
        else staged(split_by_keys(valid_df, rejected_keys_df, join_key)[0])
    )
    return unsound_rows(extract_df, layout).unionByName(
        lookup(candidates_df, rejected_keys_df, join_key, "row_id", "inner")
    )


def of_stored_trips(
    details_df: DataFrame,
    process_index_df: DataFrame,
    pre_join_df: DataFrame | None = None,
) -> DataFrame:
    """Inner join `sound_parts` output to its trips, replacing the process id in `viagem_id` with the trip id.

    If `details_df` comes from other joins, also pass `pre_join_df` so that hot key detection does not recompute them.
    """
    trip_join = JoinSpec(
        process_index_df.where("trip_row IS NOT NULL").select("process", "viagem_id"),
        ["process"],
        "inner",
    )
    keys_df = (details_df if pre_join_df is None else pre_join_df).selectExpr(
        "viagem_id AS process"
    )
    return lookup_all(
        details_df.withColumnRenamed("viagem_id", "process"),
        [trip_join],
        ["row_id"],
        keys_df,
    ).drop("process")


def split(
    extract_df: DataFrame, layout: Layout, process_index_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split an extract into (accepted, rejected) rows. Tickets, legs and payments are parsed before the shuffle."""
    if layout is TRIP:
        return accepted_rows(
            validate_extract(extract_df, layout, process_index_df), layout
        ), find_rejected_rows(extract_df, layout, process_index_df)
    return of_stored_trips(
        sound_parts(extract_df, layout), process_index_df
    ), find_rejected_rows(extract_df, layout, process_index_df)
