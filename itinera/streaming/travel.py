"""Streaming jobs for travel records.

Rows can arrive months late and out of order, and none may be dropped, so no stream uses a watermark. Every result is a
sum or a maximum and is therefore independent of ordering and batching. Deliveries are deduplicated per batch against
the stored table, because a streaming `dropDuplicates` would shuffle all copies of a delivery to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itinera.functions.money import at_least_zero
from itinera.jobs.intake import append_new_files, merge_new_files
from itinera.jobs.maintenance import apply_fees, winning_fee_requests
from itinera.jobs.merge import TRACKED_TRIP_COLUMNS
from itinera.layouts import PAYMENT, TICKET, Layout
from itinera.operators.joins import lookup
from itinera.operators.ranking import latest_per_key
from itinera.operators.travel import screening
from itinera.operators.travel.records import sound_parts, trip_versions
from itinera.operators.travel.storage import with_write_rules
from itinera.schema import TICKETS
from itinera.session import run_concurrently
from itinera.sources.partitioning import range_partitioning
from itinera.sources.scratch import cached
from itinera.sources.warehouse import Transaction
from itinera.streaming.sink import Sink, add_to_totals

CURRENT_TRIPS = "current_trips"
ACCEPTED_TICKETS = "accepted_tickets"
DAILY_TICKET_TOTALS = "daily_ticket_totals"
AGENCY_SPEND = "agency_spend"
TRIP_URGENCY = "trip_urgency"
PENDING_PAYMENTS = "held_payments"
URGENT_SPEND = "urgent_spend"
FEE_REQUESTS = "fee_requests"


def take_in_files(files: DataFrame, sink: Sink) -> StreamingQuery:
    """Ingest delivered files using `itinera.jobs.intake`, skipping duplicates no matter how late they arrive."""
    return sink.start("files", files, append_new_files)


def merge_files_into_tables(files: DataFrame, sink: Sink) -> StreamingQuery:
    """Merge delivered files into the ten related tables, regardless of the order in which a trip's files arrive."""
    return sink.start("tables", files, merge_new_files)


def upsert_trips(trip_extract: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert the latest valid row for each process, along with its count of valid `versions`."""
    versions = trip_versions(trip_extract).select(
        "id_processo", "row_id", *TRACKED_TRIP_COLUMNS
    )
    current_trips = latest_per_key(
        versions, ["id_processo"], "row_id", F.count("*").alias("versions")
    )
    return sink.mirror(
        CURRENT_TRIPS, current_trips, ["id_processo"], range_partitioning("id_processo")
    )


def quarantine_unsound_rows(
    extract: DataFrame, layout: Layout, sink: Sink
) -> StreamingQuery:
    """Append the invalid rows skipped by the other streams to the extract's quarantine table."""
    invalid_df = screening.unsound_rows(extract, layout)
    return sink.start(
        layout.quarantine_table,
        invalid_df,
        lambda batch_df, txn: screening.write_quarantine(txn, layout, batch_df),
    )


def load_tickets(
    ticket_extract: DataFrame, trip_extract: DataFrame, sink: Sink
) -> StreamingQuery:
    """Load valid tickets for a static set of trips, applying write rules. Quarantine the rest and update daily totals."""
    process_index = screening.build_process_index(trip_extract)

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        valid_df, invalid_df = screening.split(batch_df, TICKET, process_index)
        tickets = with_write_rules(valid_df, TICKETS)
        amount_exprs = "valor AS total_valor", "taxa_servico AS total_taxa"
        daily_increments = tickets.selectExpr(
            "date(data_hora_emissao) AS issue_date", "1L AS tickets", *amount_exprs
        )
        writes = [
            lambda: txn.append(ACCEPTED_TICKETS, tickets, range_partitioning("row_id")),
            lambda: screening.write_quarantine(txn, TICKET, invalid_df),
            lambda: add_to_totals(
                txn, DAILY_TICKET_TOTALS, daily_increments, ["issue_date"]
            ),
        ]
        run_concurrently(txn.spark, writes)

    return sink.start(ACCEPTED_TICKETS, ticket_extract, write_batch)


def aggregate_agency_spend(payment_extract: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain the count and sum of valid payments per paying agency and type, clamping negative amounts to 0."""
    key_columns = ["orgao_pagador_id", "tipo_pagamento"]
    agg_exprs = (
        F.count("*").alias("payments"),
        F.expr("count_if(valor < 0) AS negative_payments"),
        F.sum(at_least_zero("valor")).alias("total_valor"),
    )
    totals = sound_parts(payment_extract, PAYMENT).groupBy(*key_columns).agg(*agg_exprs)
    return sink.mirror(AGENCY_SPEND, totals, key_columns)


def aggregate_urgent_spend(
    trip_extract: DataFrame, payment_extract: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain per-agency payment totals for urgent trips, whether a payment or its trip arrives first.

    A trip update can retract earlier payments, which a stream-stream join cannot express. Payments are therefore stored
    as totals per trip and agency, alongside each trip's urgency. Each batch adds its own payments for urgent trips, and
    adds or retracts the stored totals of trips whose urgency changed. An agency's payment count can drop back to 0.
    """
    trips = trip_versions(trip_extract).selectExpr(
        "id_processo AS viagem_id", "row_id", "int(urgente) AS urgent"
    )
    payments = sound_parts(payment_extract, PAYMENT).select(
        "viagem_id", "orgao_pagador_id", "valor"
    )

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        # Pre-aggregate to one row per trip and agency. Rows with a null agency are trip records.
        aggregated_df = batch_df.groupBy("viagem_id", "orgao_pagador_id").agg(
            F.max("row_id").alias("row_id"),
            F.max_by("urgent", "row_id").alias("urgent"),
            F.count("*").alias("payments"),
            F.sum("valor").alias("paid"),
        )
        with cached(aggregated_df):
            _update_urgent_spend(txn, aggregated_df)

    return sink.start(
        URGENT_SPEND, trips.unionByName(payments, allowMissingColumns=True), write_batch
    )


def apply_fee_requests(requests: DataFrame, sink: Sink) -> StreamingQuery:
    """Update each stored ticket's fee from its latest request, ignoring duplicate requests."""

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.upsert(
            FEE_REQUESTS,
            batch_df.distinct(),
            ["request_id"],
            range_partitioning("id_passagem"),
        )
        ticket_ids = batch_df.select("id_passagem").distinct()
        candidate_requests = lookup(
            txn.read(FEE_REQUESTS, ticket_ids),
            ticket_ids,
            "id_passagem",
            "request_id",
            "inner",
        )
        apply_fees(txn, winning_fee_requests(candidate_requests))

    return sink.start(FEE_REQUESTS, requests, write_batch)


def _update_urgent_spend(txn: Transaction, batch_df: DataFrame) -> None:
    trips = batch_df.where("orgao_pagador_id IS NULL").select(
        "viagem_id", "row_id", "urgent"
    )
    batch_totals = batch_df.where("orgao_pagador_id IS NOT NULL").drop(
        "row_id", "urgent"
    )
    txn.create(TRIP_URGENCY, trips.schema, range_partitioning("viagem_id"))
    # Read only the partitions for this batch's trips. Each trip has one row per agency, regardless of payment count.
    stored_urgency = txn.read(TRIP_URGENCY, batch_df).join(
        batch_df.select("viagem_id").distinct(), "viagem_id", "left_semi"
    )
    stored_totals = (
        txn.read(PENDING_PAYMENTS, trips)
        if PENDING_PAYMENTS in txn.tables
        else batch_totals.limit(0)
    )

    previous_urgency = stored_urgency.toDF("viagem_id", "earlier_row", "was_urgent")
    trip_updates = trips.join(previous_urgency, "viagem_id", "left").where(
        "earlier_row IS NULL OR row_id > earlier_row"
    )
    urgency_changes = trip_updates.selectExpr(
        "viagem_id", "urgent - coalesce(was_urgent, 0) AS factor"
    ).where("factor <> 0")
    already_urgent = stored_urgency.where("urgent = 1").selectExpr(
        "viagem_id", "1 AS factor"
    )
    adjustments = batch_totals.join(already_urgent, "viagem_id").unionByName(
        stored_totals.unionByName(batch_totals).join(urgency_changes, "viagem_id")
    )
    increments = adjustments.selectExpr(
        "orgao_pagador_id",
        "factor * payments AS payments",
        "factor * paid AS total_valor",
    )
    writes = [
        lambda: txn.upsert(TRIP_URGENCY, trip_updates, ["viagem_id"]),
        lambda: add_to_totals(
            txn,
            PENDING_PAYMENTS,
            batch_totals,
            ["viagem_id", "orgao_pagador_id"],
            range_partitioning("viagem_id"),
        ),
        lambda: add_to_totals(txn, URGENT_SPEND, increments, ["orgao_pagador_id"]),
    ]
    run_concurrently(txn.spark, writes)
