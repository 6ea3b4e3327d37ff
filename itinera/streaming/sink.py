"""Exactly-once streaming sink for warehouse tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itinera.sources.partitioning import SINGLE_PARTITION, Partitioning
from itinera.sources.warehouse import Transaction, Warehouse

BatchWriter = Callable[[DataFrame, Transaction], None]

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Sink:
    """Warehouse sink. Queries trigger every `interval` (e.g. "1 minute") or, if unset, process available data and stop."""

    warehouse: Warehouse
    interval: str | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` per micro-batch and commits its writes atomically with the batch ID.

        Spark replays a batch if the query stopped before marking it complete. The stored ID identifies batches that
        were already committed, so restarting with the same `name` neither loses nor duplicates rows.
        """
        progress_key = f"stream {name}"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= self.warehouse.snapshot().marks.get(progress_key, -1):
                # Stateful operators only commit their state when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with self.warehouse.change() as txn:
                write_batch(batch_df, txn)
                txn.marks[progress_key] = batch_id

        writer = stream_df.writeStream.foreachBatch(commit_batch).outputMode(
            output_mode
        )
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return writer.option(
                "checkpointLocation", f"{self.warehouse.root}/_streams/{name}"
            ).start()

    def mirror(
        self,
        table: str,
        aggregated_df: DataFrame,
        key_columns: Sequence[str],
        partitioning: Partitioning = SINGLE_PARTITION,
    ) -> StreamingQuery:
        """Upsert a streaming aggregation into a table, rewriting only the partitions affected by each batch."""
        return self.start(
            table,
            aggregated_df,
            lambda batch_df, txn: txn.upsert(
                table, batch_df, key_columns, partitioning
            ),
            "update",
        )


def add_to_totals(
    txn: Transaction,
    table: str,
    increments: DataFrame,
    key_columns: Sequence[str],
    partitioning: Partitioning = SINGLE_PARTITION,
) -> None:
    """Add `increments` to a table of running totals by `key_columns`, in the same transaction as their source rows."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in increments.columns
        if name not in key_columns
    ]
    txn.create(
        table, increments.groupBy(*key_columns).agg(*sum_exprs).schema, partitioning
    )
    txn.edit(
        table,
        increments,
        lambda totals: totals.unionByName(increments)
        .groupBy(*key_columns)
        .agg(*sum_exprs),
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use RocksDB instead of the on-heap state store, unless the session already configures a provider."""
    configured_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
    spark.conf.set(STATE_STORE_PROVIDER_KEY, configured_provider or ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if not configured_provider:
            spark.conf.unset(STATE_STORE_PROVIDER_KEY)
