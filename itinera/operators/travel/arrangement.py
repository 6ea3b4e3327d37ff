"""Trip id scheme and the table partitioning derived from it.

A trip id is a sequence number followed by the trip's two-digit start month at first insert: 48503 is trip 485, starting
in March. Each partition holds one month's trips within a range of sequence numbers, and tickets, legs and payments are
co-partitioned with their trip. As a result, updating a month rewrites only that month, partition size is bounded by the
range, and the id alone is enough to locate all of a trip's data.
"""

from typing import NamedTuple

from itinera.schema import Table
from itinera.sources.partitioning import (
    RANGE_SIZE,
    SINGLE_PARTITION,
    Partitioning,
    range_partitioning,
)
from itinera.sources.warehouse import Snapshot, Warehouse

_METADATA_KEY = "arrangement"


class Arrangement(NamedTuple):
    """Id and partitioning settings for a warehouse, immutable once stored.

    With `buckets`, each partition is also bucketed by trip, so SQL on named tables can join and aggregate by trip
    without a shuffle. With `serial_ids`, ids are sequential in file order and tables are partitioned by id range only.
    """

    range_size: int = RANGE_SIZE
    buckets: int = 0
    serial_ids: bool = False

    @classmethod
    def of(cls, snapshot: Snapshot) -> "Arrangement":
        return cls(*snapshot.marks.get(_METADATA_KEY, ()))

    def settled_in(self, warehouse: Warehouse) -> "Arrangement":
        """Store these settings if the warehouse has none, and return the settings in effect."""
        if _METADATA_KEY not in warehouse.snapshot().marks:
            with warehouse.change() as txn:
                txn.marks[_METADATA_KEY] = list(self)
        return self.of(warehouse.snapshot())

    def trip_id(self, sequence_number: str, start_date: str) -> str:
        """Return the SQL expression for a trip id."""
        return (
            sequence_number
            if self.serial_ids
            else f"{sequence_number} * 100 + month({start_date})"
        )

    def trip_number(self, trip_id: int) -> int:
        return trip_id if self.serial_ids else trip_id // 100

    def trip_partition(self, trip_id: str) -> str:
        """Return the SQL expression for the partition key shared by a trip and its detail rows."""
        monthly_expr = f"{trip_id} div {100 * self.range_size} * 100 + {trip_id} % 100"
        return f"coalesce({f'{trip_id} div {self.range_size}' if self.serial_ids else monthly_expr}, 0)"

    def partitioning(self, table: Table) -> Partitioning:
        if table.trip_key:
            return Partitioning(
                self.trip_partition(table.trip_key), table.trip_key, self.buckets
            )
        return (
            range_partitioning(table.key, self.range_size)
            if table.grows
            else SINGLE_PARTITION
        )
